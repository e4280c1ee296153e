"""The stages of the corpus pipeline.

Each takes ``(spark, docs, data_dir)`` and returns documents with the columns of
``docs``; the last one adds the token ids.

Defined cases: a null text counts as empty; an empty table stays empty; further columns
are kept.  Documents are told apart by ``doc_id``, which stands for one text.  Rows that
repeat an id and its text become one in ``drop_exact_duplicates``; rows without an id
leave there, since later stages could not tell them apart.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm import exact_dedup, mixing, near_duplicates, pieces, quality
from canvass.llm.common import read_documents
from canvass.session import new_folder, write_stage

#: Weights of the sources in a mix, in source order, repeating.
SOURCE_WEIGHTS = [5, 2, 1]

#: Buckets of a digest index.
INDEX_BUCKETS = 32


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on all labels, rejects."""
    network = quality.learn_quality(docs, read_documents(spark, data_dir, "labels"))
    return quality.score_quality(docs, network).where("quality_score >= 0.5").select(*docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the largest id."""
    path = new_folder(spark, "digest-index")
    index = exact_dedup.open_index(spark, "digests_" + path.rsplit("-", 1)[1], path, INDEX_BUCKETS)
    decided = exact_dedup.add_to_index(docs, index, INDEX_BUCKETS).where("kept and doc_id is not null")
    rows = decided.groupBy("doc_id").agg(F.count("*").alias("rows"))
    kept = write_stage(rows, "kept")
    unique = docs.join(kept, "doc_id", "left_semi")
    if kept.where("rows > 1").isEmpty():
        return unique
    return unique.dropDuplicates(["doc_id"])  # moves whole texts, so only if rows repeat


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each class of near duplicates, keep the document with the smallest id."""
    kept = near_duplicates.near_duplicate_classes(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.repeat_documents(docs, mixing.mix_sources(docs, SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``piece_ids``, the ids of each text."""
    return pieces.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
