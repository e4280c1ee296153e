"""The operators applied to the whole ``documents`` table of a data folder.

Each function takes ``(spark, data_dir)`` and reports what its operator decided
for every document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm import contamination, exact_dedup, fingerprints, mixing, near_duplicates, personal_data, pieces, quality, sharding, token_files
from canvass.llm.common import merged_join, read_documents
from canvass.llm.stages import INDEX_BUCKETS, SOURCE_WEIGHTS
from canvass.session import new_folder, write_stage

SHARDS = 24


def near_duplicates_by_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of each document, and the links that its text has in it."""
    return near_duplicates.near_duplicate_classes(read_documents(spark, data_dir), with_links=True)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document, against its source's target."""
    mixed = mixing.mix_sources(read_documents(spark, data_dir), SOURCE_WEIGHTS, share=1.5, cap=2.0)
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each document, by a classifier that never saw a third of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    documents = read_documents(spark, data_dir)
    network = quality.learn_quality(documents, read_documents(spark, data_dir, "labels").where(~held_out))
    return quality.score_quality(documents.select("doc_id", "text"), network).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's piece ids, and whether decoding them gives the text back."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode_pieces(read_documents(spark, data_dir).select("doc_id", "text"), model_file)
    return pieces.decode_pieces(encoded, model_file).select(
        "doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", pieces.restores().alias("restored")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: base spans counted and summed up, and all spans listed."""
    found = personal_data.personal_data(read_documents(spark, data_dir))
    counts = [personal_data.count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    base = F.sha2(personal_data.spans_as_text(F.col("base")), 256)
    return found.select(
        "doc_id", *counts, base.alias("base_sha256"), personal_data.spans_as_text(F.concat("base", "added")).alias("spans")
    )


def fingerprint_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, set against that of its edited text and of the next document.

    ``near_documents`` counts the documents whose fingerprint lies within the
    search radius; it is looked up for every document whose id is divisible by 20.
    """
    documents = read_documents(spark, data_dir)
    chain = write_stage(fingerprints.with_next(documents), "chain")
    texts = fingerprints.edited_texts(documents, chain)
    versions = F.array(
        F.struct(F.lit(None).cast("string").alias("edited_sha256"), "text"),
        F.struct(F.sha2("edited", 256).alias("edited_sha256"), F.col("edited").alias("text")),
    )
    both = texts.select("doc_id", F.explode(versions).alias("v")).select("doc_id", "v.*")
    found = write_stage(fingerprints.fingerprints(both, ["doc_id", "edited_sha256"]), "fingerprints")
    own = found.where("edited_sha256 is null").select("doc_id", "bits")
    edited = found.where("edited_sha256 is not null").withColumnRenamed("bits", "edited_bits")
    following = own.select(F.col("doc_id").alias("next_id"), F.col("bits").alias("next_bits"))

    searched = own.where("doc_id % 20 = 0")
    counts = own.groupBy(F.col("bits").alias("near_bits")).agg(F.count("*").alias("documents"))
    near = merged_join(fingerprints.find_near(searched, own), counts, "near_bits")
    near = near.groupBy("bits").agg(F.sum("documents").alias("near_documents"))
    near = merged_join(searched, near, "bits").select("doc_id", "near_documents")

    rows = merged_join(merged_join(chain, own, "doc_id"), edited, "doc_id")
    rows = merged_join(merged_join(rows, following, "next_id"), near, "doc_id", "left")
    return rows.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprints.as_text(F.col("bits")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_bits")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("bits"), F.col("edited_bits")).alias("near_edited"),
        fingerprints.likeness(F.col("bits"), F.col("next_bits")).alias("near_next"),
        "near_documents",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard and place in it; shards are nearly equal in bytes."""
    placed = sharding.assign_shards(read_documents(spark, data_dir), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and report what reading them back gives."""
    path = new_folder(spark, "token-ids")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(read_documents(spark, data_dir), tokenizer_file, path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the one of its equal texts that stays; the index starts empty."""
    path = new_folder(spark, "digest-index")
    index = exact_dedup.open_index(spark, "digests_" + path.rsplit("-", 1)[1], path, INDEX_BUCKETS)
    decided = exact_dedup.add_to_index(read_documents(spark, data_dir), index, INDEX_BUCKETS)
    return decided.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and of which items."""
    found = contamination.find_passages(read_documents(spark, data_dir), read_documents(spark, data_dir, "benchmark"))
    hits = F.aggregate("hits", F.lit(0).cast("long"), lambda total, bound: bound - total)  # ends less starts
    return found.select(
        "doc_id",
        "n_words",
        hits.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )
