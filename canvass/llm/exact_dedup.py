"""Exact deduplication against a persistent digest index.

The index is a table bucketed and sorted by the digest of the normalised text.
A new batch is reduced to one row per digest, sort-merge anti-joined with the
index, and what is left is appended.  A batch that is run again adds nothing and
gets the same answers.

Texts are equal when they are identical after lower-casing A-Z only.  Of equal
texts in a batch the row with the largest ``doc_id`` stays; a text that an
earlier batch has indexed stays represented by that batch's document.

Defined cases: a null text counts as empty, and all empty texts are equal; in a
batch that repeats a ``doc_id`` with the same text, each of those rows is
marked as kept; an empty batch leaves the index as it is.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.common import text_or_empty
from canvass.session import write_stage

INDEX_SCHEMA = "digest BINARY, keep_id BIGINT"


def normalised_digest(column: str = "text") -> Column:
    """SHA-256 of the text with A-Z lower-cased, as 32 bytes."""
    folded = F.translate(text_or_empty(column), string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(folded, 256))


def open_index(spark: SparkSession, name: str, path: str, buckets: int) -> str:
    """Register the digest index stored at ``path`` as table ``name``, creating it if new.

    An index keeps the bucket count it was created with; pass the same one.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({INDEX_SCHEMA}) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
    )
    return name


def add_to_index(documents: DataFrame, index: str, buckets: int) -> DataFrame:
    """Index a batch and say which of its documents stay.

    Returns one row per document: ``doc_id, digest, keep_id, group_size`` (equal
    texts in this batch) and ``kept``.
    """
    spark = documents.sparkSession
    keyed = write_stage(documents.select("doc_id", normalised_digest().alias("digest")), "digests")
    groups = keyed.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    known = spark.table(index).select("digest").hint("merge")
    fresh = groups.drop("group_size").join(known, "digest", "left_anti")
    fresh.repartition(buckets, "digest").write.insertInto(index)
    decided = write_stage(groups.drop("keep_id").join(spark.table(index).hint("merge"), "digest"), "decided")
    # Read from files on both sides, the join can split a digest that many rows share.
    return keyed.join(decided, "digest").select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )
