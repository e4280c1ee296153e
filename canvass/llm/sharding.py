"""Contiguous shards of nearly equal byte size.

Documents are laid end to end in ``doc_id`` order and the line is cut at equal
distances.  A document's place on that line is a global prefix sum, taken from
per-partition totals, so no task sees more than its own partition.

Defined cases: a null text counts as empty; a null ``doc_id`` sorts first;
rows with equal ``doc_id`` follow each other in order of size and checksum; an
empty table gives no rows; every size includes a fixed overhead per record, so
empty documents are spread too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.llm.common import text_or_empty, with_running_totals

#: Bytes that a record takes besides its text.
RECORD_OVERHEAD = 8


def assign_shards(documents: DataFrame, shards: int) -> DataFrame:
    """The shard of each document: ``doc_id, size, text_crc32, shard, slot``.

    ``slot`` numbers the documents of a shard from 0 without gaps.  Shard sizes
    differ by less than the largest document.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    text = text_or_empty()
    sized = documents.select(
        "doc_id",
        (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = with_running_totals(sized, ["doc_id", "size", "text_crc32"], "size")
    step = F.ceil(F.col("amount_total") / shards)
    placed = placed.withColumn("shard", F.least(F.floor(F.col("amount_before") / step), F.lit(shards - 1)).cast("int"))
    first = placed.groupBy("shard").agg(F.min("position").alias("first_position"))
    return placed.join(F.broadcast(first), "shard").select(  # one row per shard
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first_position")).alias("slot")
    )


def write_shards(documents: DataFrame, shards: int, path: str) -> None:
    """Write the documents as one folder ``shard=N`` per shard, each in ``slot`` order.

    ``doc_id`` must be unique here.  Large shards are written by several tasks.
    """
    placed = assign_shards(documents, shards).select(F.col("doc_id").alias("_id"), "shard", "slot")
    (
        documents.drop("shard", "slot")
        .join(placed, F.col("doc_id").eqNullSafe(F.col("_id")))
        .drop("_id")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
