"""Ranking rows by a global order without funnelling them into one task.

A window without ``partitionBy`` moves every row to a single partition.  For
results whose size grows with the data (labels of a free-text answer, pairs
of options) we instead range-partition by the order, number rows within each
partition, and add the sizes of all earlier partitions.  The partition sizes
form a table with one row per partition, so broadcasting it is bounded by the
partition count, not the data.  The numbered rows are written to the work
folder first, so a retried task cannot see a different partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.session import write_stage


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position following ``order``, which must be a total order."""
    numbered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    numbered = write_stage(numbered, "positions")
    sizes = numbered.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_seq").alias("_first"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    return numbered.join(F.broadcast(offsets), "_part").select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("int").alias(name),
    )


def top_rows(df: DataFrame, order: list[Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows by ``order`` with their positions.

    Spark plans ``orderBy().limit(n)`` as a distributed top-k; the window then
    sees at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def ranked(df: DataFrame, order: list[Column], n: int | None = None, name: str = "position") -> DataFrame:
    """Positions by ``order``; with ``n`` > 0 only the first ``n`` rows remain."""
    return top_rows(df, order, n, name) if n else with_position(df, order, name)


def running_count_by_key(
    df: DataFrame, key: str, order: list[Column], flag: Column, name: str
) -> DataFrame:
    """Add ``name``: how many rows with ``flag`` true the key has up to and
    including this row, in ``order``, without putting one key in one task.

    Rows are range-partitioned by (key, order), so a key holding a large
    share of all rows spans several partitions.  Each partition counts
    within its slice of each key; the slices' totals (one row per key and
    partition) give each slice's offset.  ``order`` must be a total order
    within a key.
    """
    sort = [F.col(key)] + order
    tagged = (
        df.withColumn("_flag", F.coalesce(flag, F.lit(False)).cast("long"))
        .repartitionByRange(*sort)
        .withColumn("_part", F.spark_partition_id())
    )
    tagged = write_stage(tagged, "running-count")
    within = Window.partitionBy(key, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.withColumn("_local", F.sum("_flag").over(within))
    slices = tagged.groupBy(key, "_part").agg(F.sum("_flag").alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(key, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return local.join(offsets, [key, "_part"]).select(
        *[F.col(c) for c in df.columns], (F.col("_offset") + F.col("_local")).alias(name)
    )
