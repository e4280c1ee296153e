"""Helpers shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.session import write_stage


def read_documents(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def merged_join(table: DataFrame, other: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """A join of two tables with a row for each document, neither of which is sent whole.

    The planner goes by the size of files, and ids and counts take up to ten times as
    much in memory: it would pass such a table through the driver to every executor.
    """
    return table.join(other.hint("merge"), on, how)


def with_running_totals(rows: DataFrame, order: list[str], amount: str) -> DataFrame:
    """Add each row's place in the global order and the sum of ``amount`` before it.

    New columns: ``position`` (from 0), ``amount_before`` and ``amount_total``
    (over all rows).  Rows are range-partitioned by ``order`` and written, so
    that partition numbers stay fixed when a task is run again; then one total
    per partition gives every partition its offset.  Only those totals meet in
    a single task.  Keep ``rows`` narrow: they are shuffled twice.
    """
    ranged = write_stage(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()),
        "ranges",
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("part")
        .agg(F.count("*").alias("part_rows"), F.sum(amount).alias("part_amount"))
        .select(
            "part",
            F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("rows_offset"),
            F.coalesce(F.sum("part_amount").over(earlier), F.lit(0)).alias("amount_offset"),
            F.sum("part_amount").over(Window.partitionBy()).alias("amount_total"),
        )
    )
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranged.withColumns({"_row": F.count("*").over(within), "_sum": F.sum(amount).over(within)})
        .join(F.broadcast(offsets), "part")  # one row per partition
        .withColumns(
            {
                "position": F.col("rows_offset") + F.col("_row") - 1,
                "amount_before": F.col("amount_offset") + F.col("_sum") - F.col(amount),
            }
        )
        .drop("part", "_row", "_sum", "rows_offset", "amount_offset")
    )
