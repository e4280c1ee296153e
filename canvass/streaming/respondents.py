"""The live respondent table and a live distribution over it.

Both keep each respondent's current submission in a table on disk: the one with the
greatest ``submitted_at``, whatever the order of arrival.  The distribution keeps only the
label it counts, so an edit moves a respondent from one label to another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canvass.functions import clean_text, pct
from canvass.sources.tables import SURVEY_RESPONSES, nullable
from canvass.streaming.current import CurrentTable
from canvass.streaming.source import read_stream, run_available

_LABELS = T.StructType().add("id", "long").add("submitted_at", "timestamp").add("label", "string")


def _keep_current(submissions: DataFrame, schema: T.StructType, table: str, checkpoint: str) -> DataFrame:
    current = CurrentTable(submissions.sparkSession, table, schema, key="id", order="submitted_at")

    def take_in(batch: DataFrame, number: int) -> None:
        current.upsert(batch)

    run_available(submissions.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint))
    return current.read()


def run_respondent_table(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keep the respondent table at ``table`` current from the submissions at ``source``."""
    submissions = read_stream(spark, source, SURVEY_RESPONSES, files_per_batch)
    return _keep_current(submissions, nullable(SURVEY_RESPONSES), table, checkpoint)


def run_live_distribution(
    spark: SparkSession, source: str, column: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keep each respondent's label at ``table``; returns the distribution over them."""
    submissions = read_stream(spark, source, SURVEY_RESPONSES, files_per_batch)
    labels = submissions.select("id", "submitted_at", clean_text(column).alias("label"))
    return label_distribution(_keep_current(labels, _LABELS, table, checkpoint))


def label_distribution(labels: DataFrame) -> DataFrame:
    """``label, respondents, pct`` of all rows; rows without a label count in the total only."""
    counts = labels.groupBy("label").agg(F.count("*").alias("respondents"))
    total = labels.agg(F.count("*").alias("_d"))  # one row
    return (
        counts.where(F.col("label").isNotNull())
        .crossJoin(F.broadcast(total))
        .select("label", "respondents", pct("respondents", "_d").alias("pct"))
    )
