"""Landing the quiz app's event log as a clean, deduplicated table.

A redelivered event repeats its whole row, ``received_ts`` included.  The table
is therefore partitioned by the day of receipt, and a micro-batch is compared only
with the days that occur in it: however late a row or its copy comes, it is
found.  Each micro-batch writes a folder of its own, which a retry overwrites and
does not compare itself with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canvass.sources.tables import GAME_EVENTS, nullable
from canvass.streaming.source import read_stream, run_available

_LANDED = T.StructType(
    [*nullable(GAME_EVENTS), T.StructField("batch", T.LongType()), T.StructField("received_on", T.DateType())]
)


def ingest(
    spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append new events from ``source`` to the Parquet table at ``sink``, once each.

    Returns the event table.  Rerunning with the same checkpoint resumes where
    the last run stopped.
    """

    def write(events: DataFrame, folder: str) -> None:
        events.write.mode("overwrite").partitionBy("received_on").parquet(f"{sink}/batch={folder}")

    def land(batch: DataFrame, number: int) -> None:
        events = batch.dropDuplicates(["event_id"]).withColumn("received_on", F.to_date("received_ts"))
        session = batch.sparkSession
        landed = session.read.schema(_LANDED).parquet(sink).where(F.col("batch") < number)
        days = events.select("received_on").distinct()
        earlier = landed.join(days, "received_on", "left_semi").select("received_on", "event_id")
        write(events.join(earlier, ["received_on", "event_id"], "left_anti"), str(number))

    # The table exists, without rows, before the first batch looks into it.
    write(spark.createDataFrame([], nullable(GAME_EVENTS)).withColumn("received_on", F.to_date("received_ts")), "-1")
    stream = read_stream(spark, source, GAME_EVENTS, files_per_batch)
    run_available(stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint))
    return spark.read.schema(_LANDED).parquet(sink).drop("batch", "received_on")
