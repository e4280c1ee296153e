"""Where jobs keep durable intermediate data.

Jobs that cut lineage (written stages) or run streams (checkpoints and sinks)
need a folder every executor can reach.  The cluster names it in
``spark.checkpoint.dir``; without that setting we use the session's warehouse
folder, which executors share as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written stages of this session."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_stages").rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the work folder that no earlier run has used."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def write_stage(df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` as Parquet in the work folder and read it back.

    This cuts the lineage: a lost executor re-reads the written files instead
    of recomputing (possibly differently partitioned) upstream stages.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
