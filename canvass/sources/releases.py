"""Several tables published together.

Each release is written to a folder of its own and becomes the current one with a last,
single write, so readers see all of its tables or none; a release that fails half-way
leaves the one before as it was.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "published long, release string"


def publish(folder: str, tables: dict[str, DataFrame]) -> None:
    """Write ``tables`` and make them the current release of ``folder``.

    A table may read the tables before it: each is written when its turn comes.
    """
    release = uuid.uuid4().hex
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{release}/{name}")
    spark = next(iter(tables.values())).sparkSession
    spark.createDataFrame([(time.time_ns(), release)], _LOG).coalesce(1).write.mode("append").parquet(f"{folder}/published")


def published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the current release."""
    log = spark.read.schema(_LOG).parquet(f"{folder}/published")
    return spark.read.parquet(f"{folder}/{log.agg(F.max_by('release', 'published')).first()[0]}/{name}")
