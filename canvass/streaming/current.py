"""A table of current rows that a stream keeps on disk, with no state of its own.

The table holds one row per key, the greatest by its ``order`` column, so exact repeats
and late older rows change nothing, in whatever order they come.  Rows lie in buckets by
the hash of one column.  A micro-batch reads and rewrites only the buckets that its rows
fall into, into a new folder, and a last single write to the log makes those the current
ones.  A batch that stops half-way therefore leaves the table as it was, and one that is
run again gives the same rows.

Choose so many buckets that one of them fits a task; the table keeps the number it was
created with.  One stream at a time may write to a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG = "bucket int, buckets int, version long, part string"


class CurrentTable:
    def __init__(
        self, spark: SparkSession, folder: str, schema: T.StructType, key: str, order: str,
        bucket_by: str | None = None, buckets: int = 16,
    ) -> None:
        self.folder, self.schema, self.key, self.order = folder, schema, key, order
        self.bucket_by, self.buckets = bucket_by or key, buckets
        self._spark = spark
        self._written: dict[int, str] = {}
        self._replaced: list[str] = []
        # The log exists, without entries, before anyone reads it.
        spark.createDataFrame([], _LOG).coalesce(1).write.mode("append").parquet(f"{folder}/log")
        for entry in self._newest().values():
            self.buckets = entry["buckets"]

    def _newest(self) -> dict:
        """The log entry that counts for each bucket."""
        log = self._spark.read.schema(_LOG).parquet(f"{self.folder}/log")
        newest = log.groupBy("bucket").agg(F.max(F.struct("version", "part", "buckets")).alias("entry"))
        return {row["bucket"]: row["entry"] for row in newest.collect()}  # one row per bucket

    def _path(self, bucket: int, part: str) -> str:
        return f"{self.folder}/{part}/bucket={bucket}"

    def _rows(self, newest: dict, buckets: list[int]) -> DataFrame:
        paths = [self._path(b, newest[b]["part"]) for b in buckets if b in newest]
        if not paths:
            return self._spark.createDataFrame([], self.schema)
        return self._spark.read.schema(self.schema).parquet(*paths)

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The current rows, of all buckets or of some."""
        newest = self._newest()
        return self._rows(newest, sorted(newest) if buckets is None else buckets)

    def upsert(self, rows: DataFrame) -> list[int]:
        """Take in ``rows`` and return the buckets they fall into."""
        bucket = F.pmod(F.xxhash64(self.bucket_by), F.lit(self.buckets)).cast("int")
        rows = rows.select(*self.schema.fieldNames())
        touched = sorted(row[0] for row in rows.select(bucket).distinct().collect())  # at most one per bucket
        if not touched:
            return touched
        newest = self._newest()
        others = [c for c in self.schema.fieldNames() if c not in (self.key, self.order)]
        together = self._rows(newest, touched).unionByName(rows).withColumn("bucket", bucket)
        # Rows lie by bucket already when they are grouped, so they are shuffled once.
        latest = (
            together.repartition("bucket")
            .groupBy("bucket", self.key)
            .agg(F.max(F.struct(self.order, *others)).alias("_row"))
            .select("bucket", self.key, "_row.*")
        )
        part = uuid.uuid4().hex
        latest.write.partitionBy("bucket").parquet(f"{self.folder}/{part}")
        version = max((entry["version"] for entry in newest.values()), default=0) + 1
        entries = [(b, self.buckets, version, part) for b in touched]
        self._spark.createDataFrame(entries, _LOG).coalesce(1).write.mode("append").parquet(f"{self.folder}/log")
        self._drop_replaced(touched, part)
        return touched

    def _drop_replaced(self, touched: list[int], part: str) -> None:
        """Delete bucket folders that this object wrote and replaced a batch ago.

        Those replaced just now stay, since a reader may have opened them.
        """
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        for path in map(hadoop.Path, self._replaced):
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
        self._replaced = [self._written[b] for b in touched if b in self._written]
        self._written.update({b: self._path(b, part) for b in touched})
