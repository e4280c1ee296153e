"""Stream sources and a run-to-completion helper."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from canvass.sources.tables import nullable


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Parquet under ``path`` as a stream, in file order, with the declared schema.

    ``path`` may be a folder of files or a single file; a file is read through
    a glob of itself so the stream source can list it.
    """
    reader = spark.readStream.schema(nullable(schema))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark's file system is asked, since the driver may not see shared storage as a folder.
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    if at.getFileSystem(spark._jsc.hadoopConfiguration()).isFile(at):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def run_available(writer: DataStreamWriter, sink: str | None = None) -> None:
    """Process everything available now, then stop; raises if the query fails."""
    query = writer.trigger(availableNow=True).start(sink) if sink else writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
