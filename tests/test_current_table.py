"""The table of current rows: one row per key, touched buckets only, whole when a batch fails."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canvass.session import new_folder
from canvass.streaming.current import CurrentTable

SCHEMA = T.StructType().add("id", "long").add("at", "long").add("answer", "string")


@pytest.fixture
def folder(spark):
    return new_folder(spark, "current")


def opened(spark, folder, buckets=4):
    return CurrentTable(spark, folder, SCHEMA, key="id", order="at", buckets=buckets)


def rows(spark, *values):
    return spark.createDataFrame(values, SCHEMA)


def content(table, buckets=None):
    return sorted((tuple(r) for r in table.read(buckets).collect()), key=str)


def test_keeps_the_greatest_row_of_each_key(spark, folder):
    table = opened(spark, folder)
    assert content(table) == []
    table.upsert(rows(spark, (1, 5, "new"), (1, 3, "old"), (2, 1, None), (None, 1, "no id")))
    table.upsert(rows(spark, (1, 4, "late"), (2, 1, None), (3, 1, "third")))
    want = [(1, 5, "new"), (2, 1, None), (3, 1, "third"), (None, 1, "no id")]
    assert content(table) == want
    # Another object goes on with the buckets that the table has.
    again = opened(spark, folder, buckets=9)
    assert again.buckets == 4
    again.upsert(rows(spark, (3, 2, "edited")))
    assert content(table) == [(1, 5, "new"), (2, 1, None), (3, 2, "edited"), (None, 1, "no id")]


def test_rewrites_touched_buckets_only(spark, folder):
    table = opened(spark, folder)
    assert table.upsert(rows(spark, *[(i, 1, "a") for i in range(50)])) == [0, 1, 2, 3]
    before = {b: e["part"] for b, e in table._newest().items()}
    touched = table.upsert(rows(spark, (7, 2, "b")))
    after = {b: e["part"] for b, e in table._newest().items()}
    assert len(touched) == 1
    assert [b for b in before if before[b] != after[b]] == touched
    assert (7, 2, "b") in content(table, touched)
    assert len(content(table)) == 50
    assert table.upsert(rows(spark)) == []


def test_deletes_what_it_replaced_a_batch_ago(spark, folder):
    table = opened(spark, folder, buckets=1)
    parts = []
    for at in range(4):
        table.upsert(rows(spark, (1, at, "x")))
        parts.append(table._newest()[0]["part"])
    hadoop = spark._jvm.org.apache.hadoop.fs
    paths = [hadoop.Path(f"{folder}/{part}/bucket=0") for part in parts]
    kept = [p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p) for p in paths]
    assert kept == [False, False, True, True]
    assert content(table) == [(1, 3, "x")]


def test_failed_batch_leaves_the_table(spark, folder):
    table = opened(spark, folder)
    table.upsert(rows(spark, (1, 1, "a")))
    failing = rows(spark, (1, 2, "b")).withColumn("answer", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        table.upsert(failing)
    assert content(table) == [(1, 1, "a")]
