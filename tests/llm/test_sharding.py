"""Shards: contiguous, gapless and nearly equal in bytes."""

import zlib
from itertools import groupby

from canvass.llm.sharding import RECORD_OVERHEAD, assign_shards, write_shards
from canvass.session import new_folder

SCHEMA = "doc_id long, text string, slot string"


def check(rows, placed, shards):
    placed = sorted(placed, key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.shard, r.slot))
    assert len(placed) == len(rows)
    want = sorted((d is not None, d or 0, len((t or "").encode()) + RECORD_OVERHEAD, zlib.crc32((t or "").encode())) for d, t, _ in rows)
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.size, r.text_crc32) for r in placed) == want
    assert [r.shard for r in placed] == sorted(r.shard for r in placed)
    for _, members in groupby(placed, key=lambda r: r.shard):
        assert [r.slot for r in members] == list(range(sum(r.shard == _ for r in placed)))
    sizes = [sum(r.size for r in placed if r.shard == k) for k in range(shards)]
    largest = max(r.size for r in placed)
    assert max(sizes) - min(sizes) <= 2 * largest


def test_odd_rows_are_placed(spark):
    rows = [(i, "né" * (i % 9), "x") for i in range(300)] + [(None, None, None), (7, "", "y"), (7, "", "y"), (999, "long " * 900, "")]
    check(rows, assign_shards(spark.createDataFrame(rows, SCHEMA), 5).collect(), 5)


def test_more_shards_than_rows_and_no_rows(spark):
    assert {r.shard for r in assign_shards(spark.createDataFrame([(1, "a", "")], SCHEMA), 4).collect()} == {0}
    assert assign_shards(spark.createDataFrame([], SCHEMA), 4).count() == 0


def test_written_shards_hold_every_document(spark):
    rows = [(i, f"text {i}", "own column") for i in range(50)]
    path = new_folder(spark, "shards")
    write_shards(spark.createDataFrame(rows, SCHEMA), 3, path)
    back = spark.read.parquet(path)
    assert back.count() == 50 and {r.shard for r in back.select("shard").distinct().collect()} == {0, 1, 2}
