"""Fingerprints: equal for equal texts, near for near ones; the search against all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from canvass.llm.fingerprints import BITS, edited_texts, find_near, fingerprints, likeness, with_next

SCHEMA = "doc_id long, text string, bits string"


def test_likeness_follows_the_texts(spark):
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefghijk", k=draw.randint(2, 10))) for _ in range(3000)]
    base = draw.sample(words, 300)
    texts = [" ".join(base), " ".join(base), " ".join(base[:290] + words[:10]), " ".join(draw.sample(words, 300)), None, "", " \n"]
    got = fingerprints(spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], SCHEMA), ["doc_id"])
    pairs = got.alias("a").join(got.alias("b"), F.lit(True)).select(F.col("a.doc_id").alias("x"), F.col("b.doc_id").alias("y"), likeness(F.col("a.bits"), F.col("b.bits")).alias("l"))
    near = {(r.x, r.y): r.l for r in pairs.collect()}
    assert near[0, 1] == 1 and near[4, 5] == near[5, 6] == 1
    assert near[0, 2] > 0.85 > 0.5 > near[0, 3]
    assert {tuple(r.bits) for r in got.where("doc_id >= 4").collect()} == {(0, 0)}


def test_search_finds_near_copies(spark):
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefghijk", k=draw.randint(2, 10))) for _ in range(3000)]
    rows = []
    for i in range(60):
        text = draw.choices(words, k=300)
        copy = list(text)
        for at in range(20, 300, 60):  # five words: 271 of 321 five-grams stay common
            copy[at] = draw.choice(words)
        rows += [(2 * i, " ".join(text), "own"), (2 * i + 1, " ".join(copy), "own")]
    prints = {r.doc_id: tuple(r.bits) for r in fingerprints(spark.createDataFrame(rows, SCHEMA), ["doc_id"]).collect()}
    table = spark.createDataFrame([(list(p),) for p in prints.values()], "bits array<long>")
    found = {(tuple(r.bits), tuple(r.near_bits)) for r in find_near(table, table).collect()}
    assert sum((prints[2 * i], prints[2 * i + 1]) in found for i in range(60)) >= 54


@pytest.mark.parametrize("radius", [3, 4, 15])
def test_search_finds_every_pair_in_the_radius(spark, radius):
    draw = random.Random(3)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    prints = [draw.getrandbits(BITS) for _ in range(20)]
    prints += [p ^ sum(1 << b for b in draw.sample(range(BITS), n)) for p in prints for n in (1, 3, 4, 5, 14, 15, 16)]
    rows = [([signed(p & (1 << 64) - 1), signed(p >> 64)],) for p in prints]
    table = spark.createDataFrame(rows, "bits array<long>")
    found = [(tuple(r.bits), tuple(r.near_bits)) for r in find_near(table, table, radius).collect()]
    got = set(found)
    assert len(found) == len(got)
    assert got == {(tuple(a[0]), tuple(b[0])) for a, p in zip(rows, prints) for b, q in zip(rows, prints) if (p ^ q).bit_count() <= radius}


def test_search_sends_no_table_of_entries_whole(spark):
    prints = spark.range(50).select(F.array(F.xxhash64("id"), F.xxhash64("id", "id")).alias("bits"))
    near = find_near(prints, prints)
    near.collect()  # the joins are settled while it runs
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_no_table_of_documents_is_sent_whole(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "own") for i in range(50)], SCHEMA)
    chain = with_next(docs)
    for table in (chain, edited_texts(docs, chain)):
        table.collect()  # the joins are settled while it runs
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_edited_texts_borrow_from_the_next(spark):
    texts = {3: "abcdefg", 5: "é", 9: "", 12: None, 20: "0123456789"}
    docs = spark.createDataFrame([(i, t, "own") for i, t in texts.items()], SCHEMA)
    got = {r.doc_id: r.edited for r in edited_texts(docs, with_next(docs)).collect()}
    ids = sorted(texts)
    for i, following in zip(ids, ids[1:] + ids[:1], strict=True):
        text, half = texts[i] or "", len(texts[i] or "") // 2
        assert got[i] == text[: len(text) - half] + (texts[following] or "")[:half]
    assert with_next(docs.limit(0)).count() == 0
