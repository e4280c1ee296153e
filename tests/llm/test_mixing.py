"""Mixing: targets by hand-worked weights, totals near them, repeatable draws."""

import random

import pytest

from canvass.llm.mixing import mix_sources, repeat_documents, word_count

SCHEMA = "doc_id long, source string, text string, copies string"


def documents(spark, sizes):
    """``sizes``: words of each document by source."""
    rows = [(s, n) for s, ns in sizes.items() for n in ns]
    return spark.createDataFrame([(i, s, "w " * n, "own") for i, (s, n) in enumerate(rows)], SCHEMA)


def plain_targets(sizes, weights, share, cap):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    total, weight = share * sum(map(sum, sizes.values())), {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free = {}, set(names)
    while free:
        rate = (total - sum(target.values())) / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * rate >= cap * sum(sizes[s])}
        if not over:
            return target | {s: weight[s] * rate for s in free}
        target |= {s: cap * sum(sizes[s]) for s in over}
        free -= over
    return target


def test_sources_end_near_their_targets(spark):
    draw = random.Random(3)
    sizes = {s: [draw.randint(0, 60) for _ in range(n)] for s, n in {"a": 400, "b": 90, "é": 60, "c": 150, None: 80}.items()}
    docs = documents(spark, sizes)
    got = mix_sources(docs, [5, 2, 1]).collect()
    want = plain_targets(sizes, [5, 2, 1], 1.5, 2.0)
    assert len(got) == docs.count() and all(0 <= r.copies <= 2 for r in got)
    for source, target in want.items():
        rows = [r for r in got if r.source == source]
        assert rows[0].target == pytest.approx(target)
        assert abs(sum(r.size * r.copies for r in rows) - target) <= 60
    assert sorted(got) == sorted(mix_sources(docs.repartition(5), [5, 2, 1]).collect())


def test_each_document_keeps_its_expected_copies(spark):
    docs = documents(spark, {"a": [5, 9, 14, 3] * 5, "b": [400]})
    runs = [mix_sources(docs, [1, 9], share=1.0, seed=s).where("source = 'a'").collect() for s in range(12)]
    taken = [r.copies for run in runs for r in run]
    each = runs[0][0].target / runs[0][0].source_size
    assert sum(taken) / len(taken) == pytest.approx(each, abs=0.1)


def test_odd_tables(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA), [5, 2, 1]).count() == 0
    wordless = spark.createDataFrame([(1, "a", None, ""), (2, None, " \n", "")], SCHEMA)
    assert [r.copies for r in mix_sources(wordless, [5, 2, 1]).collect()] == [0, 0]


def test_words_end_at_ascii_space_only(spark):
    docs = spark.createDataFrame([(1, "", "a b c\td\x0b\x0ce\x1cf", "")], SCHEMA)
    assert docs.select(word_count().alias("n")).first().n == 4


def test_repeated_documents(spark):
    docs = documents(spark, {"a": [3, 4], "b": [5]})
    mixed = docs.selectExpr("doc_id", "cast(doc_id as int) copies")
    assert sorted(r.doc_id for r in repeat_documents(docs, mixed).collect()) == [1, 2, 2]
