"""Pipeline stages on odd rows: repeated rows, missing ids and texts, further columns, empty tables."""

import random

import pytest

from canvass.llm import quality, stages

SCHEMA = "doc_id long, source string, text string, kept string, size long"
#: Made-up texts of enough words to compare.
LONG = " ".join(f"word{i}" for i in range(200))
EDITED = LONG.replace("word7 ", "changed ")


def docs(spark, *rows):
    return spark.createDataFrame([(*row, "own", 5) for row in rows], SCHEMA)


def content(df):
    assert df.columns == ["doc_id", "source", "text", "kept", "size"]
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_exact_duplicates(spark):
    rows = [(1, "a", "Same"), (2, "b", "sAME"), (2, "b", "sAME"), (3, None, None), (4, "a", ""), (5, "a", "other"), (None, "a", "no id")]
    got = stages.drop_exact_duplicates(spark, docs(spark, *rows), "")
    assert content(got) == [(2, "sAME"), (4, ""), (5, "other")]


def test_near_duplicates(spark):
    rows = [(1, "a", LONG), (2, "b", EDITED), (3, "a", "quite another text of a few words"), (4, "a", None)]
    got = stages.drop_near_duplicates(spark, docs(spark, *rows), "")
    assert [doc_id for doc_id, _ in content(got)] == [1, 3, 4]


def test_mix_repeats_documents_at_most_twice(spark):
    rows = [(i, "ab"[i % 2], f"text {i} " * (i + 1)) for i in range(20)] + [(20, None, None)]
    ids = [doc_id for doc_id, _ in content(stages.mix(spark, docs(spark, *rows), ""))]
    assert 20 not in ids and max(ids.count(i) for i in ids) <= 2


@pytest.mark.parametrize("stage", [stages.drop_exact_duplicates, stages.drop_near_duplicates, stages.mix])
def test_empty_table(spark, stage):
    assert content(stage(spark, docs(spark), "")) == []


def test_a_huge_text_does_not_fill_the_training_sample(spark):
    draw = random.Random(3)
    texts = [" ".join(draw.choices(["good", "fine"] if i % 2 else ["bad", "poor"], k=60)) for i in range(60)]
    rows = [(i, "a", text) for i, text in enumerate(texts)] + [(100 + i, "a", "bad " * 2_000_000) for i in range(3)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(100 + i, 0) for i in range(3)], "doc_id long, quality int")
    network = quality.learn_quality(docs(spark, *rows), labels)
    scores = quality.score_texts(network, [b"good fine good good fine " * 9, b"bad poor bad bad poor " * 9])
    assert scores[0] > 0.5 > scores[1]
