"""Exact deduplication, in one batch and against an index of earlier ones."""

import hashlib
import re

from canvass.llm.exact_dedup import add_to_index, open_index
from canvass.session import new_folder

SCHEMA = "doc_id long, text string, digest string"


def new_index(spark):
    path = new_folder(spark, "index")
    return open_index(spark, "idx_" + path.rsplit("-", 1)[1], path, 4)


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_equal_texts_are_grouped(spark):
    texts = ["Same", "sAME", "same ", None, "", "É", "é", "x" * 100_000, "X" * 100_000] + ["hot"] * 50
    rows = [(i, t, "clashing name") for i, t in enumerate(texts)]
    got = add_to_index(spark.createDataFrame(rows, SCHEMA), new_index(spark), 4).collect()
    assert len(got) == len(rows)
    for r in got:
        equal = [i for i, t in enumerate(texts) if fold(t) == fold(texts[r.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (max(equal), len(equal), r.doc_id == max(equal))
        assert bytes(r.digest) == hashlib.sha256(fold(texts[r.doc_id]).encode()).digest()


def test_later_batches_yield_to_the_index(spark):
    index = new_index(spark)
    first = spark.createDataFrame([(1, "a", ""), (2, "b", "")], SCHEMA)
    second = spark.createDataFrame([(3, "A", ""), (4, "c", "")], SCHEMA)
    add_to_index(first, index, 4)
    for _ in range(2):  # a batch that is run again gets the same answers
        got = {r.doc_id: (r.keep_id, r.kept) for r in add_to_index(second, index, 4).collect()}
        assert got == {3: (1, False), 4: (4, True)}
    assert spark.table(index).count() == 3


def test_empty_batch(spark):
    index = new_index(spark)
    assert add_to_index(spark.createDataFrame([], SCHEMA), index, 4).count() == 0
    assert spark.table(index).count() == 0
