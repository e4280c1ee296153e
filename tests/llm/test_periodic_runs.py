"""Periodic runs: equal to trying every period at every place."""

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from canvass.llm.periodic_runs import WaveletTree, _collapse, collapse_runs


def by_trying(words, shortest):
    """Every maximal stretch of each period, shortest period first."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(shortest, 2 * period):
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapsed(words, runs):
    dropped = {w for start, length, period in runs for w in range(start + period, start + length)}
    return " ".join(w for at, w in enumerate(words) if at not in dropped)


def check(texts, shortest):
    counts, runs, short = _collapse([t.encode() for t in texts], shortest)
    for text, n, found, left in zip(texts, counts, runs, short, strict=True):
        words = text.split(" ") if text else []
        assert n == len(words)
        assert [(r["start"], r["length"], r["period"]) for r in found] == by_trying(words, shortest)
        assert left.decode() == collapsed(words, by_trying(words, shortest))


few_words = st.lists(st.sampled_from("ab"), max_size=80).map(" ".join)
repeats = st.lists(st.tuples(st.text("abc", min_size=1, max_size=30), st.integers(1, 6)), max_size=4).map(
    lambda parts: " ".join("".join(part * times for part, times in parts))
)


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(few_words | repeats, max_size=4))
@example(texts=[" ".join("a" * 500), "", " ".join("a" * 12), " ".join("a" * 11)])
@example(texts=[" ".join("aabaaba" * 2), " ".join(("a" * 20 + "b") * 9), " ".join("abcdefabcdef"), " ".join("xabcdefabcdefy")])
def test_finds_every_run(texts):
    check(texts, 12)


def test_long_random_texts():
    draw = np.random.default_rng(3)
    for letters in (2, 3, 30):
        check([" ".join(map(str, draw.integers(0, letters, 600))) for _ in range(3)], 12)
    part = [str(n) for n in draw.integers(0, 1000, 150)]
    check([" ".join(part * 4 + part[:70]), " ".join(["x", *part * 2, "y"])], 12)


@given(values=st.lists(st.integers(0, 50), min_size=1, max_size=30), bound=st.integers(0, 70), data=st.data())
def test_wavelet_tree_finds_the_next_larger_number(values, bound, data):
    low = data.draw(st.integers(0, len(values)))
    high = data.draw(st.integers(low, len(values)))
    got = WaveletTree(np.array(values)).successor(np.array([low]), np.array([high]), np.array([bound]))
    assert got[0] == min((v for v in values[low:high] if v >= bound), default=-1)


def test_tables(spark):
    tab = "one two\tthree\n"
    texts = [None, "", " \n", tab * 5, "a\u00a0b " * 12, "no runs in here", "w " * 100_000]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    docs = docs.union(docs.where("doc_id = 3"))
    got = sorted((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect())
    assert got == [
        (0, 0, [], ""), (1, 0, [], ""), (2, 0, [], ""), (3, 15, [(0, 15, 3)], "one two three"), (3, 15, [(0, 15, 3)], "one two three"),
        (4, 12, [(0, 12, 1)], "a\u00a0b"), (5, 4, [], "no runs in here"), (6, 100_000, [(0, 100_000, 1)], "w"),
    ]
    assert collapse_runs(docs.limit(0)).count() == 0
