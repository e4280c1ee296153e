"""Benchmark passages: equal to a search by comparing every window with every place."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from canvass.llm import contamination
from canvass.llm.contamination import Passages, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_comparison(text, items, window):
    """Words, hit word numbers and ids of found items."""
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        wanted = words_of(item)
        size = min(window, len(wanted))
        for start in range(len(wanted) - size + 1) if size else ():
            for at in range(len(words) - size + 1):
                if words[at : at + size] == wanted[start : start + size]:
                    hit.update(range(at, at + size))
                    found.add(item_id)
    return len(words), sorted(hit), sorted(i for i in found if i is not None)


def spread(bounds):
    return [w for start, end in zip(bounds[::2], bounds[1::2]) for w in range(start, end)]


made_up_text = st.lists(st.sampled_from(["a", "b", "Ab", "ÄÖ", "7", "longer", "longest", "中文", "-", "\x7f", "\n"]), max_size=40).map(" ".join)


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(made_up_text, max_size=5), items=st.lists(made_up_text, max_size=5), window=st.sampled_from([1, 3, 10]))
def test_finds_what_comparing_all_places_finds(texts, items, window):
    named = [(str(i), t) for i, t in enumerate(items)]
    passages = Passages([i for i, _ in named], [t.encode() for t in items], window)
    counts, hits, found = passages.search([t.encode() for t in texts], [[] for _ in texts])
    got = [(int(n), spread(h.tolist()), sorted(f)) for n, h, f in zip(counts, hits, found)]
    assert got == [by_comparison(t, named, window) for t in texts]


@pytest.mark.parametrize("item_bytes", [contamination.ITEM_BYTES, 60])
def test_tables(spark, monkeypatch, item_bytes):
    """Odd rows, with all items in one pass and with several passes."""
    monkeypatch.setattr(contamination, "ITEM_BYTES", item_bytes)
    passage = "one two three four five six seven eight nine ten eleven twelve"
    items = [(1, passage), (1, "short item"), (2, passage.upper()), (3, None), (4, " .. "), (None, "nameless thing"), (10, "thirteen")]
    texts = [
        None, "", "nothing here", passage, passage, f"x, {passage.replace(' ', '-')}! thirteen", "one two three four five six seven eight nine",
        "a short\titem, a nameless thing", "shorts item", "word " * 300_000 + passage, "one two three four five six seven eight nine ten",
    ]
    docs = spark.createDataFrame([(i, t, "own", 7) for i, t in enumerate(texts)], "doc_id long, text string, items string, hits int")
    docs = docs.union(docs.where("doc_id = 3"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((r.doc_id, r.n_words, spread(r.hits), r["items"]) for r in find_passages(docs, benchmark).collect())
    named = [(None if i is None else str(i), t) for i, t in items]
    short = [i for i in range(len(texts)) if i != 9]
    want = [(i, *by_comparison(texts[i], named, 10)) for i in [*short, 3]]
    want.append((9, 300_012, list(range(300_000, 300_012)), ["1", "2"]))
    assert got == sorted(want)

    assert find_passages(docs.limit(0), benchmark).count() == 0
    assert find_passages(docs, benchmark.limit(0)).where("size(hits) > 0 or size(items) > 0").count() == 0
