"""Near duplicates: classes against a brute-force comparison of all pairs."""

import random
from itertools import combinations

from canvass.llm.near_duplicates import (
    NGRAM,
    ROWS_PER_BAND,
    SIMILARITY,
    bands_for,
    connected,
    near_duplicate_classes,
    ngram_hashes,
)

SCHEMA = "doc_id long, text string, node string, bands string"


def grams(text):
    words = (text or "").lower().split()
    size = min(NGRAM, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def brute_force_classes(texts):
    sets = [grams(t) for t in texts]
    label = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] == sets[b] or len(sets[a] & sets[b]) >= SIMILARITY * len(sets[a] | sets[b]) > 0:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return label


def brute_force_links(texts):
    sets = [frozenset(grams(t)) for t in texts]
    return [sum(s != o and len(s & o) >= SIMILARITY * len(s | o) > 0 for o in set(sets)) for s in sets]


def test_classes_match_all_pairs(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "  \n", "one two", "One  TWO", "one two three", "x " * 3000, "x " * 2999]
    for _ in range(12):
        base = [draw.choice(words) for _ in range(draw.randint(20, 400))]
        texts.append(" ".join(base))
        for _ in range(draw.randint(0, 6)):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    got = near_duplicate_classes(spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)], SCHEMA), with_links=True).collect()
    assert [r.class_id for r in sorted(got)] == brute_force_classes(texts)
    sets = [grams(t) for t in texts]
    assert all(r.copies == sum(s == sets[r.doc_id] for s in sets) for r in got)
    assert {r.doc_id: r.links for r in got} == dict(enumerate(brute_force_links(texts)))
    assert all((r.links > 0) == any(o.class_id == r.class_id and sets[o.doc_id] != sets[r.doc_id] for o in got) for r in got)


def test_links_of_a_large_class_are_all_counted(spark):
    draw = random.Random(8)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(600):
        at = draw.randrange(len(base))
        texts.append(" ".join([*base[:at], f"own{i}", *base[at + 1 :]]))
    got = near_duplicate_classes(spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)], SCHEMA), with_links=True).collect()
    assert {r.class_id for r in got} == {0}
    assert {r.doc_id: r.links for r in got} == dict(enumerate(brute_force_links(texts)))


def test_texts_that_the_first_of_a_bucket_does_not_link_are_found(spark):
    """Texts about 0.8 alike to their neighbours only, short ones included."""
    texts = [" ".join(f"w{i}" for i in range(at, at + size)) for size in (14, 49, 200) for at in range(0, size, size // 14)]
    draw = random.Random(9)
    texts += [" ".join(f"v{i}" for i in range(60) if i != draw.randrange(60)) for _ in range(300)]
    got = near_duplicate_classes(spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)], SCHEMA)).collect()
    assert [r.class_id for r in sorted(got)] == brute_force_classes(texts)


def test_empty_table(spark):
    assert near_duplicate_classes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bands_reach_the_recall():
    bands = bands_for(0.8, 0.995, ROWS_PER_BAND)
    assert 1 - (1 - 0.8**ROWS_PER_BAND) ** bands >= 0.995 > 1 - (1 - 0.8**ROWS_PER_BAND) ** (bands - 1)


def test_ngrams_are_a_set_of_word_runs():
    assert len(ngram_hashes("a b c d e f a b c d e")) == len(grams("a b c d e f a b c d e"))
    assert ngram_hashes("A b").tolist() == ngram_hashes("a  b").tolist() != ngram_hashes("b a").tolist()


def test_long_chains_are_one_class(spark):
    chain = list(range(1, 40))
    random.Random(2).shuffle(chain)
    links = spark.createDataFrame([*zip(chain, chain[1:], strict=False), (50, 51)], "a long, b long")
    got = {r.node: r.class_id for r in connected(links).collect()}
    assert got == {n: 1 for n in chain} | {50: 50, 51: 50}
