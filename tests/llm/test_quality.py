"""The quality classifier: accuracy on texts held out of training, and odd tables."""

import random

import numpy as np

from canvass.llm.quality import CHUNK, WIDTH, learn_quality, pooled, score_quality, score_texts, train


def sample(draw, good):
    """Made-up documents: plain words, or the same with signs stuck to them."""
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 9))) for _ in range(draw.randint(5, 400))]
    return " ".join(words if good else [w + draw.choice(["***", "%%%"]) for w in words])


def test_held_out_accuracy(spark):
    draw = random.Random(4)
    rows = [(i, sample(draw, i % 4 > 0), "own") for i in range(400)]
    rows += [(400, None, ""), (401, "", ""), (402, "ab " * 60_000, ""), (402, "ab " * 60_000, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality_score string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0), i) for i in range(200)] + [(300, None, 0), (None, 1, 0)], "doc_id long, quality int, text long")
    got = score_quality(docs, learn_quality(docs, labels)).collect()
    assert len(got) == len(rows) and all(0 <= r.quality_score <= 1 for r in got)
    right = [(r.quality_score >= 0.5) == (r.doc_id % 4 > 0) for r in got if 200 <= r.doc_id < 400]
    assert sum(right) / len(right) >= 0.95


def test_every_place_is_covered():
    """A sign moves the pooled values wherever it stands, at chunk borders too."""
    network = train([b"aa", b"bb"], np.array([0, 1], np.float32), passes=1)
    network.taps[:] = 0
    network.taps[:, ord("#")] = 1
    network.bias[:] = 0
    for place in (0, CHUNK - 1, CHUNK, 3 * CHUNK - 1):
        text = bytearray(b"a" * 3 * CHUNK)
        text[place] = ord("#")
        assert pooled(network, [bytes(text)]).max() > 0
    split = b"a" * (CHUNK - WIDTH // 2) + b"#" * WIDTH + b"a" * CHUNK
    assert pooled(network, [split]).max() * 3 >= WIDTH


def test_texts_do_not_touch_each_other():
    network = train([b"aa", b"bb" * 400], np.array([0, 1], np.float32), passes=1)
    texts = [b"", b"some text", b"x" * 5000]
    alone = [score_texts(network, [t])[0] for t in texts]
    assert np.allclose(score_texts(network, texts), alone, atol=1e-5)


def test_one_kind_of_label_gives_its_share(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    good = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int")
    assert all(r.quality_score > 0.9 for r in score_quality(docs, learn_quality(docs, good)).collect())
    assert all(r.quality_score == 0.5 for r in score_quality(docs, learn_quality(docs, good.limit(0))).collect())
