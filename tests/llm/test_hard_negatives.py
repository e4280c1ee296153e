"""Hard negatives: equal to scoring every anchor with every row."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from canvass.llm import hard_negatives
from canvass.llm.hard_negatives import _angles, _norms, mine_hard_negatives, score_bounds

SCHEMA = "vec_id long, embedding array<float>, label int, nearest string"


def by_scoring_all(rows, anchor):
    """All results, from rows ``(vec_id, embedding, label)``."""
    used = {
        i: ([math.floor(256 * float(np.float32(x))) for x in v], label)
        for i, v, label in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    }
    found = []
    for a in filter(anchor, used):
        scored = sorted((-sum(x * y for x, y in zip(used[a][0], v)), i, label) for i, (v, label) in used.items() if i != a)
        for minus, positive, _ in [s for s in scored if s[2] == used[a][1]][:5]:
            fitting = [(-m, i) for m, i, label in scored if label != used[a][1] and 80 * -minus <= 100 * -m <= 100 * -minus]
            found += [(a, positive, rank, i, -minus, score) for rank, (score, i) in enumerate(fitting[:5], 1)]
    return sorted(found)


@pytest.mark.parametrize("at_once", [4096, 30])
def test_tables(spark, monkeypatch, at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + draw.normal(size=8) * (0.05 if i % 3 else 1.5)).tolist(), i % 4) for i in range(700)]
    rows += [(1000 + i, rows[40][1], i % 2) for i in range(600)]  # copies of an anchor
    rows += [(2000, None, 1), (2020, [1.0, None] * 4, 1), (2040, [math.nan] * 8, 1), (2060, [math.inf] * 8, 1), (2080, rows[0][1], None)]
    rows += [(2100, [0.0] * 8, 2), (2120, [], 2), (2140, [1.0, 2.0], 3), (2160, [-3.0] * 8, 9), (None, rows[0][1], 1)]
    table = spark.createDataFrame([(*r, "own") for r in rows], SCHEMA)
    repeated = table.union(table.where("vec_id < 100"))
    got = sorted(tuple(r) for r in mine_hard_negatives(repeated, F.col("vec_id") % 20 == 0).collect())
    assert got == by_scoring_all(rows, lambda i: i % 20 == 0)
    assert len(got) > 500
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_bounds_hold_every_score():
    draw = np.random.default_rng(6)
    directions = draw.normal(size=(5, 6))
    directions /= _norms(directions)[:, None]
    anchors = draw.integers(-300, 300, (50, 6))
    for spread in (1, 40, 400):
        group = draw.integers(-300, 300, 6) + draw.integers(-spread, spread + 1, (30, 6))
        low, high = score_bounds(_norms(anchors), _angles(anchors, directions), _norms(group), _angles(group, directions))
        scores = anchors @ group.T
        assert (low <= scores.min(axis=1)).all() and (scores.max(axis=1) <= high).all()
