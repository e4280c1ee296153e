"""Hard negatives for contrastive training: angular triangle filtering.

For an anchor vector, the most similar other vectors of its label are its positives.
A hard negative of a positive has another label and a score (the integer inner
product with the anchor) within a window just below the positive's score.

All vectors are scored against the anchors, which are handed out in blocks of
bounded size.  Each vector is stored with its angles to a few reference directions,
and vectors are stored in order of the nearest direction and the angle to it, so
that neighbours have similar angles.  The angle between an anchor and a vector is at
least the difference of their angles to any direction, and at most the sum.  Times
the norms, and widened by more than rounding can amount to, this bounds every score
of a group of neighbours.  Only groups whose bounds overlap a wanted window of scores
are scored.

Defined cases: rows with a null id, label or vector, or with a null or non-finite
component, take no part; of rows that repeat an id, the one with the smallest label
and vector counts; shorter vectors are read as if zeros followed; equal scores rank by
id; an anchor without other rows of its label gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.session import write_stage

#: Components are multiplied by this and rounded down, so that scores are integers.
SCALE = 256

#: Positives of an anchor, and negatives of a positive.
POSITIVES = 5
NEGATIVES = 5

#: Score window of a negative, in percent of the positive's score.
LOW, HIGH = 80, 100

#: Anchors in a block (about), and neighbouring vectors that share their bounds.
ANCHORS_AT_ONCE = 4096
GROUP = 256

#: Reference directions.
DIRECTIONS = 16

#: More than angles (in radians) and scores (as a share of the norms) can be off by rounding.
_ANGLE_SLACK = 1e-4
_SCORE_SLACK = 1e-9

_NO_SCORE = np.iinfo(np.int64).min


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy()
    rows = np.zeros((len(vectors), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return rows


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))


def _angles(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """From each vector to each direction (unit vectors); a zero vector is at right angles to all."""
    norms = _norms(vectors)
    cosines = vectors.astype(np.float64) @ directions.T / np.where(norms > 0, norms, 1)[:, None]
    return np.arccos(np.clip(cosines, -1, 1))


def _scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products."""
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * anchors.shape[1]
    if largest < 2**53:  # sums that doubles hold exactly
        return (anchors.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    if largest >= 2**63:
        raise ValueError("components are too large for 64-bit scores")
    return anchors @ vectors.T


def score_bounds(anchor_norms: np.ndarray, anchor_angles: np.ndarray, norms: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and the highest score that each anchor can have with any vector of a group."""
    low, high = angles.min(axis=0), angles.max(axis=0)
    apart = np.maximum(low - anchor_angles, anchor_angles - high).max(axis=1)
    nearest = np.clip(apart - _ANGLE_SLACK, 0, np.pi)
    farthest = np.clip((anchor_angles + high).min(axis=1) + _ANGLE_SLACK, 0, np.pi)
    slack = _SCORE_SLACK * anchor_norms * norms.max() + 1
    ends = [(np.cos(angle) * anchor_norms)[:, None] * np.array([norms.min(), norms.max()]) for angle in (farthest, nearest)]
    return np.floor(ends[0].min(axis=1) - slack), np.ceil(ends[1].max(axis=1) + slack)


class Best:
    """The best few rows of each list seen so far: highest score first, then smallest id."""

    def __init__(self, lists: int, size: int) -> None:
        self.size = size
        self.of, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))
        #: A row must reach this score to enter a list.
        self.entry = np.full(lists, _NO_SCORE)

    def add(self, of: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        of, score, ids = (np.concatenate(both) for both in ((self.of, of), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, of))
        of, score, ids = of[order], score[order], ids[order]
        place = np.arange(len(of)) - np.searchsorted(of, of)
        kept = place < self.size
        full = place == self.size - 1
        self.entry[of[full]] = score[full]
        self.of, self.score, self.id = of[kept], score[kept], ids[kept]


def usable_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, vector`` (integers) of the rows that take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = rows.where("vec_id is not null and label is not null and embedding is not null").where(finite)
    vector = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    known = known.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector")).alias("row"))
    return known.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector")


def _with_angles(vectors: DataFrame, directions: np.ndarray) -> DataFrame:
    """Add ``angles`` to the directions, and put neighbours side by side."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = _angles(_matrix(batch.column("vector"), directions.shape[1]), directions)
            columns = [pa.array(list(angles), pa.list_(pa.float64())), pa.array(angles.argmin(axis=1), pa.int64()), pa.array(angles.min(axis=1))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "angles", "nearest", "angle"])

    measured = vectors.mapInArrow(measure, "vec_id long, label long, vector array<long>, angles array<double>, nearest long, angle double")
    order = ["nearest", "angle", "vec_id"]
    return measured.repartitionByRange(*order).sortWithinPartitions(*order).drop("nearest", "angle")


class _Anchors:
    """A block of anchors, and the scores of their positives once these are known."""

    def __init__(self, rows: pa.Table, width: int) -> None:
        rows = rows.combine_chunks()
        self.ids, self.labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
        self.vectors = _matrix(rows.column("vector").chunk(0), width)
        self.angles = np.array(rows.column("angles").to_pylist())
        self.norms = _norms(self.vectors)
        self.positive_ids = np.full((len(self.ids), POSITIVES), -1)
        self.positive_scores = np.full((len(self.ids), POSITIVES), _NO_SCORE)


def _search(vectors: DataFrame, shared: object, lists: int, size: int, look: Callable[..., None]) -> DataFrame:
    """``list, score, vec_id``: the best rows of each list within every task.

    ``look(anchors, best, ids, labels, rows, low, high)`` adds to ``best`` what one group of neighbours holds.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, best = shared.value, Best(lists, size)
        for batch in batches:
            for at in range(0, batch.num_rows, GROUP):
                some = batch.slice(at, GROUP)
                rows = _matrix(some.column("vector"), anchors.vectors.shape[1])
                angles = some.column("angles").flatten().to_numpy().reshape(len(rows), -1)
                low, high = score_bounds(anchors.norms, anchors.angles, _norms(rows), angles)
                look(anchors, best, some.column("vec_id").to_numpy(), some.column("label").to_numpy(), rows, low, high)
        yield pa.RecordBatch.from_arrays([pa.array(best.of), pa.array(best.score), pa.array(best.id)], ["list", "score", "vec_id"])

    return vectors.mapInArrow(search, "list long, score long, vec_id long")


def _first_of_each(found: DataFrame, size: int) -> DataFrame:
    """The best ``size`` rows of each list over all tasks, with their ``rank`` from 1."""
    order = Window.partitionBy("list").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def _look_for_positives(anchors: _Anchors, best: Best, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
    open_ = np.flatnonzero((high >= best.entry) & np.isin(anchors.labels, labels))
    scores = _scores(anchors.vectors[open_], rows)
    wanted = (scores >= best.entry[open_][:, None]) & (anchors.labels[open_][:, None] == labels) & (anchors.ids[open_][:, None] != ids)
    anchor, row = np.nonzero(wanted)
    if len(anchor):
        best.add(open_[anchor], scores[anchor, row], ids[row])


def _look_for_negatives(anchors: _Anchors, best: Best, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
    known = anchors.positive_scores != _NO_SCORE
    positive = np.where(known, anchors.positive_scores, 0)
    # A window's ends in whole scores: LOW * positive <= 100 * negative <= HIGH * positive.
    least, most = -(-LOW * positive // 100), HIGH * positive // 100
    least = np.maximum(least, best.entry.reshape(least.shape))
    overlaps = known & (least <= most) & (least <= high[:, None]) & (most >= low[:, None])
    open_ = np.flatnonzero(overlaps.any(axis=1))
    scores = _scores(anchors.vectors[open_], rows)
    other = anchors.labels[open_][:, None] != labels
    found = []
    for place in range(POSITIVES):
        some = overlaps[open_, place][:, None] & other & (scores >= least[open_, place][:, None]) & (scores <= most[open_, place][:, None])
        anchor, row = np.nonzero(some)
        found.append((open_[anchor] * POSITIVES + place, scores[anchor, row], ids[row]))
    of, score, row_ids = (np.concatenate(parts) for parts in zip(*found, strict=True))
    if len(of):
        best.add(of, score, row_ids)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, scale: int = SCALE) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id, embedding, label``; ``is_anchor`` is a condition on
    ``vec_id`` and ``label``.  ``rank`` counts a positive's negatives from 1.
    """
    spark = rows.sparkSession
    vectors = write_stage(usable_vectors(rows, scale), "vectors")
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    # Any directions give right bounds; a few rows lie where the data are.
    chosen = vectors.where(F.exists("vector", lambda x: x != 0)).orderBy(F.xxhash64("vec_id"), "vec_id").limit(DIRECTIONS)
    directions = _matrix(chosen.select("vector").toArrow().combine_chunks().column("vector").combine_chunks(), width).astype(np.float64)
    if not len(directions):
        directions = np.zeros((1, width))
    directions /= np.maximum(_norms(directions), 1e-300)[:, None]
    vectors = write_stage(_with_angles(vectors, directions), "angles")

    anchors = vectors.where(is_anchor)
    blocks = anchors.count() // ANCHORS_AT_ONCE + 1
    results = []
    for number in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow()  # about ANCHORS_AT_ONCE rows
        if not block.num_rows:
            continue
        some = _Anchors(block, width)
        lists = len(some.ids)
        positives = _first_of_each(_search(vectors, spark.sparkContext.broadcast(some), lists, POSITIVES, _look_for_positives), POSITIVES)
        for found in positives.collect():  # at most POSITIVES for each anchor of the block
            some.positive_ids[found["list"], found["rank"] - 1] = found["vec_id"]
            some.positive_scores[found["list"], found["rank"] - 1] = found["score"]
        negatives = _search(vectors, spark.sparkContext.broadcast(some), lists * POSITIVES, NEGATIVES, _look_for_negatives)
        asked = pa.table(
            {
                "list": np.arange(lists * POSITIVES),
                "anchor_id": np.repeat(some.ids, POSITIVES),
                "positive_id": some.positive_ids.ravel(),
                "positive_score": some.positive_scores.ravel(),
            }
        )
        named = _first_of_each(negatives, NEGATIVES).join(spark.createDataFrame(asked), "list")
        results.append(
            write_stage(
                named.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")),
                "negatives",
            )
        )
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return reduce(DataFrame.union, results) if results else spark.createDataFrame([], schema)
