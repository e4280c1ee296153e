"""Quality scores from a small convolutional network over bytes, in numpy.

A learned filter reads ``WIDTH`` bytes and gives one number; every filter is
moved over every place of the text.  The text is covered by chunks, which
overlap by the width of a filter so that no place is skipped; each filter's
largest value in a chunk is kept (max pooling), these are averaged over the
chunks, and a logistic unit combines them into one probability.

A byte's contribution to a filter is a table look-up.  For scoring, the tables
of neighbouring bytes are added up beforehand, which halves the look-ups.

Training follows the gradient through the pooled places only.  It runs on the
driver over a bounded sample of the labelled documents (``TRAINING_ROWS``,
drawn by a hash of ``doc_id``); scoring runs on Spark over all of them.

Defined cases: a null text counts as empty; an empty text is scored as a single
chunk of padding; documents without a label, or whose label is null, are not
trained on; without labels of both kinds the score is the share of good ones
(one half if there are none).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.llm.common import text_or_empty

#: Most labelled documents that training reads, and most bytes of text it holds.
TRAINING_ROWS = 2000
TRAINING_BYTES = 16_000_000
#: Longer texts are scored like all others, but not learned from, lest a few fill the sample.
TRAINING_TEXT_BYTES = TRAINING_BYTES // 100

FILTERS = 12
WIDTH = 6
CHUNK = 512

#: Places whose filter values are held at a time.
_PLACES_AT_ONCE = 64 * CHUNK
_PADDING = bytes(WIDTH - 1)


@dataclass
class ByteNetwork:
    """``taps[k, b]`` is what byte ``b`` at place ``k`` adds to each filter."""

    taps: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    intercept: float


def _lay_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array; where each chunk of filter places begins; chunks per text.

    Zeros before each text, as many as a filter can reach over, keep filters
    from seeing two texts at once; the last chunk is filled up with zeros.
    """
    chunks = np.array([-(-(len(_PADDING) + max(1, len(t))) // CHUNK) for t in texts])
    padded = b"".join((_PADDING + t).ljust(n * CHUNK, b"\0") for t, n in zip(texts, chunks, strict=True)) + _PADDING
    return np.frombuffer(padded, np.uint8), np.arange(chunks.sum()) * CHUNK, chunks


def _per_text(values: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """Mean over the chunks of each text."""
    return np.add.reduceat(values, np.cumsum(chunks) - chunks, axis=0) / chunks[:, None]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def pooled(network: ByteNetwork, texts: list[bytes]) -> np.ndarray:
    """Largest value of each filter in each chunk, averaged over each text's chunks."""
    data, begins, chunks = _lay_out(texts)
    pairs = data[:-1].astype(np.int32) * 256 + data[1:]
    tables = [(a[:, None] + b[None]).reshape(65536, -1) for a, b in zip(network.taps[::2], network.taps[1::2], strict=True)]
    places = len(begins) * CHUNK
    tops = []
    for at in range(0, places, _PLACES_AT_ONCE):
        end = min(at + _PLACES_AT_ONCE, places)
        values = tables[0][pairs[at:end]]
        for k, table in enumerate(tables[1:], 1):
            values += table[pairs[at + 2 * k : end + 2 * k]]
        tops.append(values.reshape(-1, CHUNK, values.shape[1]).max(axis=1))
    return _per_text(np.maximum(np.concatenate(tops) + network.bias, 0), chunks)


def score_texts(network: ByteNetwork, texts: list[bytes]) -> np.ndarray:
    return _sigmoid(pooled(network, texts) @ network.weights + network.intercept)


def train(texts: list[bytes], labels: np.ndarray, seed: int = 5, passes: int = 10, rate: float = 0.02) -> ByteNetwork:
    """Fit the network by Adam on batches of documents; both labels weigh the same in total."""
    draw = np.random.default_rng(seed)
    good = float(labels.mean()) if len(labels) else 0.5
    shapes = [(WIDTH, 256, FILTERS), (FILTERS,), (FILTERS,), (1,)]
    if not len(labels) or not 0 < good < 1:
        share = min(max(good, 1e-3), 1 - 1e-3)
        return ByteNetwork(*(np.zeros(s, np.float32) for s in shapes[:3]), float(np.log(share / (1 - share))))
    values = [
        draw.normal(0, 0.3, shapes[0]).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        draw.normal(0, 0.5, FILTERS).astype(np.float32),
        np.zeros(1, np.float32),
    ]
    means, squares = ([np.zeros_like(v) for v in values] for _ in range(2))
    balance = np.where(labels == 1, 0.5 / good, 0.5 / (1 - good)).astype(np.float32)
    step = 0
    for turn in range(passes):
        order = draw.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(order) // 32)):
            taps, bias, weights, intercept = values
            data, begins, chunks = _lay_out([texts[i] for i in batch])
            places = len(begins) * CHUNK
            best = np.empty((len(begins), FILTERS), np.int64)
            tops = np.empty((len(begins), FILTERS), np.float32)
            for first in range(0, len(begins), 64):
                at, end = first * CHUNK, min((first + 64) * CHUNK, places)
                found = taps[0][data[at:end]]
                for k in range(1, WIDTH):
                    found += taps[k][data[at + k : end + k]]
                found = found.reshape(-1, CHUNK, FILTERS)
                where = found.argmax(axis=1)
                best[first : first + len(where)] = where + begins[first : first + len(where), None]
                tops[first : first + len(where)] = np.take_along_axis(found, where[:, None], 1)[:, 0]
            active = np.maximum(tops + bias, 0)
            features = _per_text(active, chunks)
            error = (_sigmoid(features @ weights + intercept) - labels[batch]) * balance[batch] / len(batch)
            back = np.repeat(error / chunks, chunks)[:, None] * weights * (active > 0)
            tap_change = np.zeros_like(taps)
            for k in range(WIDTH):
                np.add.at(tap_change[k], (data[best + k], np.arange(FILTERS)), back)
            changes = [tap_change, back.sum(axis=0), features.T @ error + 1e-4 * weights, error.sum(keepdims=True)]
            step += 1
            pace = rate * (1 - turn / passes)
            for value, change, mean, square in zip(values, changes, means, squares, strict=True):
                mean += 0.1 * (change - mean)
                square += 0.01 * (change**2 - square)
                value -= pace * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ByteNetwork(*values[:3], float(values[3][0]))


def learn_quality(documents: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Train on ``documents`` that ``labels`` (``doc_id, quality``) marks 0 or 1."""
    order = [F.xxhash64("_id"), "_id", "_quality"]
    marked = labels.where("quality in (0, 1)").select(F.col("doc_id").alias("_id"), F.col("quality").alias("_quality"))
    picked = marked.orderBy(*order).limit(TRAINING_ROWS)
    rows = (
        documents.select("doc_id", text_or_empty().cast("binary").alias("text"))
        .where(F.octet_length("text") <= TRAINING_TEXT_BYTES)
        .join(F.broadcast(picked), F.col("doc_id") == F.col("_id"))
        .orderBy(*order, "text")
        .select("text", "_quality")
    )
    texts, known, held = [], [], 0
    for text, quality in rows.toLocalIterator():
        held += len(text)
        if held > TRAINING_BYTES and texts:
            break
        texts.append(bytes(text))
        known.append(quality)
    return train(texts, np.array(known, dtype=np.float32))


def score_quality(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """All columns of ``documents`` and ``quality_score``, from 0 to 1 (replacing an older one)."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            scores = [
                score_texts(network, [t.encode() for t in batch.iloc[at : at + 200]]) for at in range(0, len(batch), 200)
            ]
            yield pd.Series(np.concatenate(scores) if scores else [], dtype="float64")

    return documents.drop("quality_score").withColumn("quality_score", score(text_or_empty()))
