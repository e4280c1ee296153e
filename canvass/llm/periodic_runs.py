"""Periodic runs of words: stretches that repeat themselves without a break.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are equal) that spans at least two periods and a minimum number of words, and
that no neighbouring word extends keeping the period.

Runs are found by internal pattern matching.  Words of a text are named, and names
of twice the length are made from pairs of names, until each is unique; that sorts
all suffixes, and every block of ``2**k`` words is a range of the suffix array.  A
run of period ``q`` holds one of the text's evenly spaced blocks of about ``q / 2``
words and its copy ``q`` words on.  So each block is looked up in the window that
such a copy must start in: a wavelet tree over the suffix array gives the next
occurrence from any place on.  Occurrences closer than half a block form a
progression, whose difference is one candidate period and whose members are passed
over together; every other distance is a candidate of its own.  A candidate is
extended to both sides by comparing names, longest first.

Names are kept apart by text, so one pass handles many texts and a range of the
suffix array never leaves its text.

Defined cases: a null or empty text has no words and no runs; a text is processed
whole, and must fit a task's memory with about 100 bytes a word; rows are answered
one by one, repeated ones too.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.llm.common import text_or_empty

SHORTEST_RUN = 12

#: Bytes of texts searched at a time (a longer text is searched whole).
TEXT_BYTES = 4 << 20

#: Words of the smallest block.  Blocks start every 3/4 block, so any stretch of
#: 7/4 blocks less one word holds a whole one.
_SMALLEST = 4


class WaveletTree:
    """A sequence of numbers, ready to find the next larger one within any range of it."""

    def __init__(self, values: np.ndarray) -> None:
        self.size = len(values)
        self.levels = []
        for bit in range(int(values.max(initial=0)).bit_length() - 1, -1, -1):
            ones = (values >> bit) & 1 == 1
            zeros_before = np.concatenate(([0], np.cumsum(~ones)))
            self.levels.append((bit, zeros_before, int(zeros_before[-1])))
            values = np.concatenate((values[~ones], values[ones]))

    def _below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many numbers of each range are smaller than its bound."""
        found = np.zeros(len(low), np.int64)
        for bit, zeros, all_zeros in self.levels:
            low0, high0 = zeros[low], zeros[high]
            one = (bound >> bit) & 1 == 1
            found += np.where(one, high0 - low0, 0)
            low, high = np.where(one, all_zeros + low - low0, low0), np.where(one, all_zeros + high - high0, high0)
        return np.where(bound >> len(self.levels) > 0, 0, found)

    def _ranked(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The number with this rank (from 0) in each range."""
        value = np.zeros(len(low), np.int64)
        for bit, zeros, all_zeros in self.levels:
            low0, high0 = zeros[low], zeros[high]
            one = rank >= high0 - low0
            value |= one.astype(np.int64) << bit
            rank = np.where(one, rank - (high0 - low0), rank)
            low, high = np.where(one, all_zeros + low - low0, low0), np.where(one, all_zeros + high - high0, high0)
        return value

    def successor(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The smallest number of each range that is at least its bound, or -1."""
        result = np.full(len(low), -1, np.int64)
        some = np.flatnonzero(bound >> len(self.levels) == 0)
        low, high = low[some], high[some]
        rank = self._below(low, high, bound[some])
        there = rank < high - low
        result[some[there]] = self._ranked(low[there], high[there], rank[there])
        return result


class Names:
    """Names of all blocks of ``2**k`` words: the place of the first suffix that starts with the block."""

    def __init__(self, words: np.ndarray) -> None:
        """``words`` are numbers from 0 on without gaps, different ones in different texts."""
        sizes = np.bincount(words)
        rank, size = (np.cumsum(sizes) - sizes)[words], sizes[words]
        self.by_level = [(np.append(rank, -1), size)]  # no block starts after the last word
        reach = 1
        while len(shared := np.flatnonzero(size > 1)):
            following = np.where(shared + reach < len(words), rank[np.minimum(shared + reach, len(words) - 1)], -1)
            order = np.lexsort((following, rank[shared]))
            shared, following = shared[order], following[order]
            old = rank[shared]
            opens = np.concatenate(([True], old[1:] != old[:-1]))
            splits = opens | np.concatenate(([True], following[1:] != following[:-1]))
            at = np.arange(len(shared))
            group = np.flatnonzero(splits)
            first, number = group[np.cumsum(splits) - 1], np.cumsum(splits) - 1
            rank, size = rank.copy(), size.copy()
            rank[shared] = old + first - np.maximum.accumulate(np.where(opens, at, 0))
            size[shared] = np.diff(np.append(group, len(shared)))[number]
            self.by_level.append((np.append(rank, -1), size))
            reach *= 2

    def common_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` and from ``b`` > ``a`` on are equal."""
        length = np.zeros(len(a), np.int64)
        for level in range(len(self.by_level) - 1, -1, -1):
            rank = self.by_level[level][0]
            length += (rank[a + length] == rank[b + length]).astype(np.int64) << level
        return length

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` and before ``b`` > ``a`` are equal."""
        length = np.zeros(len(a), np.int64)
        for level in range(len(self.by_level) - 1, -1, -1):
            rank, back = self.by_level[level][0], length + (1 << level)
            length += ((back <= a) & (rank[a - np.minimum(back, a)] == rank[b - np.minimum(back, a)])).astype(np.int64) << level
        return length


def _candidates(names: Names, place: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks and the distances of their copies, for every period that a run can have.

    ``place`` numbers the words within their text.
    """
    base = _SMALLEST.bit_length() - 1
    if len(names.by_level) <= base:
        return
    # Only suffixes that share their first block with another one are looked up.
    shared = np.flatnonzero(names.by_level[base][1] > 1)
    ranks = names.by_level[-1][0][shared]
    order = np.argsort(ranks)
    ranks, tree = ranks[order], WaveletTree(place[shared[order]])
    for level in range(base, len(names.by_level)):
        rank, size = names.by_level[level]
        block = 1 << level
        nearest = 1 if level == base else block * 7 // 4 - 1
        farthest = block * 7 // 2 - 2
        at = np.flatnonzero((size > 1) & (place % (block * 3 // 4) == 0))
        low = np.searchsorted(ranks, rank[at])
        high = low + size[at]
        met = tree.successor(low, high, place[at] + 1) - place[at]
        near = (met > 0) & (met <= farthest)
        at, low, high, met = at[near], low[near], high[near], met[near]
        yield at, met
        # A copy within half a block starts a progression: go on after its last member.
        close = met <= block // 2
        beyond = met + 1
        beyond[close] = met[close] + names.common_after(at[close], at[close] + met[close]) - block + 1
        beyond = np.maximum(beyond, nearest)
        while len(at):
            met = tree.successor(low, high, place[at] + beyond) - place[at]
            near = (met > 0) & (met <= farthest)
            at, low, high, met = at[near], low[near], high[near], met[near]
            yield at, met
            beyond = met + 1


def find_runs(words: np.ndarray, place: np.ndarray, shortest: int = SHORTEST_RUN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start, end, period`` of all runs, in order of start and period.

    ``words`` are numbers from 0 on without gaps, different ones in different
    texts; ``place`` numbers them within their text.
    """
    names = Names(words)
    found = [np.empty((3, 0), np.int64)]
    for at, period in _candidates(names, place):
        start = at - names.common_before(at, at + period)
        end = at + period + names.common_after(at, at + period)
        found.append(np.stack((start, end, period))[:, end - start >= np.maximum(shortest, 2 * period)])
    start, end, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # The same stretch also has the multiples of its smallest period.
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[first], end[first], period[first]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _collapse(texts: list[bytes], shortest: int) -> tuple[np.ndarray, list[list[dict]], list[bytes]]:
    """Number of words, runs and collapsed text of each text."""
    split = [t.split() for t in texts]  # bytes are split at ASCII white space only
    counts = np.array([len(w) for w in split], np.int64)
    bounds = np.concatenate(([0], np.cumsum(counts)))
    numbers, used = [], 0
    for words in split:
        known = dict(zip(dict.fromkeys(words), count(used)))
        used += len(known)
        numbers.append(map(known.__getitem__, words))
    place = np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)
    start, end, period = find_runs(np.fromiter(chain.from_iterable(numbers), np.int64, bounds[-1]), place, shortest)

    text = np.searchsorted(bounds, start, side="right") - 1
    runs: list[list[dict]] = [[] for _ in texts]
    dropped: dict[int, bytearray] = {}
    for n, s, e, q in zip(text.tolist(), (start - bounds[text]).tolist(), (end - bounds[text]).tolist(), period.tolist()):
        runs[n].append({"start": s, "length": e - s, "period": q})
        kept = dropped.setdefault(n, bytearray(b"\1") * len(split[n]))
        kept[s + q : e] = bytes(e - s - q)
    collapsed = [b" ".join(w for w, k in zip(words, dropped[n]) if k) if n in dropped else b" ".join(words) for n, words in enumerate(split)]
    return counts, runs, collapsed


def collapse_runs(documents: DataFrame, shortest: int = SHORTEST_RUN) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for each row of ``documents``.

    ``runs`` lists every run of at least ``shortest`` words by start, then period.
    ``collapsed`` is the text without the words that any run repeats after its first
    period; the words left are joined by one space.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            sizes = pc.binary_length(whole.column("text")).to_numpy().astype(np.int64)
            piece = (np.cumsum(sizes) - sizes) // TEXT_BYTES
            for low, high in zip(*(np.searchsorted(piece, np.unique(piece), side=side).tolist() for side in ("left", "right"))):
                batch = whole.slice(low, high - low)
                counts, runs, collapsed = _collapse(batch.column("text").to_pylist(), shortest)
                texts = pa.array(collapsed, pa.binary()).cast(pa.string())
                columns = [batch.column("doc_id"), pa.array(counts), pa.array(runs, pa.list_(run_type)), texts]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    rows = documents.select(F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text"))
    return rows.mapInArrow(collapse, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
