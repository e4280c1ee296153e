"""Benchmark passages in training documents: Wu-Manber search for many strings.

Text is reduced to its words (digits, letters and everything outside ASCII, A-Z in
lower case), each followed by one space.  Every ten consecutive words of a benchmark
item are a *window*, and an item of fewer words is one window; a document is
contaminated where a window occurs in it.

The search reads text in blocks of a few bytes.  A shift table tells for each block
how far the search may move on, because no window can end its first bytes there; at
shift 0, the block and the window's first block select a bucket of windows, and
these are compared with the text byte by byte.  A task searches thousands of
stretches of text side by side, one numpy step for all of them.

Windows are handed out in blocks of items of bounded size; a larger benchmark takes
further passes over the documents.

Defined cases: a null or empty text has no words; an item without words has no
window; rows that repeat an ``item_id`` are one item with all their windows; an item
without id marks words but is not listed; document rows are answered one by one,
repeated ones too; an empty table on either side finds nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.llm.common import text_or_empty
from canvass.session import write_stage

WINDOW_WORDS = 10

#: Bytes of item texts searched for in one pass.
ITEM_BYTES = 16 << 20

#: Bytes of document texts searched at a time (a longer text is searched whole).
TEXT_BYTES = 8 << 20

#: Stretch of text that one search pointer covers.
STRETCH = 2048

#: Places of a text compared with windows at a time.
PLACES_AT_ONCE = 1 << 18

_SHIFT_BITS = 20
_MIX = np.uint64(0x9E3779B97F4A7C15)

#: Ends each text.  UTF-8 never holds this byte.
_END = 0xFF

_BYTES = np.arange(256)
_IS_WORD = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES < _END))
_IS_WORD[123:128] = False
_PLAIN = np.where(_IS_WORD, np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES), 32).astype(np.uint8)
_PLAIN[_END] = _END


class Words:
    """The words of several texts in one buffer, with the place of each."""

    def __init__(self, texts: list[bytes]) -> None:
        raw = np.frombuffer(b"\xff" + b"".join(t + b" \xff" for t in texts), np.uint8)
        keep = _IS_WORD[raw]
        keep[1:] |= keep[:-1]
        keep |= raw == _END
        self.text = _PLAIN[raw[keep]]
        gap = (self.text == 32) | (self.text == _END)
        #: Where each word starts, and at the end where the next one would.
        self.starts = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
        #: Number of the first word of each text, and of the one after the last.
        self.first = np.searchsorted(self.starts, np.flatnonzero(self.text == _END))
        self.starts = np.append(self.starts, len(self.text))


def _blocks(text: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` bytes from each place on, as one number."""
    return np.ndarray(max(len(text) - size + 1, 0), f"<u{size}", np.ascontiguousarray(text), 0, (1,))


class Strings:
    """Shift table and buckets for strings of similar length, given by place and length in a text."""

    def __init__(self, text: np.ndarray, at: np.ndarray, length: np.ndarray) -> None:
        self.shortest = int(length.min())
        self.size = next(s for s in (8, 4, 2, 1) if 2 * s <= self.shortest or s == 1)
        self.reach = self.shortest - self.size  # from a string's start to the last block of its first bytes
        self.blocks = _blocks(text, self.size)
        self.shift = np.full(1 << _SHIFT_BITS, self.reach + 1, np.int32)
        for place in range(self.reach + 1):  # later places have smaller shifts, which stay
            self.shift[self._slot(self.blocks[at + place])] = self.reach - place
        keys = self._bucket(self.blocks, at)
        self.order = np.argsort(keys, kind="stable")
        self.keys, self.at, self.length = keys[self.order], at[self.order], length[self.order]

    @staticmethod
    def _slot(blocks: np.ndarray) -> np.ndarray:
        return (blocks.astype(np.uint64) * _MIX) >> np.uint64(64 - _SHIFT_BITS)

    def _bucket(self, blocks: np.ndarray, at: np.ndarray) -> np.ndarray:
        return (blocks[at + self.reach].astype(np.uint64) * _MIX) ^ blocks[at].astype(np.uint64)

    def _places(self, text: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Places where the shift table cannot rule out a string."""
        stop = len(text) - self.shortest + 1
        at = np.arange(0, max(stop, 0), STRETCH)
        end = np.minimum(at + STRETCH, stop)
        found = [np.empty(0, np.int64)]
        while len(at):
            shift = self.shift[self._slot(blocks[at + self.reach])]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            live = at < end
            at, end = at[live], end[live]
        return np.concatenate(found)

    def occurrences(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places in the text and the strings that occur there, piece by piece."""
        text, blocks = words.text, _blocks(words.text, self.size)
        places = self._places(text, blocks)
        places = places[(text[places - 1] == 32) | (text[places - 1] == _END)]  # strings start with a word
        low = np.searchsorted(self.keys, self._bucket(blocks, places))
        many = np.searchsorted(self.keys, self._bucket(blocks, places), side="right") - low
        places, low, many = places[many > 0], low[many > 0], many[many > 0]
        pieces = np.cumsum(many) // PLACES_AT_ONCE
        for piece in np.unique(pieces):
            n = many[pieces == piece]
            at = np.repeat(places[pieces == piece], n)
            string = np.repeat(low[pieces == piece] - np.cumsum(n) + n, n) + np.arange(len(at))
            fits = at + self.length[string] <= len(text)
            at, string = at[fits], string[fits]
            done = 0
            while len(at) and done < self.length[string].max():
                place = np.minimum(done, self.length[string] - self.size)  # the last block may overlap the one before
                same = blocks[at + place] == self.blocks[self.at[string] + place]
                at, string = at[same], string[same]
                done += self.size
            yield at, self.order[string]


class Passages:
    """All windows of some benchmark items, ready to be searched for."""

    def __init__(self, item_ids: list[str | None], texts: list[bytes], window: int) -> None:
        words = Words(texts)
        counts = np.diff(words.first)
        windows = np.where(counts > 0, np.maximum(counts - window, 0) + 1, 0)
        item = np.repeat(np.arange(len(texts)), windows)
        first = words.first[item] + np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
        size = np.minimum(counts[item], window)
        at = words.starts[first]
        # A window ends with the space after its last word, which the next text's end mark does not belong to.
        length = words.starts[first + size] - at
        last = first + size == words.first[item + 1]
        length[last] = np.flatnonzero(words.text == _END)[item[last] + 1] - at[last]
        self.item_ids = item_ids
        self.groups = []
        scale = np.minimum(np.frexp(length)[1], 6)  # windows of 32 bytes and more share one table
        for one in np.unique(scale):
            some = np.flatnonzero(scale == one)
            self.groups.append((Strings(words.text, at[some], length[some]), item[some], size[some]))

    def search(self, texts: list[bytes], earlier: list[list[int]]) -> tuple[np.ndarray, list[np.ndarray], list[list[str]]]:
        """For each text: its number of words, the hit ones as ``start, end, start, end...``, and the items found.

        ``earlier`` holds words hit by other items, in the same form.
        """
        words = Words(texts)
        change = np.zeros(len(words.starts) + 1, np.int64)
        for text, bounds in enumerate(earlier):
            np.add.at(change, words.first[text] + np.array(bounds[::2], np.int64), 1)
            np.add.at(change, words.first[text] + np.array(bounds[1::2], np.int64), -1)
        met = [np.empty(0, np.int64)]
        for strings, item, size in self.groups:
            for at, string in strings.occurrences(words):
                word = np.searchsorted(words.starts, at)
                np.add.at(change, word, 1)
                np.add.at(change, word + size[string], -1)
                text = np.searchsorted(words.first, word, side="right") - 1
                met.append(np.unique(text * len(self.item_ids) + item[string]))
        items: list[list[str]] = [[] for _ in texts]
        for pair in np.unique(np.concatenate(met)).tolist():
            text, item = divmod(pair, len(self.item_ids))
            if self.item_ids[item] is not None:
                items[text].append(self.item_ids[item])
        hit = np.cumsum(change)[: len(words.starts) - 1] > 0
        ranges = []
        for low, high in zip(words.first, words.first[1:]):
            edges = np.flatnonzero(np.diff(np.concatenate(([False], hit[low:high], [False]))))
            ranges.append(edges)
        return np.diff(words.first), ranges, items


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Bounds of runs of rows that hold about ``TEXT_BYTES`` together."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    runs = (np.cumsum(sizes) - sizes) // TEXT_BYTES
    cuts = np.flatnonzero(np.diff(runs)) + 1
    return zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)], strict=True)


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, hits, items`` for each row of ``documents``.

    ``hits`` lists the words inside an occurrence of any window as bounds ``start,
    end, start, end...`` (word numbers from 0, ends exclusive); ``items`` are the ids
    of the items with occurring windows, each once, sorted as strings.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), text_or_empty().cast("binary").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = size // ITEM_BYTES + 1
    schema = "doc_id long, text binary, n_words long, hits array<long>, items array<string>"
    none = F.array().cast("array<long>"), F.array().cast("array<string>")
    rows = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text"), F.lit(0).cast("long").alias("n_words"), none[0].alias("hits"), none[1].alias("items")
    )
    for number in range(passes):
        some = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number).collect()  # about ITEM_BYTES
        passages = spark.sparkContext.broadcast(Passages([r.item for r in some], [bytes(r.text) for r in some], window))
        last = number == passes - 1

        def search(batches: Iterator[pa.RecordBatch], passages=passages, last=last) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for low, high in _slices(whole.column("text")) if whole.num_rows else ():
                    batch = whole.slice(low, high - low)
                    counts, hits, found = passages.value.search(batch.column("text").to_pylist(), batch.column("hits").to_pylist())
                    text = pa.nulls(batch.num_rows, pa.binary()) if last else batch.column("text")
                    listed = [a + b for a, b in zip(batch.column("items").to_pylist(), found, strict=True)]
                    columns = [batch.column("doc_id"), text, pa.array(counts, pa.int64())]
                    columns += [pa.array(hits, pa.list_(pa.int64())), pa.array(listed, pa.list_(pa.string()))]
                    yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

        rows = rows.mapInArrow(search, schema)
        if not last:
            rows = write_stage(rows, "passages")
    return rows.select("doc_id", "n_words", "hits", F.sort_array(F.array_distinct("items")).alias("items"))
