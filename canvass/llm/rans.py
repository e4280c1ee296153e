"""Interleaved range asymmetric numeral coding of integer symbols, in numpy.

A block of symbols is dealt out to ``lanes`` coders that advance together, one
numpy step for a row of symbols.  All blocks of a segment share one static
frequency table.  A block carries checkpoints (the lanes' states and the place
in its words), from each of which decoding can start, and a checksum of these, its
words and the frequency table.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

#: Frequencies are scaled to add up to 2**SCALE_BITS; states stay in [2**31, 2**63).
SCALE_BITS = 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)

#: Lanes of a full block, and rows (one symbol per lane) between checkpoints.
LANES = 1024
CHECKPOINT_ROWS = 256


@dataclass
class Table:
    """The symbols that occur, and the frequency of each."""

    symbols: np.ndarray
    frequencies: np.ndarray

    def __post_init__(self) -> None:
        self.frequencies = np.asarray(self.frequencies, dtype=np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self._slots = self._index = None

    @classmethod
    def of(cls, values: np.ndarray) -> Table:
        """Scaled frequencies of the values; each that occurs gets at least 1."""
        counts = np.bincount(values)
        symbols = np.flatnonzero(counts)
        counts = counts[symbols]
        scale = 1 << SCALE_BITS
        if len(symbols) > scale // 2:
            raise ValueError(f"{len(symbols)} different symbols do not fit {SCALE_BITS} scale bits")
        spare = scale - len(symbols)
        scaled = 1 + (counts * (spare / max(counts.sum(), 1))).astype(np.int64)
        if len(symbols):
            scaled[counts.argmax()] += scale - scaled.sum()
        return cls(symbols.astype(np.uint32), scaled)

    def index(self, values: np.ndarray) -> np.ndarray:
        """The place of each value among the symbols."""
        if self._index is None:
            self._index = np.zeros(int(self.symbols.max(initial=0)) + 1, dtype=np.int64)
            self._index[self.symbols] = np.arange(len(self.symbols))
        return self._index[values]

    def slots(self) -> np.ndarray:
        """The symbol's index for each of the 2**SCALE_BITS slots."""
        if self._slots is None:
            self._slots = np.repeat(np.arange(len(self.symbols)), self.frequencies.astype(np.int64))
        return self._slots


@dataclass
class Block:
    count: int
    lanes: int
    #: Word position and lane states, before row 0, CHECKPOINT_ROWS, and so on.
    positions: np.ndarray
    states: np.ndarray
    words: np.ndarray
    checksum: int


def _checksum(table: Table, *parts: np.ndarray) -> int:
    value = zlib.crc32(table.symbols.astype("<u4").tobytes())
    for part in (table.frequencies, *parts):
        value = zlib.crc32(part.tobytes(), value)
    return value


def _lanes_for(count: int) -> int:
    """Fewer lanes for short blocks, whose states would outweigh their symbols."""
    return int(min(LANES, max(1, count // 64)))


def encode_block(values: np.ndarray, table: Table) -> Block:
    lanes = _lanes_for(len(values))
    index = table.index(values)
    frequency, start = table.frequencies[index], table.starts[index]
    state = np.full(lanes, _LOW, dtype=np.uint64)
    rows = -(-len(values) // lanes)
    limit = np.uint64(63 - SCALE_BITS)
    chunks, written, marks = [], 0, []
    for row in range(rows - 1, -1, -1):  # the decoder runs the other way
        f = frequency[row * lanes : (row + 1) * lanes]
        s = start[row * lanes : (row + 1) * lanes]
        x = state[: len(f)]
        full = x >= (f << limit)
        if full.any():
            out = x[full].astype(np.uint32)  # keeps the low 32 bits
            chunks.append(out)
            written += len(out)
            x = np.where(full, x >> _WORD, x)
        quotient = x // f
        state[: len(f)] = (quotient << _SCALE) + (x - quotient * f) + s
        if row % CHECKPOINT_ROWS == 0:
            marks.append((written, state.copy()))
    words = np.concatenate(chunks[::-1]) if chunks else np.empty(0, np.uint32)
    marks.reverse()
    positions = np.array([written - at for at, _ in marks], dtype=np.int64)
    states = np.concatenate([s for _, s in marks]) if marks else np.empty(0, np.uint64)
    return Block(len(values), lanes, positions, states, words, _checksum(table, positions, states, words))


def decode_block(block: Block, table: Table, first: int = 0, last: int | None = None) -> np.ndarray:
    """Symbols ``first`` to ``last`` (exclusive), from the nearest checkpoint on."""
    if _checksum(table, block.positions, block.states, block.words) != block.checksum:
        raise ValueError("a coded block is damaged: its checksum does not match")
    last = block.count if last is None else min(last, block.count)
    if first >= last:
        return np.empty(0, np.uint32)
    lanes, slots = block.lanes, table.slots()
    mark = first // lanes // CHECKPOINT_ROWS
    state = block.states[mark * lanes : (mark + 1) * lanes].copy()
    position = int(block.positions[mark])
    begin = mark * CHECKPOINT_ROWS
    end = -(-last // lanes)
    out = np.empty((end - begin) * lanes, dtype=np.int64)
    mask = np.uint64((1 << SCALE_BITS) - 1)
    for row in range(begin, end):
        n = min(lanes, block.count - row * lanes)
        x = state[:n]
        slot = x & mask
        index = slots[slot.astype(np.int64)]
        out[(row - begin) * lanes : (row - begin) * lanes + n] = index
        x = table.frequencies[index] * (x >> _SCALE) + slot - table.starts[index]
        low = x < _LOW
        taken = int(np.count_nonzero(low))
        if taken:
            x[low] = (x[low] << _WORD) | block.words[position : position + taken]
            position += taken
        state[:n] = x
    return table.symbols[out[first - begin * lanes : last - begin * lanes]]
