"""SentencePiece encoding and decoding as a shortest path through a transducer.

The model is compiled into a weighted finite-state transducer that reads UTF-8 bytes
and writes piece ids.  Its normaliser maps a text to marked text (each space becomes
``▁``, and one is put in front).  Its lexicon has a state for every beginning of a
piece and an arc for every byte that leads on to another; a state that completes a
piece writes its id.  A character that is no piece has an arc for each of its bytes,
which writes the byte's id.  Encoding composes the transducer with the text and takes
the shortest path in the tropical semiring (weights add along a path, the smallest sum
wins); many words go through it side by side, one numpy step for all of them.

For a unigram model an arc weighs minus the piece's score.  In a BPE model the
merge order decides, which single pieces cannot express; there two pieces may
follow each other only if merging their joined characters gives these two back,
and any other pair weighs infinity.  One path is then left, and it is the
sequence of merges.  Since it is also the only path up to each place in the
text, the search keeps one state per place.

No piece holds a ``▁`` after another character, so texts are composed word by
word, and each worker remembers the words it has seen.

Models that map characters to others or remove white space are refused.

Defined cases: a null text counts as empty; the empty text has no pieces;
strings that look like control pieces are ordinary text.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as model_format

from canvass.llm.common import text_or_empty

MARK = "▁"

#: Words remembered by a worker process.  Beyond it the later half is forgotten:
#: a common word is met early.
REMEMBERED_WORDS = 150_000

#: Texts encoded at a time.
TEXTS_AT_ONCE = 500

#: Unseen words that go through the transducer side by side.
WORDS_AT_ONCE = 10_000

#: Places in a worker's memory of which pieces may follow which (a power of two).
_PAIR_BITS = 21
_MIX = np.uint64(0x9E3779B97F4A7C15)

_WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class PieceTransducer:
    """Encodes and decodes; without ``encodes`` it only decodes, which takes far less memory."""

    def __init__(self, model: bytes, encodes: bool = True) -> None:
        spec = model_format.ModelProto.FromString(model)
        kinds = model_format.ModelProto.SentencePiece
        rules = spec.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that keep characters and white space as they are can be compiled")
        if not spec.trainer_spec.byte_fallback:
            raise ValueError("the model has no byte pieces to fall back on")
        self.prefix = MARK if rules.add_dummy_prefix else ""
        self.merges = spec.trainer_spec.model_type == model_format.TrainerSpec.BPE
        self.pieces = [p.piece for p in spec.pieces]
        self.scores = [p.score for p in spec.pieces]
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError("a piece spans two words")
        if any(c not in self.ids for p in self.ids for c in p):
            raise ValueError("a piece holds a character that is no piece")
        self.words: dict[str, bytes] = {}
        values = {i: bytes([b]) for b, i in self.bytes.items()} | {i: p.encode() for p, i in self.ids.items()}
        self.output = [values.get(i, b"") for i in range(len(self.pieces))]
        self.size = np.array([len(v) for v in self.output])
        self.weights = -np.array(self.scores)
        self.is_byte = np.zeros(len(self.pieces) + 1, bool)  # the last one stands for a word's start
        self.is_byte[list(self.bytes.values())] = self.is_byte[-1] = True
        self.byte_ids = np.array([self.bytes[b] for b in range(256)])
        if encodes:
            self.pairs = np.full(1 << _PAIR_BITS, np.iinfo(np.uint64).max, np.uint64)
            self._compile_lexicon()
        # Decoding writes a space for each mark, but none for the one put in front of a text.
        plain = [v.replace(MARK.encode(), b" ") for v in self.output]
        self.spelling = pa.array([*plain, *(p.removeprefix(b" ") if self.prefix else p for p in plain)], pa.binary())

    def _compile_lexicon(self) -> None:
        """``arcs[state, byte]`` is the next state (0: none) and ``writes[state]`` the completed piece (or -1)."""
        states: dict[bytes, int] = {b"": 1}
        arcs = []
        for i in self.ids.values():
            piece = self.output[i]
            for end in range(1, len(piece) + 1):
                if piece[:end] not in states:
                    states[piece[:end]] = len(states) + 1
                    arcs.append((states[piece[: end - 1]], piece[end - 1], states[piece[:end]]))
        start, byte, to = np.array(arcs).T
        used = np.unique(byte)
        self.column = np.zeros(256, np.int16)  # bytes in no piece share column 0
        self.column[used] = np.arange(1, len(used) + 1)
        self.arcs = np.zeros((len(states) + 1, len(used) + 1), np.min_scalar_type(len(states)))
        self.arcs[start, self.column[byte]] = to
        self.writes = np.full(len(states) + 1, -1, np.int32)
        self.writes[[states[self.output[i]] for i in self.ids.values()]] = list(self.ids.values())

    def merged(self, text: str) -> list[str]:
        """The pieces left after merging neighbours, best score and leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            scores = [
                self.scores[self.ids[joined]] if (joined := a + b) in self.ids else -math.inf
                for a, b in zip(parts, parts[1:])
            ]
            best = max(scores)
            if best == -math.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether merging leaves each two pieces as they are.  Bytes and a word's start merge with nothing."""
        keys = before.astype(np.uint64) * np.uint64(len(self.pieces)) + piece.astype(np.uint64)
        slots = (keys * _MIX) >> np.uint64(64 - _PAIR_BITS)
        known = self.pairs[slots]  # the pair and its answer; a new pair takes the place of an older one
        allowed = (known & np.uint64(1)) == 1
        free = self.is_byte[before]
        new = np.flatnonzero((known >> np.uint64(1) != keys) & ~free)
        if len(new):
            unseen, which = np.unique(keys[new], return_inverse=True)
            pairs = [(self.pieces[a], self.pieces[b]) for a, b in (divmod(k, len(self.pieces)) for k in unseen.tolist())]
            answers = np.array([self.merged(a + b) == [a, b] for a, b in pairs])[which]
            allowed[new] = answers
            self.pairs[slots[new]] = keys[new] << np.uint64(1) | answers.astype(np.uint64)
        return allowed | free

    def shortest_paths(self, words: list[bytes]) -> list[bytes]:
        """Piece ids of marked words of similar length, as packed 32-bit integers."""
        lengths = np.array([len(w) for w in words])
        longest = int(lengths.max())
        text = np.frombuffer(b"".join(w.ljust(longest, b"\0") for w in words), np.uint8).reshape(-1, longest)
        column = self.column[text]
        # By place: weight of the best path to it, and the last piece on that path.
        cost = np.full((len(words), longest + 1), np.inf)
        last = np.full((len(words), longest + 1), -1)
        cost[:, 0], last[:, 0] = 0, len(self.pieces)
        for at in range(longest):
            word = np.flatnonzero((last[:, at] >= 0) & (at < lengths) & (text[:, at] & 0xC0 != 0x80))
            state, first = np.ones(len(word), np.int32), word
            for end in range(at + 1, longest + 1):
                state = self.arcs[state, column[word, end - 1]]
                word, state = word[state > 0], state[state > 0]
                if not len(word):
                    break
                piece = self.writes[state]
                ends = piece >= 0
                to, piece = word[ends], piece[ends]
                if self.merges:
                    allowed = self.may_follow(last[to, at], piece)
                    to, piece = to[allowed], piece[allowed]
                    weight = cost[to, at]
                else:
                    weight = cost[to, at] + self.weights[piece]
                better = weight < cost[to, end]
                cost[to[better], end], last[to[better], end] = weight[better], piece[better]
            # A character that is no piece is written as bytes.
            width = np.searchsorted((0x80, 0xE0, 0xF0), text[first, at], side="right") + 1
            width[text[first, at] < 0x80] = 1
            stuck = last[first, at + width] < 0
            for step in range(int(width[stuck].max(initial=0))):
                some = first[stuck & (width > step)]
                last[some, at + step + 1] = self.byte_ids[text[some, at + step]]
                cost[some, at + step + 1] = cost[some, at]
        path, begin, rest = np.zeros((len(words), longest), "<i4"), np.full(len(words), longest), lengths.copy()
        word = np.arange(len(words))
        while len(word):
            piece = last[word, rest[word]]
            begin[word] -= 1
            path[word, begin[word]] = piece
            rest[word] -= self.size[piece]
            word = word[rest[word] > 0]
        packed = path.tobytes()
        return [packed[4 * (row * longest + b) : 4 * (row + 1) * longest] for row, b in enumerate(begin.tolist())]

    def _learn(self, words: set[str]) -> None:
        unseen = sorted(words, key=len)
        coded = [w.encode() for w in unseen]
        at = 0
        while at < len(coded):
            # Very long words go alone: a step reserves room for the longest of its words.
            fit = max(1, min(WORDS_AT_ONCE, (WORDS_AT_ONCE * 64) // len(coded[min(at + WORDS_AT_ONCE, len(coded)) - 1])))
            self.words.update(zip(unseen[at : at + fit], self.shortest_paths(coded[at : at + fit])))
            at += fit

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.words) > REMEMBERED_WORDS:
            self.words = dict(islice(self.words.items(), REMEMBERED_WORDS // 2))
        known, split = self.words, []
        for text in texts:
            words = _WORDS.findall(self.prefix + text.replace(" ", MARK)) if text else []
            split.append(words)
        self._learn(set().union(*split).difference(known))
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), dtype="<i4") for words in split]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; bytes that are no UTF-8 become replacement characters."""
        sizes = np.nan_to_num(ids.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        flat = ids.flatten().to_numpy().astype(np.int64)
        flat[bounds[:-1][sizes > 0]] += len(self.pieces)
        spelled = self.spelling.take(pa.array(flat))
        offsets = np.frombuffer(spelled.buffers()[1], np.int32)[: len(flat) + 1] if len(flat) else np.zeros(1, np.int32)
        texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets[bounds]), spelled.buffers()[2]])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


@functools.lru_cache(maxsize=2)
def piece_transducer(model: bytes, encodes: bool = True) -> PieceTransducer:
    """The transducer of this worker process, kept between tasks."""
    return PieceTransducer(model, encodes)


def encode_pieces(documents: DataFrame, model_file: str) -> DataFrame:
    """All columns of ``documents`` (but an older ``piece_ids``) and ``piece_ids``, the text's ids."""
    model = Path(model_file).read_bytes()  # sent to the workers, which may not see the file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = piece_transducer(model)
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                coded = transducer.encode([t or "" for t in batch.column("text").to_pylist()])
                ends = np.cumsum([0, *map(len, coded)]).astype("<i4")
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(coded)))
                yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "piece_ids"])

    rows = documents.drop("piece_ids")
    return rows.mapInArrow(encode, T.StructType([*rows.schema, T.StructField("piece_ids", T.ArrayType(T.IntegerType()))]))


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """All columns of ``encoded`` and ``decoded``, the text that ``piece_ids`` stand for."""
    model = Path(model_file).read_bytes()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = piece_transducer(model, encodes=False)
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                texts = transducer.decode(batch.column("piece_ids"))
                yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    rows = encoded.drop("decoded")
    return rows.mapInArrow(decode, T.StructType([*rows.schema, T.StructField("decoded", T.StringType())]))


def restores(text: str = "text", decoded: str = "decoded") -> Column:
    """Whether decoding gave the text back."""
    return text_or_empty(text) == F.col(decoded)
