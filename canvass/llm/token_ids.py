"""Encoding texts with a public byte-level tokenizer, word by word.

A byte-level tokenizer of this family never merges across a space that is
followed by another character, so a text can be cut there and each word looked
up; only words that a worker has not seen yet go through the tokenizer.  A text that
holds a special token's string is encoded whole, as the tokenizer treats it.
"""

from __future__ import annotations

import functools
import re
from itertools import chain, islice

import numpy as np
from tokenizers import Tokenizer

#: Words remembered by a worker process.  Beyond it the later half is forgotten:
#: a common word is met early.
REMEMBERED_WORDS = 800_000

#: Unseen words that are put in one text for the tokenizer.
WORDS_AT_ONCE = 100

#: Signs that the tokenizer parts from a letter before them.
_CLOSING = ".,;:!?*%$&#)"

_CUT = re.compile(r" (?=\S)")
_UNCUT_SPACE = re.compile(r" (?!\S)")
_SPACE = re.compile(r"\s")


class WordEncoder:
    """Encodes texts to little-endian ids, two bytes each if the vocabulary allows, else four."""

    def __init__(self, model: str) -> None:
        self.tokenizer = Tokenizer.from_str(model)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        space = self.tokenizer.encode(" a", add_special_tokens=False).tokens[0][0]
        self.opens_word = np.array([(self.tokenizer.id_to_token(i) or "").startswith(space) for i in range(size)])
        self.words: dict[str, bytes] = {}
        self.signs: dict[str, bytes] = {}

    def _plain(self, texts: list[str]) -> list[bytes]:
        coded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(c.ids, dtype=self.dtype).tobytes() for c in coded]

    def _learn_plain(self, words: list[str]) -> None:
        """Encode words without white space, each as it stands after a space."""
        groups = [words[at : at + WORDS_AT_ONCE] for at in range(0, len(words), WORDS_AT_ONCE)]
        width = self.dtype.itemsize
        for some, ids in zip(groups, self._plain([" " + " ".join(g) for g in groups]), strict=True):
            cuts = (np.flatnonzero(self.opens_word[np.frombuffer(ids, self.dtype)]) * width).tolist()
            if len(cuts) == len(some):
                self.words.update(zip(some, map(ids.__getitem__, map(slice, cuts, [*cuts[1:], len(ids)])), strict=True))
            else:
                self.words.update(zip(some, self._plain([" " + w for w in some]), strict=True))

    def _learn(self, words: set[str]) -> None:
        """Encode unseen words; one that ends in closing signs is put together from its parts."""
        cores, signed, spaced = set(), [], []
        for word in words:
            core = word.rstrip(_CLOSING)
            if _SPACE.search(word):
                spaced.append(word)
            elif core != word and core[-1:].isalpha():
                cores.add(core)
                signed.append((word, core, word[len(core) :]))
            else:
                cores.add(word)
        self._learn_plain(list(cores.difference(self.words)))
        signs = list({s for _, _, s in signed}.difference(self.signs))
        self.signs.update(zip(signs, self._plain(signs), strict=True))
        self.words.update((word, self.words[core] + self.signs[sign]) for word, core, sign in signed)
        self.words.update(zip(spaced, self._plain([" " + w for w in spaced]), strict=True))

    def encode(self, texts: list[str], end: bytes = b"") -> list[bytes]:
        """Packed ids of each text, with ``end`` after them."""
        parts = [
            [t] if self.special.search(t) else _CUT.split(t) if _UNCUT_SPACE.search(t) else t.split(" ") for t in texts
        ]
        if len(self.words) > REMEMBERED_WORDS:
            self.words = dict(islice(self.words.items(), REMEMBERED_WORDS // 2))
        self._learn(set(chain.from_iterable(p[1:] for p in parts)).difference(self.words))
        first = self._plain([p[0] for p in parts])
        look = self.words.__getitem__
        return [b"".join([start, *map(look, p[1:]), end]) for start, p in zip(first, parts, strict=True)]


@functools.lru_cache(maxsize=2)
def word_encoder(model: str) -> WordEncoder:
    """The encoder of this worker process, kept between tasks."""
    return WordEncoder(model)
