"""Piece ids: equal to the public library's, and an exact round trip."""

import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from canvass.llm.pieces import PieceTransducer, decode_pieces, encode_pieces, restores

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def both():
    with open(MODEL, "rb") as file:
        return PieceTransducer(file.read()), sentencepiece.SentencePieceProcessor(model_file=MODEL)


@settings(max_examples=150, deadline=None)
@given(text=st.text(st.sampled_from("  \t\nabcdeinorstABÉéüß1290.,-<s>中文😀▁"), max_size=40))
def test_shortest_path_gives_the_librarys_ids(both, text):
    transducer, library = both
    ids = transducer.encode([text])[0].tolist()
    assert ids == library.encode(text)
    if "▁" not in text:  # the mark itself cannot be told from a space
        assert transducer.decode(pa.array([ids, None, []], pa.list_(pa.int32()))).to_pylist() == [text, "", ""]


def test_bytes_that_are_no_text_become_replacement_characters(both):
    transducer, library = both
    ids = [transducer.bytes[0xE4], *library.encode("a"), transducer.bytes[0xFF]]
    assert transducer.decode(pa.array([ids])).to_pylist() == [library.decode(ids)]


def test_decoding_alone_takes_little_memory(both):
    def arrays(transducer):
        return sum(v.nbytes for v in vars(transducer).values() if isinstance(v, np.ndarray))

    with open(MODEL, "rb") as file:
        decoder = PieceTransducer(file.read(), encodes=False)
    assert arrays(decoder) < 2_000_000 < arrays(both[0]) < 50_000_000
    ids = both[1].encode("two  words é 😀")
    assert decoder.decode(pa.array([ids])).to_pylist() == ["two  words é 😀"]


def test_tables(spark):
    texts = [None, "", " ", "two  words\n", "long " * 30_000, "<s> 😀", "two  words\n"]
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)], "doc_id long, text string, piece_ids string, decoded string")
    back = decode_pieces(encode_pieces(docs, MODEL), MODEL).select("doc_id", "piece_ids", restores().alias("same")).collect()
    assert len(back) == len(texts) and all(r.same for r in back)
    assert [r.piece_ids for r in back if r.doc_id < 2] == [[], []]
    assert encode_pieces(docs.limit(0), MODEL).count() == 0
