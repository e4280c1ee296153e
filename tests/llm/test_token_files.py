"""Token-id files: the tokenizer's ids, and an exact round trip."""

import os
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from canvass.llm.rans import Table, decode_block, encode_block
from canvass.llm.token_files import read_token_files, write_token_files
from canvass.llm.token_ids import WordEncoder
from canvass.session import new_folder

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoder():
    with open(MODEL, encoding="utf-8") as file:
        return WordEncoder(file.read())


def library_ids(texts):
    tokenizer = Tokenizer.from_file(MODEL)
    return [c.ids for c in tokenizer.encode_batch(texts, add_special_tokens=False)]


@settings(max_examples=100, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from([*" \t\n\x1c\x85\u00a0 ab'sé中😀1,.<|>", "<|endoftext|>"]), max_size=30).map("".join), max_size=4))
def test_words_give_the_tokenizers_ids(encoder, texts):
    assert [np.frombuffer(i, encoder.dtype).tolist() for i in encoder.encode(texts)] == library_ids(texts)


@settings(max_examples=25, deadline=None)
@given(values=st.lists(st.integers(0, 300), max_size=3000), first=st.integers(0, 3000), length=st.integers(0, 3000))
def test_coding_round_trip_from_any_checkpoint(values, first, length):
    values = np.array(values * 7, dtype=np.uint32)
    table = Table.of(values)
    block = encode_block(values, table)
    assert np.array_equal(decode_block(block, table), values)
    assert np.array_equal(decode_block(block, table, first, first + length), values[first : first + length])


def test_later_checkpoints_decode_the_tail():
    values = np.random.default_rng(1).integers(0, 5000, 600_000).astype(np.uint32)
    table = Table.of(values)
    block = encode_block(values, table)
    assert len(block.positions) > 1
    assert np.array_equal(decode_block(block, table, 590_000), values[590_000:])


@pytest.mark.parametrize("part", ["words", "states", "positions"])
def test_damage_is_noticed(part):
    values = np.arange(5000, dtype=np.uint32)
    table = Table.of(values)
    block = encode_block(values, table)
    damaged = getattr(block, part).copy()
    damaged[0] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        decode_block(replace(block, **{part: damaged}), table)
    with pytest.raises(ValueError, match="damaged"):
        decode_block(block, Table.of(values[1:]))


def test_files_give_back_every_document_in_order(spark):
    texts = ["two words", "", None, "x " * 70_000, "two words", "tail  \n\n"]
    rows = [(10 * i % 7, t, "extra") for i, t in enumerate(texts)]
    path = new_folder(spark, "ids")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, ids string"), MODEL, path)
    back = read_token_files(spark, path).orderBy("doc_id").collect()
    start = 0
    for row, (doc_id, text, _) in zip(back, sorted(rows), strict=True):
        want = library_ids([text or ""])[0] + [0]
        assert (row.doc_id, row.start) == (doc_id, start)
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        start += len(want)


def test_empty_table(spark):
    path = new_folder(spark, "ids")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), MODEL, path)
    assert read_token_files(spark, path).count() == 0
