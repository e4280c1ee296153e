"""Token-id files: documents as entropy-coded ids, in ``doc_id`` order.

A file row is a *segment*: a run of whole documents, the frequency table that
its blocks share, and the blocks themselves (see ``rans``), each of which can be
decoded on its own.  Files are written by Spark's Parquet writer, so a job that
is retried leaves no half-written segment.

Defined cases: a null text counts as empty; every document ends with the end
id, so an empty one has one id; rows with equal ``doc_id`` are kept side by
side; an empty table makes files without segments.  A document is never split
between segments, so one segment must fit in memory with its longest document.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.llm.common import text_or_empty
from canvass.llm.rans import Block, Table, decode_block, encode_block
from canvass.llm.token_ids import word_encoder

#: Ids after which a segment is closed, and ids in a full block.
SEGMENT_IDS = 1 << 22
BLOCK_IDS = 1 << 19

#: Documents handed to the tokenizer at a time.
TEXTS_AT_ONCE = 500

SEGMENT_SCHEMA = (
    "part int, start_in_part long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "symbols binary, frequencies binary, blocks array<struct<count: int, lanes: int, "
    "positions: binary, states: binary, words: binary, checksum: long>>"
)
_BLOCK_TYPE = pa.struct(
    [("count", pa.int32()), ("lanes", pa.int32()), ("positions", pa.binary()), ("states", pa.binary())]
    + [("words", pa.binary()), ("checksum", pa.int64())]
)
_SEGMENT_TYPE = pa.schema(
    [("part", pa.int32()), ("start_in_part", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64()))]
    + [("lengths", pa.list_(pa.int64())), ("symbols", pa.binary()), ("frequencies", pa.binary())]
    + [("blocks", pa.list_(_BLOCK_TYPE))]
)


def _segment(part: int, start: int, doc_ids: list[int], packed: list[bytes], dtype: np.dtype) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(packed), dtype)
    table = Table.of(ids)
    blocks = [encode_block(ids[at : at + BLOCK_IDS], table) for at in range(0, len(ids), BLOCK_IDS)]
    row = {
        "part": part,
        "start_in_part": start,
        "n_ids": len(ids),
        "doc_ids": doc_ids,
        "lengths": [len(p) // dtype.itemsize for p in packed],
        "symbols": table.symbols.astype("<u4").tobytes(),
        "frequencies": table.frequencies.astype("<u4").tobytes(),
        "blocks": [
            {
                "count": b.count,
                "lanes": b.lanes,
                "positions": b.positions.astype("<i8").tobytes(),
                "states": b.states.astype("<u8").tobytes(),
                "words": b.words.astype("<u4").tobytes(),
                "checksum": b.checksum,
            }
            for b in blocks
        ],
    }
    return pa.RecordBatch.from_pylist([row], schema=_SEGMENT_TYPE)


def write_token_files(documents: DataFrame, tokenizer_file: str, path: str, end_id: int = 0) -> None:
    """Encode all documents and write them to ``path`` in ascending ``doc_id`` order."""
    model = Path(tokenizer_file).read_text(encoding="utf-8")  # sent to the workers, which may not see the file

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(model)
        end, width = np.array([end_id], dtype=encoder.dtype).tobytes(), encoder.dtype.itemsize
        part, start, held, doc_ids, packed = 0, 0, 0, [], []
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                part = batch.column("part")[0].as_py()
                coded = encoder.encode(batch.column("text").to_pylist(), end)
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), coded, strict=True):
                    doc_ids.append(doc_id)
                    packed.append(ids)
                    held += len(ids) // width
                    if held >= SEGMENT_IDS:
                        yield _segment(part, start, doc_ids, packed, encoder.dtype)
                        start, held, doc_ids, packed = start + held, 0, [], []
        if packed:
            yield _segment(part, start, doc_ids, packed, encoder.dtype)

    # Texts are put in order before they are encoded: finding the ranges reads the
    # rows twice, and ids would have to be made twice.
    (
        documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(pack, SEGMENT_SCHEMA)
        .write.option("compression", "none")
        .parquet(path)
    )


def _decode_segment(row: dict) -> np.ndarray:
    table = Table(np.frombuffer(row["symbols"], "<u4"), np.frombuffer(row["frequencies"], "<u4"))
    blocks = [
        Block(
            count=b["count"],
            lanes=b["lanes"],
            positions=np.frombuffer(b["positions"], "<i8"),
            states=np.frombuffer(b["states"], "<u8"),
            words=np.frombuffer(b["words"], "<u4"),
            checksum=b["checksum"],
        )
        for b in row["blocks"]
    ]
    return np.concatenate([decode_block(b, table) for b in blocks])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode token-id files: ``doc_id, start, ids``.

    ``start`` counts the ids of all documents before this one; ``ids`` packs
    them as little-endian unsigned 32-bit integers.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids = _decode_segment(row).astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                offsets = np.append(0, ends * 4).astype("<i4")
                packed = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * len(ends), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["start_in_part"], pa.int64()),
                        packed,
                    ],
                    ["part", "doc_id", "start_in_part", "ids"],
                )

    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        segments.groupBy("part")
        .agg(F.sum("n_ids").alias("n_ids"))
        .select("part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("part_start"))
    )
    return (
        segments.mapInArrow(unpack, "part int, doc_id long, start_in_part long, ids binary")
        .join(F.broadcast(offsets), "part")  # one row per written partition
        .select("doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "ids")
    )
