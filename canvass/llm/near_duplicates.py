"""Near-duplicate documents: a Jaccard join on word n-grams with MinHash banding.

Two texts are linked when the sets of their word five-grams have a Jaccard
similarity of at least 0.8; linked texts, and those linked to them in turn, form
a class.

1. Every text becomes a MinHash signature, cut into bands of ``ROWS_PER_BAND``
   values.  ``bands_for`` gives the number of bands with which a pair at the
   threshold shares one with the target probability.  Texts with equal n-gram
   sets are copies and go on as one.
2. Texts that share a band meet in a bucket.  Each is compared with the bucket's
   first text only, on the full n-gram sets, so a bucket of any size gives as many
   pairs as it has texts.
3. Buckets whose texts are not all in one class by then may hide a link; there,
   all n-gram sets are compared.
4. If asked for, all n-gram sets of each settled class are compared, to count the
   links of each.

A bucket or class in which all sets are compared is dealt into parts, and every two
parts are compared in a task of their own.  A task returns counts, or links that
join up what is similar (fewer than it has sets), never all similar pairs.

Defined cases: words are what white space separates, in lower case; a text of
fewer than five words is one n-gram; texts without words, null texts included,
are copies of each other; rows that repeat a ``doc_id`` share one answer when
their texts are equal; an empty table gives no rows.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.llm.common import text_or_empty
from canvass.session import write_stage

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.995
ROWS_PER_BAND = 10

#: About how many n-gram sets, and n-grams in them, a part of a class has.
PART_SETS = 256
PART_GRAMS = 1 << 20

#: N-grams of a text that are hashed at a time, or of two parts that are compared at a time.
_GRAMS_AT_ONCE = 4096


def bands_for(similarity: float, recall: float, rows: int) -> int:
    """Bands needed so that a pair of this similarity shares one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of a well-known integer hash)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ngram_hashes(text: str) -> np.ndarray:
    """The text's set of n-grams, as sorted 64-bit hashes."""
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, text.lower().split()), dtype=np.uint64)
    if not len(words):
        return words
    size = min(NGRAM, len(words))
    grams = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for at in range(size):
        grams = _mixed(grams + words[at : at + len(grams)])
    return np.unique(grams)


@functools.lru_cache(maxsize=4)
def _factors(bands: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    draw = np.random.default_rng(11)
    hashes = bands * ROWS_PER_BAND
    return (
        draw.integers(0, 1 << 32, hashes, dtype=np.uint32),
        draw.integers(0, 1 << 31, hashes, dtype=np.uint32) * np.uint32(2) + np.uint32(1),
        draw.integers(0, 1 << 63, (bands, ROWS_PER_BAND), dtype=np.uint64) * np.uint64(2) + np.uint64(1),
    )


def signature(grams: np.ndarray, bands: int) -> np.ndarray:
    """One key per band of the MinHash signature (none for an empty set)."""
    if not len(grams):
        return np.empty(0, np.int64)
    flips, factors, joins = _factors(bands)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(flips), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(short), _GRAMS_AT_ONCE):
        some = short[at : at + _GRAMS_AT_ONCE]
        np.minimum(lowest, ((some[:, None] ^ flips) * factors).min(axis=0), out=lowest)
    return _mixed((lowest.reshape(joins.shape) * joins).sum(axis=1, dtype=np.uint64)).view(np.int64)


def sketch(documents: DataFrame, bands: int) -> DataFrame:
    """``doc_id, copy_key`` (equal for equal n-gram sets), ``n_grams`` and ``bands`` of each document."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (ngram_hashes(text.as_py()) for text in batch.column("text"))
            made = [(hashlib.blake2b(grams.tobytes(), digest_size=16).digest(), len(grams), signature(grams, bands)) for grams in sets]
            keys, counts, sketches = zip(*made, strict=True) if made else ((), (), ())
            columns = [pa.array(keys, pa.binary()), pa.array(counts, pa.int32()), pa.array(sketches, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "copy_key", "n_grams", "bands"])

    rows = documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return rows.mapInArrow(make, "doc_id long, copy_key binary, n_grams int, bands array<long>")


def ngram_sets(documents: DataFrame) -> DataFrame:
    """``node`` (the ``doc_id``) and ``grams``, its n-gram set."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [ngram_hashes(text.as_py()).view(np.int64) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(grams, pa.list_(pa.int64()))], ["node", "grams"])

    rows = documents.select(F.col("doc_id").cast("long").alias("node"), text_or_empty().alias("text"))
    return rows.mapInArrow(make, "node long, grams array<long>")


def verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose n-gram sets are at least this similar."""
    left = sets.select(F.col("node").alias("a"), F.col("grams").alias("a_grams"))
    right = sets.select(F.col("node").alias("b"), F.col("grams").alias("b_grams"))
    both = F.size(F.array_intersect("a_grams", "b_grams"))
    either = F.size("a_grams") + F.size("b_grams") - both
    return pairs.join(left, "a").join(right, "b").where(both >= F.lit(similarity) * either).select("a", "b")


def connected(links: DataFrame) -> DataFrame:
    """The class of each linked node: ``node, class_id`` (the smallest node it is connected to).

    Each pass points every node, and the class that it pointed to, at the smallest
    class among its neighbours; then pointers are followed one step further.
    """
    edges = links.union(links.select("b", "a")).toDF("node", "near")
    classes = write_stage(edges.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("class_id")), "classes")
    while True:
        near = classes.select(F.col("node").alias("near"), F.col("class_id").alias("near_class"))
        lowest = edges.join(near, "near").groupBy("node").agg(F.min("near_class").alias("offer"))
        offers = write_stage(classes.join(lowest, "node").withColumn("offer", F.least("offer", "class_id")), "offers")
        # A class takes over the smallest offer that any of its nodes has had.
        moves = offers.groupBy("class_id").agg(F.min("offer").alias("moved"))
        changed = moves.where("moved < class_id")
        if changed.isEmpty():
            return classes
        further = moves.select(F.col("class_id").alias("moved"), F.col("moved").alias("moved_on"))
        target = moves.join(further, "moved", "left").select("class_id", F.coalesce("moved_on", "moved").alias("target"))
        classes = write_stage(offers.join(target, "class_id").select("node", F.col("target").alias("class_id")), "classes")


def shared_grams(sets: pa.ListArray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many n-grams each of the ``left`` sets has in common with each of the ``right`` ones."""
    _, grams = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    order = np.argsort(grams, kind="stable")
    rows, grams = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())[order], grams[order]
    shared = np.zeros((len(left), len(right)))
    for at in range(0, int(grams[-1]) + 1, _GRAMS_AT_ONCE):
        low, high = np.searchsorted(grams, (at, at + _GRAMS_AT_ONCE))
        has = np.zeros((len(sets), _GRAMS_AT_ONCE), np.float32)
        has[rows[low:high], grams[low:high] - at] = 1
        shared += has[left] @ has[right].T
    return shared


def in_parts(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Deal the n-gram sets of each ``group`` of ``node``s (with ``n_grams``) into parts.

    Every two parts of a group, and each part by itself, meet under one key
    ``group, low, high``.
    """
    sizes = (
        members.groupBy("group")
        .agg(F.count("*").alias("sets"), F.sum("n_grams").alias("all_grams"))
        .select("group", F.ceil(F.greatest(F.col("sets") / PART_SETS, F.col("all_grams") / PART_GRAMS)).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part")
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    dealt = members.join(sizes, "group").select("group", "node", part, others).join(sets, "node")
    return dealt.select("group", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "node", "grams", "part")


def similar_sets(met: pa.Table, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the one part, rows of the other, and which of them are similar to which."""
    grams, parts = met.column("grams").combine_chunks(), met.column("part").to_numpy()
    left, right = np.flatnonzero(parts == met.column("low")[0].as_py()), np.flatnonzero(parts == met.column("high")[0].as_py())
    if not (len(left) and len(right)):
        return left, right, np.zeros((len(left), len(right)), bool)
    sizes = grams.value_lengths().to_numpy().astype(np.int64)
    both = shared_grams(grams, left, right)
    return left, right, both >= similarity * (sizes[left][:, None] + sizes[right] - both)


def missing_links(placed: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links that join the classes within each bucket of ``bucket, node, n_grams, class_id``."""

    def join_up(met: pa.Table) -> pa.Table:
        left, right, similar = similar_sets(met, similarity)
        linked = np.eye(met.num_rows, dtype=bool)
        linked[np.ix_(left, right)] |= similar
        linked |= linked.T
        lowest, before = np.arange(met.num_rows), None
        while before is None or (lowest != before).any():
            before, lowest = lowest, np.where(linked, lowest, met.num_rows).min(axis=1)
        nodes = met.column("node").to_numpy()
        return pa.table({"a": nodes, "b": nodes[lowest]}).filter(pa.array(nodes != nodes[lowest]))

    mixed = (
        placed.groupBy("bucket")
        .agg(F.min("class_id").alias("low"), F.max("class_id").alias("high"), F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members"))
        .where("low < high")
        .groupBy("size", "members")  # near copies share many bands, which then hold the same texts
        .agg(F.min("bucket").alias("bucket"))
    )
    members = placed.join(mixed.select("bucket"), "bucket").select(F.col("bucket").alias("group"), "node", "n_grams")
    return in_parts(write_stage(members, "mixed"), sets).groupBy("group", "low", "high").applyInArrow(join_up, "a long, b long")


def count_links(classes: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``node, links``: the other n-gram sets in each node's class that are at least this similar to its own.

    ``classes`` has ``node, n_grams, class_id``.
    """

    def count(met: pa.Table) -> pa.Table:
        left, right, similar = similar_sets(met, similarity)
        links = np.zeros(met.num_rows, np.int64)
        links[left] += similar.sum(axis=1)
        if met.column("low")[0] == met.column("high")[0]:
            links -= 1  # each set is similar to itself
        else:
            links[right] += similar.sum(axis=0)
        return pa.table({"node": met.column("node"), "links": links})

    members = write_stage(classes.withColumnRenamed("class_id", "group"), "classes")
    sizes = members.groupBy("group").agg(F.count("*").alias("sets"))
    members = members.join(sizes, "group")
    counted = in_parts(members.where("sets > 2"), sets).groupBy("group", "low", "high").applyInArrow(count, "node long, links long")
    pairs = members.where("sets = 2").select("node", F.lit(1).cast("long").alias("links"))  # linked to each other
    return counted.groupBy("node").agg(F.sum("links").alias("links")).union(pairs)


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, with_links: bool = False) -> DataFrame:
    """The class of each document: ``doc_id, class_id, copies`` and, if asked for, ``links``.

    ``class_id`` is the smallest ``doc_id`` of the class, ``copies`` the number of
    documents with the same n-gram set, and ``links`` the number of other n-gram
    sets in the class that are similar to this one.
    """
    bands = bands_for(similarity, recall, ROWS_PER_BAND)
    sketches = write_stage(sketch(documents, bands), "sketches")
    copies = write_stage(
        sketches.groupBy("copy_key").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("n_grams").alias("n_grams"), F.first("bands").alias("bands")
        ),
        "copies",
    )
    members = copies.select("node", "n_grams", F.explode("bands").alias("bucket"))
    heads = members.groupBy("bucket").agg(F.min("node").alias("head"), F.count("*").alias("size")).where("size > 1")
    met = write_stage(members.join(heads.drop("size"), "bucket"), "buckets")

    candidates = met.select("node").distinct().withColumnRenamed("node", "doc_id")
    sets = write_stage(ngram_sets(documents.select("doc_id", "text").join(candidates, "doc_id", "left_semi")), "ngrams")
    sets = sets.dropDuplicates(["node"])

    first = met.where("node != head").select(F.col("node").alias("a"), F.col("head").alias("b")).distinct()
    links = write_stage(verified(first, sets, similarity), "links")
    classes = connected(links)

    placed = met.select("bucket", "node", "n_grams").join(classes, "node", "left")
    placed = write_stage(placed.withColumn("class_id", F.coalesce("class_id", "node")), "placed")
    more = write_stage(missing_links(placed, sets, similarity), "links")
    if not more.isEmpty():
        classes = connected(write_stage(links.union(more).distinct(), "links"))

    settled = copies.select("copy_key", "node", "n_grams", "copies").join(classes, "node", "left")
    settled = settled.select("copy_key", "node", F.coalesce("class_id", "node").alias("class_id"), "copies")
    if with_links:
        counts = count_links(classes.join(copies.select("node", "n_grams"), "node"), sets, similarity)
        settled = settled.join(counts, "node", "left").withColumn("links", F.coalesce("links", F.lit(0).cast("long")))
    return sketches.select("doc_id", "copy_key").join(write_stage(settled.drop("node"), "settled"), "copy_key").drop("copy_key")
