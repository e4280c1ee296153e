"""Document fingerprints by SimHash, and the search for near ones.

Each word's hash votes on every bit of the fingerprint, for 1 or against it, with
a weight that grows with the word's length (short words are common and say
little).  Texts that share most of their words agree on most bits.

The votes for two bits are counted in the halves of one 64-bit sum, so that a
fingerprint takes plain sums only.

To find fingerprints that differ in at most ``radius`` bits, the fingerprint is
cut into so many blocks that two near ones differ in at most one bit of at least
one block.  There is a table for each block; a fingerprint is looked up there by
its own block and by each that differs from it in one bit.

Defined cases: a null text counts as empty; a text without words has the
fingerprint 0; words are parted by ASCII white space; equal texts have equal
fingerprints; ``key`` columns must be unique.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.llm.common import merged_join, text_or_empty, with_running_totals
from canvass.session import write_stage

#: Seeds of the word hashes; each gives 64 bits of the fingerprint.
SEEDS = [17, 71]
BITS = 64 * len(SEEDS)

_HALVES = 0x0000000100000001
_LOW_HALF = 0xFFFFFFFF

#: Bits in which near documents may differ.  Of the pairs of different texts with a
#: Jaccard similarity of at least 0.8 on word five-grams, over 0.9 lie within it.
RADIUS = 15


def _weight(word: Column) -> Column:
    return F.greatest(F.least(F.length(word), F.lit(12)) - 3, F.lit(1)).cast("long")


def fingerprints(texts: DataFrame, key: list[str], text: str = "text") -> DataFrame:
    """The ``key`` columns and ``bits``, two 64-bit numbers, for each row."""
    spaced = F.translate(text_or_empty(text), "\t\n\x0b\x0c\r", "     ")
    words = texts.select(*key, F.explode(F.split(spaced, " ")).alias("_word"))
    weight = F.when(F.col("_word") == "", F.lit(0)).otherwise(_weight(F.col("_word"))).cast("long")
    hashed = words.select(
        *key, weight.alias("_weight"), *[F.xxhash64(F.lit(seed), "_word").alias(f"_hash{i}") for i, seed in enumerate(SEEDS)]
    )
    votes = [
        F.sum(F.shiftrightunsigned(f"_hash{i}", k).bitwiseAND(F.lit(_HALVES)) * F.col("_weight")).alias(f"_votes{i}_{k}")
        for i in range(len(SEEDS))
        for k in range(32)
    ]
    counted = hashed.groupBy(*key).agg(F.sum("_weight").alias("_all"), *votes)

    def bits(i: int) -> Column:
        value = F.lit(0).cast("long")
        for k in range(32):
            sums = F.col(f"_votes{i}_{k}")
            for count, place in ((sums.bitwiseAND(F.lit(_LOW_HALF)), k), (F.shiftrightunsigned(sums, 32), k + 32)):
                value = value.bitwiseOR(F.shiftleft((2 * count > F.col("_all")).cast("long"), place))
        return value

    return counted.select(*key, F.array(*[bits(i) for i in range(len(SEEDS))]).alias("bits"))


def differing_bits(a: Column, b: Column) -> Column:
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(len(SEEDS))), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """From 0 (nothing in common) to 1: the cosine that the differing bits stand for."""
    return F.greatest(F.cos(differing_bits(a, b) * (math.pi / BITS)), F.lit(0.0))


def as_text(bits: Column) -> Column:
    return F.lower(F.concat(*[F.lpad(F.hex(bits[i]), 16, "0") for i in range(len(SEEDS))]))


def find_near(queries: DataFrame, known: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs ``bits, near_bits`` of a query and a known fingerprint within the radius.

    Both tables have ``bits``; equal fingerprints are looked up once.
    """
    tables = radius // 2 + 1
    edges = [BITS * table // tables for table in range(tables + 1)]

    def block(bits: Column, table: int) -> Column:
        """The table's bits as one number."""
        (word, low), width = divmod(edges[table], 64), edges[table + 1] - edges[table]
        value = F.shiftrightunsigned(bits[word], low)
        if low + width > 64:  # it reaches over two numbers
            value = value.bitwiseOR(F.shiftleft(bits[word + 1], 64 - low))
        return value if width == 64 else value.bitwiseAND(F.lit((1 << width) - 1))

    def flipped(value: Column, table: int) -> Column:
        places = F.sequence(F.lit(0), F.lit(edges[table + 1] - edges[table] - 1))
        return F.transform(places, lambda place: value.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), place)))

    def entries(rows: DataFrame, name: str, looked_up: bool) -> DataFrame:
        def of(table: int) -> Column:
            own = block(F.col(name), table)
            values = F.concat(F.array(own), flipped(own, table)) if looked_up else F.array(own)
            return F.transform(values, lambda value: F.struct(F.lit(table).alias("table"), value.alias("block")))

        return rows.select(F.col("bits").alias(name)).distinct().select(name, F.inline(F.concat(*map(of, range(tables)))))

    a, b = F.col("bits"), F.col("near_bits")
    # A pair that meets in several tables counts in the first of them.
    first = F.coalesce(*[F.when(F.bit_count(block(a, t).bitwiseXOR(block(b, t))) <= 1, F.lit(t)) for t in range(tables)])
    # A looked-up fingerprint has over a hundred entries, which the planner does not foresee:
    # it would take their table for a small one and send it whole to every executor.
    looked_up = entries(queries, "bits", True).hint("merge")
    met = looked_up.join(entries(known, "near_bits", False), ["table", "block"])
    return met.where((differing_bits(a, b) <= radius) & (first == F.col("table"))).select("bits", "near_bits")


def with_next(documents: DataFrame) -> DataFrame:
    """``doc_id, n_chars, next_id``: the document that follows by ``doc_id``; the first follows the last."""
    sized = documents.select("doc_id", F.length(text_or_empty()).cast("long").alias("n_chars"))
    placed = write_stage(with_running_totals(sized, ["doc_id"], "n_chars").select("doc_id", "n_chars", "position"), "places")
    rows = F.lit(max(placed.count(), 1))
    following = placed.select(F.col("doc_id").alias("next_id"), F.pmod(F.col("position") - 1, rows).alias("position"))
    return merged_join(placed, following, "position").drop("position")


def edited_texts(documents: DataFrame, chain: DataFrame) -> DataFrame:
    """``doc_id, text, edited``: the last half of each text gives way to the start of the next document."""
    half = F.floor(F.col("n_chars") / 2).cast("int")
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    needs = chain.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("to_id"), half.alias("half"))
    borrowed = merged_join(texts, needs, "doc_id").select(
        F.col("to_id").alias("doc_id"), "half", F.expr("substring(text, 1, half)").alias("borrowed")
    )
    return merged_join(texts, borrowed, "doc_id").select(
        "doc_id", "text", F.expr("concat(substring(text, 1, char_length(text) - half), borrowed)").alias("edited")
    )
