"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a target size.  Every document of a source should then be
taken ``target / source size`` times: a whole number of copies and a fraction
left over.  The fractions are rounded in pairs: one document passes mass (its
fraction times its size) to the other until one of the two is integral, in a
direction drawn so that every document keeps its expected number of copies.
Mass is preserved, so a source ends within one document of its target, which
independent draws would not.

Pairs are formed within blocks of documents; each block leaves one fractional
document per source, and those are paired in turn, block of blocks by block of
blocks, until one per source is left, which is rounded by a last draw.

Defined cases: a null text has size 0; documents of size 0 are never taken; a
null source is a source of its own, ordered last; draws depend only on the
seed and the documents, so a run can be repeated; an empty table gives no rows.
"""

from __future__ import annotations

import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.llm.common import text_or_empty, with_running_totals
from canvass.session import write_stage

#: ASCII white space; everything else is part of a word.
WORD = r"[^\x20\x09-\x0D]+"

#: Documents in a block, and blocks whose leftovers are paired together.
BLOCK_ROWS = 20_000

FRACTION_SCHEMA = "doc_id long, source string, block long, size long, copies int, fraction double"


def word_count(column: str = "text") -> Column:
    return F.regexp_count(text_or_empty(column), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], share: float, cap: float) -> DataFrame:
    """Target size of each source: ``source, source_size, target``.

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, null
    last, weigh ``weights``, repeating.  Their targets add up to ``share`` times
    all sizes; none exceeds ``cap`` times its source, and what a capped source
    cannot take is shared out by weight among the others.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_running_totals(
        per_source.withColumn("unnamed", F.col("source").isNull()), ["unnamed", "source"], "source_size"
    )
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("position") % len(weights) + 1).cast("int"))
    ranked = write_stage(
        ranked.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * cap).alias("most")), "sources"
    )
    # Each pass caps the sources that the current rate would overfill; the rate
    # of the others only rises, so a capped source stays capped.
    rate, capped = 0.0, -1
    while True:
        full = F.col("most") <= F.col("weight") * rate
        seen = ranked.agg(
            F.count_if(full).alias("capped"),
            F.sum(F.when(full, F.col("most"))).alias("taken"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
            F.sum("source_size").alias("total"),
        ).first()
        if seen["capped"] == capped or not seen["weight"]:
            break
        capped = seen["capped"]
        rate = ((seen["total"] or 0) * share - (seen["taken"] or 0)) / seen["weight"]
    return ranked.select("source", "source_size", F.least("most", F.col("weight") * rate).alias("target"))


def _draw(seed: int, *parts: object) -> float:
    """A repeatable number in [0, 1) for this pair."""
    return zlib.crc32(":".join(map(str, (seed, *parts))).encode()) / 2**32


def settle_pairs(docs: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Round the fractions of one group; at most one document stays fractional.

    Going through the documents, the one still open is paired with the next.
    With masses ``a = size * fraction``, either the first passes what the second
    can take (or all it has), or the other way round.
    """
    docs = docs.sort_values(["doc_id", "size"], kind="stable").reset_index(drop=True)
    copies, fractions = docs["copies"].to_list(), docs["fraction"].to_list()
    ids, sizes = docs["doc_id"].to_list(), docs["size"].to_list()
    held = None
    for i, share in enumerate(fractions):
        if share <= 0.0:
            continue
        if held is None:
            held = i
            continue
        give = min(sizes[held] * fractions[held], sizes[i] * (1 - share))  # held -> i
        take = min(sizes[held] * (1 - fractions[held]), sizes[i] * share)  # i -> held
        moved = -give if _draw(seed, ids[held], ids[i]) * (give + take) < take else take
        for k, change in ((held, moved), (i, -moved)):
            fractions[k] += change / sizes[k]
        done = [k for k in (held, i) if fractions[k] < 1e-9 or fractions[k] > 1 - 1e-9]
        for k in done:
            copies[k] += round(fractions[k])
            fractions[k] = 0.0
        still = [k for k in (held, i) if k not in done]
        held = still[0] if still else None
    return docs.assign(copies=copies, fraction=fractions)


def round_copies(wanted: DataFrame, rows: int, seed: int) -> DataFrame:
    """Settle ``fraction`` for every row: the reduction tree over blocks."""
    blocks = max(1, -(-rows // BLOCK_ROWS))
    open_rows = wanted.withColumn("block", F.pmod(F.xxhash64("doc_id", "size"), F.lit(blocks)))
    settled = []
    while True:
        level = write_stage(
            open_rows.groupBy("source", "block").applyInPandas(lambda docs: settle_pairs(docs, seed), FRACTION_SCHEMA),
            "rounded",
        )
        settled.append(level.where(F.col("fraction") == 0))
        open_rows = level.where(F.col("fraction") > 0)
        if blocks == 1:
            break
        blocks = -(-blocks // BLOCK_ROWS)
        open_rows = open_rows.withColumn("block", F.pmod(F.col("block"), F.lit(blocks)))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    result = open_rows.withColumn("copies", F.col("copies") + (draw < F.col("fraction")).cast("int"))
    for part in settled:
        result = result.unionByName(part)
    return result


def mix_sources(
    documents: DataFrame, weights: list[int], share: float = 1.5, cap: float = 2.0, seed: int = 7
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, source, size, source_size, target, copies``, where
    ``copies`` is at most ``cap`` rounded up.
    """
    sizes = write_stage(documents.select("doc_id", F.col("source").cast("string"), word_count().alias("size")), "sizes")
    targets = write_stage(source_targets(sizes, weights, share, cap), "targets")
    each = F.when(F.col("size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(cap))).otherwise(0.0)
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    named = targets.withColumnRenamed("source", "_source")
    wanted = (
        sizes.join(named, same_source)
        .withColumn("each", each)
        .select(
            "doc_id",
            "source",
            "size",
            F.floor("each").cast("int").alias("copies"),
            (F.col("each") - F.floor("each")).alias("fraction"),
        )
    )
    rounded = round_copies(wanted, sizes.count(), seed).drop("block", "fraction")
    return rounded.join(named, same_source).drop("_source")


def repeat_documents(documents: DataFrame, mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as ``mixed`` takes it (``doc_id`` unique)."""
    taken = mixed.where("copies > 0").select(F.col("doc_id").alias("_id"), F.col("copies").alias("_times"))
    return (
        documents.join(taken, F.col("doc_id") == F.col("_id"))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times")))
        .select(*documents.columns)
    )
