"""Respondents as sets of survey answers: crosstabs, surprising groups and personas.

An *answer* is a label of one survey dimension.  The answers that occur are few and
get a number each; a respondent is the sorted array of the numbers that any of its
rows holds.  One shuffle by respondent builds these arrays, and what follows reads
them without another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.functions import pct
from canvass.operators.respondents import with_recodes
from canvass.session import write_stage

#: Respondents from whom the first profiles are drawn.
START_SAMPLE = 2000


def answer_rows(expanded: DataFrame, dims: list) -> tuple[list[tuple[str, str]], DataFrame]:
    """The answers ``(dimension, label)`` in order of their number, and ``id, rows``: those on each of an id's rows."""
    rows = with_recodes(expanded).select("id", *[F.col(d).cast("string").alias(d) for d in dims])
    entries = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("label")) for d in dims]))
    found = rows.select(entries.alias("_e")).select("_e.*").where(F.col("label").isNotNull()).distinct().collect()
    answers = sorted((r.dimension, r.label) for r in found)
    numbers = []
    for d in dims:
        labels = [label for dimension, label in answers if dimension == d]
        if labels:
            numbers.append(F.array_position(F.lit(labels), F.col(d)).cast("int") + (answers.index((d, labels[0])) - 1))
    held = F.array_compact(F.array(*numbers)) if numbers else F.array().cast("array<int>")
    return answers, rows.groupBy("id").agg(F.collect_set(held).alias("rows"))


def answer_sets(expanded: DataFrame, dims: list) -> tuple[list[tuple[str, str]], DataFrame]:
    """The answers ``(dimension, label)`` in order of their number, and ``id, answers``: those on any of an id's rows."""
    answers, rows = answer_rows(expanded, dims)
    return answers, write_stage(rows.select("id", F.array_sort(F.array_distinct(F.flatten("rows"))).alias("answers")), "answer-sets")


def _count_together(rows: pa.ListArray, size: int) -> np.ndarray:
    """For every two answers, the respondents with a row that holds both.

    Respondents with many rows come first, so that their first, second, third... rows
    give ever shorter bitmaps.
    """
    sizes = rows.value_lengths().to_numpy()
    rank = np.empty(len(sizes), np.int64)
    rank[np.argsort(-sizes, kind="stable")] = np.arange(len(sizes))
    respondent = np.repeat(rank, sizes)
    turn = np.arange(len(respondent)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    held = rows.flatten()
    lengths, answers = held.value_lengths().to_numpy(), held.flatten().to_numpy()
    turn, respondent = np.repeat(turn, lengths), np.repeat(respondent, lengths)
    bitmaps = []
    for n in range(int(sizes.max(initial=0))):
        bits = np.zeros((size, -(-int((sizes > n).sum()) // 64) * 64), bool)
        bits[answers[turn == n], respondent[turn == n]] = True
        bitmaps.append(np.packbits(bits, axis=1).view(np.uint64))
    together = np.zeros((size, size), np.int64)
    for a in range(size if bitmaps else 0):
        both = np.zeros_like(bitmaps[0][a:])
        for some in bitmaps:
            both[:, : some.shape[1]] |= some[a] & some[a:]
        together[a, a:] = np.bitwise_count(both).sum(axis=1, dtype=np.int64)
    return together


def answers_together(expanded: DataFrame, dims: list) -> DataFrame:
    """``row_dim, col_dim, row_label, col_label, respondents``: who has a row with both labels; no zero cells.

    The counts are exact.  A task makes bitmaps of its respondents and hands on one
    count for a pair of answers, where counting rows one by one would move every pair
    on every row.
    """
    answers, rows = answer_rows(expanded, dims)
    size = len(answers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together = sum((_count_together(batch.column("rows"), size) for batch in batches), np.zeros((size, size), np.int64))
        a, b = np.nonzero(together)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(together[a, b])], ["a", "b", "respondents"])

    counts = rows.select("rows").mapInArrow(count, "a long, b long, respondents long").groupBy("a", "b").agg(F.sum("respondents").alias("respondents"))
    names = expanded.sparkSession.createDataFrame([(n, *a) for n, a in enumerate(answers)], "n long, dim string, label string")
    first, second = (names.select(F.col("n").alias(n), F.struct("dim", "label").alias(f"{n}_is")) for n in ("a", "b"))
    pairs = counts.join(first, "a").join(second, "b").where("a_is.dim != b_is.dim")
    both_ways = F.explode(F.array(F.struct(F.col("a_is").alias("row"), F.col("b_is").alias("col")), F.struct(F.col("b_is").alias("row"), F.col("a_is").alias("col"))))
    return pairs.select(both_ways.alias("_p"), "respondents").select(
        F.col("_p.row.dim").alias("row_dim"), F.col("_p.col.dim").alias("col_dim"),
        F.col("_p.row.label").alias("row_label"), F.col("_p.col.label").alias("col_label"), "respondents",
    )


def pair_counts(sets: DataFrame, size: int) -> DataFrame:
    """``a, b, respondents`` for every two of ``size`` answers, ``a <= b``, those that nobody holds together included.

    A task makes a bitmap of its respondents for each answer and counts the bits that
    two of them share, so it hands on one count for a pair, not one row for a
    respondent.  The number ``size`` stands for everyone.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = np.zeros((size + 1, size + 1), np.int64)
        for batch in batches:
            answers, rows = batch.column("answers"), batch.num_rows
            bits = np.zeros((size + 1, -(-rows // 64) * 64), bool)
            bits[answers.flatten().to_numpy(), np.repeat(np.arange(rows), answers.value_lengths().to_numpy())] = True
            bits[size, :rows] = True
            bitmaps = np.packbits(bits, axis=1).view(np.uint64)
            for a in range(size + 1):
                shared[a, a:] += np.bitwise_count(bitmaps[a] & bitmaps[a:]).sum(axis=1, dtype=np.int64)
        a, b = np.triu_indices(size + 1)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(shared[a, b])], ["a", "b", "respondents"])

    counted = sets.select("answers").mapInArrow(count, "a int, b int, respondents long")
    return counted.groupBy("a", "b").agg(F.sum("respondents").alias("respondents"))


def surprising_groups(expanded: DataFrame, dims: list) -> DataFrame:
    """How the holders of each answer (the group) differ from everyone else in each answer to another question.

    ``chi_square`` measures the difference; it is null when either answer is held by
    everyone or by nobody.
    """
    answers, sets = answer_sets(expanded, dims)
    everyone = len(answers)
    counts = write_stage(pair_counts(sets, everyone), "answer-pairs")
    totals = counts.where(F.col("b") == everyone).select(F.col("a").alias("n"), F.col("respondents").alias("total"))
    named = expanded.sparkSession.createDataFrame([(n, *a) for n, a in enumerate(answers)], "n int, dim string, label string").join(totals, "n")
    group = named.select(F.col("n").alias("g"), F.col("dim").alias("group_dim"), F.col("label").alias("group_label"), F.col("total").alias("group_total"))
    answer = named.select(F.col("n").alias("a"), F.col("dim").alias("answer_dim"), F.col("label").alias("answer_label"), F.col("total").alias("answer_total"))
    both_ways = F.array(F.struct(F.col("a").alias("g"), F.col("b").alias("a")), F.struct(F.col("b").alias("g"), F.col("a").alias("a")))
    pairs = counts.where((F.col("a") < F.col("b")) & (F.col("b") < everyone)).select(F.explode(both_ways).alias("_p"), "respondents").select("_p.*", "respondents")
    size = totals.where(F.col("n") == everyone).select(F.col("total").alias("all"))
    rows = pairs.join(group, "g").join(answer, "a").where(F.col("group_dim") != F.col("answer_dim")).crossJoin(F.broadcast(size))  # a single row
    p = F.col("respondents").cast("double")
    q, r = F.col("group_total") - p, F.col("answer_total") - p
    t = F.col("all") - p - q - r
    chi_square = F.try_divide((p + q + r + t) * (p * t - q * r) * (p * t - q * r), (p + q) * (r + t) * (p + r) * (q + t))
    return rows.select(
        "group_dim", "group_label", "answer_dim", "answer_label", "respondents", "group_total",
        pct("respondents", "group_total").alias("group_pct"), pct(r, F.col("all") - F.col("group_total")).alias("rest_pct"),
        chi_square.alias("chi_square"),
    )


def _weight_held(weights: list[float]) -> Column:
    """The sum of the weights of a respondent's answers."""
    return F.aggregate("answers", F.lit(0.0), lambda total, n: total + F.element_at(F.lit(weights), n + 1))


def _distances(profiles: np.ndarray) -> Column:
    """For each profile, the squared distance from a respondent's answers, and the profile's place."""
    away = [F.size("answers") + F.lit(float(p @ p)) - 2 * _weight_held(p.tolist()) for p in profiles]
    return F.array(*[F.named_struct(F.lit("distance"), d, F.lit("persona"), F.lit(n)) for n, d in enumerate(away)])


def _first_profiles(sets: DataFrame, size: int, k: int) -> np.ndarray:
    """Profiles of ``k`` groups among a few respondents; fewer if they do not differ enough."""
    sample = sets.orderBy(F.xxhash64("id"), "id").limit(START_SAMPLE).collect()
    values = np.zeros((len(sample), size))
    for row, respondent in enumerate(sample):
        values[row, respondent.answers] = 1
    draw, profiles = np.random.default_rng(7), values[:1]
    for _ in range(k - 1):  # far ones are likelier to be drawn
        away = ((values[:, None] - profiles) ** 2).sum(axis=2).min(axis=1)
        if not away.any():
            break
        profiles = np.vstack((profiles, values[draw.choice(len(values), p=away / away.sum())]))
    for _ in range(20):
        nearest = ((values**2).sum(axis=1)[:, None] - 2 * values @ profiles.T + (profiles**2).sum(axis=1)).argmin(axis=1)
        profiles = np.array([values[nearest == n].mean(axis=0) if (nearest == n).any() else p for n, p in enumerate(profiles)])
    return profiles


def personas(expanded: DataFrame, dims: list, k: int = 5, unsettled: float = 0.002, passes: int = 100) -> tuple[DataFrame, DataFrame]:
    """Divide respondents into ``k`` personas with similar answers: ``id, persona`` and the profiles.

    Every pass assigns each respondent to the nearest profile and takes the means of
    the answers as new profiles, until at most the share ``unsettled`` would move.
    Passes add up whole numbers, so a rerun gives the same result however the data
    are partitioned.  A persona left without members starts anew from the respondent
    farthest from all profiles; there are fewer than ``k`` only if fewer differ.

    The profiles have a row per persona and answer: ``persona, size, dimension, label,
    share`` (of the members that hold it).  Persona 1 is the largest.
    """
    spark = expanded.sparkSession
    answers, sets = answer_sets(expanded, dims)
    if sets.isEmpty():
        return spark.createDataFrame([], "id long, persona int"), spark.createDataFrame([], "persona int, size long, dimension string, label string, share double")
    size = len(answers)
    profiles, before = _first_profiles(sets, size, k), None
    for _ in range(passes):
        now = F.array_min(_distances(profiles))["persona"]
        moved = now != F.array_min(_distances(before))["persona"] if before is not None else F.lit(True)
        seen = sets.select(now.alias("persona"), moved.alias("moved"), F.explode(F.concat("answers", F.array(F.lit(size)))).alias("n"))
        held, moves = np.zeros((len(profiles), size + 1)), 0  # the last column counts members
        for row in seen.groupBy("persona", "moved", "n").count().collect():
            held[row.persona, row.n] += row["count"]
            moves += row["count"] if row.moved and row.n == size else 0
        members = held[:, size]
        if before is not None and moves <= unsettled * members.sum():
            break
        used = members > 0
        before, profiles = profiles[used], held[used, :size] / members[used][:, None]
        if used.sum() < k:
            nearest = F.array_min(_distances(before))["distance"]
            far = sets.select("id", "answers", nearest.alias("away")).where("away > 1e-9").orderBy(F.desc("away"), "id").first()
            if far:
                profiles, before = np.vstack((profiles, np.isin(np.arange(size), far.answers))), None
    if before is None:
        before = profiles
    # What is returned was assigned by the profiles before; the latest ones are its means.
    assigned = sets.select("id", F.array_min(_distances(before))["persona"].alias("found"))
    assigned = write_stage(assigned, "personas")
    order = assigned.groupBy("found").count().orderBy(F.desc("count"), "found").collect()  # one row per persona
    numbers = spark.createDataFrame([(r.found, n) for n, r in enumerate(order, 1)], "found int, persona int")
    named = assigned.join(F.broadcast(numbers), "found").select("id", "persona")  # one row per persona
    labels = [
        (n, r["count"], *answers[a], float(profiles[r.found, a])) for n, r in enumerate(order, 1) for a in range(size)
    ]
    return named, spark.createDataFrame(labels, "persona int, size long, dimension string, label string, share double")
