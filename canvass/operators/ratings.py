"""Difficulty of questions and skill of players, fitted together.

The chance of a correct answer depends on the player's skill less the question's
difficulty.  The ratings are the values that make the answers given most likely, with
a normal prior on each.

A player's answers are first added up per question, so even an account shared by many
people has at most one entry a question.  Each pass over the players finds every
player's best skill for the present difficulties, and adds up by question how the
difficulties should move; only these sums, one per question, meet.  Skills and
difficulties are also moved together to where the prior wants them, which passes
alone would approach slowly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.session import write_stage

QUESTION = ["series_id", "anchor_label", "compare_label"]

#: Passes end when no difficulty moves by more.
SETTLED = 1e-5


def _skills(difficulties: np.ndarray, answered: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Each player's best skill; and by entry the question, the surplus of correct answers and its slope."""
    question, answers, correct = (answered.flatten().field(n).to_numpy() for n in range(3))
    sizes = answered.value_lengths().to_numpy()
    first = np.cumsum(sizes) - sizes
    skills = np.zeros(len(sizes))
    while True:
        chance = 1 / (1 + np.exp(difficulties[question] - np.repeat(skills, sizes)))
        surplus, slope = correct - answers * chance, answers * chance * (1 - chance)
        step = (np.add.reduceat(surplus, first) - skills) / (np.add.reduceat(slope, first) + 1)
        if np.abs(step).max() < 1e-9:
            return skills, question, surplus, slope
        skills += np.clip(step, -1, 1)


def rate_questions_and_players(scored: DataFrame, passes: int = 500) -> DataFrame:
    """``kind, series_id, anchor_label, compare_label, player_id, answers, correct, pct``.

    ``scored`` has a row per scored answer, with the question's columns, ``player_id``
    and ``correct``.  ``pct`` is the chance that an average player answers the
    question correctly, or that the player answers an average question correctly.
    """
    spark = scored.sparkSession
    answers = [F.count("*").alias("answers"), F.count_if("correct").alias("correct")]
    counts = write_stage(scored.groupBy("player_id", *QUESTION).agg(*answers), "answer-counts")
    # The questions are those of the bank, far fewer than players.
    questions = counts.groupBy(*QUESTION).agg(F.sum("answers").alias("answers"), F.sum("correct").alias("correct")).orderBy(*QUESTION).collect()
    numbers = spark.createDataFrame([(*(q[c] for c in QUESTION), n) for n, q in enumerate(questions)], "series_id string, anchor_label string, compare_label string, n int")
    same = [F.col(f"q.{c}").eqNullSafe(F.col(f"c.{c}")) for c in QUESTION]
    entries = counts.alias("c").join(numbers.alias("q"), same).select("player_id", F.struct("n", "answers", "correct").alias("entry"))
    players = write_stage(entries.groupBy("player_id").agg(F.sort_array(F.collect_list("entry")).alias("answered")), "players")

    difficulties = np.zeros(len(questions))
    for _ in range(passes if questions else 0):

        def add_up(batches: Iterator[pa.RecordBatch], difficulties: np.ndarray = difficulties) -> Iterator[pa.RecordBatch]:
            size = len(difficulties)
            sums = np.zeros((2, size + 1))  # the last column: the sum and the number of skills
            for batch in batches:
                if batch.num_rows:
                    skills, question, surplus, slope = _skills(difficulties, batch.column("answered"))
                    sums[:, :size] += [np.bincount(question, weights, size) for weights in (surplus, slope)]
                    sums[:, size] += skills.sum(), len(skills)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), pa.array(sums[0]), pa.array(sums[1])], ["n", "surplus", "slope"])

        added = players.select("answered").mapInArrow(add_up, "n long, surplus double, slope double")
        rows = added.groupBy("n").agg(F.sum("surplus").alias("surplus"), F.sum("slope").alias("slope")).orderBy("n").collect()
        surplus, slope = np.array([r.surplus for r in rows]), np.array([r.slope for r in rows])
        moved = difficulties - np.clip((surplus[:-1] + difficulties) / (slope[:-1] + 1), -1, 1)
        moved -= (surplus[-1] + moved.sum()) / (slope[-1] + len(moved))
        change, difficulties = np.abs(moved - difficulties).max(), moved
        if change < SETTLED:
            break

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            skills = _skills(difficulties, batch.column("answered"))[0] if batch.num_rows else np.empty(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(100 / (1 + np.exp(-skills)))], [*batch.schema.names, "pct"])

    rated = players.mapInArrow(rate, "player_id long, answered array<struct<n: int, answers: long, correct: long>>, pct double")
    zero = F.lit(0).cast("long")
    rated = rated.select(
        F.lit("player").alias("kind"), *[F.lit(None).cast("string").alias(c) for c in QUESTION], "player_id",
        *[F.aggregate(F.col(f"answered.{c}"), zero, lambda total, x: total + x).alias(c) for c in ("answers", "correct")], "pct",
    )
    pct = (100 / (1 + np.exp(difficulties))).tolist()
    asked = [("question", *(q[c] for c in QUESTION), None, q.answers, q.correct, p) for q, p in zip(questions, pct, strict=True)]
    return spark.createDataFrame(asked, rated.schema).union(rated)
