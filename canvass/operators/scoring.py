"""Scoring the quiz app's answer log, game by game.

Answers are judged against the question banks with broadcast joins (the banks
are small and size-checked), then running counters are computed with one
window per game ordered by turn.  The streak needs no second pass: it is the
distance from the last miss, found with a running maximum in the same window.
Games, not players, partition the work, so the shared kiosk account (a tenth
of all events) spreads over its many games.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.config import GAME_MODES, GUESS, GUESS_MAX_POINTS, GUESS_QUESTIONS, HIGHER_LOWER
from canvass.functions.game import (
    grade,
    guess_points,
    guess_reaction,
    higher_lower_points,
    judge_higher_lower,
    streak_tier,
)
from canvass.operators.ranking import running_count_by_key
from canvass.session import write_stage


def _game():
    """A game's events in order: by turn, and those without a turn last, by time."""
    return Window.partitionBy("game_id").orderBy(F.col("turn").asc_nulls_last(), "event_ts", "event_id")


def _running():
    return _game().rowsBetween(Window.unboundedPreceding, Window.currentRow)


# Events that a task of the scorers takes, on average.
EVENTS_PER_TASK = 250_000

# Columns the scorers read.
SCORING_COLUMNS = [
    "event_id", "player_id", "game_id", "mode", "event_type", "turn", "series_id", "anchor_label",
    "compare_label", "said_higher", "question_no", "guess", "event_ts",
]


def distinct_events(events: DataFrame, columns: list | None = None) -> DataFrame:
    """One row per event, keeping ``columns`` (default: all).

    A redelivered event repeats its whole row, so deduplicating whole rows of
    the needed columns (event id included) equals deduplicating by event id,
    and it aggregates on keys only, which is cheaper than keeping the first
    of every other column.
    """
    return (events.select(*columns) if columns else events).distinct()


def answers(events: DataFrame, mode: str) -> DataFrame:
    """Answer events of one mode."""
    return events.where((F.col("event_type") == "answer") & (F.col("mode") == mode))


def by_game(events: DataFrame, columns: list | None = None) -> DataFrame:
    """Distinct events hash-partitioned by game.

    This is the only shuffle of the event log in scoring: the deduplication
    (on whole rows, game id among them), the per-game window and per-game
    aggregates are all satisfied by partitioning on the game id.  A task holds
    its events in memory, so the number of partitions follows the length of the log.
    """
    cols = columns or SCORING_COLUMNS
    needed = math.ceil(events.count() / EVENTS_PER_TASK)
    count = max(needed, events.sparkSession.sparkContext.defaultParallelism)
    return _with_columns(events).select(*cols).repartition(count, "game_id").distinct()


def _with_columns(events: DataFrame) -> DataFrame:
    """Add any scoring column the log lacks, as nulls of the declared type."""
    from canvass.sources.tables import GAME_EVENTS

    types = {f.name: f.dataType for f in GAME_EVENTS.fields}
    missing = [c for c in SCORING_COLUMNS if c not in events.columns]
    return events.select("*", *[F.lit(None).cast(types[c]).alias(c) for c in missing])


def judge_events(events: DataFrame, hl_bank: DataFrame | None, guess_bank: DataFrame | None) -> DataFrame:
    """Every event with its judgement, which depends on no other event.

    An answer is scored when it matches a bank question of its mode.  Columns
    added: scored, correct (Higher-or-Lower), actual, error and guess_points.

    The banks are written out, so that their size is known when the join is planned:
    the planner then sends them to the events instead of shuffling the log.
    """
    keys = ["series_id", "anchor_label", "compare_label"]
    df = _with_columns(events)
    is_answer = F.col("event_type") == "answer"
    if hl_bank is not None:
        hl = hl_bank.select(*keys, "anchor_value", "compare_value", F.lit(True).alias("_in_hl"))
        df = df.join(write_stage(hl, "higher-lower-answers"), keys, "left")
    else:
        df = df.select("*", *[F.lit(None).cast(t).alias(c) for c, t in
                              [("anchor_value", "double"), ("compare_value", "double"), ("_in_hl", "boolean")]])
    if guess_bank is not None:
        gb = guess_bank.select("question_no", F.col("answer").alias("actual"), F.lit(True).alias("_in_g"))
        df = df.join(write_stage(gb, "guess-answers"), "question_no", "left")
    else:
        df = df.select("*", F.lit(None).cast("double").alias("actual"), F.lit(None).cast("boolean").alias("_in_g"))
    is_hl, is_guess = F.col("mode") == HIGHER_LOWER, F.col("mode") == GUESS
    scored = is_answer & ((is_hl & F.coalesce("_in_hl", F.lit(False))) | (is_guess & F.coalesce("_in_g", F.lit(False))))
    correct = judge_higher_lower(F.col("said_higher"), F.col("anchor_value"), F.col("compare_value"))
    error = F.abs(F.col("guess").cast("double") - F.col("actual"))
    return df.select(
        *[c for c in df.columns if c not in ("_in_hl", "_in_g")],
        scored.alias("scored"),
        F.when(scored & is_hl, correct).alias("correct"),
        F.when(scored & is_guess, error).alias("error"),
        F.when(scored & is_guess, guess_points(error)).alias("guess_points"),
    )


def score_events(events: DataFrame, hl_bank: DataFrame | None, guess_bank: DataFrame | None) -> DataFrame:
    """Every event of every game with its judgement and running counters.

    Unscored events (starts, unmatched answers) pass through and change no
    counter.  Columns added: scored, correct (Higher-or-Lower), actual, error,
    points, streak, score, best_streak, answered.
    """
    df = judge_events(events, hl_bank, guess_bank)
    is_hl = F.col("mode") == HIGHER_LOWER
    success = F.when(is_hl, F.col("correct")).otherwise(F.col("guess_points") >= 50)
    running = _running()
    df = df.withColumn("answered", F.count_if("scored").over(running))
    last_miss = F.max(F.when(F.col("scored") & ~success, F.col("answered"))).over(running)
    df = df.withColumn(
        "streak",
        F.when(F.col("scored") & success, F.col("answered") - F.coalesce(last_miss, F.lit(0))).otherwise(0).cast("long"),
    )
    points = F.when(is_hl, higher_lower_points(F.col("correct"), F.col("streak"))).otherwise(F.col("guess_points"))
    df = df.withColumn("points", F.when(F.col("scored"), points).otherwise(0).cast("long"))
    return df.select(
        "*",
        F.sum("points").over(running).alias("score"),
        F.coalesce(F.max(F.when(F.col("scored"), F.col("streak"))).over(running), F.lit(0)).alias("best_streak"),
    ).drop("guess_points")


def score_higher_lower(events: DataFrame, bank: DataFrame) -> DataFrame:
    """Judge and score every Higher-or-Lower answer matching a bank question."""
    scored = score_events(by_game(answers(events, HIGHER_LOWER)), bank, None)
    return scored.where("scored").select(
        "game_id", "player_id", "turn", "correct", "points", "streak", "score", "best_streak", "answered",
        streak_tier(F.col("streak")).alias("tier"), "series_id", "anchor_label", "compare_label",
    )


def score_guesses(events: DataFrame, bank: DataFrame) -> DataFrame:
    """Score every Guess-the-Number answer by its distance from the true share."""
    scored = score_events(by_game(answers(events, GUESS)), None, bank)
    return scored.where("scored").select(
        "game_id", "player_id", "turn", "question_no", "actual", "error", "points",
        guess_reaction(F.col("points")).alias("reaction"), "streak", "score", "best_streak", "answered", "guess",
    )


def game_summaries(scored: DataFrame, with_times: bool = False) -> DataFrame:
    """Final score, answers, last and best streak of every game; grades for guess games.

    ``scored`` is the output of ``score_events``: every event of every game,
    so games without a scored answer are kept with zeros.  It is partitioned
    by game already, so this aggregation needs no shuffle.  ``with_times``
    adds the game's first and last event time.
    """
    times = [F.min("event_ts").alias("first_seen"), F.max("event_ts").alias("last_seen")] if with_times else []
    totals = scored.groupBy("game_id").agg(
        *times,
        F.min("player_id").alias("player_id"),
        F.min("mode").alias("mode"),
        F.count_if("scored").alias("answers"),
        F.sum("points").alias("score"),
        F.max_by(F.when(F.col("scored"), F.col("streak")), F.when(F.col("scored"), F.col("answered"))).alias("last_streak"),
        F.max("best_streak").alias("best_streak"),
    )
    zero = F.lit(0).cast("long")
    n = F.col("answers")
    score = F.col("score")
    is_guess = F.col("mode") == GUESS
    avg = F.when(is_guess, F.try_divide(score, F.when(n > 0, n)))
    return totals.select(
        "game_id", "player_id", "mode",
        n.alias("answers"), score.alias("score"),
        F.coalesce("last_streak", zero).alias("last_streak"),
        F.coalesce("best_streak", zero).alias("best_streak"),
        F.when(is_guess, F.lit(GUESS_QUESTIONS * GUESS_MAX_POINTS).cast("long")).alias("max_score"),
        avg.cast("double").alias("avg_points"),
        F.when(is_guess & (n >= GUESS_QUESTIONS), grade(avg)).alias("grade"),
        *(["first_seen", "last_seen"] if with_times else []),
    )


def question_accuracy(hl_scored: DataFrame) -> DataFrame:
    from canvass.functions import pct

    return (
        hl_scored.groupBy("series_id", "anchor_label", "compare_label")
        .agg(F.count("*").alias("answers"), F.count_if("correct").alias("correct"))
        .withColumn("pct", pct("correct", "answers"))
    )


def guess_errors(events: DataFrame, bank: DataFrame) -> DataFrame:
    """How far guesses are off, per question; the order of a game's answers plays no part."""
    guesses = distinct_events(_with_columns(answers(events, GUESS)), SCORING_COLUMNS)
    with_guess = F.col("guess").isNotNull()
    return judge_events(guesses, None, bank).where("scored").groupBy("question_no").agg(
        F.first("actual", ignorenulls=True).alias("actual"),
        F.count_if(with_guess).alias("answers"),
        F.avg(F.when(with_guess, F.col("error"))).alias("mean_error"),
        F.avg(F.when(with_guess, F.col("guess_points"))).alias("mean_points"),
        F.count_if(with_guess & (F.col("guess_points") == 100)).alias("bullseyes"),
    )


def leaderboard(summaries: DataFrame, k: int = 10, modes: list = GAME_MODES) -> DataFrame:
    """The ``k`` best players per mode by best game score, ties by player id.

    Per-player bests aggregate map-side and are written once; each mode's
    top ``k`` is then a distributed top-k over that table (every task keeps
    its best ``k``), never a window over all players of a mode.
    """
    best = write_stage(
        summaries.where(F.col("answers") >= 1)
        .groupBy("mode", "player_id")
        .agg(F.max("score").alias("best_score"), F.count("*").alias("games")),
        "player-bests",
    )
    order = [F.col("best_score").desc(), F.col("player_id").asc()]
    tops = [best.where(F.col("mode") == m).orderBy(*order).limit(k) for m in modes]
    top = tops[0]
    for t in tops[1:]:
        top = top.unionByName(t)
    return top.select(
        "mode",
        F.row_number().over(Window.partitionBy("mode").orderBy(*order)).cast("int").alias("rank"),
        "player_id", "best_score", "games",
    )


def player_stats(summaries: DataFrame) -> DataFrame:
    """Career statistics per player from game summaries that carry event times."""
    careers = summaries.groupBy("player_id").agg(
        F.count_if(F.col("mode") == HIGHER_LOWER).alias("hl_games"),
        F.count_if(F.col("mode") == GUESS).alias("guess_games"),
        F.sum("answers").alias("answers"),
        F.max(F.when(F.col("mode") == HIGHER_LOWER, F.col("score"))).alias("best_hl_score"),
        F.max(F.when(F.col("mode") == GUESS, F.col("score"))).alias("best_guess_score"),
        F.max("best_streak").alias("best_streak"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return careers.select(
        "player_id", "hl_games", "guess_games", "answers", "best_hl_score", "best_guess_score",
        F.coalesce("best_streak", F.lit(0).cast("long")).alias("best_streak"), "first_seen", "last_seen",
    )


def score_quantiles(summaries: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate score quantiles per mode (rank error about 1/accuracy of the games)."""
    qs = list(quantiles)
    return (
        summaries.where(F.col("answers") >= 1)
        .groupBy("mode")
        .agg(F.percentile_approx("score", qs, accuracy).alias("_scores"))
        .select("mode", F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]), "_scores")).alias("_q"))
        .select("mode", F.col("_q.0").cast("double").alias("quantile"), F.col("_q._scores").alias("score"))
    )


def number_games(events: DataFrame) -> DataFrame:
    """Each event with the number of its player's game, counted from start events.

    Picking a mode or replaying starts a new game and resets every counter;
    ``game_no`` is how many start events the player has up to and including
    this event, in event time (ties by event id), so events before a player's
    first start get 0.  The shared kiosk account's long history is split
    across tasks rather than numbered in one.
    """
    distinct = distinct_events(events, ["event_id", "player_id", "game_id", "mode", "event_type", "event_ts"])
    return running_count_by_key(
        distinct, "player_id", [F.col("event_ts"), F.col("event_id")], F.col("event_type") == "start", "game_no"
    )


def deal_deck(events: DataFrame, bank: DataFrame, seed: int) -> DataFrame:
    """Question dealt at each turn of each Higher-or-Lower game.

    Turn ``t`` of any game gets entry ``t mod N`` of the bank permutation for
    pass ``t div N``.  A pass's permutation orders the bank by an MD5 of the
    seed, the pass and the question, so it depends on nothing else.  Only the
    passes that occur are dealt, each as N rows.
    """
    keys = ["series_id", "anchor_label", "compare_label"]
    # The bank is a few hundred questions (pairs of survey groups), so
    # numbering it in one window is cheap; it does not grow with the log.
    numbered = bank.select(*keys).withColumn(
        "_q", F.row_number().over(Window.orderBy(*keys)) - 1
    )
    n = numbered.count()
    size = F.nullif(F.lit(n), F.lit(0))  # without questions no turn has a place in the deck
    turns = (
        answers(events, HIGHER_LOWER).where(F.col("turn").isNotNull())
        .select("game_id", "turn").distinct()
        .withColumn("_pass", F.floor(F.col("turn") / size))
        .withColumn("_slot", F.pmod(F.col("turn"), size))
    )
    passes = turns.select("_pass").distinct().select("_pass", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_q"))
    shuffle_key = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("_pass").cast("string"), *[F.col(k) for k in keys]))
    deck = passes.join(numbered, "_q").withColumn(
        "_slot",
        (F.row_number().over(Window.partitionBy("_pass").orderBy(shuffle_key, *keys)) - 1).cast("long"),
    )
    # Every game has a turn 0, so the deck's keys are hot.  Written out, its size
    # is known, and the planner sends the deck to the turns, not the reverse.
    return turns.join(write_stage(deck, "deck"), ["_pass", "_slot"]).select("game_id", "turn", *keys)


def deal_guesses(events: DataFrame, questions: DataFrame) -> DataFrame:
    """Question asked at each turn of each guess game: in order of number, over and over.

    ``questions`` has the fixed list of guess questions, one row each.
    """
    turns = answers(events, GUESS).where(F.col("turn").isNotNull()).select("game_id", "turn").distinct()
    number = (F.pmod(F.col("turn"), F.lit(GUESS_QUESTIONS)) + 1).cast("int")
    return turns.withColumn("question_no", number).join(F.broadcast(questions), "question_no").select(
        "game_id", "turn", "question_no", "answer", "highlight"
    )
