"""Live game scores from the answer stream.

Answers are judged by a join with the question bank and the point rules, and land in a
table on disk, once each, in buckets by game.  After each micro-batch the games that it
touched are scored anew from their landed answers, in turn order (answers without a turn
come last, by time).  So a late answer takes its place among those scored before, a turn
that never arrives holds nothing back, and the stream keeps no state that grows with the
games played.  The scores are a table of current rows too, one per game.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canvass.config import GUESS, GUESS_MAX_POINTS, GUESS_QUESTIONS, HIGHER_LOWER, HL_POINTS_PER_STREAK, HL_STREAK_CAP
from canvass.functions.game import grade, guess_points, judge_higher_lower
from canvass.sources.tables import GAME_EVENTS
from canvass.streaming.current import CurrentTable
from canvass.streaming.source import read_stream, run_available

def _schema(**fields: str) -> T.StructType:
    schema = T.StructType()
    for name, kind in fields.items():
        schema.add(name, kind)
    return schema


_ANSWERS = _schema(
    event_id="long", event_ts="timestamp", game_id="long", player_id="long", mode="string", event_type="string",
    turn="long", matched="boolean", success="boolean", points="long",
)
#: ``events`` counts the landed events of a game; more of them make a newer score.
_SCORES = _schema(
    game_id="long", events="long", player_id="long", mode="string", answers="long", score="long", streak="long",
    best_streak="long",
)


def _long(x) -> Column:
    return (x if isinstance(x, Column) else F.lit(x)).cast("long")


def fold_answers(answers: Column, mode: str) -> Column:
    """Counters after applying all answers in order."""
    start = F.struct(
        _long(0).alias("answers"), _long(0).alias("score"),
        _long(0).alias("streak"), _long(0).alias("best"),
    )

    def step(acc, x):
        streak = F.when(x["success"], acc["streak"] + 1).otherwise(0)
        if mode == HIGHER_LOWER:
            points = F.when(x["success"], F.lit(HL_POINTS_PER_STREAK) * F.least(streak, F.lit(HL_STREAK_CAP))).otherwise(0)
        else:
            points = x["points"]
        scored = x["matched"]
        return F.struct(
            _long(F.when(scored, acc["answers"] + 1).otherwise(acc["answers"])).alias("answers"),
            _long(F.when(scored, acc["score"] + points).otherwise(acc["score"])).alias("score"),
            _long(F.when(scored, streak).otherwise(acc["streak"])).alias("streak"),
            _long(F.when(scored, F.greatest(acc["best"], streak)).otherwise(acc["best"])).alias("best"),
        )

    return F.aggregate(F.array_sort(answers), start, step)


def judged_answers(events: DataFrame, mode: str, bank: DataFrame) -> DataFrame:
    """Events of one mode with ``matched``, ``success`` and (for guesses) ``points``."""
    events = events.where(F.col("mode") == mode)
    if mode == HIGHER_LOWER:
        keys = ["series_id", "anchor_label", "compare_label"]
        joined = events.join(
            bank.select(*keys, "anchor_value", "compare_value", F.lit(True).alias("matched")),
            keys, "left",
        )
        success = judge_higher_lower(F.col("said_higher"), F.col("anchor_value"), F.col("compare_value"))
        points = F.lit(None).cast("long")
    else:
        joined = events.join(
            bank.select("question_no", F.col("answer").alias("actual"), F.lit(True).alias("matched")),
            "question_no", "left",
        )
        points = guess_points(F.abs(F.col("guess").cast("double") - F.col("actual")))
        success = points >= 50
    return joined.select(
        "game_id", "player_id", "mode", "event_type", "turn", "event_ts", "event_id",
        F.coalesce("matched", F.lit(False)).alias("matched"), F.coalesce(success, F.lit(False)).alias("success"),
        points.cast("long").alias("points"),
    )


def score_games(judged: DataFrame, mode: str) -> DataFrame:
    """The score of each game from all its judged events."""
    answer = F.when(
        F.col("event_type") == "answer",
        F.struct(
            F.col("turn").isNull().alias("unplaced"), "turn", "event_ts", "event_id", "matched", "success", "points"
        ),
    )
    games = judged.groupBy("game_id").agg(
        F.count("*").alias("events"), F.min("player_id").alias("player_id"), F.min("mode").alias("mode"),
        F.collect_list(answer).alias("_answers"),
    )
    folded = games.select("game_id", "events", "player_id", "mode", fold_answers(F.col("_answers"), mode).alias("_s"))
    return folded.select(
        "game_id", "events", "player_id", "mode", "_s.answers", "_s.score", "_s.streak", F.col("_s.best").alias("best_streak")
    )


def run_live_scores(
    spark: SparkSession, source: str, mode: str, bank: DataFrame, sink: str, checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the events at ``source`` into tables of answers and scores under ``sink``; returns the scores."""
    answers = CurrentTable(spark, f"{sink}/answers", _ANSWERS, key="event_id", order="event_ts", bucket_by="game_id")
    scores = CurrentTable(spark, f"{sink}/scores", _SCORES, key="game_id", order="events")

    def score(batch: DataFrame, number: int) -> None:
        touched = answers.upsert(judged_answers(batch, mode, bank))
        games = batch.where(F.col("mode") == mode).select(F.col("game_id").alias("_game")).distinct()
        landed = answers.read(touched).join(games, F.col("game_id").eqNullSafe(F.col("_game")), "left_semi")
        scores.upsert(score_games(landed, mode))

    events = read_stream(spark, source, GAME_EVENTS, files_per_batch)
    run_available(events.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint))
    return scores.read()


def higher_lower_view(games: DataFrame) -> DataFrame:
    return games.select(
        "game_id", "player_id", "score", "streak", "best_streak", F.col("answers").alias("answered")
    )


def guess_view(games: DataFrame) -> DataFrame:
    avg = F.try_divide(F.col("score"), F.when(F.col("answers") > 0, F.col("answers"))).cast("double")
    return games.select(
        "game_id", "player_id", "mode", "answers", "score", F.col("streak").alias("last_streak"), "best_streak",
        F.lit(GUESS_QUESTIONS * GUESS_MAX_POINTS).cast("long").alias("max_score"),
        avg.alias("avg_points"),
        F.when(F.col("answers") >= GUESS_QUESTIONS, grade(avg)).alias("grade"),
    )


MODES = {HIGHER_LOWER: higher_lower_view, GUESS: guess_view}
