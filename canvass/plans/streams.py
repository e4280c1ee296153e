"""Streaming jobs over the game log and the survey submissions.

Each job streams a table from the data folder to completion, keeping its
checkpoint and sink in fresh folders under the session's work folder, and
returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canvass.config import GUESS, HIGHER_LOWER
from canvass.operators import rates
from canvass.plans.dashboard import pct_sql
from canvass.plans.game import EVENTS, SUMMARIES
from canvass.plans.preparation import LATEST
from canvass.plans.sqlparts import clean_sql
from canvass.session import new_folder, write_stage
from canvass.sources.tables import read_table, table_path
from canvass.streaming import events, respondents, scores


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    return new_folder(spark, f"{name}-sink"), new_folder(spark, f"{name}-checkpoint")


def ingest_game_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log into a deduplicated event table."""
    sink, checkpoint = _folders(spark, "game_events")
    return events.ingest(spark, table_path(data_dir, "game_events"), sink, checkpoint)


def _live_scores(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    expanded = read_table(spark, data_dir, "survey_expanded")
    values = rates.all_series_values(expanded)
    bank = rates.higher_lower_bank(None, values=values) if mode == HIGHER_LOWER else rates.guess_bank(expanded, values)
    sink, checkpoint = _folders(spark, f"{mode}-scores")
    games = scores.run_live_scores(
        spark, table_path(data_dir, "game_events"), mode, write_stage(bank, f"{mode}-bank"), sink, checkpoint
    )
    return scores.MODES[mode](games)


def stream_higher_lower_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live Higher-or-Lower score, streak, best streak and answers per game."""
    return _live_scores(spark, data_dir, HIGHER_LOWER)


def stream_guess_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live Guess-the-Number score, streaks and grade per game."""
    return _live_scores(spark, data_dir, GUESS)


def stream_survey_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The respondent table kept current from the submission stream."""
    table, checkpoint = _folders(spark, "respondents")
    return respondents.run_respondent_table(spark, table_path(data_dir, "survey_responses"), table, checkpoint)


def stream_dimension_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live industry distribution over respondents' current submissions."""
    table, checkpoint = _folders(spark, "industry-labels")
    return respondents.run_live_distribution(
        spark, table_path(data_dir, "survey_responses"), "industry", table, checkpoint
    )


# --- SQL stating the results above -------------------------------------------

INGEST_GAME_EVENTS_SQL = EVENTS

STREAM_HIGHER_LOWER_SCORES_SQL = f"""
SELECT game_id, player_id, score, last_streak AS streak, best_streak, answers AS answered
FROM ({SUMMARIES}) WHERE mode = 'higher_lower'
"""

STREAM_GUESS_SCORES_SQL = f"SELECT * FROM ({SUMMARIES}) WHERE mode = 'guess'"

STREAM_SURVEY_SUBMISSIONS_SQL = LATEST

STREAM_DIMENSION_DISTRIBUTION_SQL = f"""
WITH l AS ({LATEST}), d AS (SELECT count(*) AS d FROM l),
c AS (SELECT {clean_sql('industry')} AS label, count(*) AS respondents FROM l
      WHERE {clean_sql('industry')} IS NOT NULL GROUP BY 1)
SELECT label, respondents, {pct_sql('respondents', 'd')} AS pct FROM c, d
"""

# Jobs of this module, by name.
JOBS = [
    "ingest_game_events",
    "stream_higher_lower_scores",
    "stream_guess_scores",
    "stream_survey_submissions",
    "stream_dimension_distribution",
]
