"""Quiz jobs: question banks from the survey, and scoring of the game log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.config import DECK_SEED, HIGHER_LOWER, HL_BOTTLENECKS, HL_ROLES, ORG_SIZE_LEVELS
from canvass.operators import rates, ratings, retention, scoring
from canvass.plans.sqlparts import pct_sql, recodes_sql
from canvass.session import write_stage
from canvass.sources.tables import read_table


def _expanded(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_expanded")


def _raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_events")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events with the columns the scorers read."""
    return scoring.distinct_events(_raw_events(spark, data_dir), scoring.SCORING_COLUMNS)


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of every game series from one scan (the group counts are staged)."""
    return rates.all_series_values(_expanded(spark, data_dir))


def _hl_bank(spark: SparkSession, data_dir: str, values: DataFrame | None = None) -> DataFrame:
    values = values if values is not None else _series(spark, data_dir)
    return rates.higher_lower_bank(None, values=values)


def _guess_bank(spark: SparkSession, data_dir: str, values: DataFrame | None = None) -> DataFrame:
    values = values if values is not None else _series(spark, data_dir)
    return rates.guess_bank(_expanded(spark, data_dir), values=values)


def _one_series_bank(spark: SparkSession, data_dir: str, series: rates.Series) -> DataFrame:
    values = rates.all_series_values(_expanded(spark, data_dir), [series])
    return rates.higher_lower_bank(None, [series], values)


# --- question banks -----------------------------------------------------------

def build_higher_lower_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ordered group pairs of the ten game series, written as the game's bank."""
    return write_stage(_hl_bank(spark, data_dir), "higher_lower_bank")


def hl_growth_by_bottleneck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions on the share expecting growth, between bottleneck groups."""
    return _one_series_bank(spark, data_dir, rates.GROWTH_BY_BOTTLENECK)


def hl_kimball_by_architecture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions on the share modelling the Kimball way, between architecture trends."""
    return _one_series_bank(spark, data_dir, rates.KIMBALL_BY_ARCHITECTURE)


def hl_shrink_by_ai_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions on the share expecting shrinking teams, between AI adoption levels."""
    return _one_series_bank(spark, data_dir, rates.SHRINK_BY_AI_ADOPTION)


def build_guess_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven Guess-the-Number questions, written as the game's bank."""
    return write_stage(_guess_bank(spark, data_dir), "guess_bank")


def reveal_chart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every Higher-or-Lower question's reveal chart."""
    values = rates.all_series_values(_expanded(spark, data_dir), rates.higher_lower_series())
    return rates.reveal_rows(rates.comparison_pairs(values), values)


def reveal_guess_chart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the chart shown after each guess, with the asked group tagged."""
    return rates.guess_reveal_rows(_guess_bank(spark, data_dir))


def number_player_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with the sequence number of its player's game, from start events."""
    return scoring.number_games(_raw_events(spark, data_dir))


def deal_higher_lower_deck(spark: SparkSession, data_dir: str) -> DataFrame:
    """The question dealt at each turn of each Higher-or-Lower game."""
    return scoring.deal_deck(_events(spark, data_dir), _hl_bank(spark, data_dir), DECK_SEED)


def deal_guess_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The question asked at each turn of each Guess-the-Number game."""
    return scoring.deal_guesses(_raw_events(spark, data_dir), rates.guess_answers(spark, _series(spark, data_dir)))



# --- the game's question families and guess questions, one job each ---------

def _family(spark: SparkSession, data_dir: str, prefix: str) -> DataFrame:
    series = [x for x in rates.higher_lower_series() if x.series_id.startswith(prefix)]
    values = rates.all_series_values(_expanded(spark, data_dir), series)
    return rates.higher_lower_bank(None, series, values)


def hl_bottleneck_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions on four bottlenecks' shares, between four roles."""
    return _family(spark, data_dir, "bottleneck_by_role:")


def hl_fires_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions on the firefighting share, between industries."""
    return _family(spark, data_dir, "fires_by_industry")


def hl_adhoc_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions on the ad-hoc modelling share, between industries."""
    return _family(spark, data_dir, "adhoc_by_industry")


def hl_no_orchestration_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions on the share without orchestration, between organisation sizes."""
    return _family(spark, data_dir, "no_orchestration_by_size")


def hl_leadership_by_management(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions on the lack-of-leadership share, between managers and the rest."""
    return _family(spark, data_dir, "leadership_by_management")


def hl_daily_ai_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions on the daily AI share, between industries."""
    return _family(spark, data_dir, "daily_ai_by_industry")


def hl_fires_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions on the firefighting share, between organisation sizes."""
    return _family(spark, data_dir, "fires_by_size")


def _question(spark: SparkSession, data_dir: str, number: int) -> DataFrame:
    return rates.guess_question(_expanded(spark, data_dir), number)


def guess_daily_ai(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share using AI daily, with the five usage levels."""
    return _question(spark, data_dir, 1)


def guess_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of firefighting teams, with the share by industry."""
    return _question(spark, data_dir, 2)


def guess_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share naming legacy systems their bottleneck, with the top seven bottlenecks."""
    return _question(spark, data_dir, 3)


def guess_enterprise_no_orchestration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the largest organisations without orchestration, by size."""
    return _question(spark, data_dir, 4)


def guess_healthcare_adhoc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of healthcare respondents modelling ad hoc, by industry."""
    return _question(spark, data_dir, 5)


def guess_shrink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share expecting their team to shrink, with the four outlooks."""
    return _question(spark, data_dir, 6)


def guess_modeling_well(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share saying modelling is going well, with every pain point."""
    return _question(spark, data_dir, 7)


def guess_manufacturing_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of manufacturing teams firefighting, by industry."""
    return _question(spark, data_dir, 8)


def guess_talent_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth outlook of those short of talent, by bottleneck."""
    return _question(spark, data_dir, 9)


def guess_managers_leadership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Managers naming lack of leadership, against everyone else."""
    return _question(spark, data_dir, 10)


def guess_ai_platform_shrink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrinking teams among internal AI platform builders, by AI adoption."""
    return _question(spark, data_dir, 11)

# --- scoring ------------------------------------------------------------------

def _hl_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_higher_lower(_raw_events(spark, data_dir), _hl_bank(spark, data_dir))


def _guess_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_guesses(_raw_events(spark, data_dir), _guess_bank(spark, data_dir))


def score_higher_lower_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Higher-or-Lower answer judged, with streak, points and running score."""
    return _hl_scored(spark, data_dir).select(
        "game_id", "player_id", "turn", "correct", "points", "streak", "score", "best_streak", "answered", "tier"
    )


def score_guess_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Guess-the-Number answer with error, points, reaction and running score."""
    return _guess_scored(spark, data_dir).drop("guess")


def _summaries(spark: SparkSession, data_dir: str, with_times: bool = False) -> DataFrame:
    """Game summaries from one pass over the event log, scoring both modes at once."""
    values = _series(spark, data_dir)
    scored = scoring.score_events(
        scoring.by_game(_raw_events(spark, data_dir)),
        _hl_bank(spark, data_dir, values),
        _guess_bank(spark, data_dir, values),
    )
    return scoring.game_summaries(scored, with_times)


def game_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final score, answers and streaks of every game, with grades for guess games."""
    return _summaries(spark, data_dir)


def question_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each Higher-or-Lower question is answered correctly."""
    return scoring.question_accuracy(_hl_scored(spark, data_dir))


def rate_questions_and_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difficulty of each Higher-or-Lower question and skill of each player, fitted together."""
    answers = scoring.distinct_events(scoring.answers(_raw_events(spark, data_dir), HIGHER_LOWER), scoring.SCORING_COLUMNS)
    judged = scoring.judge_events(answers, _hl_bank(spark, data_dir), None).where("scored")
    return ratings.rate_questions_and_players(judged)


def player_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players of each arrival week who are active in each later week."""
    return retention.player_retention(_raw_events(spark, data_dir))


def guess_question_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far guesses land from each Guess-the-Number answer."""
    return scoring.guess_errors(_raw_events(spark, data_dir), _guess_bank(spark, data_dir))


def top_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best players of each mode by best game score."""
    return scoring.leaderboard(_summaries(spark, data_dir))


def player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career statistics of every player."""
    return scoring.player_stats(_summaries(spark, data_dir, with_times=True))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile game score per mode."""
    return scoring.score_quantiles(_summaries(spark, data_dir))


# --- SQL stating the results above -------------------------------------------


def _rate(pred: str) -> str:
    return pct_sql(f"count(DISTINCT id) FILTER (WHERE {pred})", "count(DISTINCT id)")


def _listed(series_id: str, group_col: str, groups: list, pred: str) -> str:
    values = ", ".join(f"({i + 1}, '{g}')" for i, g in enumerate(groups))
    return (
        f"SELECT '{series_id}' AS series_id, g.pos, g.label, "
        f"(SELECT {_rate(pred)} FROM r WHERE {group_col} = g.label) AS value "
        f"FROM (VALUES {values}) g(pos, label)"
    )


def _observed(series_id: str, group_col: str, pred: str) -> str:
    return (
        f"SELECT '{series_id}' AS series_id, row_number() OVER (ORDER BY {group_col}) AS pos, "
        f"CAST({group_col} AS VARCHAR) AS label, {_rate(pred)} AS value "
        f"FROM r WHERE {group_col} IS NOT NULL GROUP BY {group_col}"
    )


DAILY = "ai_usage_frequency IN ('Multiple times per day', 'Daily')"


def _hl_series_sql() -> list:
    parts = [_listed(f"bottleneck_by_role:{b}", "role_clean", HL_ROLES, f"bottleneck_clean = '{b}'")
             for b in HL_BOTTLENECKS]
    parts += [
        _observed("fires_by_industry", "industry", "fights_fires"),
        _observed("adhoc_by_industry", "industry", "modeling_clean = 'Ad-hoc'"),
        _observed("daily_ai_by_industry", "industry", DAILY),
        _listed("no_orchestration_by_size", "org_size", ORG_SIZE_LEVELS,
                "orchestration_clean = 'No orchestration / ad-hoc'"),
        _listed("leadership_by_management", "management_vs_non", ["Management", "Non-Management"],
                "bottleneck_clean = 'Lack of leadership'"),
        _listed("fires_by_size", "org_size", ORG_SIZE_LEVELS, "fights_fires"),
    ]
    return parts


def _bank_sql(parts: list) -> str:
    return f"""
WITH r AS ({recodes_sql()}),
s AS ({' UNION ALL '.join(parts)})
SELECT a.series_id, a.label AS anchor_label, a.value AS anchor_value, b.label AS compare_label,
       b.value AS compare_value,
       (SELECT list(label ORDER BY pos) FROM s c WHERE c.series_id = a.series_id) AS chart_labels,
       (SELECT list(value ORDER BY pos) FROM s c WHERE c.series_id = a.series_id) AS chart_values
FROM s a JOIN s b ON a.series_id = b.series_id AND a.pos <> b.pos
"""


BUILD_HIGHER_LOWER_BANK_SQL = _bank_sql(_hl_series_sql())
HL_GROWTH_BY_BOTTLENECK_SQL = _bank_sql(
    [_observed("growth_by_bottleneck", "bottleneck_clean", "team_growth_2026 = 'Grow'")]
)
HL_KIMBALL_BY_ARCHITECTURE_SQL = _bank_sql(
    [_observed("kimball_by_architecture", "architecture_clean", "modeling_clean = 'Kimball'")]
)
HL_SHRINK_BY_AI_ADOPTION_SQL = _bank_sql(
    [_observed("shrink_by_ai_adoption", "ai_adoption", "team_growth_2026 = 'Shrink'")]
)

REVEAL_CHART_ROWS_SQL = f"""
WITH r AS ({recodes_sql()}),
s AS ({' UNION ALL '.join(_hl_series_sql())}),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY series_id ORDER BY value ASC NULLS LAST, label) AS INTEGER)
      AS rank FROM s),
q AS (SELECT a.series_id, a.label AS anchor_label, b.label AS compare_label
      FROM s a JOIN s b ON a.series_id = b.series_id AND a.pos <> b.pos)
SELECT q.series_id, anchor_label, compare_label, k.label, k.value,
       CASE WHEN k.label = compare_label THEN 'primary' WHEN k.label = anchor_label THEN 'secondary'
            ELSE 'none' END AS tag, k.rank
FROM q JOIN k ON q.series_id = k.series_id
"""


def _share(pred: str) -> str:
    return pct_sql(f"(SELECT count(DISTINCT id) FROM r WHERE {pred})", "(SELECT count(DISTINCT id) FROM r)")


def _guess_sql() -> str:
    hl = _hl_series_sql()
    extra = [
        _observed("growth_by_bottleneck", "bottleneck_clean", "team_growth_2026 = 'Grow'"),
        "SELECT 'shrink_first' AS series_id, row_number() OVER (ORDER BY min(id), ai_adoption) AS pos, "
        f"ai_adoption AS label, {_rate(chr(39).join(['team_growth_2026 = ', 'Shrink', '']))} AS value "
        "FROM r WHERE ai_adoption IS NOT NULL GROUP BY ai_adoption",
        "SELECT 'ai_levels' AS series_id, g.pos, g.label, "
        f"{pct_sql('(SELECT count(DISTINCT id) FROM r WHERE ai_usage_frequency = g.label)', '(SELECT count(DISTINCT id) FROM r)')} "
        "FROM (VALUES (1, 'Multiple times per day'), (2, 'Daily'), (3, 'Weekly'), (4, 'Rarely'), (5, 'Never')) g(pos, label)",
        "SELECT 'growth_levels' AS series_id, g.pos, g.label, "
        f"{pct_sql('(SELECT count(DISTINCT id) FROM r WHERE team_growth_2026 = g.label)', '(SELECT count(DISTINCT id) FROM r)')} "
        "FROM (VALUES (1, 'Grow'), (2, 'Stay the same'), (3, 'Shrink'), (4, 'Not sure')) g(pos, label)",
        "SELECT * FROM (SELECT 'bottleneck_top' AS series_id, row_number() OVER (ORDER BY count(DISTINCT id) DESC, "
        "bottleneck_clean) AS pos, bottleneck_clean AS label, "
        f"{pct_sql('count(DISTINCT id)', '(SELECT count(DISTINCT id) FROM r)')} AS value "
        "FROM r WHERE bottleneck_clean IS NOT NULL GROUP BY bottleneck_clean) WHERE pos <= 7",
        "SELECT 'pain_points' AS series_id, row_number() OVER (ORDER BY count(DISTINCT id) DESC, "
        "modeling_pain_points) AS pos, modeling_pain_points AS label, "
        f"{pct_sql('count(DISTINCT id)', '(SELECT count(DISTINCT id) FROM r)')} AS value "
        "FROM r WHERE modeling_pain_points IS NOT NULL GROUP BY modeling_pain_points",
    ]
    def val(series, label):
        return f"(SELECT value FROM s WHERE series_id = '{series}' AND label = '{label}')"
    questions = [
        (1, _share(DAILY), "NULL", "ai_levels"),
        (2, _share("fights_fires"), "NULL", "fires_by_industry"),
        (3, _share("bottleneck_clean = 'Legacy / tech debt'"), "'Legacy / tech debt'", "bottleneck_top"),
        (4, val("no_orchestration_by_size", "10,000+"), "'10,000+'", "no_orchestration_by_size"),
        (5, val("adhoc_by_industry", "Healthcare"), "'Healthcare'", "adhoc_by_industry"),
        (6, _share("team_growth_2026 = 'Shrink'"), "'Shrink'", "growth_levels"),
        (7, _share("modeling_pain_points = 'None / modeling is going well'"), "'None / modeling is going well'",
         "pain_points"),
        (8, val("fires_by_industry", "Manufacturing / Industrial"), "'Manufacturing / Industrial'",
         "fires_by_industry"),
        (9, val("growth_by_bottleneck", "Talent / hiring"), "'Talent / hiring'", "growth_by_bottleneck"),
        (10, val("leadership_by_management", "Management"), "'Management'", "leadership_by_management"),
        (11, val("shrink_first", "Building internal AI platforms"), "'Building internal AI platforms'",
         "shrink_first"),
    ]
    rows = " UNION ALL ".join(
        f"SELECT CAST({n} AS INTEGER) AS question_no, CAST({a} AS DOUBLE) AS answer, CAST({h} AS VARCHAR) AS highlight, "
        f"(SELECT list(label ORDER BY pos) FROM s WHERE series_id = '{c}') AS chart_labels, "
        f"(SELECT list(value ORDER BY pos) FROM s WHERE series_id = '{c}') AS chart_values"
        for n, a, h, c in questions
    )
    return f"WITH r AS ({recodes_sql()}), s AS ({' UNION ALL '.join(hl + extra)}) {rows}"


BUILD_GUESS_BANK_SQL = _guess_sql()

HL_BOTTLENECK_BY_ROLE_SQL = f"SELECT * FROM ({BUILD_HIGHER_LOWER_BANK_SQL}) WHERE series_id LIKE 'bottleneck_by_role:%'"

HL_FIRES_BY_INDUSTRY_SQL = f"SELECT * FROM ({BUILD_HIGHER_LOWER_BANK_SQL}) WHERE series_id = 'fires_by_industry'"

HL_ADHOC_BY_INDUSTRY_SQL = f"SELECT * FROM ({BUILD_HIGHER_LOWER_BANK_SQL}) WHERE series_id = 'adhoc_by_industry'"

HL_NO_ORCHESTRATION_BY_SIZE_SQL = f"SELECT * FROM ({BUILD_HIGHER_LOWER_BANK_SQL}) WHERE series_id = 'no_orchestration_by_size'"

HL_LEADERSHIP_BY_MANAGEMENT_SQL = f"SELECT * FROM ({BUILD_HIGHER_LOWER_BANK_SQL}) WHERE series_id = 'leadership_by_management'"

HL_DAILY_AI_BY_INDUSTRY_SQL = f"SELECT * FROM ({BUILD_HIGHER_LOWER_BANK_SQL}) WHERE series_id = 'daily_ai_by_industry'"

HL_FIRES_BY_SIZE_SQL = f"SELECT * FROM ({BUILD_HIGHER_LOWER_BANK_SQL}) WHERE series_id = 'fires_by_size'"

GUESS_DAILY_AI_SQL = f"SELECT * FROM ({BUILD_GUESS_BANK_SQL}) WHERE question_no = 1"

GUESS_FIRES_SQL = f"SELECT * FROM ({BUILD_GUESS_BANK_SQL}) WHERE question_no = 2"

GUESS_LEGACY_SQL = f"SELECT * FROM ({BUILD_GUESS_BANK_SQL}) WHERE question_no = 3"

GUESS_ENTERPRISE_NO_ORCHESTRATION_SQL = f"SELECT * FROM ({BUILD_GUESS_BANK_SQL}) WHERE question_no = 4"

GUESS_HEALTHCARE_ADHOC_SQL = f"SELECT * FROM ({BUILD_GUESS_BANK_SQL}) WHERE question_no = 5"

GUESS_SHRINK_SQL = f"SELECT * FROM ({BUILD_GUESS_BANK_SQL}) WHERE question_no = 6"

GUESS_MODELING_WELL_SQL = f"SELECT * FROM ({BUILD_GUESS_BANK_SQL}) WHERE question_no = 7"

GUESS_MANUFACTURING_FIRES_SQL = f"SELECT * FROM ({BUILD_GUESS_BANK_SQL}) WHERE question_no = 8"

GUESS_TALENT_GROWTH_SQL = f"SELECT * FROM ({BUILD_GUESS_BANK_SQL}) WHERE question_no = 9"

GUESS_MANAGERS_LEADERSHIP_SQL = f"SELECT * FROM ({BUILD_GUESS_BANK_SQL}) WHERE question_no = 10"

GUESS_AI_PLATFORM_SHRINK_SQL = f"SELECT * FROM ({BUILD_GUESS_BANK_SQL}) WHERE question_no = 11"

EVENTS = "SELECT DISTINCT * FROM game_events"

NUMBER_PLAYER_GAMES_SQL = """
WITH e AS (SELECT DISTINCT event_id, player_id, game_id, mode, event_type, event_ts FROM game_events)
SELECT *, sum(CASE WHEN event_type = 'start' THEN 1 ELSE 0 END) OVER (
           PARTITION BY player_id ORDER BY event_ts, event_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS game_no
FROM e
"""

HL_SCORED = f"""
WITH e AS ({EVENTS}),
bank AS ({BUILD_HIGHER_LOWER_BANK_SQL}),
j AS (SELECT e.game_id, e.player_id, e.turn, e.event_ts, e.event_id, e.series_id, e.anchor_label, e.compare_label,
             coalesce(e.said_higher = coalesce(b.compare_value >= b.anchor_value, false), false) AS correct
      FROM e JOIN bank b ON e.series_id = b.series_id AND e.anchor_label = b.anchor_label
                        AND e.compare_label = b.compare_label
      WHERE e.event_type = 'answer' AND e.mode = 'higher_lower'),
n AS (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY turn NULLS LAST, event_ts, event_id) AS answered FROM j),
m AS (SELECT *, max(CASE WHEN NOT correct THEN answered END) OVER (PARTITION BY game_id ORDER BY turn NULLS LAST, event_ts, event_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_miss FROM n),
st AS (SELECT *, CASE WHEN correct THEN answered - coalesce(last_miss, 0) ELSE 0 END AS streak FROM m),
p AS (SELECT *, CASE WHEN correct THEN 10 * least(streak, 5) ELSE 0 END AS points FROM st)
SELECT game_id, player_id, turn, correct, points, streak,
       sum(points) OVER w AS score, max(streak) OVER w AS best_streak, answered,
       CAST(CASE WHEN streak >= 10 THEN 4 WHEN streak >= 7 THEN 3 WHEN streak >= 5 THEN 2
                 WHEN streak >= 3 THEN 1 ELSE 0 END AS INTEGER) AS tier,
       series_id, anchor_label, compare_label
FROM p WINDOW w AS (PARTITION BY game_id ORDER BY turn NULLS LAST, event_ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SCORE_HIGHER_LOWER_ANSWERS_SQL = f"""
SELECT game_id, player_id, turn, correct, points, streak, score, best_streak, answered, tier FROM ({HL_SCORED})
"""

GUESS_SCORED = f"""
WITH e AS ({EVENTS}),
bank AS ({BUILD_GUESS_BANK_SQL}),
j AS (SELECT e.game_id, e.player_id, e.turn, e.event_ts, e.event_id, e.question_no, b.answer AS actual, e.guess,
             abs(CAST(e.guess AS DOUBLE) - b.answer) AS error
      FROM e JOIN bank b ON e.question_no = b.question_no
      WHERE e.event_type = 'answer' AND e.mode = 'guess'),
p AS (SELECT *, CASE WHEN error <= 2 THEN 100 WHEN error <= 5 THEN 75 WHEN error <= 10 THEN 50
                     WHEN error <= 20 THEN 25 WHEN error <= 25 THEN 10 ELSE 0 END AS points FROM j),
n AS (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY turn NULLS LAST, event_ts, event_id) AS answered FROM p),
m AS (SELECT *, max(CASE WHEN points < 50 THEN answered END) OVER (PARTITION BY game_id ORDER BY turn NULLS LAST, event_ts, event_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_miss FROM n),
st AS (SELECT *, CASE WHEN points >= 50 THEN answered - coalesce(last_miss, 0) ELSE 0 END AS streak FROM m)
SELECT game_id, player_id, turn, question_no, actual, error, points,
       CASE WHEN points >= 100 THEN 'bullseye' WHEN points >= 50 THEN 'nice' WHEN points >= 10 THEN 'close'
            ELSE 'way_off' END AS reaction,
       streak, sum(points) OVER w AS score, max(streak) OVER w AS best_streak, answered, guess
FROM st WINDOW w AS (PARTITION BY game_id ORDER BY turn NULLS LAST, event_ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SCORE_GUESS_ANSWERS_SQL = f"""
SELECT game_id, player_id, turn, question_no, actual, error, points, reaction, streak, score, best_streak, answered
FROM ({GUESS_SCORED})
"""

SUMMARIES = f"""
WITH g AS (SELECT game_id, min(player_id) AS player_id, min(mode) AS mode FROM ({EVENTS}) GROUP BY 1),
s AS (SELECT game_id, answered, points, streak FROM ({HL_SCORED})
      UNION ALL SELECT game_id, answered, points, streak FROM ({GUESS_SCORED})),
t AS (SELECT game_id, count(*) AS answers, sum(points) AS score, arg_max(streak, answered) AS last_streak,
             max(streak) AS best_streak FROM s GROUP BY 1)
SELECT g.game_id, player_id, mode, coalesce(answers, 0) AS answers, coalesce(score, 0) AS score,
       coalesce(last_streak, 0) AS last_streak, coalesce(best_streak, 0) AS best_streak,
       CASE WHEN mode = 'guess' THEN 1100 END AS max_score,
       CASE WHEN mode = 'guess' AND answers > 0 THEN CAST(score AS DOUBLE) / answers END AS avg_points,
       CASE WHEN mode = 'guess' AND answers >= 11 THEN
            CASE WHEN CAST(score AS DOUBLE) / answers >= 75 THEN 'Expert'
                 WHEN CAST(score AS DOUBLE) / answers >= 50 THEN 'Solid'
                 WHEN CAST(score AS DOUBLE) / answers >= 25 THEN 'Decent' ELSE 'Read the report' END
       END AS grade
FROM g LEFT JOIN t ON g.game_id = t.game_id
"""

GAME_SUMMARIES_SQL = SUMMARIES

QUESTION_ACCURACY_SQL = f"""
SELECT series_id, anchor_label, compare_label, count(*) AS answers, count_if(correct) AS correct,
       {pct_sql('count_if(correct)', 'count(*)')} AS pct
FROM ({HL_SCORED}) GROUP BY 1, 2, 3
"""

GUESS_QUESTION_ERROR_SQL = f"""
SELECT question_no, any_value(actual) AS actual, count_if(guess IS NOT NULL) AS answers,
       avg(error) FILTER (WHERE guess IS NOT NULL) AS mean_error,
       avg(points) FILTER (WHERE guess IS NOT NULL) AS mean_points,
       count_if(guess IS NOT NULL AND points = 100) AS bullseyes
FROM ({GUESS_SCORED}) GROUP BY 1
"""

TOP_PLAYERS_SQL = f"""
WITH b AS (SELECT mode, player_id, max(score) AS best_score, count(*) AS games FROM ({SUMMARIES})
           WHERE answers >= 1 GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY mode ORDER BY best_score DESC, player_id) AS INTEGER) AS rank
      FROM b)
SELECT mode, rank, player_id, best_score, games FROM r WHERE rank <= 10
"""

PLAYER_STATS_SQL = f"""
WITH s AS ({SUMMARIES}),
c AS (SELECT player_id, count_if(mode = 'higher_lower') AS hl_games, count_if(mode = 'guess') AS guess_games,
             sum(answers) AS answers, max(score) FILTER (WHERE mode = 'higher_lower') AS best_hl_score,
             max(score) FILTER (WHERE mode = 'guess') AS best_guess_score,
             coalesce(max(best_streak), 0) AS best_streak FROM s GROUP BY 1),
e AS (SELECT player_id, min(event_ts) AS first_seen, max(event_ts) AS last_seen FROM ({EVENTS}) GROUP BY 1)
SELECT c.*, first_seen, last_seen FROM c JOIN e USING (player_id)
"""


# Jobs of this module, by name.
PLAYER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT player_id, CAST(date_trunc('week', CAST(event_ts AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS w FROM game_events),
f AS (SELECT player_id, min(w) AS c FROM w GROUP BY 1),
p AS (SELECT c, count(*) AS players FROM f GROUP BY 1),
a AS (SELECT c, (w - c) // 7 AS week, count(*) AS active FROM w JOIN f USING (player_id) GROUP BY 1, 2),
g AS (SELECT c, players, unnest(range(0, ((SELECT max(w) FROM w) - c) // 7 + 1)) AS week FROM p)
SELECT c AS cohort_week, week, players, coalesce(active, 0) AS active,
       """ + pct_sql("coalesce(active, 0)", "players") + """ AS pct
FROM g LEFT JOIN a USING (c, week)
"""

JOBS = [
    "rate_questions_and_players",
    "player_retention",
    "build_higher_lower_bank",
    "hl_growth_by_bottleneck",
    "hl_kimball_by_architecture",
    "hl_shrink_by_ai_adoption",
    "build_guess_bank",
    "reveal_chart_rows",
    "deal_higher_lower_deck",
    "number_player_games",
    "score_higher_lower_answers",
    "score_guess_answers",
    "game_summaries",
    "question_accuracy",
    "guess_question_error",
    "top_players",
    "player_stats",
    "approx_score_quantiles",
    "hl_bottleneck_by_role",
    "hl_fires_by_industry",
    "hl_adhoc_by_industry",
    "hl_no_orchestration_by_size",
    "hl_leadership_by_management",
    "hl_daily_ai_by_industry",
    "hl_fires_by_size",
    "guess_daily_ai",
    "guess_fires",
    "guess_legacy",
    "guess_enterprise_no_orchestration",
    "guess_healthcare_adhoc",
    "guess_shrink",
    "guess_modeling_well",
    "guess_manufacturing_fires",
    "guess_talent_growth",
    "guess_managers_leadership",
    "guess_ai_platform_shrink",
]
