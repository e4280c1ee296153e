import pytest

from canvass.plans import game as q
from tests.conftest import assert_same

BANK = ["series_id", "anchor_label", "anchor_value", "compare_label", "compare_value", "chart_labels", "chart_values"]

CASES = [
    (q.build_higher_lower_bank, q.BUILD_HIGHER_LOWER_BANK_SQL, BANK),
    (q.hl_growth_by_bottleneck, q.HL_GROWTH_BY_BOTTLENECK_SQL, BANK),
    (q.hl_kimball_by_architecture, q.HL_KIMBALL_BY_ARCHITECTURE_SQL, BANK),
    (q.hl_shrink_by_ai_adoption, q.HL_SHRINK_BY_AI_ADOPTION_SQL, BANK),
    (q.build_guess_bank, q.BUILD_GUESS_BANK_SQL, ["question_no", "answer", "highlight", "chart_labels", "chart_values"]),
    (q.reveal_chart_rows, q.REVEAL_CHART_ROWS_SQL,
     ["series_id", "anchor_label", "compare_label", "label", "value", "tag", "rank"]),
    (q.score_higher_lower_answers, q.SCORE_HIGHER_LOWER_ANSWERS_SQL,
     ["game_id", "player_id", "turn", "correct", "points", "streak", "score", "best_streak", "answered", "tier"]),
    (q.score_guess_answers, q.SCORE_GUESS_ANSWERS_SQL,
     ["game_id", "player_id", "turn", "question_no", "actual", "error", "points", "reaction", "streak", "score",
      "best_streak", "answered"]),
    (q.game_summaries, q.GAME_SUMMARIES_SQL,
     ["game_id", "player_id", "mode", "answers", "score", "last_streak", "best_streak", "max_score", "avg_points",
      "grade"]),
    (q.question_accuracy, q.QUESTION_ACCURACY_SQL,
     ["series_id", "anchor_label", "compare_label", "answers", "correct", "pct"]),
    (q.player_retention, q.PLAYER_RETENTION_SQL, ["cohort_week", "week", "players", "active", "pct"]),
    (q.guess_question_error, q.GUESS_QUESTION_ERROR_SQL,
     ["question_no", "actual", "answers", "mean_error", "mean_points", "bullseyes"]),
    (q.top_players, q.TOP_PLAYERS_SQL, ["mode", "rank", "player_id", "best_score", "games"]),
    (q.player_stats, q.PLAYER_STATS_SQL,
     ["player_id", "hl_games", "guess_games", "answers", "best_hl_score", "best_guess_score", "best_streak",
      "first_seen", "last_seen"]),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck001, job, sql, columns):
    assert_same(job(spark, sf001), duck001, sql, columns)

SINGLE = [n for n in q.JOBS if n.startswith("guess_") and n != "guess_question_error"] + [
    n for n in q.JOBS if n.startswith("hl_") and n not in ("hl_growth_by_bottleneck", "hl_kimball_by_architecture",
                                                           "hl_shrink_by_ai_adoption")
]


@pytest.mark.parametrize("name", SINGLE)
def test_single_family_or_question_matches_sql(spark, sf001, duck001, name):
    assert_same(getattr(q, name)(spark, sf001), duck001, getattr(q, name.upper() + "_SQL"))


def test_number_player_games_matches_sql(spark, sf001, duck001):
    assert_same(q.number_player_games(spark, sf001), duck001, q.NUMBER_PLAYER_GAMES_SQL,
                ["event_id", "player_id", "game_id", "mode", "event_type", "event_ts", "game_no"])
