import pytest

from canvass.plans import streams as q
from tests.conftest import assert_same

CASES = [
    (q.ingest_game_events, q.INGEST_GAME_EVENTS_SQL, None),
    (q.stream_higher_lower_scores, q.STREAM_HIGHER_LOWER_SCORES_SQL,
     ["game_id", "player_id", "score", "streak", "best_streak", "answered"]),
    (q.stream_guess_scores, q.STREAM_GUESS_SCORES_SQL,
     ["game_id", "player_id", "mode", "answers", "score", "last_streak", "best_streak", "max_score", "avg_points",
      "grade"]),
    (q.stream_survey_submissions, q.STREAM_SURVEY_SUBMISSIONS_SQL, None),
    (q.stream_dimension_distribution, q.STREAM_DIMENSION_DISTRIBUTION_SQL, ["label", "respondents", "pct"]),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck001, job, sql, columns):
    assert_same(job(spark, sf001), duck001, sql, columns)
