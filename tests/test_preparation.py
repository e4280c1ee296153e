import pytest

from canvass.plans import preparation as q
from tests.conftest import assert_same

CASES = [
    (q.normalize_role, q.NORMALIZE_ROLE_SQL, ["id", "submitted_at", "role", "role_clean"]),
    (q.normalize_bottleneck, q.NORMALIZE_BOTTLENECK_SQL,
     ["id", "submitted_at", "biggest_bottleneck", "bottleneck_clean"]),
    (q.normalize_orchestration, q.NORMALIZE_ORCHESTRATION_SQL,
     ["id", "submitted_at", "orchestration", "orchestration_clean"]),
    (q.normalize_modeling, q.NORMALIZE_MODELING_SQL, ["id", "submitted_at", "modeling_approach", "modeling_clean"]),
    (q.storage_category_lookup, q.STORAGE_CATEGORY_LOOKUP_SQL,
     ["id", "submitted_at", "storage_environment", "Category"]),
    (q.management_flag, q.MANAGEMENT_FLAG_SQL, ["id", "submitted_at", "role_clean", "management_vs_non"]),
    (q.fights_fires_flag, q.FIGHTS_FIRES_FLAG_SQL, ["id", "submitted_at", "fights_fires"]),
    (q.pain_point_pairs, q.PAIN_POINT_PAIRS_SQL, ["id", "submitted_at", "pain_point_pair"]),
    (q.team_focus_pairs, q.TEAM_FOCUS_PAIRS_SQL, ["id", "submitted_at", "team_focus_pair"]),
    (q.selection_counts, q.SELECTION_COUNTS_SQL, ["id", "submitted_at", "num_focuses", "num_pains"]),
    (q.explode_multiselect, q.EXPLODE_MULTISELECT_SQL,
     ["id", "submitted_at", "team_focus", "modeling_pain_points", "ai_helps_with"]),
    (q.prepare_survey, q.PREPARE_SURVEY_SQL, None),
    (q.upsert_survey_responses, q.UPSERT_SURVEY_RESPONSES_SQL, None),
    (q.quarantine_invalid_submissions, q.QUARANTINE_INVALID_SUBMISSIONS_SQL, ["id", "submitted_at", "field", "value"]),
    (q.load_storage_mapping, q.LOAD_STORAGE_MAPPING_SQL, ["Original_Response", "Category"]),
    (q.export_expanded_csv, q.EXPORT_EXPANDED_CSV_SQL, None),
    (q.merge_new_responses, q.MERGE_NEW_RESPONSES_SQL, None),
    (q.unmapped_variants, q.UNMAPPED_VARIANTS_SQL, ["field", "text", "submissions", "respondents"]),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck001, job, sql, columns):
    assert_same(job(spark, sf001), duck001, sql, columns)
