import pytest

from canvass.plans import dashboard as q
from tests.conftest import assert_same

CASES = [
    (q.dimension_distribution, q.DIMENSION_DISTRIBUTION_SQL, ["label", "respondents", "pct", "position"]),
    (q.top_n_distribution, q.TOP_N_DISTRIBUTION_SQL, ["label", "respondents", "pct", "position"]),
    (q.ordinal_distribution, q.ORDINAL_DISTRIBUTION_SQL, ["dimension", "label", "respondents", "pct", "position"]),
    (q.grouped_distribution, q.GROUPED_DISTRIBUTION_SQL, ["group_label", "label", "respondents", "total", "pct"]),
    (q.filtered_respondent_count, q.FILTERED_RESPONDENT_COUNT_SQL, ["total", "selected", "pct"]),
    (q.facet_values, q.FACET_VALUES_SQL, ["dimension", "value", "position"]),
    (q.pain_point_pair_counts, q.PAIN_POINT_PAIR_COUNTS_SQL, ["pair", "respondents", "pct", "position"]),
    (q.team_focus_pair_counts, q.TEAM_FOCUS_PAIR_COUNTS_SQL, ["pair", "respondents", "pct", "position"]),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck001, job, sql, columns):
    assert_same(job(spark, sf001), duck001, sql, columns)

MORE = [
    (q.crosstab_counts, q.CROSSTAB_COUNTS_SQL, ["row_label", "col_label", "respondents"]),
    (q.crosstab_column_pct, q.CROSSTAB_COLUMN_PCT_SQL, ["row_label", "col_label", "respondents", "pct"]),
    (q.crosstab_row_pct, q.CROSSTAB_ROW_PCT_SQL, ["row_label", "col_label", "respondents", "pct"]),
    (q.crosstab_all_dimension_pairs, q.CROSSTAB_ALL_DIMENSION_PAIRS_SQL,
     ["row_dim", "col_dim", "row_label", "col_label", "respondents"]),
    (q.facet_distribution_cube, q.FACET_DISTRIBUTION_CUBE_SQL,
     ["facet", "facet_value", "dimension", "label", "respondents", "total", "pct"]),
    (q.pain_pair_cohort_sizes, q.PAIN_PAIR_COHORT_SIZES_SQL,
     ["pair", "in_cohort", "rest", "total", "in_pct", "rest_pct"]),
    (q.pain_pair_cohort_compare, q.PAIN_PAIR_COHORT_COMPARE_SQL,
     ["pair", "cohort", "dimension", "label", "respondents", "total", "pct"]),
    (q.survey_dashboard, q.SURVEY_DASHBOARD_SQL,
     ["panel", "group_label", "label", "respondents", "total", "pct", "position"]),
    (q.survey_report, q.SURVEY_REPORT_SQL, ["panel", "group_label", "label", "text"]),
    (q.respondent_base, q.RESPONDENT_BASE_SQL, None),
    (q.recode_architecture, q.RECODE_ARCHITECTURE_SQL, ["id", "architecture_trend", "architecture_clean"]),
    (q.bucket_education, q.BUCKET_EDUCATION_SQL, ["id", "education_topic", "education_clean"]),
    (q.expanded_invariants, q.EXPANDED_INVARIANTS_SQL, ["id", "failed_check"]),
]


@pytest.mark.parametrize("job,sql,columns", MORE, ids=[c[0].__name__ for c in MORE])
def test_more_matches_sql(spark, sf001, duck001, job, sql, columns):
    assert_same(job(spark, sf001), duck001, sql, columns)

CHARTS = [n for n in q.JOBS if n.startswith("dist_")]


@pytest.mark.parametrize("name", CHARTS)
def test_chart_matches_sql(spark, sf001, duck001, name):
    assert_same(getattr(q, name)(spark, sf001), duck001, getattr(q, name.upper() + "_SQL"),
                ["label", "respondents", "pct", "position"])
