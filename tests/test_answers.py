"""Surprising groups and personas, against counts made one by one."""

import numpy as np
import pytest

from canvass.config import CROSSTAB_DIMENSIONS
from canvass.operators.answers import answers_together, personas, surprising_groups
from canvass.operators.panels import approx_distributions
from canvass.operators.respondents import with_recodes
from canvass.plans import dashboard
from canvass.sources.tables import SURVEY_EXPANDED, read_table
from tests.conftest import assert_same, data_dir, duck_for


def respondent_values(expanded):
    """Ids and their yes/no values over all labels, built row by row."""
    rows = with_recodes(expanded).select("id", *CROSSTAB_DIMENSIONS).collect()
    held = {}
    for r in rows:
        held.setdefault(r.id, set()).update((d, str(r[d])) for d in CROSSTAB_DIMENSIONS if r[d] is not None)
    labels = sorted(set().union(*held.values()))
    return list(held), np.array([[label in held[i] for label in labels] for i in held], float), labels


def check_personas(found, expanded, k):
    ids, values, labels = respondent_values(expanded)
    persona = dict(found[0].collect())
    assert sorted(persona) == sorted(ids)
    own = np.array([persona[i] for i in ids])
    assert set(own) == set(range(1, k + 1))
    profiles = np.array([values[own == p].mean(axis=0) for p in range(1, k + 1)])
    away = ((values[:, None] - profiles) ** 2).sum(axis=2)
    assert (away.min(axis=1) < away[np.arange(len(ids)), own - 1] - 1e-9).mean() <= 0.01
    return own, profiles, labels


def test_personas_are_near_their_profiles(spark, sf001):
    expanded = read_table(spark, sf001, "survey_expanded")
    found = personas(expanded, CROSSTAB_DIMENSIONS)
    own, profiles, labels = check_personas(found, expanded, 5)
    written = found[1].collect()
    assert len(written) == 5 * profiles.shape[1]
    assert {r.persona: r["size"] for r in written} == {p: int((own == p).sum()) for p in range(1, 6)}
    shares = {(r.persona, r.dimension, r.label): r.share for r in written}
    wrong = [l for p in range(5) for n, l in enumerate(labels) if abs(shares[(p + 1, l[0], l[1].lower() if l[0] == "fights_fires" else l[1])] - profiles[p, n]) > 0.02]
    assert not wrong
    again = personas(expanded.repartition(13), CROSSTAB_DIMENSIONS)[0]
    assert sorted(again.collect()) == sorted(found[0].collect())


@pytest.mark.parametrize("differing,k", [(3, 3), (5, 5), (9, 5)])
def test_few_respondents_differ(spark, differing, k):
    """Hundreds of equal respondents and a few others."""
    columns = SURVEY_EXPANDED.fieldNames()
    rows = [{"id": i, "role_clean": f"r{max(0, i - 300)}", "fights_fires": False, "management_vs_non": "x", "num_focuses": 0, "num_pains": 0} for i in range(300 + differing)]
    expanded = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SURVEY_EXPANDED)
    check_personas(personas(expanded, CROSSTAB_DIMENSIONS), expanded, k)
    assert personas(expanded.limit(0), CROSSTAB_DIMENSIONS)[0].count() == 0


def test_surprising_groups_match_sql(spark, sf001, duck001):
    columns = ["group_dim", "group_label", "answer_dim", "answer_label", "respondents", "group_total", "group_pct", "rest_pct", "chi_square"]
    assert_same(dashboard.find_surprising_groups(spark, sf001), duck001, dashboard.FIND_SURPRISING_GROUPS_SQL, columns)


def test_surprising_groups_of_hand_made_rows(spark):
    made_up = [(1, "a", "x"), (1, "a", "y"), (2, "a", "x"), (3, "b", None), (4, "b", "y"), (4, "b", "y")]
    rows = spark.createDataFrame([(*r, "Other", "Other") for r in made_up], "id long, region string, team_focus string, architecture_clean string, education_clean string")
    got = {(r.group_label, r.answer_label): r for r in surprising_groups(rows, ["region", "team_focus"]).collect()}
    assert len(got) == 8
    assert (got["a", "x"].respondents, got["a", "x"].group_pct, got["a", "x"].rest_pct, got["a", "x"].chi_square) == (2, 100.0, 0.0, 4.0)
    assert (got["b", "x"].respondents, got["b", "x"].group_pct, got["b", "x"].rest_pct) == (0, 0.0, 100.0)
    assert got["y", "b"].respondents == got["b", "y"].respondents == 1
    assert surprising_groups(rows.limit(0), ["region", "team_focus"]).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bitmaps_give_the_exact_crosstabs(spark, scale):
    got = dashboard.approx_crosstab_counts(spark, data_dir(scale))
    assert_same(got, duck_for(data_dir(scale)), dashboard.CROSSTAB_ALL_DIMENSION_PAIRS_SQL)


def test_answers_on_different_rows_are_not_together(spark):
    made_up = [(1, "a", "x"), (1, "b", "y"), (2, "a", "x"), (2, "a", "y"), (3, None, "x"), (3, None, None)]
    rows = spark.createDataFrame([(*r, "Other", "Other") for r in made_up], "id long, region string, team_focus string, architecture_clean string, education_clean string")
    got = {(r.row_label, r.col_label): r.respondents for r in answers_together(rows, ["region", "team_focus"]).collect()}
    assert got == {("a", "x"): 2, ("x", "a"): 2, ("b", "y"): 1, ("y", "b"): 1, ("a", "y"): 1, ("y", "a"): 1}


def test_approximate_shares_of_many_groups_stay_within_two_percent(spark):
    columns = ["id", "cast(id % 200 as string) as region", "'a' as role_clean", "'b' as industry", "'c' as management_vs_non"]
    columns += ["'10,000+' as org_size", "'Daily' as ai_usage_frequency", "'d' as architecture_trend", "'e' as education_topic"]
    got = approx_distributions(spark.range(200 * 60_000).selectExpr(*columns), ["region"]).collect()
    assert len(got) == 200
    assert all(abs(r.respondents - 60_000) <= 1200 and r.pct == 0.5 for r in got)
