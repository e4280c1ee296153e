"""Hand-built rows with known answers: six respondents and two scoring runs.

All rows here are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from canvass.operators import cohorts, crosstab, distributions, panels, rates, scoring, selection
from canvass.functions import pct

OWN, FAST, HARD, TOOLS, WELL = (
    "Lack of ownership", "Move fast pressure", "Hard to maintain", "Tools inadequate",
    "None / modeling is going well",
)
FIRES = "Firefighting / unplanned work"

# id, role_clean, industry, org_size, bottleneck_clean, pains, focuses, helps
RESPONDENTS = [
    (1, "Data Engineer", "Healthcare", "10,000+", "Legacy / tech debt", [OWN, FAST], [FIRES, "Pipelines"], ["Code"]),
    (2, "Data Engineer", "Healthcare", "50–199", "Data quality", [HARD, OWN, FAST], ["Pipelines"], ["Code", "Docs"]),
    (3, "Data Engineer", "Tech", "50–199", "Legacy / tech debt", [FAST], [FIRES], []),
    (4, "Manager / Director / VP", "Tech", "10,000+", "Lack of leadership", [WELL], ["Pipelines"], ["Docs"]),
    (5, "Manager / Director / VP", "Tech", "200–999", None, [HARD, TOOLS], ["Pipelines"], ["Code"]),
    # An ASCII hyphen in the size, on purpose: the default selection drops it.
    (6, "Analytics Engineer", "Tech", "50-199", "Legacy / tech debt", [], ["Pipelines"], ["Code"]),
]


def _pairs(options):
    o = sorted(set(options))
    pairs = sorted(f"{a} + {b}" for i, a in enumerate(o) for b in o[i + 1:])
    return " | ".join(pairs) if pairs else None


@pytest.fixture(scope="module")
def survey(spark):
    rows = []
    for rid, role, industry, size, bottleneck, pains, focuses, helps in RESPONDENTS:
        for p in pains or [None]:
            for f in focuses or [None]:
                for h in helps or [None]:
                    rows.append((
                        rid, role, industry, "Europe", size, "Daily",
                        "Management" if role.startswith("Manager") else "Non-Management",
                        bottleneck, p, f, h, FIRES in focuses, _pairs(pains), "Grow", "Lakehouse",
                        "Data modeling", "Airflow", "Kimball",
                    ))
    schema = (
        "id long, role_clean string, industry string, region string, org_size string, ai_usage_frequency string, "
        "management_vs_non string, bottleneck_clean string, modeling_pain_points string, team_focus string, "
        "ai_helps_with string, fights_fires boolean, pain_point_pair string, team_growth_2026 string, "
        "architecture_trend string, education_topic string, orchestration_clean string, modeling_clean string"
    )
    return spark.createDataFrame(rows, schema)


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_explosion_rows(survey):
    assert survey.count() == 15
    assert survey.select("id").distinct().count() == 6


def test_default_selection_drops_dirty_size(survey):
    row = selection.respondent_counts(survey).first()
    assert (row["total"], row["selected"], row["pct"]) == (6, 5, 83.3)


def test_distribution_ignores_null_label_but_keeps_it_in_denominator(survey):
    got = as_map(distributions.respondent_shares(survey, "bottleneck_clean"), "label", "pct")
    assert got == {"Legacy / tech debt": 50.0, "Lack of leadership": 16.7, "Data quality": 16.7}


def test_multiselect_prevalence(survey):
    got = as_map(distributions.respondent_shares(survey, "modeling_pain_points"), "label", "pct")
    assert got == {FAST: 50.0, HARD: 33.3, OWN: 33.3, TOOLS: 16.7, WELL: 16.7}


def test_cohort_sizes(survey):
    everyone = {f: None for f in ["org_size"]}
    everyone["org_size"] = ["10,000+", "50–199", "200–999", "50-199"]
    row = cohorts.cohort_sizes(survey, [f"{OWN} + {FAST}"], everyone).first()
    assert (row["in_cohort"], row["rest"], row["total"]) == (2, 4, 6)


def test_grouped_distribution_uses_group_respondents(survey):
    got = distributions.grouped_distribution(survey, "modeling_pain_points", "industry")
    healthcare = {r["label"]: r["pct"] for r in got.collect() if r["group_label"] == "Healthcare"}
    assert healthcare == {OWN: 100.0, FAST: 100.0, HARD: 50.0}


def test_column_percent_uses_cell_sums(survey):
    everyone = {"org_size": ["10,000+", "50–199", "200–999", "50-199"]}
    counts = crosstab.crosstab_counts(survey, "modeling_pain_points", "industry", everyone)
    got = crosstab.crosstab_pct(counts, "col_label")
    healthcare = {r["row_label"]: r["pct"] for r in got.collect() if r["col_label"] == "Healthcare"}
    assert healthcare == {OWN: 40.0, FAST: 40.0, HARD: 20.0, TOOLS: 0.0, WELL: 0.0}


def test_crosstab_rejects_one_column_on_both_axes(survey):
    with pytest.raises(ValueError):
        crosstab.crosstab_counts(survey, "industry", "industry")


def test_group_rates(survey):
    fires = rates.Series("fires", "industry", lambda: F.col("fights_fires"))
    legacy = rates.Series(
        "legacy", "role_clean", lambda: F.col("bottleneck_clean") == "Legacy / tech debt",
        ("Data Engineer", "Analytics Engineer", "Manager / Director / VP", "Data Architect"), rates.BY_LIST,
    )
    values = rates.all_series_values(survey, [fires, legacy])
    got = {(r["series_id"], r["label"]): r["value"] for r in values.collect()}
    assert got[("fires", "Healthcare")] == 50.0 and got[("fires", "Tech")] == 25.0
    assert [got[("legacy", g)] for g in legacy.groups] == [66.7, 100.0, 0.0, None]
    bank = rates.higher_lower_bank(None, [legacy], values)
    assert bank.count() == 4 * 3


def test_percent_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 16), (17, 2000), (0, 0)], "n long, d long")
    assert [r[0] for r in df.select(pct("n", "d")).collect()] == [6.2, 0.8, None]


def _hl_events(spark, calls):
    rows = [(i, 7, 70, "higher_lower", "answer", i, "s", "a", "b", c) for i, c in enumerate(calls)]
    return spark.createDataFrame(
        rows,
        "event_id long, player_id long, game_id long, mode string, event_type string, turn long, series_id string, "
        "anchor_label string, compare_label string, said_higher boolean",
    )


def test_higher_lower_tie_counts_as_higher(spark):
    bank = spark.createDataFrame([("s", "a", 40.0, "b", 40.0)],
                                 "series_id string, anchor_label string, anchor_value double, "
                                 "compare_label string, compare_value double")
    got = scoring.score_higher_lower(_hl_events(spark, [True, False]), bank).orderBy("turn").collect()
    assert [r["correct"] for r in got] == [True, False]


def test_higher_lower_streak_points(spark):
    bank = spark.createDataFrame([("s", "a", 10.0, "b", 20.0)],
                                 "series_id string, anchor_label string, anchor_value double, "
                                 "compare_label string, compare_value double")
    calls = [True] * 6 + [False, True]
    got = scoring.score_higher_lower(_hl_events(spark, calls), bank).orderBy("turn").collect()
    assert [r["points"] for r in got] == [10, 20, 30, 40, 50, 50, 0, 10]
    assert got[-1]["score"] == 210 and got[-1]["best_streak"] == 6
    assert [r["tier"] for r in got] == [0, 0, 1, 1, 2, 2, 0, 0]


def test_guess_scoring_and_grade(spark):
    guesses = [52, 53, 55, 56, 60, 61, 70, 71, 75, 76, 50]
    events = spark.createDataFrame(
        [(i, 9, 90, "guess", "answer", i, i + 1, g) for i, g in enumerate(guesses)]
        + [(100, 9, 90, "guess", "start", None, None, None)],
        "event_id long, player_id long, game_id long, mode string, event_type string, turn long, "
        "question_no int, guess int",
    )
    bank = spark.createDataFrame([(q, 50.0) for q in range(1, 12)], "question_no int, answer double")
    scored = scoring.score_guesses(events, bank)
    got = scored.orderBy("turn").collect()
    assert [r["points"] for r in got] == [100, 75, 75, 50, 50, 25, 25, 10, 10, 0, 100]
    summary = scoring.game_summaries(scoring.score_events(scoring.by_game(events), None, bank)).first()
    assert (summary["score"], summary["max_score"], summary["best_streak"], summary["grade"]) == (520, 1100, 5, "Decent")


def test_dashboard_keeps_every_kpi_when_nobody_matches(survey):
    from canvass.operators import panels

    nobody_grows = (
        survey.withColumn("team_growth_2026", F.lit("Shrink"))
        .withColumn("Category", F.lit("Lake / Lakehouse"))
        .withColumn("ai_adoption", F.lit("Experimenting"))
    )
    rows = {r["panel"]: r for r in panels.dashboard_panels(nobody_grows).collect() if r["label"] is None}
    assert set(rows) == {"daily_ai", "legacy", "grow", "fires"}
    assert (rows["grow"]["respondents"], rows["grow"]["pct"], rows["grow"]["total"]) == (0, 0.0, 5)


def test_cohort_sizes_list_every_pair_when_nobody_is_selected(survey):
    rows = cohorts.cohort_sizes(survey, [f"{OWN} + {FAST}", f"{HARD} + {TOOLS}"], {"industry": []}).collect()
    assert sorted((r["pair"], r["in_cohort"], r["rest"], r["total"], r["in_pct"]) for r in rows) == [
        (f"{HARD} + {TOOLS}", 0, 0, 0, None), (f"{OWN} + {FAST}", 0, 0, 0, None),
    ]


def test_dashboard_for_nobody_keeps_the_kpis(survey):
    from canvass.operators import panels

    full = survey.withColumn("Category", F.lit("Lake / Lakehouse")).withColumn("ai_adoption", F.lit("Experimenting"))
    rows = panels.dashboard_panels(full, {"industry": []}).collect()
    assert sorted((r["panel"], r["respondents"], r["total"], r["pct"]) for r in rows) == [
        ("daily_ai", 0, 0, None), ("fires", 0, 0, None), ("grow", 0, 0, None), ("legacy", 0, 0, None),
    ]


def test_dashboards_of_named_selections(survey):
    survey = survey.withColumns({c: F.lit("x") for c in ("Category", "ai_adoption")})
    named = {"engineers": {"role_clean": ["Data Engineer", "Nobody's role"]}, "dashes": {"org_size": ["50-199"]}, "none": {"region": []}}
    rows = panels.dashboards(survey, named).collect()
    legacy = {r["selection"]: (r["respondents"], r["total"], r["pct"]) for r in rows if r["panel"] == "legacy"}
    assert legacy == {"engineers": (2, 3, 67.0), "dashes": (1, 1, 100.0), "none": (0, 0, None)}
    assert len([r for r in rows if r["selection"] == "none"]) == 4
    cells = {(r["group_label"], r["label"]): r["total"] for r in rows if r["selection"] == "dashes" and r["panel"] == "bottleneck_by_role"}
    assert cells == {("Analytics Engineer", "Legacy / tech debt"): 1}


def test_crosstab_of_two_multiselects(survey):
    counts = crosstab.crosstab_counts(survey, "team_focus", "modeling_pain_points")
    cells = {(r["row_label"], r["col_label"]): tuple(r)[2:] for r in crosstab.crosstab_shares(counts).collect()}
    assert len(cells) == 2 * 5
    # Respondents 1 and 3 fight fires under pressure; 1 and 2 build pipelines under it.
    assert cells[FIRES, FAST] == (2, 50.0, 66.7)
    assert cells["Pipelines", FAST] == (2, 50.0, 25.0)
    assert cells[FIRES, TOOLS] == (0, 0.0, 0.0)


def test_guess_charts_tag_the_asked_group_and_rank_nulls_last(spark):
    bank = spark.createDataFrame(
        [(1, "b", ["a", "b", "c", "d"], [5.0, None, 5.0, 1.0]), (2, None, ["a"], [3.0]), (3, "z", ["a"], [3.0])],
        "question_no int, highlight string, chart_labels array<string>, chart_values array<double>",
    )
    rows = {(r["question_no"], r["label"]): (r["tag"], r["rank"]) for r in rates.guess_reveal_rows(bank).collect()}
    assert rows == {
        (1, "d"): ("none", 1), (1, "a"): ("none", 2), (1, "c"): ("none", 3), (1, "b"): ("primary", 4),
        (2, "a"): ("none", 1), (3, "a"): ("none", 1),
    }


def test_guess_questions_start_over_after_the_last(spark):
    events = spark.createDataFrame(
        [(7, 0, "guess", "answer"), (7, 0, "guess", "answer"), (7, 11, "guess", "answer"), (7, 12, "guess", "answer"),
         (7, None, "guess", "answer"), (7, 3, "guess", "start"), (8, 1, "higher_lower", "answer")],
        "game_id long, turn long, mode string, event_type string",
    )
    questions = spark.createDataFrame([(n, float(n), None) for n in range(1, 12)], "question_no int, answer double, highlight string")
    dealt = {(r["game_id"], r["turn"]): r["question_no"] for r in scoring.deal_guesses(events, questions).collect()}
    assert dealt == {(7, 0): 1, (7, 11): 1, (7, 12): 2}
