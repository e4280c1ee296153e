"""Laws the jobs must obey, checked on built rows or against exact versions."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from canvass.operators import cleaning, distributions, merging, ranking, scoring
from canvass.plans import dashboard, game, preparation
from canvass.sources.tables import read_table
from tests.conftest import rows_of_spark


def test_deck_deals_every_question_once_per_pass(spark):
    # A made-up bank of six questions and two made-up games of eighteen turns.
    bank = spark.createDataFrame(
        [("s", f"a{i}", f"b{i}") for i in range(6)], "series_id string, anchor_label string, compare_label string"
    )
    events = spark.createDataFrame(
        [(g * 100 + t, 1, g, "higher_lower", "answer", t) for g in (1, 2) for t in range(18)],
        "event_id long, player_id long, game_id long, mode string, event_type string, turn long",
    )
    dealt = scoring.deal_deck(events, bank, 42)
    rows = dealt.collect()
    assert len(rows) == 36
    by_pass = {}
    for r in rows:
        by_pass.setdefault((r["game_id"], r["turn"] // 6), []).append(r["anchor_label"])
    assert all(sorted(v) == [f"a{i}" for i in range(6)] for v in by_pass.values())
    per_turn = {}
    for r in rows:
        per_turn.setdefault(r["turn"], set()).add(r["anchor_label"])
    assert all(len(v) == 1 for v in per_turn.values())
    passes = [[per_turn[t].copy().pop() for t in range(p * 6, p * 6 + 6)] for p in range(3)]
    assert passes[0] != passes[1] or passes[1] != passes[2]
    assert rows_of_spark(dealt) == rows_of_spark(scoring.deal_deck(events, bank, 42))


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_dir

    return data_dir(request.param)


def test_deck_job_covers_every_answer_turn(spark, folder):
    dealt = game.deal_higher_lower_deck(spark, folder)
    events = scoring.distinct_events(read_table(spark, folder, "game_events"))
    turns = events.where("mode = 'higher_lower' AND event_type = 'answer' AND turn IS NOT NULL").select(
        "game_id", "turn"
    ).distinct()
    assert dealt.count() == turns.count()
    assert dealt.select("game_id", "turn").distinct().count() == turns.count()


def _within(approx, exact, rel, small_abs, small_limit):
    if exact < small_limit:
        return abs(approx - exact) <= small_abs
    return abs(approx - exact) <= rel * exact


def test_approx_distributions_within_bounds(spark, folder):
    approx = {(r[0], r[1]): (r[2], r[3]) for r in dashboard.approx_dimension_distribution(spark, folder).collect()}
    expanded = read_table(spark, folder, "survey_expanded")
    from canvass.config import DISTRIBUTION_DIMENSIONS
    from canvass.operators.respondents import with_recodes
    from canvass.operators.selection import select_rows

    selected = select_rows(with_recodes(expanded))
    exact = {}
    for d in DISTRIBUTION_DIMENSIONS:
        for r in distributions.respondent_shares(selected, d).collect():
            exact[(d, r["label"])] = (r["respondents"], r["pct"])
    assert set(approx) == set(exact)
    for k, (n, p) in exact.items():
        an, ap = approx[k]
        assert _within(an, n, 0.02, 2, 100), (k, an, n)
        assert _within(ap, p, 0.02, 0.2, 10), (k, ap, p)


def test_approx_crosstab_within_bounds(spark, folder):
    approx = {tuple(r[:4]): r[4] for r in dashboard.approx_crosstab_counts(spark, folder).collect()}
    exact = {tuple(r[:4]): r[4] for r in dashboard.crosstab_all_dimension_pairs(spark, folder).collect()}
    assert set(approx) == set(exact)
    assert all(_within(approx[k], n, 0.02, 2, 100) for k, n in exact.items())


def test_score_quantiles_rank_error(spark, folder):
    quantiles = game.approx_score_quantiles(spark, folder).collect()
    scores = {}
    for r in game.game_summaries(spark, folder).where("answers >= 1").collect():
        scores.setdefault(r["mode"], []).append(r["score"])
    assert {r["mode"] for r in quantiles} == set(scores)
    for r in quantiles:
        s = scores[r["mode"]]
        at_most = sum(x <= r["score"] for x in s) / len(s)
        below = sum(x < r["score"] for x in s) / len(s)
        assert below - 0.01 <= r["quantile"] <= at_most + 0.01, r


def test_upsert_ignores_order_batches_and_replays(spark, sf001):
    responses = read_table(spark, sf001, "survey_responses")
    whole = merging.upsert(None, responses)
    parts = responses.randomSplit([1.0] * 4, seed=7)
    random.Random(3).shuffle(parts)
    table = None
    for part in parts + parts[:2]:
        table = merging.upsert(table, part)
    assert rows_of_spark(table) == rows_of_spark(whole)


def test_merge_is_idempotent(spark, sf001):
    expanded = read_table(spark, sf001, "survey_expanded")
    responses = read_table(spark, sf001, "survey_responses")
    mappings = read_table(spark, sf001, "response_mappings")
    storage = read_table(spark, sf001, "storage_mapping")
    once = merging.merge_expanded(expanded, responses, mappings, storage)
    twice = merging.merge_expanded(once, responses, mappings, storage)
    assert rows_of_spark(once) == rows_of_spark(twice)


def test_prepare_row_count_is_product_of_options(spark, sf001):
    responses = read_table(spark, sf001, "survey_responses")
    prepared = preparation.prepare_survey(spark, sf001)
    assert prepared.count() == cleaning.expected_rows(cleaning.latest_submissions(responses))
    assert prepared.select("id").distinct().count() == responses.select("id").distinct().count()


def test_repeated_rows_change_no_distinct_metric(spark, sf001):
    expanded = read_table(spark, sf001, "survey_expanded")
    doubled = expanded.unionByName(expanded)
    for d in ["industry", "team_focus", "bottleneck_clean"]:
        a = distributions.distribution(expanded, d)
        b = distributions.distribution(doubled, d)
        assert rows_of_spark(a) == rows_of_spark(b)


def test_large_rankings_take_the_distributed_path(spark, monkeypatch):
    df = spark.createDataFrame([(f"l{i:03d}", i % 7) for i in range(200)], "label string, n long")
    order = [F.col("n").desc(), F.col("label").asc()]
    got = ranking.ranked(df, order)
    from pyspark.sql import Window

    want = df.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    assert rows_of_spark(got) == rows_of_spark(want)
    assert "_part" not in got.columns


def test_positions_match_a_single_window(spark):
    rows = [(f"label{i % 97}", i % 13) for i in range(2000)]
    df = spark.createDataFrame(rows, "label string, n long").groupBy("label").agg(F.sum("n").alias("n"))
    order = [F.col("n").desc(), F.col("label").asc()]
    got = ranking.with_position(df.repartition(7), order)
    from pyspark.sql import Window

    want = df.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    assert rows_of_spark(got) == rows_of_spark(want)


BATCH_JOBS = [dashboard.survey_dashboard, dashboard.crosstab_all_dimension_pairs, game.game_summaries,
              preparation.prepare_survey, preparation.unmapped_variants]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_batch_plans_run_no_python(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan


def test_classifier_recovers_held_out_variants(spark, sf001):
    from canvass.operators import classify

    mappings = read_table(spark, sf001, "response_mappings")
    variants = classify.variants_of(mappings).withColumn(
        "_held", F.conv(F.substring(F.md5("variant"), 1, 4), 16, 10).cast("int") % 4 == 0
    )
    train = variants.where(~F.col("_held")).drop("_held")
    held = variants.where("_held")
    guessed = classify.nearest_category(held.select("field", F.col("variant").alias("text")), train)
    joined = guessed.join(held.select("field", F.col("variant").alias("text"), F.col("category").alias("truth")),
                          ["field", "text"])
    total = joined.count()
    right = joined.where(F.col("category") == F.col("truth")).count()
    majority = (
        held.groupBy("field", "category").count().groupBy("field").agg(F.max("count").alias("m"))
        .agg(F.sum("m")).first()[0]
    )
    assert total > 20
    assert right / total >= 0.5 and right > majority, (right, total, majority)


def test_format_metric(spark):
    from canvass.functions import format_metric

    df = spark.createDataFrame([(6.25, 1234567.0)], "p double, n double")
    row = df.select(format_metric("p", "pct1"), format_metric("p", "pct0"), format_metric("n", "count")).first()
    assert tuple(row) == ("6.2%", "6%", "1,234,567")


def test_array_and_expanded_inputs_agree(spark, sf001):
    from canvass.operators import crosstab, respondents

    expanded = read_table(spark, sf001, "survey_expanded")
    arrays = respondents.respondents_with_options(expanded)
    assert arrays.count() == expanded.select("id").distinct().count()
    for d in ["team_focus", "ai_helps_with", "industry"]:
        assert rows_of_spark(distributions.distribution(arrays, d)) == rows_of_spark(
            distributions.distribution(expanded, d)
        )
    a = crosstab.crosstab_counts(arrays, "modeling_pain_points", "region")
    b = crosstab.crosstab_counts(expanded, "modeling_pain_points", "region")
    assert rows_of_spark(a) == rows_of_spark(b)


def test_running_count_splits_a_hot_key(spark):
    from pyspark.sql import Window

    # Made-up rows: one key holds most of them, so it spans several partitions.
    rows = [(1 if i % 10 else 2 + i % 5, i, i % 3 == 0) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, t long, f boolean")
    got = ranking.running_count_by_key(df.repartition(6), "k", [F.col("t")], F.col("f"), "n")
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("n", F.sum(F.col("f").cast("long")).over(w))
    assert rows_of_spark(got) == rows_of_spark(want)
