"""Physical-plan properties that matter at scale."""

from canvass.config import MULTISELECT_COLUMNS
from canvass.functions.core import OPTION_SEPARATOR
from canvass.operators import cleaning, scoring
from canvass.operators.selection import select_rows
from canvass.plans import game, preparation
from canvass.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_reads_the_event_log_once_and_shuffles_it_by_game(spark, sf001):
    plan = plan_of(game.game_summaries(spark, sf001))
    assert plan.count("game_events.parquet") == 1
    assert "hashpartitioning(game_id" in plan


def test_questions_are_sent_to_the_events(spark, sf001):
    plan = plan_of(game.player_stats(spark, sf001))
    assert "SortMergeJoin" not in plan
    assert plan.count("hashpartitioning(game_id") == 1


def test_a_long_log_gets_more_partitions(spark, sf001, monkeypatch):
    events = read_table(spark, sf001, "game_events")
    monkeypatch.setattr(scoring, "EVENTS_PER_TASK", events.count() // 20)
    assert scoring.by_game(events).rdd.getNumPartitions() >= 20


def test_a_task_takes_no_more_events_below_the_usual_number_of_tasks(spark, sf001, monkeypatch):
    events = read_table(spark, sf001, "game_events")
    monkeypatch.setattr(scoring, "EVENTS_PER_TASK", events.count() // 20)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 200)
    try:  # adaptive execution would merge the usual tasks again
        assert 20 <= scoring.by_game(events).rdd.getNumPartitions() <= 21
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_preparation_splits_each_answer_once(spark, sf001):
    tables = [read_table(spark, sf001, t) for t in ("survey_responses", "response_mappings", "storage_mapping")]
    plan = cleaning.prepare(*tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(OPTION_SEPARATOR) == len(MULTISELECT_COLUMNS)


def test_selection_reaches_the_scan(spark, sf001):
    plan = plan_of(select_rows(read_table(spark, sf001, "survey_expanded")).select("id", "industry"))
    assert "PushedFilters: [IsNotNull(role_clean)" in plan
    assert "In(org_size" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(preparation.normalize_role(spark, sf001))
    assert "ReadSchema: struct<id:bigint,submitted_at:timestamp,role:string>" in plan


def test_lookups_are_broadcast(spark, sf001):
    responses = cleaning.distinct_submissions(read_table(spark, sf001, "survey_responses"))
    mappings = read_table(spark, sf001, "response_mappings")
    plan = plan_of(cleaning.normalize(responses, "role", mappings, "role_clean"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_guess_errors_need_no_window_over_games(spark, sf001):
    events = read_table(spark, sf001, "game_events")
    bank = spark.createDataFrame([(1, 50.0)], "question_no int, answer double")
    assert "Window" not in plan_of(scoring.guess_errors(events, bank))
