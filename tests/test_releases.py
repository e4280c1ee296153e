"""Releases of the survey: right, repeatable, and whole when a refresh fails."""

import pytest
from pyspark.sql import functions as F

from canvass.plans import releases
from canvass.session import new_folder
from canvass.sources.releases import publish, published
from canvass.sources.tables import read_table
from tests.conftest import assert_same, rows_of_spark


def test_release_matches_sql(spark, sf001, duck001):
    columns = ["panel", "group_label", "label", "respondents", "total", "pct", "position"]
    assert_same(releases.refresh_survey_release(spark, sf001), duck001, releases.REFRESH_SURVEY_RELEASE_SQL, columns)


def test_second_refresh_changes_nothing(spark, sf001):
    folder = new_folder(spark, "releases")
    expanded, *others = (read_table(spark, sf001, t) for t in ("survey_expanded", "survey_responses", "response_mappings", "storage_mapping"))
    expanded = expanded.where("id % 4 = 0")
    others[0] = others[0].where("id % 4 = 0")
    tables = ("survey_expanded", "dashboard", "quarantine", "higher_lower_bank", "guess_bank")
    releases.release_survey(expanded, *others, folder)
    first = [rows_of_spark(published(spark, folder, t)) for t in tables]
    assert all(first)
    releases.release_survey(published(spark, folder, "survey_expanded"), *others, folder)
    assert [rows_of_spark(published(spark, folder, t)) for t in tables] == first


def test_repeated_submissions_are_dropped_once(spark, sf001, monkeypatch):
    taken = []

    def stop(submissions):
        taken.append(submissions)
        raise InterruptedError

    monkeypatch.setattr(releases.quality, "split_valid", stop)
    with pytest.raises(InterruptedError):
        releases.refresh_survey_release(spark, sf001)
    assert "Aggregate" not in taken[0]._jdf.queryExecution().optimizedPlan().toString()


def test_failed_release_leaves_the_old_one(spark):
    folder = new_folder(spark, "releases")
    publish(folder, {"a": spark.range(3), "b": spark.range(4)})
    with pytest.raises(Exception, match="made to fail"):
        publish(folder, {"a": spark.range(5), "b": spark.range(5).select(F.raise_error(F.lit("made to fail")).alias("id"))})
    assert (published(spark, folder, "a").count(), published(spark, folder, "b").count()) == (3, 4)
