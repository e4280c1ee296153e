"""The survey's release: everything the dashboard and the quiz read, renewed together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canvass.operators import cleaning, merging, panels, quality, rates
from canvass.plans.dashboard import SURVEY_DASHBOARD_SQL
from canvass.plans.preparation import MERGE_NEW_RESPONSES_SQL, QUARANTINE_INVALID_SUBMISSIONS_SQL
from canvass.session import new_folder, write_stage
from canvass.sources.releases import publish, published
from canvass.sources.tables import read_table


def release_survey(expanded: DataFrame, responses: DataFrame, mappings: DataFrame, storage: DataFrame, folder: str) -> None:
    """Take in new submissions and publish what follows from them in ``folder``.

    The release holds ``quarantine`` (invalid submissions with the reason),
    ``survey_expanded`` (respondents whose latest valid submission replaces all their
    rows), ``dashboard``, ``higher_lower_bank`` and ``guess_bank``.  Starting again from
    the published ``survey_expanded`` with the same submissions changes nothing.
    """
    # Written once: both sides of the split read it, and the checks only need a few columns.
    submissions = write_stage(cleaning.distinct_submissions(responses), "distinct-submissions")
    valid, failures = quality.split_valid(submissions)
    merged = write_stage(merging.merge_expanded(expanded, write_stage(valid, "valid-submissions"), mappings, storage), "merged")
    values = rates.all_series_values(merged)
    publish(
        folder,
        {
            "quarantine": failures,
            "survey_expanded": merged,
            "dashboard": panels.dashboard_panels(merged),
            "higher_lower_bank": rates.higher_lower_bank(None, values=values),
            "guess_bank": rates.guess_bank(merged, values=values),
        },
    )


def refresh_survey_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard of a new release that takes in all submissions."""
    folder = new_folder(spark, "survey-releases")
    tables = ("survey_expanded", "survey_responses", "response_mappings", "storage_mapping")
    release_survey(*(read_table(spark, data_dir, t) for t in tables), folder)
    return published(spark, folder, "dashboard")


REFRESH_SURVEY_RELEASE_SQL = f"""
WITH survey_responses AS (
  SELECT * FROM survey_responses
  WHERE (id, submitted_at) NOT IN (SELECT (id, submitted_at) FROM ({QUARANTINE_INVALID_SUBMISSIONS_SQL}))),
survey_expanded AS ({MERGE_NEW_RESPONSES_SQL})
SELECT * FROM ({SURVEY_DASHBOARD_SQL})
"""
