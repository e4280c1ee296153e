"""Keeping the respondent tables current as submissions arrive.

``upsert`` merges submissions into a respondent table keyed by id where the
latest submission wins; it is idempotent and order-independent, so replaying
or reordering batches cannot change the result.  ``merge_expanded`` replaces
every resubmitted respondent's rows in the expanded table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from canvass.operators.cleaning import latest_submissions, prepare


def upsert(table: DataFrame | None, submissions: DataFrame) -> DataFrame:
    """The respondent table after taking in ``submissions`` (latest per id wins)."""
    combined = submissions if table is None else table.unionByName(submissions)
    return latest_submissions(combined)


def merge_expanded(
    expanded: DataFrame, submissions: DataFrame, mappings: DataFrame, storage: DataFrame
) -> DataFrame:
    """Expanded rows of respondents without a submission, plus freshly prepared
    rows for every respondent with one."""
    prepared = prepare(submissions, mappings, storage)
    untouched = expanded.join(submissions.select("id").distinct(), "id", "left_anti")
    return untouched.unionByName(prepared.select(*expanded.columns))
