"""Data-quality jobs: fixed-choice validation and lookup coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.config import AI_FREQUENCY_LEVELS, GROWTH_LEVELS, NORMALIZED_FIELDS, ORG_SIZE_LEVELS
from canvass.functions import clean_text, trim_text

# Fixed-choice questions and their allowed answers.
FIXED_CHOICES = {
    "org_size": ORG_SIZE_LEVELS,
    "ai_usage_frequency": AI_FREQUENCY_LEVELS,
    "team_growth_2026": GROWTH_LEVELS,
}


def invalid_answers(submissions: DataFrame, choices: dict = FIXED_CHOICES) -> DataFrame:
    """``(id, submitted_at, field, value)`` per submission and failing column.

    A value is trimmed and then matched exactly; null passes.
    """
    checks = F.array(
        *[
            F.struct(F.lit(c).alias("field"), F.col(c).alias("value"), trim_text(c).isin(levels).alias("ok"))
            for c, levels in choices.items()
        ]
    )
    return (
        submissions.select("id", "submitted_at", F.explode(checks).alias("_c"))
        .where(F.col("_c.value").isNotNull() & ~F.col("_c.ok"))
        .select("id", "submitted_at", "_c.field", "_c.value")
    )


def split_valid(submissions: DataFrame, choices: dict = FIXED_CHOICES) -> tuple[DataFrame, DataFrame]:
    """Submissions passing every fixed-choice check, and the quarantined failures."""
    failures = invalid_answers(submissions, choices)
    passing = submissions.join(failures.select("id", "submitted_at").distinct(), ["id", "submitted_at"], "left_anti")
    return passing, failures


def unmapped_texts(submissions: DataFrame, mappings: DataFrame, storage: DataFrame) -> DataFrame:
    """Trimmed answers that no lookup matches, with submission and respondent counts.

    The four normalised questions match ignoring case; storage answers match
    exactly.  All five are checked with one anti-join against the union of the
    lookups.
    """
    fields = list(NORMALIZED_FIELDS) + ["storage_environment"]
    entries = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                clean_text(f).alias("text"),
                (F.lower(clean_text(f)) if f in NORMALIZED_FIELDS else clean_text(f)).alias("key"),
            )
            for f in fields
        ]
    )
    answers = (
        submissions.select("id", "submitted_at", F.explode(entries).alias("_a"))
        .select("id", "submitted_at", "_a.*")
        .where(F.col("text").isNotNull())
    )
    keys = mappings.select("field", F.lower("Original_Response").alias("key")).unionByName(
        storage.select(F.lit("storage_environment").alias("field"), F.col("Original_Response").alias("key"))
    ).distinct()
    missing = answers.join(keys, ["field", "key"], "left_anti")
    return missing.groupBy("field", "text").agg(
        F.count_distinct("id", "submitted_at").alias("submissions"),
        F.count_distinct("id").alias("respondents"),
    )
