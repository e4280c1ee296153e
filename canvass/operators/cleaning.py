"""Cleaning raw survey submissions into the respondent table.

Free text is trimmed (a blank answer becomes null) and normalised through
curated variant lookups; multi-select answers become arrays of options, from
which the firefighting flag, option pairs and option counts are derived
before the table is exploded to one row per option combination.  Lookups are
broadcast behind a size check, so preparation never shuffles the responses
except to pick each respondent's latest submission.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.config import (
    ANSWER_COLUMNS,
    FIREFIGHTING_OPTION,
    MANAGEMENT,
    MANAGEMENT_ROLE,
    MULTISELECT_COLUMNS,
    NON_MANAGEMENT,
    NORMALIZED_FIELDS,
    OTHER,
)
from canvass.functions import clean_text, options, pair_list

SUBMISSION_KEY = ["id", "submitted_at"]


def distinct_submissions(responses: DataFrame) -> DataFrame:
    """One row per submission; rows equal in (id, submitted_at) are copies."""
    return responses.dropDuplicates(SUBMISSION_KEY)


def latest_submissions(responses: DataFrame) -> DataFrame:
    """Each respondent's submission with the greatest ``submitted_at``.

    ``max`` of a struct led by ``submitted_at`` is a total order over whole
    rows, so the result does not depend on row order, and it aggregates
    map-side before the shuffle by id.
    """
    others = [c for c in responses.columns if c not in SUBMISSION_KEY]
    latest = responses.groupBy("id").agg(F.max(F.struct("submitted_at", *others)).alias("_s"))
    return latest.select("id", "_s.submitted_at", *[F.col(f"_s.{c}") for c in others])


def variant_lookup(mappings: DataFrame, field: str) -> DataFrame:
    """``(_key, _category)`` for one field: lower-cased variant to its category."""
    return (
        mappings.where(F.col("field") == field)
        .select(F.lower("Original_Response").alias("_key"), F.col("Category").alias("_category"))
        .groupBy("_key")
        .agg(F.min("_category").alias("_category"))
    )


def normalize(df: DataFrame, column: str, mappings: DataFrame, output: str, field: str | None = None) -> DataFrame:
    """Add ``output``: the category of the trimmed answer, matched ignoring case.

    No match gives ``Other``; a null or blank answer gives null.
    """
    lookup = variant_lookup(mappings, field or column)
    text = clean_text(column)
    joined = df.withColumn("_key", F.lower(text)).join(lookup, "_key", "left")
    return joined.withColumn(
        output, F.when(F.col("_key").isNotNull(), F.coalesce("_category", F.lit(OTHER)))
    ).drop("_key", "_category")


def storage_category(df: DataFrame, storage: DataFrame, column: str = "storage_environment") -> DataFrame:
    """Add ``Category``: exact match of the trimmed storage answer, else null."""
    lookup = (
        storage.groupBy(F.col("Original_Response").alias("_skey")).agg(F.min("Category").alias("_scat"))
    )
    joined = df.withColumn("_skey", clean_text(column)).join(lookup, "_skey", "left")
    return joined.withColumn("Category", F.col("_scat")).drop("_skey", "_scat")


def management_flag(role_clean: str = "role_clean"):
    return F.when(F.col(role_clean) == MANAGEMENT_ROLE, F.lit(MANAGEMENT)).otherwise(F.lit(NON_MANAGEMENT))


def fights_fires(team_focus: str = "team_focus"):
    return F.array_contains(options(team_focus), FIREFIGHTING_OPTION)


def option_pairs(column: str):
    return pair_list(options(column))


def option_count(column: str):
    return F.size(options(column)).cast("int")


def explode_options(df: DataFrame, columns: list = MULTISELECT_COLUMNS) -> DataFrame:
    """One row per combination of options; an empty selection gives one null."""
    return explode_arrays(df.withColumns({c: options(c) for c in columns}), columns)


def explode_arrays(df: DataFrame, columns: list = MULTISELECT_COLUMNS) -> DataFrame:
    """``explode_options`` for answers that are arrays of options already."""
    for c in columns:
        df = df.withColumn(c, F.explode_outer(c))
    return df


def clean_answers(df: DataFrame) -> DataFrame:
    """Trim every text answer; blanks become null."""
    return df.select(*[clean_text(c).alias(c) if c in ANSWER_COLUMNS else F.col(c) for c in df.columns])


PREPARED_COLUMNS = (
    ["id"]
    + ANSWER_COLUMNS
    + [
        "role_clean", "bottleneck_clean", "orchestration_clean", "modeling_clean", "Category",
        "management_vs_non", "fights_fires", "pain_point_pair", "team_focus_pair", "num_focuses", "num_pains",
    ]
)


def prepare(responses: DataFrame, mappings: DataFrame, storage: DataFrame) -> DataFrame:
    """Raw submissions to the cleaned, exploded respondent table.

    Keeps each id's latest submission, trims answers, normalises the four
    free-text questions, looks up the storage category, derives the flags,
    pairs and counts from the option arrays, then explodes the three
    multi-selects.
    """
    df = clean_answers(latest_submissions(responses))
    for field, output in NORMALIZED_FIELDS.items():
        df = normalize(df, field, mappings, output)
    df = storage_category(df, storage)
    # Each answer is split once; all that follows reads the arrays.
    df = df.withColumns({c: options(c) for c in MULTISELECT_COLUMNS}).select(
        "*",
        management_flag().alias("management_vs_non"),
        F.array_contains("team_focus", FIREFIGHTING_OPTION).alias("fights_fires"),
        pair_list("modeling_pain_points").alias("pain_point_pair"),
        pair_list("team_focus").alias("team_focus_pair"),
        F.size("team_focus").alias("num_focuses"),
        F.size("modeling_pain_points").alias("num_pains"),
    )
    return explode_arrays(df).select(*PREPARED_COLUMNS)


def expected_rows(latest: DataFrame):
    """Rows the explosion must produce: the product of max(1, options) per submission."""
    product = None
    for c in MULTISELECT_COLUMNS:
        n = F.greatest(F.size(options(c)), F.lit(1)).cast("long")
        product = n if product is None else product * n
    return latest.agg(F.sum(product).alias("rows")).first()["rows"] or 0
