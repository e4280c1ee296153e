"""Respondent grain: the base table, load-time recodes and grain checks."""

from __future__ import annotations

from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.config import (
    ARCHITECTURE_RECODE,
    EDUCATION_TOPICS,
    FIREFIGHTING_OPTION,
    MULTISELECT_COLUMNS,
    OTHER,
)


def recode(column: str, mapping: dict, default: str = OTHER):
    """Exact, case-sensitive recode through a literal map; misses and null give ``default``."""
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.coalesce(F.try_element_at(lookup, F.col(column)), F.lit(default))


def bucket_other(column: str, keep: list, default: str = OTHER):
    """The value when it is one of ``keep`` (exact match), else ``default``."""
    return F.when(F.col(column).isin(keep), F.col(column)).otherwise(F.lit(default))


def architecture_clean(column: str = "architecture_trend"):
    return recode(column, ARCHITECTURE_RECODE)


def education_clean(column: str = "education_topic"):
    return bucket_other(column, EDUCATION_TOPICS)


def with_recodes(df: DataFrame) -> DataFrame:
    """Add ``architecture_clean`` and ``education_clean`` as the dashboard reads them."""
    if "architecture_clean" not in df.columns:
        df = df.withColumn("architecture_clean", architecture_clean())
    if "education_clean" not in df.columns:
        df = df.withColumn("education_clean", education_clean())
    return df


def respondent_base(expanded: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per respondent: every column but the three multi-selects.

    Those columns are constant within an id, so any row of the id stands for
    it; we take the smallest, so the result is the same on every run even
    when a respondent's rows disagree.  The minimum aggregates map-side.
    """
    kept = [c for c in expanded.columns if c not in MULTISELECT_COLUMNS and c != id_col]
    return one_per_id(expanded, kept, id_col)


def respondents_with_options(expanded: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per respondent with the three multi-selects as sorted arrays.

    The other columns come from the respondent's smallest row.  An id's
    options are few, so each array is small; the operators accept this
    table wherever they accept the expanded one.
    """
    base = respondent_base(expanded, id_col)
    options = expanded.groupBy(id_col).agg(
        *[F.array_sort(F.collect_set(c)).alias(c) for c in MULTISELECT_COLUMNS]
    )
    return base.join(options, id_col)


def exploded(df: DataFrame, columns: list) -> DataFrame:
    """``df`` with every array-typed column among ``columns`` exploded (an
    empty array gives one null), so an operator reads one label per row."""
    from pyspark.sql.types import ArrayType

    for c in dict.fromkeys(columns):
        if c in df.columns and isinstance(df.schema[c].dataType, ArrayType):
            df = df.withColumn(c, F.explode_outer(c))
    return df


def one_per_id(expanded: DataFrame, columns: list, id_col: str = "id") -> DataFrame:
    """One row per id holding ``columns``, from the id's smallest row."""
    first = expanded.groupBy(id_col).agg(F.min(F.struct(*columns)).alias("_r"))
    return first.select(id_col, *[F.col(f"_r.{c}").alias(c) for c in columns])


def grain_violations(expanded: DataFrame, id_col: str = "id") -> DataFrame:
    """Each id and check it fails among the rules of the expanded table's grain.

    Checks: every non-multi-select column constant within the id (null counts
    as a value); option counts and the firefighting flag agree with the
    exploded options; the row count equals the product of the option counts.
    All checks are folded into one aggregation per id.
    """
    constant = [c for c in expanded.columns if c not in MULTISELECT_COLUMNS and c != id_col]
    # Null counts as a value: wrap each value in a struct so nulls are counted distinctly.
    # An id's rows are few, so a per-id set is small; sizes of sets replace
    # distinct aggregates, which would copy every row once per column.
    aggs = [F.size(F.collect_set(F.struct(F.col(c).alias("v")))).alias(f"_d_{c}") for c in constant]
    aggs += [
        F.count("*").alias("_rows"),
        F.size(F.collect_set("team_focus")).alias("_focuses"),
        F.size(F.collect_set("modeling_pain_points")).alias("_pains"),
        F.size(F.collect_set("ai_helps_with")).alias("_helps"),
        F.min("num_focuses").alias("_min_nf"),
        F.max("num_focuses").alias("_max_nf"),
        F.min("num_pains").alias("_min_np"),
        F.max("num_pains").alias("_max_np"),
        F.min(F.col("fights_fires").cast("int")).alias("_min_ff"),
        F.max(F.col("fights_fires").cast("int")).alias("_max_ff"),
        F.max((F.col("team_focus") == F.lit(FIREFIGHTING_OPTION)).cast("int")).alias("_has_ff"),
    ]
    per_id = expanded.groupBy(id_col).agg(*aggs)

    def differs(lo, hi, expected):
        return F.coalesce((F.col(lo) != expected) | (F.col(hi) != expected), F.lit(True))

    has_ff = F.coalesce(F.col("_has_ff"), F.lit(0))
    checks = [F.when(F.col(f"_d_{c}") > 1, F.lit(f"constant:{c}")) for c in constant]
    checks += [
        F.when(differs("_min_nf", "_max_nf", F.col("_focuses")), F.lit("num_focuses")),
        F.when(differs("_min_np", "_max_np", F.col("_pains")), F.lit("num_pains")),
        F.when(differs("_min_ff", "_max_ff", has_ff), F.lit("fights_fires")),
        F.when(
            F.col("_rows")
            != reduce(
                lambda a, b: a * b,
                [F.greatest(F.col(c), F.lit(1)) for c in ["_focuses", "_pains", "_helps"]],
            ),
            F.lit("row_count"),
        ),
    ]
    failed = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return per_id.select(F.col(id_col), F.explode(failed).alias("failed_check"))
