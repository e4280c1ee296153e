"""The dashboard's facet selection and respondent counts.

A selection is an AND of IN-lists over the six facet columns.  A facet left
out of ``selections`` takes its default: the fixed level list for org size and
AI frequency, any non-null value for the data-driven facets.  An empty list
selects nothing.  Counts are of distinct respondent ids, so repeated rows and
the multi-select explosion never count twice.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.config import DEFAULT_FACET_LEVELS, FACETS
from canvass.functions import pct


def selection_predicate(selections: dict | None = None) -> Column:
    selections = selections or {}
    conditions = []
    for facet in FACETS:
        chosen = selections.get(facet)
        if chosen is not None:
            chosen = list(chosen)
            conditions.append(F.col(facet).isin(chosen) if chosen else F.lit(False))
        elif facet in DEFAULT_FACET_LEVELS:
            conditions.append(F.col(facet).isin(DEFAULT_FACET_LEVELS[facet]))
        else:
            conditions.append(F.col(facet).isNotNull())
    # A plain conjunction, so each condition can be pushed into the scan.
    return reduce(and_, conditions)


def select_rows(df: DataFrame, selections: dict | None = None) -> DataFrame:
    """Rows passing the facet selection (defaults for facets not given)."""
    return df.filter(selection_predicate(selections))


def respondent_counts(df: DataFrame, selections: dict | None = None, id_col: str = "id") -> DataFrame:
    """One row: all distinct ids, the distinct ids with a selected row, and the share."""
    chosen = selection_predicate(selections)
    return df.agg(
        F.count_distinct(id_col).alias("total"),
        F.count_distinct(F.when(chosen, F.col(id_col))).alias("selected"),
    ).select("total", "selected", pct("selected", "total").alias("pct"))


def with_total(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach a one-row aggregate (such as the respondent total) to every row.

    ``totals`` is a global aggregate without grouping keys, so it has exactly
    one row and broadcasting it is always safe.
    """
    return df.crossJoin(F.broadcast(totals))


def grouped_by_id(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Hash-partition rows by respondent before a step that multiplies them.

    A cube emits dozens of entries per row; an explicit partition count keeps
    that fan-out parallel on narrow inputs too.  Rows of one respondent stay
    together, so a per-id deduplication that follows needs no further shuffle.
    """
    setting = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    partitions = int(setting) if setting.isdigit() else df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(partitions, id_col)
