"""Crosstabs of two survey dimensions by distinct respondents.

The dense form lists every (row label, column label) of the labels present,
with zeros for empty cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.functions import pct
from canvass.operators.respondents import exploded, with_recodes
from canvass.operators.selection import select_rows, grouped_by_id
from canvass.session import write_stage


def _axes(expanded: DataFrame, rows: str, cols: str, selections: dict | None) -> DataFrame:
    if rows == cols:
        raise ValueError(f"a crosstab needs two different columns, got {rows!r} twice")
    selected = exploded(select_rows(with_recodes(expanded), selections), [rows, cols])
    return selected.select(
        F.col(rows).cast("string").alias("row_label"), F.col(cols).cast("string").alias("col_label"), "id"
    ).where(F.col("row_label").isNotNull() & F.col("col_label").isNotNull())


def crosstab_counts(
    expanded: DataFrame,
    rows: str = "role_clean",
    cols: str = "region",
    selections: dict | None = None,
) -> DataFrame:
    """``(row_label, col_label, respondents)`` over the full grid of present labels."""
    pairs = _axes(expanded, rows, cols, selections)
    # Every label of either axis occurs in some non-empty cell, so the axes
    # come from the cells: the input is scanned once, the small cell table
    # is written once and read for the labels, the grid and the counts.
    cells = write_stage(
        pairs.groupBy("row_label", "col_label").agg(F.count_distinct("id").alias("respondents")), "crosstab"
    )
    # The dense form is the product of the two axes by definition.
    grid = cells.select("row_label").distinct().crossJoin(cells.select("col_label").distinct())
    return grid.join(cells, ["row_label", "col_label"], "left").select(
        "row_label", "col_label", F.coalesce("respondents", F.lit(0)).cast("long").alias("respondents")
    )


def crosstab_pct(counts: DataFrame, over: str) -> DataFrame:
    """Each cell as a share of the sum of the cells in its column or row.

    ``over`` is ``"col_label"`` for column percentages, ``"row_label"`` for
    row percentages.  On a multi-select axis a respondent counts once per
    cell, so the sum can exceed the distinct respondents.  Sums are
    aggregated and joined back, so no task has to hold a whole column.
    """
    sums = counts.groupBy(over).agg(F.sum("respondents").alias("_sum"))
    return counts.join(sums, over).select(
        "row_label", "col_label", "respondents", pct(F.col("respondents"), F.col("_sum")).alias("pct")
    )


def crosstab_shares(counts: DataFrame) -> DataFrame:
    """Each cell with its share of its column (``col_pct``) and of its row (``row_pct``)."""
    shares = crosstab_pct(counts, "col_label").withColumnRenamed("pct", "col_pct")
    sums = counts.groupBy("row_label").agg(F.sum("respondents").alias("_sum"))
    return shares.join(sums, "row_label").select(
        "row_label", "col_label", "respondents", "col_pct", pct(F.col("respondents"), F.col("_sum")).alias("row_pct")
    )


def _dimension_pairs(base: DataFrame, dims: list) -> DataFrame:
    """``(id, row_dim, col_dim, row_label, col_label)`` for each unordered pair of
    non-null dimensions on a row (the first dimension earlier in ``dims``).

    Two explodes of the short dimension array keep the generated code small;
    a row emits at most ``len(dims) * (len(dims) - 1) / 2`` entries.
    """
    entries = F.array(
        *[F.struct(F.lit(i).alias("p"), F.lit(d).alias("dim"), F.col(d).cast("string").alias("label"))
          for i, d in enumerate(dims)]
    )
    first = base.select("id", entries.alias("_all"), F.explode(entries).alias("_a")).where(
        F.col("_a.label").isNotNull()
    )
    second = first.select("id", "_a", F.explode("_all").alias("_b")).where(
        (F.col("_b.p") > F.col("_a.p")) & F.col("_b.label").isNotNull()
    )
    return second.select(
        "id",
        F.col("_a.dim").alias("row_dim"), F.col("_b.dim").alias("col_dim"),
        F.col("_a.label").alias("row_label"), F.col("_b.label").alias("col_label"),
    )


def all_dimension_pairs(expanded: DataFrame, dims: list) -> DataFrame:
    """Distinct-respondent counts for every ordered pair of ``dims``; no zero cells.

    Each unordered pair is counted once and mirrored, since swapping the axes
    gives the same counts.
    """
    base = grouped_by_id(
        with_recodes(expanded).select("id", *[F.col(d).cast("string").alias(d) for d in dims])
    ).distinct()
    cells = _dimension_pairs(base, dims).groupBy("row_dim", "col_dim", "row_label", "col_label").agg(
        F.count_distinct("id").alias("respondents")
    )
    return _mirror(cells)


def _mirror(cells: DataFrame) -> DataFrame:
    both = F.array(
        F.struct("row_dim", "col_dim", "row_label", "col_label", "respondents"),
        F.struct(
            F.col("col_dim").alias("row_dim"), F.col("row_dim").alias("col_dim"),
            F.col("col_label").alias("row_label"), F.col("row_label").alias("col_label"), "respondents",
        ),
    )
    return cells.select(F.explode(both).alias("_m")).select("_m.*")
