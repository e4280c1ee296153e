"""Whole-dashboard computations that share one scan.

``dashboards`` computes every KPI, distribution and the grouped panel for any
number of facet selections.  Each selected row emits one ``(panel, group, label)``
entry per panel; one aggregation of distinct ids over all entries then
replaces a scan per panel.  ``facet_cube`` does the same for every
single-value facet filter at once.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.config import (
    DAILY_AI_LEVELS,
    DASHBOARD_DISTRIBUTIONS,
    DASHBOARD_ORDINALS,
    ORDINAL_LEVELS,
)
from canvass.functions import pct, whole_pct
from canvass.operators.distributions import entry
from canvass.session import write_stage
from canvass.operators.respondents import with_recodes
from canvass.operators.selection import grouped_by_id, select_rows, selection_predicate, with_total



def kpis() -> list:
    """KPI panels: name and the respondent predicate."""
    return [
        ("daily_ai", F.col("ai_usage_frequency").isin(DAILY_AI_LEVELS)),
        ("legacy", F.col("bottleneck_clean") == "Legacy / tech debt"),
        ("grow", F.col("team_growth_2026") == "Grow"),
        ("fires", F.col("fights_fires")),
    ]


# The grouped panel: bottleneck within role.
GROUPED_PANEL = ("bottleneck_by_role", "role_clean", "bottleneck_clean")

_KPI, _DIST, _ORD, _CELL, _GROUP, _TOTAL = "kpi", "dist", "ord", "cell", "group", "total"


def _entry(kind, panel, group, label):
    return F.struct(
        F.lit(kind).alias("kind"),
        F.lit(panel).alias("panel"),
        (group if group is not None else F.lit(None).cast("string")).alias("group_label"),
        label.cast("string").alias("label"),
    )


def dashboard_panels(expanded: DataFrame, selections: dict | None = None) -> DataFrame:
    """Every panel of the dashboard for one selection, as long rows.

    Columns: panel, group_label, label, respondents, total, pct, position.
    KPI rows have a null label and a whole-number pct; the grouped panel's
    total is its group's respondents; everywhere else total is all selected
    respondents.
    """
    return dashboards(expanded, {"": selections}).drop("selection")


def dashboards(expanded: DataFrame, named: dict) -> DataFrame:
    """``dashboard_panels`` for each of the ``named`` selections, which ``selection`` names.

    A row counts in every selection that it passes.  A selection that nobody
    passes keeps its KPI rows only.
    """
    spark = expanded.sparkSession
    passes = {name: selection_predicate(selections) for name, selections in named.items()}
    names = F.array_compact(F.array(*[F.when(p, F.lit(name)) for name, p in passes.items()]))
    selected = grouped_by_id(with_recodes(expanded).where(reduce(or_, passes.values())))
    selected = selected.withColumn("selection", F.explode(names))
    panel, group_col, label_col = GROUPED_PANEL
    entries = (
        [_entry(_TOTAL, "", None, F.lit(""))]
        + [_entry(_KPI, name, None, F.when(F.coalesce(p, F.lit(False)), F.lit(""))) for name, p in kpis()]
        + [_entry(_DIST, d, None, F.col(d)) for d, _ in DASHBOARD_DISTRIBUTIONS]
        + [_entry(_ORD, d, None, F.col(d)) for d in DASHBOARD_ORDINALS]
        + [
            _entry(_CELL, panel, F.col(group_col), F.when(F.col(group_col).isNotNull(), F.col(label_col))),
            _entry(_GROUP, panel, F.col(group_col), F.when(F.col(group_col).isNotNull(), F.lit(""))),
        ]
    )
    # The only scan of the input: every panel, the respondent total and the
    # group totals come out of one aggregation, written once (it is small).
    counts = write_stage(
        selected.select("selection", "id", F.explode(F.array(*entries)).alias("_e"))
        .select("selection", "id", "_e.*")
        .where(F.col("label").isNotNull())
        .groupBy("selection", "kind", "panel", "group_label", "label")
        .agg(F.count_distinct("id").alias("respondents")),
        "dashboard-counts",
    )
    # One row per selection, with 0 when nobody is selected.
    totals = spark.createDataFrame([(name,) for name in named], "selection string").join(
        counts.where(F.col("kind") == _TOTAL), "selection", "left"
    ).select("selection", F.coalesce("respondents", F.lit(0)).cast("long").alias("_d"))
    group_totals = counts.where(F.col("kind") == _GROUP).select(
        "selection", "panel", "group_label", F.col("respondents").alias("_group_total")
    )
    # Every KPI has a row, with 0 respondents when nobody matches.
    kpi_names = spark.createDataFrame([(name, k) for name in named for k, _ in kpis()], "selection string, panel string")
    kpi_rows = kpi_names.join(counts.where(F.col("kind") == _KPI), ["selection", "panel"], "left").select(
        "selection", F.lit(_KPI).alias("kind"), "panel", F.lit(None).cast("string").alias("group_label"),
        F.lit("").alias("label"), F.coalesce("respondents", F.lit(0)).cast("long").alias("respondents"),
    )
    rows = (
        counts.where(~F.col("kind").isin(_GROUP, _TOTAL, _KPI))
        .unionByName(kpi_rows)
        .join(group_totals, ["selection", "panel", "group_label"], "left")
        .join(totals, "selection")
    )

    total = F.when(F.col("kind") == _CELL, F.col("_group_total")).otherwise(F.col("_d"))
    rank = F.row_number().over(
        Window.partitionBy("selection", "panel").orderBy(F.col("respondents").desc(), F.col("label").asc())
    )
    level = None
    for d in DASHBOARD_ORDINALS:
        p = F.nullif(F.array_position(F.lit(ORDINAL_LEVELS[d]), F.col("label")), F.lit(0))
        level = F.when(F.col("panel") == d, p) if level is None else level.when(F.col("panel") == d, p)
    position = (
        F.when(F.col("kind") == _DIST, rank).when(F.col("kind") == _ORD, level).cast("int")
    )
    top = F.lit(None).cast("int")
    for d, n in DASHBOARD_DISTRIBUTIONS:
        if n:
            top = F.when(F.col("panel") == d, F.lit(n)).otherwise(top)
    out = rows.select(
        "selection",
        "panel",
        "group_label",
        F.when(F.col("kind") != _KPI, F.col("label")).alias("label"),
        "respondents",
        total.alias("total"),
        F.when(F.col("kind") == _KPI, whole_pct("respondents", "_d")).otherwise(pct("respondents", total)).alias("pct"),
        position.alias("position"),
        top.alias("_top"),
    )
    return out.where(F.col("_top").isNull() | (F.col("position") <= F.col("_top"))).drop("_top")


def facet_cube(expanded: DataFrame, facets: list, dims: list) -> DataFrame:
    """Distributions of ``dims`` within every single value of every facet.

    respondents counts ids holding the facet value and the label on one row;
    total counts ids with the facet value.  No top-n cut.
    """
    base = grouped_by_id(with_recodes(expanded))
    facet_entries = F.array(
        *[F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("facet_value")) for f in facets]
    )
    dim_entries = F.array(*[entry(d, None, F.col(d)) for d in dims] + [entry("", None, F.lit(""))])
    by_facet = (
        base.select("id", F.explode(facet_entries).alias("_f"), dim_entries.alias("_dims"))
        .where(F.col("_f.facet_value").isNotNull())
        .select("id", "_f.facet", "_f.facet_value", F.explode("_dims").alias("_d"))
        .select("id", "facet", "facet_value", "_d.*")
        .where(F.col("label").isNotNull())
    )
    # One aggregation gives the cells and, under the empty key, each facet
    # value's respondents; it is written once and split.
    counts = write_stage(
        by_facet.groupBy("facet", "facet_value", "key", "label").agg(F.count_distinct("id").alias("respondents")),
        "facet-cube",
    )
    totals = counts.where(F.col("key") == "").select("facet", "facet_value", F.col("respondents").alias("total"))
    return counts.where(F.col("key") != "").join(totals, ["facet", "facet_value"]).select(
        "facet", "facet_value", F.col("key").alias("dimension"), "label", "respondents", "total",
        pct("respondents", "total").alias("pct"),
    )


def approx_distributions(
    expanded: DataFrame, dims: list, selections: dict | None = None, rsd: float = 0.005
) -> DataFrame:
    """Approximate distinct respondents per label of each dimension (HyperLogLog++).

    Sketches merge map-side.  Their error is a fifth of what readers tolerate (2%), so
    that hundreds of labels stay within it together; shares are of the exact number
    of respondents, so they are off by no more than the counts.
    """
    selected = select_rows(with_recodes(expanded), selections)
    entries = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("label")) for d in dims])
    counts = (
        selected.select("id", F.explode(entries).alias("_e"))
        .select("id", "_e.*")
        .where(F.col("label").isNotNull())
        .groupBy("dimension", "label")
        .agg(F.approx_count_distinct("id", rsd).alias("respondents"))
    )
    total = selected.agg(F.count_distinct("id").alias("_d"))
    return with_total(counts, total).select(
        "dimension", "label", "respondents", pct("respondents", "_d").alias("pct")
    )
