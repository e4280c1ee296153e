"""The dashboard's figures as the text that a reader sees."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.config import PAIN_PAIR_PRESETS
from canvass.functions import format_metric
from canvass.operators.cohorts import cohort_sizes
from canvass.operators.panels import dashboard_panels, kpis
from canvass.operators.selection import respondent_counts


def survey_report(expanded: DataFrame, selections: dict | None = None, pairs: list = PAIN_PAIR_PRESETS) -> DataFrame:
    """``panel, group_label, label, text`` of every panel, the header and the cohort cards."""
    is_kpi = F.col("panel").isin([name for name, _ in kpis()])
    share = F.when(is_kpi, format_metric("pct", "pct0")).otherwise(format_metric("pct", "pct1"))
    figures = dashboard_panels(expanded, selections).select("panel", "group_label", "label", share.alias("text"))

    none = F.lit(None).cast("string")
    selected = F.concat_ws(" of ", format_metric("selected", "count"), format_metric("total", "count"))
    header = respondent_counts(expanded, selections).select(
        F.lit("header").alias("panel"), none.alias("group_label"), none.alias("label"), F.concat(selected, F.lit(" respondents")).alias("text")
    )
    sides = [("has", "in_cohort", "in_pct"), ("rest", "rest", "rest_pct")]
    cards = F.array(
        *[
            F.named_struct(
                F.lit("label"), F.lit(label),
                F.lit("text"), F.concat(format_metric(size, "count"), F.lit(" ("), format_metric(share, "pct1"), F.lit(")")),
            )
            for label, size, share in sides
        ]
    )
    cohorts = cohort_sizes(expanded, pairs, selections).select(F.lit("cohort_sizes").alias("panel"), F.col("pair").alias("group_label"), F.explode(cards).alias("card"))
    return reduce(DataFrame.union, [figures, header, cohorts.select("panel", "group_label", "card.label", "card.text")])
