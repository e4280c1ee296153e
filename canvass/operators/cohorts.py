"""Pain-point-pair cohorts: who reports a pair of pain points, against the rest.

A respondent is in the cohort of pair P when one of its selected rows has a
pair list containing P as a literal substring, and in the rest when one of
its selected rows does not (a null list contains nothing).  Membership is
settled per respondent with one aggregation keyed by (pair, id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.functions import hit, pct
from canvass.operators.respondents import with_recodes
from canvass.operators.selection import select_rows


def cohort_membership(selected: DataFrame, pairs: list, pair_col: str = "pain_point_pair") -> DataFrame:
    """``(pair, id, in_cohort, in_rest)`` for every selected id and preset pair."""
    flags = F.array(
        *[F.struct(F.lit(p).alias("pair"), hit(F.col(pair_col).contains(p)).alias("has")) for p in pairs]
    )
    return (
        selected.select("id", F.explode(flags).alias("_f"))
        .select("id", "_f.pair", "_f.has")
        .groupBy("pair", "id")
        .agg(F.max("has").alias("in_cohort"), (~F.min("has")).alias("in_rest"))
    )


def cohort_sizes(expanded: DataFrame, pairs: list, selections: dict | None = None) -> DataFrame:
    members = cohort_membership(select_rows(expanded, selections), pairs)
    sizes = members.groupBy("pair").agg(
        F.count_if("in_cohort").alias("in_cohort"),
        F.count_if("in_rest").alias("rest"),
        F.count("*").alias("total"),
    )
    # Every preset pair has a row, with zeros when nobody is selected.
    presets = expanded.sparkSession.createDataFrame([(p,) for p in pairs], "pair string")
    zero = F.lit(0).cast("long")
    return (
        presets.join(sizes, "pair", "left")
        .select("pair", *[F.coalesce(c, zero).alias(c) for c in ["in_cohort", "rest", "total"]])
        .select(
            "pair", "in_cohort", "rest", "total",
            pct("in_cohort", "total").alias("in_pct"), pct("rest", "total").alias("rest_pct"),
        )
    )


def cohort_compare(
    expanded: DataFrame, pairs: list, dims: list, selections: dict | None = None
) -> DataFrame:
    """Distribution of each dimension within each cohort and its rest.

    Every side is over its own distinct respondents.  Membership per
    (pair, id) is joined to the respondent's labels on ``id``; both sides are
    at respondent grain, so the join is spread evenly by id.
    """
    selected = select_rows(with_recodes(expanded), selections)
    members = cohort_membership(selected, pairs)
    sides = members.select(
        "pair", "id",
        F.explode(
            F.filter(
                F.array(F.when(F.col("in_cohort"), F.lit("has")), F.when(F.col("in_rest"), F.lit("rest"))),
                lambda x: x.isNotNull(),
            )
        ).alias("cohort"),
    )
    labels = (
        selected.select(
            "id",
            F.explode(
                F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("label")) for d in dims])
            ).alias("_l"),
        )
        .select("id", "_l.dimension", "_l.label")
        .where(F.col("label").isNotNull())
        .distinct()
    )
    cells = sides.join(labels, "id").groupBy("pair", "cohort", "dimension", "label").agg(
        F.count("*").alias("respondents")
    )
    totals = sides.groupBy("pair", "cohort").agg(F.count("*").alias("total"))
    return cells.join(totals, ["pair", "cohort"]).select(
        "pair", "cohort", "dimension", "label", "respondents", "total", pct("respondents", "total").alias("pct")
    )
