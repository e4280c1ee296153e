"""Column expressions for judging and scoring quiz answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from canvass.config import GRADES, GUESS_BANDS, HL_POINTS_PER_STREAK, HL_STREAK_CAP, LOWEST_GRADE, STREAK_TIERS


def judge_higher_lower(said_higher: Column, anchor: Column, compare: Column) -> Column:
    """Correct when the call equals ``compare >= anchor``; a null rate makes the
    comparison false and a null call is wrong."""
    truth = F.coalesce(compare >= anchor, F.lit(False))
    return F.coalesce(said_higher == truth, F.lit(False))


def higher_lower_points(correct: Column, streak: Column) -> Column:
    return F.when(correct, F.lit(HL_POINTS_PER_STREAK) * F.least(streak, F.lit(HL_STREAK_CAP))).otherwise(0).cast("long")


def guess_points(error: Column) -> Column:
    """Points of the first band the absolute error falls in; null error gives 0."""
    out = None
    for limit, points in GUESS_BANDS:
        out = F.when(error <= limit, F.lit(points)) if out is None else out.when(error <= limit, F.lit(points))
    return out.otherwise(0).cast("long")


def guess_reaction(points: Column) -> Column:
    return (
        F.when(points >= 100, F.lit("bullseye"))
        .when(points >= 50, F.lit("nice"))
        .when(points >= 10, F.lit("close"))
        .otherwise(F.lit("way_off"))
    )


def streak_tier(streak: Column) -> Column:
    """0, or k once the streak reaches the k-th badge threshold."""
    tier = F.lit(0)
    for k, threshold in enumerate(STREAK_TIERS, start=1):
        tier = F.when(streak >= threshold, F.lit(k)).otherwise(tier)
    return tier.cast("int")


def grade(avg_points: Column) -> Column:
    out = None
    for floor, name in GRADES:
        out = F.when(avg_points >= floor, F.lit(name)) if out is None else out.when(avg_points >= floor, F.lit(name))
    return out.otherwise(F.lit(LOWEST_GRADE))
