"""How many players come back in the weeks after their first one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.functions import pct
from canvass.operators.selection import with_total
from canvass.session import write_stage


def week_of(ts: str) -> Column:
    """The Monday (UTC) of a timestamp's week, whatever the session's time zone."""
    day = F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int")
    return F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))  # day 0 was a Thursday


def player_retention(events: DataFrame) -> DataFrame:
    """``cohort_week, week, players, active, pct``, weeks without a returning player included.

    A player counts once a week however many events the week holds, so repeated
    events change nothing and an account with many events is one small set of weeks.
    """
    weeks = events.groupBy("player_id").agg(F.collect_set(week_of("event_ts")).alias("weeks"))
    counts = write_stage(
        weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("active_week"))
        .select("cohort_week", (F.date_diff("active_week", "cohort_week") / 7).cast("int").alias("week"))
        .groupBy("cohort_week", "week")
        .agg(F.count("*").alias("active")),
        "weekly-players",
    )
    latest = counts.agg(F.max(F.date_add("cohort_week", F.col("week") * 7)).alias("latest"))
    cohorts = with_total(counts.where("week = 0").select("cohort_week", F.col("active").alias("players")), latest)
    last = (F.date_diff("latest", "cohort_week") / 7).cast("int")
    grid = cohorts.select("cohort_week", "players", F.explode(F.sequence(F.lit(0), last)).alias("week"))
    active = F.coalesce("active", F.lit(0)).cast("long")
    return grid.join(counts, ["cohort_week", "week"], "left").select(
        "cohort_week", "week", "players", active.alias("active"), pct(active, "players").alias("pct")
    )
