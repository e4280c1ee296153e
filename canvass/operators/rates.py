"""Group rates and the quiz question banks built from them.

A rate series is a list of groups (the values of one column, or a given
list) with the share of each group's respondents matching a predicate.  All
series are computed in one pass: every row emits one ``(series, group, hit)``
entry per series, and one aggregation counts distinct ids per group and
distinct matching ids.  The results are tiny (series times groups), so the
question banks are assembled from them with ordinary joins and windows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canvass.config import (
    DAILY_AI_LEVELS,
    GROWTH_LEVELS,
    HL_BOTTLENECKS,
    HL_ROLES,
    MANAGEMENT,
    NON_MANAGEMENT,
    ORG_SIZE_LEVELS,
    AI_FREQUENCY_LEVELS,
)
from canvass.functions import pct
from canvass.operators.respondents import with_recodes
from canvass.operators.selection import grouped_by_id
from canvass.session import write_stage

BY_LIST, BY_LABEL, BY_COUNT, BY_FIRST_ID = "list", "label", "count", "first_id"

# Series id and label of the group-stats row that counts all respondents.
ALL = ""


@dataclass(frozen=True)
class Series:
    """One rate series.

    ``match`` builds the respondent predicate; without it the value of a
    group is its share of all respondents.  ``groups`` lists the groups in
    order (unlisted values are ignored, absent ones kept); without it the
    groups are the column's non-null values, ordered by ``order``.
    """

    series_id: str
    group_col: str
    match: Callable[[], Column] | None = None
    groups: tuple | None = None
    order: str = BY_LABEL
    limit: int | None = None


def _eq(col: str, value: str) -> Callable[[], Column]:
    return lambda: F.col(col) == value


def _daily() -> Column:
    return F.col("ai_usage_frequency").isin(DAILY_AI_LEVELS)


def _fires() -> Column:
    return F.col("fights_fires")


def higher_lower_series() -> list:
    """The ten rate series of the Higher-or-Lower game."""
    return [
        Series(f"bottleneck_by_role:{b}", "role_clean", _eq("bottleneck_clean", b), tuple(HL_ROLES), BY_LIST)
        for b in HL_BOTTLENECKS
    ] + [
        Series("fires_by_industry", "industry", _fires),
        Series("adhoc_by_industry", "industry", _eq("modeling_clean", "Ad-hoc")),
        Series("daily_ai_by_industry", "industry", _daily),
        Series("no_orchestration_by_size", "org_size", _eq("orchestration_clean", "No orchestration / ad-hoc"),
               tuple(ORG_SIZE_LEVELS), BY_LIST),
        Series("leadership_by_management", "management_vs_non", _eq("bottleneck_clean", "Lack of leadership"),
               (MANAGEMENT, NON_MANAGEMENT), BY_LIST),
        Series("fires_by_size", "org_size", _fires, tuple(ORG_SIZE_LEVELS), BY_LIST),
    ]


GROWTH_BY_BOTTLENECK = Series("growth_by_bottleneck", "bottleneck_clean", _eq("team_growth_2026", "Grow"))
KIMBALL_BY_ARCHITECTURE = Series("kimball_by_architecture", "architecture_clean", _eq("modeling_clean", "Kimball"))
SHRINK_BY_AI_ADOPTION = Series("shrink_by_ai_adoption", "ai_adoption", _eq("team_growth_2026", "Shrink"))


def _all_respondents() -> Column:
    return F.lit("all")


def guess_series() -> list:
    """Series the eleven guess questions read, beyond the Higher-or-Lower ones."""
    return [
        Series("share:daily_ai", "_all", _daily),
        Series("share:fires", "_all", _fires),
        Series("share:legacy", "_all", _eq("bottleneck_clean", "Legacy / tech debt")),
        Series("share:shrink", "_all", _eq("team_growth_2026", "Shrink")),
        Series("share:modeling_well", "_all", _eq("modeling_pain_points", "None / modeling is going well")),
        Series("share:ai_usage_frequency", "ai_usage_frequency", None, tuple(AI_FREQUENCY_LEVELS), BY_LIST),
        Series("share:bottleneck_top", "bottleneck_clean", None, None, BY_COUNT, 7),
        Series("share:growth", "team_growth_2026", None, tuple(GROWTH_LEVELS), BY_LIST),
        Series("share:pain_points", "modeling_pain_points", None, None, BY_COUNT),
        GROWTH_BY_BOTTLENECK,
        Series("shrink_by_ai_adoption:first_seen", "ai_adoption", _eq("team_growth_2026", "Shrink"), None,
               BY_FIRST_ID),
    ]


# Guess-the-Number questions: (question_no, answer series, answer group, highlight, chart series).
GUESS_QUESTIONS = [
    (1, "share:daily_ai", "all", None, "share:ai_usage_frequency"),
    (2, "share:fires", "all", None, "fires_by_industry"),
    (3, "share:legacy", "all", "Legacy / tech debt", "share:bottleneck_top"),
    (4, "no_orchestration_by_size", "10,000+", "10,000+", "no_orchestration_by_size"),
    (5, "adhoc_by_industry", "Healthcare", "Healthcare", "adhoc_by_industry"),
    (6, "share:shrink", "all", "Shrink", "share:growth"),
    (7, "share:modeling_well", "all", "None / modeling is going well", "share:pain_points"),
    (8, "fires_by_industry", "Manufacturing / Industrial", "Manufacturing / Industrial", "fires_by_industry"),
    (9, "growth_by_bottleneck", "Talent / hiring", "Talent / hiring", "growth_by_bottleneck"),
    (10, "leadership_by_management", MANAGEMENT, MANAGEMENT, "leadership_by_management"),
    (11, "shrink_by_ai_adoption:first_seen", "Building internal AI platforms", "Building internal AI platforms",
     "shrink_by_ai_adoption:first_seen"),
]


def group_stats(expanded: DataFrame, series: list) -> DataFrame:
    """``(series_id, label, ids, hits, first_id)`` for every observed group.

    ``ids`` counts the group's distinct respondents, ``hits`` those matching
    and ``first_id`` is the group's smallest id.  A row with an empty series
    id and label counts all respondents.  One scan, one pass of aggregation.
    """
    df = grouped_by_id(with_recodes(expanded)).withColumn("_all", _all_respondents())
    entries = F.array(
        F.struct(F.lit(ALL).alias("series_id"), F.lit(ALL).alias("label"), F.lit(False).alias("hit")),
        *[
            F.struct(
                F.lit(s.series_id).alias("series_id"),
                F.col(s.group_col).cast("string").alias("label"),
                (F.coalesce(s.match(), F.lit(False)) if s.match else F.lit(False)).alias("hit"),
            )
            for s in series
        ],
    )
    # One row per (series, group, respondent) first, so the counts below are
    # plain counts rather than several distinct aggregates over every entry.
    members = (
        df.select("id", F.explode(entries).alias("_e"))
        .select("id", "_e.*")
        .where(F.col("label").isNotNull())
        .groupBy("series_id", "label", "id")
        .agg(F.max("hit").alias("hit"))
    )
    return members.groupBy("series_id", "label").agg(
        F.count("*").alias("ids"), F.count_if("hit").alias("hits"), F.min("id").alias("first_id")
    )


def _listed_groups(spark: SparkSession, series: list) -> DataFrame:
    rows = [
        (s.series_id, i + 1, g) for s in series if s.groups for i, g in enumerate(s.groups)
    ]
    schema = T.StructType(
        [T.StructField("series_id", T.StringType()), T.StructField("position", T.IntegerType()),
         T.StructField("label", T.StringType())]
    )
    return spark.createDataFrame(rows, schema)


def series_values(stats: DataFrame, series: list) -> DataFrame:
    """``(series_id, position, label, value)``: every series' groups in order with their rates."""
    spark = stats.sparkSession
    rate_ids = [s.series_id for s in series if s.match]
    value = F.when(
        F.col("series_id").isin(rate_ids), pct("hits", "ids")
    ).otherwise(pct(F.coalesce(F.col("ids"), F.lit(0)), "all_ids"))

    listed_ids = [s.series_id for s in series if s.groups]
    # The all-respondents row: exactly one.
    all_ids = stats.where(F.col("series_id") == ALL).select(F.col("ids").alias("all_ids"))
    stats = stats.where(F.col("series_id") != ALL).crossJoin(F.broadcast(all_ids))
    listed = (
        _listed_groups(spark, series)
        .join(stats.where(F.col("series_id").isin(listed_ids)).drop("all_ids"), ["series_id", "label"], "left")
        .crossJoin(F.broadcast(all_ids))
        .select("series_id", "position", "label", value.alias("value"))
    )

    orders = {s.series_id: s.order for s in series if not s.groups}
    if not orders:
        return listed
    observed = stats.where(~F.col("series_id").isin(listed_ids))
    limits = {s.series_id: s.limit for s in series if not s.groups and s.limit}
    by = Window.partitionBy("series_id")
    ranks = {
        BY_LABEL: F.row_number().over(by.orderBy("label")),
        BY_COUNT: F.row_number().over(by.orderBy(F.col("ids").desc(), F.col("label"))),
        BY_FIRST_ID: F.row_number().over(by.orderBy("first_id", "label")),
    }
    position = None
    for sid, order in orders.items():
        r = ranks[order]
        position = F.when(F.col("series_id") == sid, r) if position is None else position.when(F.col("series_id") == sid, r)
    limit = F.lit(None).cast("int")
    for sid, n in limits.items():
        limit = F.when(F.col("series_id") == sid, F.lit(n)).otherwise(limit)
    observed = observed.select(
        "series_id", position.cast("int").alias("position"), "label", value.alias("value"), limit.alias("_limit")
    ).where(F.col("_limit").isNull() | (F.col("position") <= F.col("_limit"))).drop("_limit")
    return listed.unionByName(observed)


def pack_series(values: DataFrame) -> DataFrame:
    """``(series_id, chart_labels, chart_values)``: a series as two aligned arrays."""
    packed = values.groupBy("series_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "label", "value"))).alias("_s")
    )
    return packed.select(
        "series_id",
        F.transform("_s", lambda x: x["label"]).alias("chart_labels"),
        F.transform("_s", lambda x: x["value"]).alias("chart_values"),
    )


def comparison_pairs(values: DataFrame) -> DataFrame:
    """Every ordered pair of different groups within a series, with the packed series."""
    a = values.select("series_id", F.col("position").alias("_pa"), F.col("label").alias("anchor_label"),
                      F.col("value").alias("anchor_value"))
    b = values.select("series_id", F.col("position").alias("_pb"), F.col("label").alias("compare_label"),
                      F.col("value").alias("compare_value"))
    pairs = a.join(b, "series_id").where(F.col("_pa") != F.col("_pb"))
    return pairs.join(pack_series(values), "series_id").select(
        "series_id", "anchor_label", "anchor_value", "compare_label", "compare_value", "chart_labels", "chart_values"
    )


def game_series() -> list:
    """Every series the two games read."""
    return higher_lower_series() + guess_series()


def all_series_values(expanded: DataFrame, series: list | None = None) -> DataFrame:
    """Values of ``series`` (default: all game series) from one scan.

    The group counts are written once (one row per series and group), since
    the listed and observed branches both read them.
    """
    series = series or game_series()
    return series_values(write_stage(group_stats(expanded, series), "group-stats"), series)


def higher_lower_bank(expanded: DataFrame, series: list | None = None, values: DataFrame | None = None) -> DataFrame:
    """The Higher-or-Lower question bank: all ordered group pairs of each series.

    ``values`` may carry precomputed series values (a superset is fine).
    """
    series = series or higher_lower_series()
    if values is None:
        values = all_series_values(expanded, series)
    else:
        values = values.where(F.col("series_id").isin([s.series_id for s in series]))
    return comparison_pairs(values)


def guess_answers(spark: SparkSession, values: DataFrame) -> DataFrame:
    """``question_no, answer, highlight`` and ``chart_series`` of the guess questions."""
    specs = spark.createDataFrame(
        GUESS_QUESTIONS,
        "question_no int, answer_series string, answer_label string, highlight string, chart_series string",
    )
    known = values.select(
        F.col("series_id").alias("answer_series"), F.col("label").alias("answer_label"), F.col("value").alias("answer")
    )
    return specs.join(known, ["answer_series", "answer_label"], "left").drop("answer_series", "answer_label")


def guess_question(expanded: DataFrame, number: int) -> DataFrame:
    """One guess question, computed from the series of its answer and of its chart only."""
    needed = {name for q in GUESS_QUESTIONS if q[0] == number for name in (q[1], q[4])}
    series = [s for s in game_series() if s.series_id in needed]
    return guess_bank(expanded, all_series_values(expanded, series)).where(F.col("question_no") == number)


def guess_bank(expanded: DataFrame, values: DataFrame | None = None) -> DataFrame:
    """The eleven Guess-the-Number questions with answers, series and highlights."""
    if values is None:
        values = all_series_values(expanded)
    answers = guess_answers(expanded.sparkSession, values)
    charts = pack_series(values).withColumnRenamed("series_id", "chart_series")
    return answers.join(charts, "chart_series", "left").select(
        "question_no", "answer", "highlight", "chart_labels", "chart_values"
    )


def reveal_rows(bank: DataFrame, values: DataFrame) -> DataFrame:
    """One row per question and group of its series, tagged and ranked by value.

    The rank is the same for every question of a series, so it is computed
    once per series and then joined to the questions.
    """
    ranked = values.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("series_id").orderBy(F.col("value").asc_nulls_last(), F.col("label"))
        ).cast("int"),
    )
    rows = bank.select("series_id", "anchor_label", "compare_label").join(ranked, "series_id")
    tag = (
        F.when(F.col("label") == F.col("compare_label"), F.lit("primary"))
        .when(F.col("label") == F.col("anchor_label"), F.lit("secondary"))
        .otherwise(F.lit("none"))
    )
    return rows.select("series_id", "anchor_label", "compare_label", "label", "value", tag.alias("tag"), "rank")


def guess_reveal_rows(bank: DataFrame) -> DataFrame:
    """One row per guess question and entry of its chart, the asked group tagged, ranked by value."""
    entries = bank.select("question_no", "highlight", F.explode(F.arrays_zip("chart_labels", "chart_values")).alias("_e"))
    label, value = F.col("_e.chart_labels"), F.col("_e.chart_values")
    by_value = Window.partitionBy("question_no").orderBy(value.asc_nulls_last(), label)
    return entries.select(
        "question_no",
        label.alias("label"),
        value.alias("value"),
        F.when(label == F.col("highlight"), F.lit("primary")).otherwise(F.lit("none")).alias("tag"),
        F.row_number().over(by_value).cast("int").alias("rank"),
    )
