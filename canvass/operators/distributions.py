"""Respondent-level distributions of survey answers.

All counts are of distinct respondent ids.  Several dimensions are computed
in one pass by exploding ``(dimension, label)`` pairs from each row; Spark
then deduplicates ``(dimension, label, id)`` with partial aggregation before
the shuffle and counts per label after it.  A null label gets no row but its
respondents stay in the denominator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.config import ORDINAL_LEVELS, PAIR_LIST_SEPARATOR
from canvass.functions import pct
from canvass.operators.ranking import ranked
from canvass.operators.respondents import exploded, with_recodes
from canvass.operators.selection import select_rows, with_total
from canvass.session import write_stage


def counts_with_totals(df: DataFrame, entries: list, totals: list) -> tuple[DataFrame, DataFrame]:
    """Distinct ids per entry and per total, from one scan and one aggregation.

    ``entries`` and ``totals`` are structs of ``(key, group, label)`` built
    from each row (a null label drops the entry).  The small aggregated result
    is written once and split into the entry counts and the totals, so the
    input is read a single time.
    """
    tagged = [F.struct(F.lit(False).alias("_t"), e.alias("_e")) for e in entries] + [
        F.struct(F.lit(True).alias("_t"), t.alias("_e")) for t in totals
    ]
    counts = write_stage(
        df.select("id", F.explode(F.array(*tagged)).alias("_x"))
        .select("id", "_x._t", "_x._e.*")
        .where(F.col("label").isNotNull())
        .groupBy("_t", "key", "group", "label")
        .agg(F.count_distinct("id").alias("respondents")),
        "counts",
    )
    return counts.where(~F.col("_t")).drop("_t"), counts.where(F.col("_t")).drop("_t", "label")


def entry(key, group, label):
    """An entry for ``counts_with_totals``."""
    def as_col(x):
        return x if not isinstance(x, str) else F.lit(x)

    return F.struct(
        as_col(key).cast("string").alias("key"),
        (as_col(group) if group is not None else F.lit("")).cast("string").alias("group"),
        as_col(label).cast("string").alias("label"),
    )


def distribution(
    expanded: DataFrame,
    dimension: str = "industry",
    selections: dict | None = None,
    top_n: int | None = None,
) -> DataFrame:
    """Share of selected respondents holding each label of ``dimension``.

    position ranks respondents descending, ties by label; with ``top_n`` only
    the first ``top_n`` labels remain (shares are computed before the cut).
    """
    selected = exploded(select_rows(with_recodes(expanded), selections), [dimension])
    return ranked(respondent_shares(selected, dimension), [F.col("respondents").desc(), F.col("label").asc()], top_n)


def respondent_shares(df: DataFrame, dimension: str) -> DataFrame:
    """``(label, respondents, pct)``: distinct ids per non-null label over all ids of ``df``.

    The labels and the total come from one scan and one aggregation.
    """
    counts, totals = counts_with_totals(df, [entry("", None, F.col(dimension))], [entry("", None, F.lit(""))])
    # A single row: the respondent total.
    total = totals.select(F.col("respondents").alias("_d"))
    return with_total(counts, total).select("label", "respondents", pct("respondents", "_d").alias("pct"))


def ordinal_distribution(
    expanded: DataFrame, levels: dict | None = None, selections: dict | None = None
) -> DataFrame:
    """Distributions of ordered questions, positioned by their level lists.

    An unlisted label keeps its row with a null position; absent levels give
    no row.
    """
    levels = levels or ORDINAL_LEVELS
    selected = select_rows(expanded, selections)
    counts, totals = counts_with_totals(
        selected, [entry(d, None, F.col(d)) for d in levels], [entry("", None, F.lit(""))]
    )
    place = None
    for dim, lv in levels.items():
        p = F.array_position(F.lit(lv), F.col("label"))
        place = F.when(F.col("key") == dim, p) if place is None else place.when(F.col("key") == dim, p)
    # A single row: the respondent total.
    total = totals.select(F.col("respondents").alias("_d"))
    return with_total(counts, total).select(
        F.col("key").alias("dimension"),
        "label",
        "respondents",
        pct("respondents", "_d").alias("pct"),
        F.nullif(place, F.lit(0)).cast("int").alias("position"),
    )


def grouped_distribution(
    expanded: DataFrame,
    label_col: str = "bottleneck_clean",
    group_col: str = "role_clean",
    selections: dict | None = None,
) -> DataFrame:
    """Distribution of ``label_col`` within each group of ``group_col``.

    Each cell is over its group's own distinct respondents (null labels
    included in that total).  Absent cells give no row.
    """
    selected = exploded(select_rows(with_recodes(expanded), selections), [group_col, label_col])
    selected = selected.where(F.col(group_col).isNotNull())
    cells, totals = counts_with_totals(
        selected, [entry("", F.col(group_col), F.col(label_col))], [entry("", F.col(group_col), F.lit(""))]
    )
    return cells.join(totals.withColumnRenamed("respondents", "total"), ["key", "group"]).select(
        F.col("group").alias("group_label"), "label", "respondents", "total", pct("respondents", "total").alias("pct")
    )


def facet_values(expanded: DataFrame, dims: list) -> DataFrame:
    """Sorted distinct non-null values of each filter dimension."""
    values = (
        expanded.select(
            F.explode(
                F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims])
            ).alias("_p")
        )
        .select("_p.dimension", "_p.value")
        .where(F.col("value").isNotNull())
        .distinct()
    )
    return values.withColumn(
        "position", F.row_number().over(Window.partitionBy("dimension").orderBy("value")).cast("int")
    )


def pair_counts(expanded: DataFrame, pair_col: str = "pain_point_pair") -> DataFrame:
    """Respondents per option pair of a pipe-joined pair list, over all respondents."""
    pairs = expanded.select("id", F.col(pair_col), F.explode_outer(F.split(F.col(pair_col), _literal(PAIR_LIST_SEPARATOR))).alias("pair"))
    counts, totals = counts_with_totals(pairs, [entry("", None, F.col("pair"))], [entry("", None, F.lit(""))])
    # A single row: the respondent total.
    total = totals.select(F.col("respondents").alias("_d"))
    shares = with_total(counts, total).select(
        F.col("label").alias("pair"), "respondents", pct("respondents", "_d").alias("pct")
    )
    return ranked(shares, [F.col("respondents").desc(), F.col("pair").asc()])


def _literal(text: str) -> str:
    """A regex matching ``text`` literally."""
    return "\\Q" + text + "\\E"
