"""Dashboard jobs over the expanded respondent table.

Each job applies the dashboard's default facet selection where the panel
does, and counts distinct respondents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canvass.config import (
    COHORT_DIMENSIONS,
    CROSSTAB_DIMENSIONS,
    DATA_DRIVEN_FACETS,
    DISTRIBUTION_DIMENSIONS,
    FACETS,
    NAMED_SELECTIONS,
    ORDINAL_LEVELS,
    PAIN_PAIR_PRESETS,
)
from canvass.operators import answers, cohorts, crosstab, panels, report, respondents, selection
from canvass.operators import distributions as dist
from canvass.plans.sqlparts import pct_sql, recodes_sql, selection_sql, sql_list
from canvass.session import write_stage
from canvass.sources.tables import read_table


def _expanded(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_expanded")


# --- dashboard distributions -------------------------------------------------

def dimension_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of selected respondents per industry, ranked by respondents."""
    return dist.distribution(_expanded(spark, data_dir), "industry")


def top_n_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most common normalised roles among selected respondents."""
    return dist.distribution(_expanded(spark, data_dir), "role_clean", top_n=10)


def ordinal_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Org size, growth outlook and AI frequency in their level order."""
    return dist.ordinal_distribution(_expanded(spark, data_dir))


def grouped_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Biggest bottleneck within each normalised role."""
    return dist.grouped_distribution(_expanded(spark, data_dir))


def filtered_respondent_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All respondents and those passing the default facet selection."""
    return selection.respondent_counts(_expanded(spark, data_dir))


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values offered by the data-driven dashboard filters."""
    return dist.facet_values(_expanded(spark, data_dir), DATA_DRIVEN_FACETS)


def pain_point_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents per pair of pain points chosen together."""
    return dist.pair_counts(_expanded(spark, data_dir), "pain_point_pair")


def team_focus_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents per pair of team focuses chosen together."""
    return dist.pair_counts(_expanded(spark, data_dir), "team_focus_pair")



# --- crosstabs, cohorts and whole-dashboard jobs ----------------------------

def crosstab_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role by region: distinct respondents per cell, empty cells as 0."""
    return crosstab.crosstab_counts(_expanded(spark, data_dir))


def crosstab_column_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role by region, each cell as a share of its column."""
    return crosstab.crosstab_pct(crosstab.crosstab_counts(_expanded(spark, data_dir)), "col_label")


def crosstab_row_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role by region, each cell as a share of its row."""
    return crosstab.crosstab_pct(crosstab.crosstab_counts(_expanded(spark, data_dir)), "row_label")


def crosstab_all_dimension_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero cells of every ordered pair of the eighteen crosstab dimensions."""
    return crosstab.all_dimension_pairs(_expanded(spark, data_dir), CROSSTAB_DIMENSIONS)


def approx_crosstab_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the same cells from bitmaps of respondents, cheap to refresh on a huge survey."""
    return answers.answers_together(_expanded(spark, data_dir), CROSSTAB_DIMENSIONS)


def facet_distribution_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard distribution under every single-value facet filter."""
    return panels.facet_cube(_expanded(spark, data_dir), FACETS, DISTRIBUTION_DIMENSIONS)


def approx_dimension_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based versions of the sixteen dashboard distributions."""
    return panels.approx_distributions(_expanded(spark, data_dir), DISTRIBUTION_DIMENSIONS)


def pain_pair_cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each preset pain-point-pair cohort among selected respondents."""
    return cohorts.cohort_sizes(_expanded(spark, data_dir), PAIN_PAIR_PRESETS)


def pain_pair_cohort_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each preset cohort against the rest on the nine comparison dimensions."""
    return cohorts.cohort_compare(_expanded(spark, data_dir), PAIN_PAIR_PRESETS, COHORT_DIMENSIONS)


def survey_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All KPI, distribution and grouped panels of the default dashboard."""
    return panels.dashboard_panels(_expanded(spark, data_dir))


def survey_dashboard_for_selection(
    spark: SparkSession, data_dir: str, selections: dict = NAMED_SELECTIONS
) -> DataFrame:
    """The same panels for each of several named facet selections, from one scan."""
    return panels.dashboards(_expanded(spark, data_dir), selections)


def survey_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every figure of the dashboard, its header and its cohort cards as formatted text."""
    return report.survey_report(_expanded(spark, data_dir))


def crosstab_for_dimensions(
    spark: SparkSession,
    data_dir: str,
    rows: str = "team_focus",
    cols: str = "modeling_pain_points",
    selection: dict | None = None,
) -> DataFrame:
    """Any two dimensions against each other, with column and row percentages."""
    return crosstab.crosstab_shares(crosstab.crosstab_counts(_expanded(spark, data_dir), rows, cols, selection))


def find_surprising_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of answers to different questions: does the one's group differ from the rest in the other?"""
    return answers.surprising_groups(_expanded(spark, data_dir), CROSSTAB_DIMENSIONS)


def respondent_personas(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each respondent's persona, one of ``k``; the personas' profiles are written as a table."""
    assigned, profiles = answers.personas(_expanded(spark, data_dir), CROSSTAB_DIMENSIONS, k)
    write_stage(profiles, "persona-profiles")
    return assigned


# --- respondent grain ---------------------------------------------------------

def respondent_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per respondent, without the multi-select columns."""
    return respondents.respondent_base(_expanded(spark, data_dir))


def recode_architecture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each respondent's architecture trend in the dashboard's five labels."""
    base = respondents.one_per_id(_expanded(spark, data_dir), ["architecture_trend"])
    return base.withColumn("architecture_clean", respondents.architecture_clean())


def bucket_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each respondent's education topic: one of seven, or Other."""
    base = respondents.one_per_id(_expanded(spark, data_dir), ["education_topic"])
    return base.withColumn("education_clean", respondents.education_clean())


def expanded_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents breaking a rule of the expanded table's grain, with the rule."""
    return respondents.grain_violations(_expanded(spark, data_dir))



# --- the dashboard's sixteen charts, one job each -----------------------------

def _chart(spark: SparkSession, data_dir: str, column: str, top_n: int | None = None) -> DataFrame:
    return dist.distribution(_expanded(spark, data_dir), column, top_n=top_n)


def _ordinal_chart(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    levels = {column: ORDINAL_LEVELS[column]}
    return dist.ordinal_distribution(_expanded(spark, data_dir), levels).drop("dimension")


def dist_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten normalised roles."""
    return _chart(spark, data_dir, "role_clean", 10)


def dist_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industries."""
    return _chart(spark, data_dir, "industry")


def dist_org_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisation sizes in size order."""
    return _ordinal_chart(spark, data_dir, "org_size")


def dist_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions."""
    return _chart(spark, data_dir, "region")


def dist_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage categories."""
    return _chart(spark, data_dir, "Category")


def dist_architecture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Architecture trends in the five dashboard labels."""
    return _chart(spark, data_dir, "architecture_clean")


def dist_orchestration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top twelve orchestration categories."""
    return _chart(spark, data_dir, "orchestration_clean", 12)


def dist_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team growth outlook in level order."""
    return _ordinal_chart(spark, data_dir, "team_growth_2026")


def dist_ai_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """AI usage frequency in level order."""
    return _ordinal_chart(spark, data_dir, "ai_usage_frequency")


def dist_ai_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """AI adoption stages."""
    return _chart(spark, data_dir, "ai_adoption")


def dist_ai_helps_with(spark: SparkSession, data_dir: str) -> DataFrame:
    """What AI helps with (multi-select: shares can sum past 100)."""
    return _chart(spark, data_dir, "ai_helps_with")


def dist_modeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modeling approach categories."""
    return _chart(spark, data_dir, "modeling_clean")


def dist_pain_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modeling pain points (multi-select)."""
    return _chart(spark, data_dir, "modeling_pain_points")


def dist_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Education topics: the seven main ones and Other."""
    return _chart(spark, data_dir, "education_clean")


def dist_bottleneck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Biggest bottleneck categories."""
    return _chart(spark, data_dir, "bottleneck_clean")


def dist_team_focus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team focus (multi-select)."""
    return _chart(spark, data_dir, "team_focus")

# --- SQL stating the results above -------------------------------------------

SELECTED = f"SELECT * FROM ({recodes_sql()}) WHERE {selection_sql()}"

DIMENSION_DISTRIBUTION_SQL = f"""
WITH s AS ({SELECTED}),
d AS (SELECT count(DISTINCT id) AS d FROM s),
c AS (SELECT industry AS label, count(DISTINCT id) AS respondents FROM s
      WHERE industry IS NOT NULL GROUP BY 1)
SELECT label, respondents, {pct_sql('respondents', 'd')} AS pct,
       CAST(row_number() OVER (ORDER BY respondents DESC, label) AS INTEGER) AS position
FROM c, d
"""

TOP_N_DISTRIBUTION_SQL = f"""
WITH s AS ({SELECTED}),
d AS (SELECT count(DISTINCT id) AS d FROM s),
c AS (SELECT role_clean AS label, count(DISTINCT id) AS respondents FROM s
      WHERE role_clean IS NOT NULL GROUP BY 1),
r AS (SELECT label, respondents, {pct_sql('respondents', 'd')} AS pct,
       CAST(row_number() OVER (ORDER BY respondents DESC, label) AS INTEGER) AS position
      FROM c, d)
SELECT * FROM r WHERE position <= 10
"""

ORDINAL_DISTRIBUTION_SQL = f"""
WITH s AS ({SELECTED}),
d AS (SELECT count(DISTINCT id) AS d FROM s),
l AS (SELECT 'org_size' AS dimension, org_size AS label, id,
             list_position(['< 50 employees', '50–199', '200–999', '1,000–10,000', '10,000+'], org_size) AS p FROM s
      UNION ALL
      SELECT 'team_growth_2026', team_growth_2026, id,
             list_position(['Grow', 'Stay the same', 'Shrink', 'Not sure'], team_growth_2026) FROM s
      UNION ALL
      SELECT 'ai_usage_frequency', ai_usage_frequency, id,
             list_position(['Multiple times per day', 'Daily', 'Weekly', 'Rarely', 'Never'], ai_usage_frequency) FROM s),
c AS (SELECT dimension, label, count(DISTINCT id) AS respondents, max(p) AS p FROM l
      WHERE label IS NOT NULL GROUP BY 1, 2)
SELECT dimension, label, respondents, {pct_sql('respondents', 'd')} AS pct,
       CAST(NULLIF(p, 0) AS INTEGER) AS position
FROM c, d
"""

GROUPED_DISTRIBUTION_SQL = f"""
WITH s AS ({SELECTED}),
t AS (SELECT role_clean AS group_label, count(DISTINCT id) AS total FROM s
      WHERE role_clean IS NOT NULL GROUP BY 1),
c AS (SELECT role_clean AS group_label, bottleneck_clean AS label, count(DISTINCT id) AS respondents
      FROM s WHERE role_clean IS NOT NULL AND bottleneck_clean IS NOT NULL GROUP BY 1, 2)
SELECT c.group_label, label, respondents, total, {pct_sql('respondents', 'total')} AS pct
FROM c JOIN t USING (group_label)
"""

FILTERED_RESPONDENT_COUNT_SQL = f"""
SELECT total, selected, {pct_sql('selected', 'total')} AS pct FROM (
  SELECT (SELECT count(DISTINCT id) FROM survey_expanded) AS total,
         (SELECT count(DISTINCT id) FROM survey_expanded WHERE {selection_sql()}) AS selected)
"""

FACET_VALUES_SQL = """
WITH v AS (
  SELECT DISTINCT 'role_clean' AS dimension, role_clean AS value FROM survey_expanded
  UNION SELECT DISTINCT 'industry', industry FROM survey_expanded
  UNION SELECT DISTINCT 'region', region FROM survey_expanded
  UNION SELECT DISTINCT 'management_vs_non', management_vs_non FROM survey_expanded)
SELECT dimension, value,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) AS position
FROM v WHERE value IS NOT NULL
"""


def _pair_counts_sql(column: str) -> str:
    return f"""
WITH d AS (SELECT count(DISTINCT id) AS d FROM survey_expanded),
p AS (SELECT id, unnest(string_split({column}, ' | ')) AS pair FROM survey_expanded
      WHERE {column} IS NOT NULL),
c AS (SELECT pair, count(DISTINCT id) AS respondents FROM p GROUP BY 1)
SELECT pair, respondents, {pct_sql('respondents', 'd')} AS pct,
       CAST(row_number() OVER (ORDER BY respondents DESC, pair) AS INTEGER) AS position
FROM c, d
"""


PAIN_POINT_PAIR_COUNTS_SQL = _pair_counts_sql("pain_point_pair")
TEAM_FOCUS_PAIR_COUNTS_SQL = _pair_counts_sql("team_focus_pair")


def _crosstab_sql(extra: str) -> str:
    return f"""
WITH s AS ({SELECTED}),
p AS (SELECT role_clean AS r, region AS c, id FROM s WHERE role_clean IS NOT NULL AND region IS NOT NULL),
rl AS (SELECT DISTINCT r FROM p), cl AS (SELECT DISTINCT c FROM p),
cells AS (SELECT r, c, count(DISTINCT id) AS n FROM p GROUP BY 1, 2),
g AS (SELECT rl.r AS row_label, cl.c AS col_label, coalesce(cells.n, 0) AS respondents
      FROM rl CROSS JOIN cl LEFT JOIN cells ON cells.r = rl.r AND cells.c = cl.c)
SELECT row_label, col_label, respondents{extra} FROM g
"""


CROSSTAB_COUNTS_SQL = _crosstab_sql("")
CROSSTAB_COLUMN_PCT_SQL = _crosstab_sql(
    ", " + pct_sql("respondents", "sum(respondents) OVER (PARTITION BY col_label)") + " AS pct"
)
CROSSTAB_ROW_PCT_SQL = _crosstab_sql(
    ", " + pct_sql("respondents", "sum(respondents) OVER (PARTITION BY row_label)") + " AS pct"
)


def _all_pairs_sql() -> str:
    parts = []
    for a in CROSSTAB_DIMENSIONS:
        for b in CROSSTAB_DIMENSIONS:
            if a != b:
                parts.append(
                    f"SELECT '{a}' AS row_dim, '{b}' AS col_dim, CAST({a} AS VARCHAR) AS row_label, "
                    f"CAST({b} AS VARCHAR) AS col_label, count(DISTINCT id) AS respondents FROM r "
                    f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY 3, 4"
                )
    return f"WITH r AS ({recodes_sql()})\n" + "\nUNION ALL ".join(parts)


CROSSTAB_ALL_DIMENSION_PAIRS_SQL = _all_pairs_sql()

_HELD_ANSWERS = " UNION ".join(
    f"SELECT id, '{d}' AS dim, CAST({d} AS VARCHAR) AS label FROM r WHERE {d} IS NOT NULL" for d in CROSSTAB_DIMENSIONS
)

FIND_SURPRISING_GROUPS_SQL = f"""
WITH r AS ({recodes_sql()}),
h AS ({_HELD_ANSWERS}),
n AS (SELECT count(DISTINCT id) AS n FROM r),
l AS (SELECT dim, label, count(*) AS total FROM h GROUP BY 1, 2),
b AS (SELECT x.dim AS gd, x.label AS gl, y.dim AS ad, y.label AS al, count(*) AS p
      FROM h x JOIN h y USING (id) WHERE x.dim <> y.dim GROUP BY 1, 2, 3, 4),
c AS (SELECT g.dim AS group_dim, g.label AS group_label, a.dim AS answer_dim, a.label AS answer_label,
             coalesce(p, 0) AS p, g.total - coalesce(p, 0) AS q, a.total - coalesce(p, 0) AS r,
             n - g.total - a.total + coalesce(p, 0) AS t
      FROM n, l g JOIN l a ON g.dim <> a.dim
      LEFT JOIN b ON gd = g.dim AND gl = g.label AND ad = a.dim AND al = a.label)
SELECT group_dim, group_label, answer_dim, answer_label, p AS respondents, p + q AS group_total,
       {pct_sql('p', '(p + q)')} AS group_pct, {pct_sql('r', '(r + t)')} AS rest_pct,
       CAST(p + q + r + t AS DOUBLE) * pow(CAST(p AS DOUBLE) * t - CAST(q AS DOUBLE) * r, 2)
         / NULLIF(CAST(p + q AS DOUBLE) * (r + t) * (p + r) * (q + t), 0) AS chi_square
FROM c
"""


def _facet_cube_sql() -> str:
    cells, totals = [], []
    for f in FACETS:
        totals.append(
            f"SELECT '{f}' AS facet, CAST({f} AS VARCHAR) AS facet_value, count(DISTINCT id) AS total "
            f"FROM r WHERE {f} IS NOT NULL GROUP BY 2"
        )
        for d in DISTRIBUTION_DIMENSIONS:
            cells.append(
                f"SELECT '{f}' AS facet, CAST({f} AS VARCHAR) AS facet_value, '{d}' AS dimension, "
                f"CAST({d} AS VARCHAR) AS label, count(DISTINCT id) AS respondents FROM r "
                f"WHERE {f} IS NOT NULL AND {d} IS NOT NULL GROUP BY 2, 4"
            )
    return (
        f"WITH r AS ({recodes_sql()}), c AS ({' UNION ALL '.join(cells)}), "
        f"t AS ({' UNION ALL '.join(totals)}) "
        f"SELECT c.facet, c.facet_value, dimension, label, respondents, total, "
        f"{pct_sql('respondents', 'total')} AS pct FROM c JOIN t USING (facet, facet_value)"
    )


FACET_DISTRIBUTION_CUBE_SQL = _facet_cube_sql()

_MEMBERSHIP = f"""
s AS ({SELECTED}),
pairs AS (SELECT unnest([{sql_list(PAIN_PAIR_PRESETS)}]) AS pair),
m AS (SELECT pair, id,
             bool_or(coalesce(contains(pain_point_pair, pair), false)) AS has,
             bool_or(NOT coalesce(contains(pain_point_pair, pair), false)) AS rest
      FROM s CROSS JOIN pairs GROUP BY 1, 2)"""

PAIN_PAIR_COHORT_SIZES_SQL = f"""
WITH {_MEMBERSHIP},
c AS (SELECT pair, count_if(has) AS in_cohort, count_if(rest) AS rest, count(*) AS total FROM m GROUP BY pair)
SELECT pairs.pair, coalesce(in_cohort, 0) AS in_cohort, coalesce(rest, 0) AS rest, coalesce(total, 0) AS total,
       {pct_sql('coalesce(in_cohort, 0)', 'coalesce(total, 0)')} AS in_pct,
       {pct_sql('coalesce(rest, 0)', 'coalesce(total, 0)')} AS rest_pct
FROM pairs LEFT JOIN c ON pairs.pair = c.pair
"""


def _cohort_compare_sql() -> str:
    labels = " UNION ".join(
        f"SELECT DISTINCT id, '{d}' AS dimension, CAST({d} AS VARCHAR) AS label FROM s WHERE {d} IS NOT NULL"
        for d in COHORT_DIMENSIONS
    )
    return f"""
WITH {_MEMBERSHIP},
sides AS (SELECT pair, id, 'has' AS cohort FROM m WHERE has
          UNION ALL SELECT pair, id, 'rest' FROM m WHERE rest),
l AS ({labels}),
c AS (SELECT pair, cohort, dimension, label, count(*) AS respondents FROM sides JOIN l USING (id)
      GROUP BY 1, 2, 3, 4),
t AS (SELECT pair, cohort, count(*) AS total FROM sides GROUP BY 1, 2)
SELECT c.pair, c.cohort, dimension, label, respondents, total, {pct_sql('respondents', 'total')} AS pct
FROM c JOIN t USING (pair, cohort)
"""


PAIN_PAIR_COHORT_COMPARE_SQL = _cohort_compare_sql()


def _dashboard_sql() -> str:
    from canvass.config import DAILY_AI_LEVELS, DASHBOARD_DISTRIBUTIONS, ORDINAL_LEVELS

    kpis = {
        "daily_ai": f"ai_usage_frequency IN ({sql_list(DAILY_AI_LEVELS)})",
        "legacy": "bottleneck_clean = 'Legacy / tech debt'",
        "grow": "team_growth_2026 = 'Grow'",
        "fires": "fights_fires",
    }
    parts = [
        f"SELECT '{k}' AS panel, NULL AS group_label, NULL AS label, n AS respondents, d AS total, "
        f"round_even(CAST(n AS DOUBLE) / NULLIF(d, 0) * 100, 0) AS pct, CAST(NULL AS INTEGER) AS position "
        f"FROM (SELECT (SELECT count(DISTINCT id) FROM s WHERE {cond}) AS n, d FROM dd)"
        for k, cond in kpis.items()
    ]
    for dim, top in DASHBOARD_DISTRIBUTIONS:
        cut = f"WHERE position <= {top}" if top else ""
        parts.append(
            f"SELECT * FROM (SELECT '{dim}' AS panel, NULL AS group_label, label, respondents, d AS total, "
            f"{pct_sql('respondents', 'd')} AS pct, "
            f"CAST(row_number() OVER (ORDER BY respondents DESC, label) AS INTEGER) AS position FROM "
            f"(SELECT CAST({dim} AS VARCHAR) AS label, count(DISTINCT id) AS respondents FROM s "
            f"WHERE {dim} IS NOT NULL GROUP BY 1), dd) {cut}"
        )
    for dim, levels in ORDINAL_LEVELS.items():
        parts.append(
            f"SELECT '{dim}' AS panel, NULL AS group_label, label, respondents, d AS total, "
            f"{pct_sql('respondents', 'd')} AS pct, "
            f"CAST(NULLIF(list_position([{sql_list(levels)}], label), 0) AS INTEGER) AS position FROM "
            f"(SELECT {dim} AS label, count(DISTINCT id) AS respondents FROM s "
            f"WHERE {dim} IS NOT NULL GROUP BY 1), dd"
        )
    parts.append(
        "SELECT 'bottleneck_by_role' AS panel, c.g AS group_label, label, respondents, total, "
        f"{pct_sql('respondents', 'total')} AS pct, CAST(NULL AS INTEGER) AS position FROM "
        "(SELECT role_clean AS g, bottleneck_clean AS label, count(DISTINCT id) AS respondents FROM s "
        "WHERE role_clean IS NOT NULL AND bottleneck_clean IS NOT NULL GROUP BY 1, 2) c JOIN "
        "(SELECT role_clean AS g, count(DISTINCT id) AS total FROM s WHERE role_clean IS NOT NULL GROUP BY 1) t "
        "ON c.g = t.g"
    )
    return f"WITH s AS ({SELECTED}), dd AS (SELECT count(DISTINCT id) AS d FROM s)\n" + "\nUNION ALL ".join(parts)


SURVEY_DASHBOARD_SQL = _dashboard_sql()

_BASE_COLUMNS = [
    "id", "role", "org_size", "industry", "region", "storage_environment", "orchestration",
    "ai_usage_frequency", "ai_adoption", "modeling_approach", "architecture_trend", "biggest_bottleneck",
    "team_growth_2026", "education_topic", "role_clean", "bottleneck_clean", "orchestration_clean",
    "modeling_clean", "Category", "management_vs_non", "fights_fires", "pain_point_pair", "team_focus_pair",
    "num_focuses", "num_pains",
]

def _smallest_row_sql(columns: list, source: str = "survey_expanded") -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in columns)
    return (
        f"SELECT id, {', '.join(columns)} FROM {source} "
        f"QUALIFY row_number() OVER (PARTITION BY id ORDER BY {order}) = 1"
    )


RESPONDENT_BASE_SQL = _smallest_row_sql(_BASE_COLUMNS[1:])

RECODE_ARCHITECTURE_SQL = (
    f"SELECT id, architecture_trend, architecture_clean FROM ({recodes_sql()}) "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY architecture_trend ASC NULLS FIRST) = 1"
)

BUCKET_EDUCATION_SQL = (
    f"SELECT id, education_topic, education_clean FROM ({recodes_sql()}) "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY education_topic ASC NULLS FIRST) = 1"
)


def _invariants_sql() -> str:
    constant = [c for c in _BASE_COLUMNS if c != "id"]
    checks = [
        f"SELECT id, 'constant:{c}' AS failed_check FROM survey_expanded GROUP BY id "
        f"HAVING count(DISTINCT {c}) + CASE WHEN count({c}) < count(*) THEN 1 ELSE 0 END > 1"
        for c in constant
    ]
    checks += [
        "SELECT id, 'num_focuses' FROM survey_expanded GROUP BY id "
        "HAVING min(num_focuses) <> count(DISTINCT team_focus) OR max(num_focuses) <> count(DISTINCT team_focus)",
        "SELECT id, 'num_pains' FROM survey_expanded GROUP BY id "
        "HAVING min(num_pains) <> count(DISTINCT modeling_pain_points) "
        "OR max(num_pains) <> count(DISTINCT modeling_pain_points)",
        "SELECT id, 'fights_fires' FROM survey_expanded GROUP BY id "
        "HAVING min(CAST(fights_fires AS INTEGER)) <> coalesce(max(CAST(team_focus = 'Firefighting / unplanned work' AS INTEGER)), 0) OR max(CAST(fights_fires AS INTEGER)) <> coalesce(max(CAST(team_focus = 'Firefighting / unplanned work' AS INTEGER)), 0)",
        "SELECT id, 'row_count' FROM survey_expanded GROUP BY id HAVING count(*) <> "
        "greatest(count(DISTINCT team_focus), 1) * greatest(count(DISTINCT modeling_pain_points), 1) "
        "* greatest(count(DISTINCT ai_helps_with), 1)",
    ]
    return "\nUNION ALL ".join(checks)


EXPANDED_INVARIANTS_SQL = _invariants_sql()


def _chart_sql(column: str, top_n: int | None = None) -> str:
    cut = f"WHERE position <= {top_n}" if top_n else ""
    return f"""
WITH s AS ({SELECTED}),
d AS (SELECT count(DISTINCT id) AS d FROM s),
c AS (SELECT CAST({column} AS VARCHAR) AS label, count(DISTINCT id) AS respondents FROM s
      WHERE {column} IS NOT NULL GROUP BY 1),
r AS (SELECT label, respondents, {pct_sql('respondents', 'd')} AS pct,
             CAST(row_number() OVER (ORDER BY respondents DESC, label) AS INTEGER) AS position FROM c, d)
SELECT * FROM r {cut}
"""


def _ordinal_chart_sql(column: str) -> str:
    return f"""
WITH s AS ({SELECTED}),
d AS (SELECT count(DISTINCT id) AS d FROM s),
c AS (SELECT {column} AS label, count(DISTINCT id) AS respondents FROM s WHERE {column} IS NOT NULL GROUP BY 1)
SELECT label, respondents, {pct_sql('respondents', 'd')} AS pct,
       CAST(NULLIF(list_position([{sql_list(ORDINAL_LEVELS[column])}], label), 0) AS INTEGER) AS position
FROM c, d
"""


DIST_ROLE_SQL = _chart_sql("role_clean", 10)
DIST_INDUSTRY_SQL = _chart_sql("industry")
DIST_ORG_SIZE_SQL = _ordinal_chart_sql("org_size")
DIST_REGION_SQL = _chart_sql("region")
DIST_STORAGE_SQL = _chart_sql("Category")
DIST_ARCHITECTURE_SQL = _chart_sql("architecture_clean")
DIST_ORCHESTRATION_SQL = _chart_sql("orchestration_clean", 12)
DIST_GROWTH_SQL = _ordinal_chart_sql("team_growth_2026")
DIST_AI_FREQUENCY_SQL = _ordinal_chart_sql("ai_usage_frequency")
DIST_AI_ADOPTION_SQL = _chart_sql("ai_adoption")
DIST_AI_HELPS_WITH_SQL = _chart_sql("ai_helps_with")
DIST_MODELING_SQL = _chart_sql("modeling_clean")
DIST_PAIN_POINTS_SQL = _chart_sql("modeling_pain_points")
DIST_EDUCATION_SQL = _chart_sql("education_clean")
DIST_BOTTLENECK_SQL = _chart_sql("bottleneck_clean")
DIST_TEAM_FOCUS_SQL = _chart_sql("team_focus")


# Jobs of this module, by name.
SURVEY_REPORT_SQL = f"""
SELECT panel, group_label, label,
       CASE WHEN panel IN ('daily_ai', 'legacy', 'grow', 'fires') THEN printf('%.0f%%', pct) ELSE printf('%.1f%%', pct) END AS text
FROM ({SURVEY_DASHBOARD_SQL})
UNION ALL
SELECT 'header', NULL, NULL, format('{{:,}} of {{:,}} respondents', selected, total) FROM ({FILTERED_RESPONDENT_COUNT_SQL})
UNION ALL
SELECT 'cohort_sizes', pair, 'has', format('{{:,}} ({{:.1f}}%)', in_cohort, in_pct) FROM ({PAIN_PAIR_COHORT_SIZES_SQL})
UNION ALL
SELECT 'cohort_sizes', pair, 'rest', format('{{:,}} ({{:.1f}}%)', rest, rest_pct) FROM ({PAIN_PAIR_COHORT_SIZES_SQL})
"""

JOBS = [
    "survey_report",
    "dimension_distribution",
    "find_surprising_groups",
    "respondent_personas",
    "top_n_distribution",
    "ordinal_distribution",
    "grouped_distribution",
    "filtered_respondent_count",
    "facet_values",
    "pain_point_pair_counts",
    "team_focus_pair_counts",
    "crosstab_counts",
    "crosstab_column_pct",
    "crosstab_row_pct",
    "crosstab_all_dimension_pairs",
    "approx_crosstab_counts",
    "facet_distribution_cube",
    "approx_dimension_distribution",
    "pain_pair_cohort_sizes",
    "pain_pair_cohort_compare",
    "survey_dashboard",
    "respondent_base",
    "recode_architecture",
    "bucket_education",
    "expanded_invariants",
    "dist_role",
    "dist_industry",
    "dist_org_size",
    "dist_region",
    "dist_storage",
    "dist_architecture",
    "dist_orchestration",
    "dist_growth",
    "dist_ai_frequency",
    "dist_ai_adoption",
    "dist_ai_helps_with",
    "dist_modeling",
    "dist_pain_points",
    "dist_education",
    "dist_bottleneck",
    "dist_team_focus",
]
