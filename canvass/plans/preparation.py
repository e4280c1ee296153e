"""Preparation jobs: from raw survey submissions to the tables the dashboard reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.config import ANSWER_COLUMNS, MULTISELECT_COLUMNS, NORMALIZED_FIELDS
from canvass.operators import classify, cleaning, merging, quality
from canvass.plans.sqlparts import clean_sql, options_sql, sql_list
from canvass.session import new_folder, write_stage
from canvass.sources import files
from canvass.sources.tables import SURVEY_EXPANDED, SURVEY_RESPONSES, read_table, table_path


def _submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.distinct_submissions(read_table(spark, data_dir, "survey_responses"))


def _normalized(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    output = NORMALIZED_FIELDS[field]
    subs = _submissions(spark, data_dir).select("id", "submitted_at", field)
    mappings = read_table(spark, data_dir, "response_mappings")
    return cleaning.normalize(subs, field, mappings, output).select("id", "submitted_at", field, output)


def normalize_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text role of each submission mapped to its category."""
    return _normalized(spark, data_dir, "role")


def normalize_bottleneck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text biggest bottleneck of each submission mapped to its category."""
    return _normalized(spark, data_dir, "biggest_bottleneck")


def normalize_orchestration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text orchestration tool of each submission mapped to its category."""
    return _normalized(spark, data_dir, "orchestration")


def normalize_modeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text modeling approach of each submission mapped to its category."""
    return _normalized(spark, data_dir, "modeling_approach")


def storage_category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage category of each submission by exact lookup of its storage answer."""
    subs = _submissions(spark, data_dir).select("id", "submitted_at", "storage_environment")
    storage = read_table(spark, data_dir, "storage_mapping")
    return cleaning.storage_category(subs, storage).select("id", "submitted_at", "storage_environment", "Category")


def management_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Management or Non-Management from each submission's normalised role."""
    return normalize_role(spark, data_dir).select(
        "id", "submitted_at", "role_clean", cleaning.management_flag().alias("management_vs_non")
    )


def fights_fires_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each submission's team focus includes firefighting."""
    return _submissions(spark, data_dir).select("id", "submitted_at", cleaning.fights_fires().alias("fights_fires"))


def pain_point_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of each submission's pain points, pipe-joined."""
    return _submissions(spark, data_dir).select(
        "id", "submitted_at", cleaning.option_pairs("modeling_pain_points").alias("pain_point_pair")
    )


def team_focus_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of each submission's team focuses, pipe-joined."""
    return _submissions(spark, data_dir).select(
        "id", "submitted_at", cleaning.option_pairs("team_focus").alias("team_focus_pair")
    )


def selection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of team-focus and pain-point options of each submission."""
    return _submissions(spark, data_dir).select(
        "id",
        "submitted_at",
        cleaning.option_count("team_focus").alias("num_focuses"),
        cleaning.option_count("modeling_pain_points").alias("num_pains"),
    )


def explode_multiselect(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per submission and combination of its three multi-select options."""
    subs = _submissions(spark, data_dir).select("id", "submitted_at", *MULTISELECT_COLUMNS)
    return cleaning.explode_options(subs)


def prepare_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and explode the submissions, write the table as Parquet and verify it.

    The written table is read back; its row count must equal the number of
    option combinations of the latest submissions.
    """
    responses = read_table(spark, data_dir, "survey_responses")
    mappings = read_table(spark, data_dir, "response_mappings")
    storage = read_table(spark, data_dir, "storage_mapping")
    out = new_folder(spark, "survey_expanded")
    files.write_parquet(cleaning.prepare(responses, mappings, storage), out)
    written = files.read_parquet(spark, out, SURVEY_EXPANDED)
    expected = cleaning.expected_rows(cleaning.latest_submissions(responses))
    got = written.count()
    if got != expected:
        raise RuntimeError(f"prepared table has {got} rows, expected {expected}")
    return written


def upsert_survey_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the newest day's submissions into the respondent table (latest wins).

    The table first takes in all earlier submissions; each version of it is
    written to a folder of its own, so a failed merge leaves the last one whole.
    """
    responses = read_table(spark, data_dir, "survey_responses")
    newest = responses.agg(F.max(F.to_date("submitted_at"))).first()[0]
    is_new = F.coalesce(F.to_date("submitted_at") == F.lit(newest), F.lit(False))
    table = None
    for batch in (responses.where(~is_new), responses.where(is_new)):
        out = new_folder(spark, "respondents")
        files.write_parquet(merging.upsert(table, batch), out)
        table = files.read_parquet(spark, out, SURVEY_RESPONSES)
    return table


def quarantine_invalid_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions with out-of-level fixed-choice answers, with the failing column.

    The failures are written to a quarantine table, the passing submissions,
    unchanged, to a table of their own.
    """
    valid, failures = quality.split_valid(_submissions(spark, data_dir))
    files.write_parquet(valid, new_folder(spark, "valid-submissions"))
    out = new_folder(spark, "quarantine")
    files.write_parquet(failures, out)
    return spark.read.parquet(out)


def load_storage_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The storage lookup, checked for repeated answers."""
    return files.load_storage_mapping(spark, table_path(data_dir, "storage_mapping"))


def export_expanded_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the expanded table as CSV and Parquet and prove both read back intact."""
    expanded = read_table(spark, data_dir, "survey_expanded")
    csv_path, parquet_path = new_folder(spark, "expanded-csv"), new_folder(spark, "expanded-parquet")
    files.write_csv(expanded, csv_path)
    files.write_parquet(expanded, parquet_path)
    from_csv = files.read_csv(spark, csv_path, SURVEY_EXPANDED)
    from_parquet = files.read_parquet(spark, parquet_path, SURVEY_EXPANDED)
    for name, ok in zip(["CSV", "Parquet"], files.copies_match(expanded, [from_csv, from_parquet])):
        if not ok:
            raise RuntimeError(f"the {name} copy of the expanded table differs from the input")
    return from_csv


def merge_new_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace resubmitted respondents' rows in the expanded table and write it."""
    merged = merging.merge_expanded(
        read_table(spark, data_dir, "survey_expanded"),
        read_table(spark, data_dir, "survey_responses"),
        read_table(spark, data_dir, "response_mappings"),
        read_table(spark, data_dir, "storage_mapping"),
    )
    out = new_folder(spark, "survey_expanded-merged")
    files.write_parquet(merged, out)
    return files.read_parquet(spark, out, SURVEY_EXPANDED)


def unmapped_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers no lookup matches, with how many submissions and respondents give them."""
    return quality.unmapped_texts(
        _submissions(spark, data_dir),
        read_table(spark, data_dir, "response_mappings"),
        read_table(spark, data_dir, "storage_mapping"),
    )


def classify_unmapped_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested categories for free-text answers no lookup matches.

    Covers role, bottleneck, orchestration and modeling answers; each
    unmatched text gets the category of its most similar known variant, with
    the similarity and the number of submissions giving it.
    """
    mappings = read_table(spark, data_dir, "response_mappings")
    storage = read_table(spark, data_dir, "storage_mapping")
    missing = write_stage(
        quality.unmapped_texts(_submissions(spark, data_dir), mappings, storage).where(
            F.col("field").isin(list(NORMALIZED_FIELDS))
        ),
        "unmapped",
    )
    suggested = classify.nearest_category(missing.select("field", "text"), classify.variants_of(mappings))
    return suggested.join(missing, ["field", "text"]).select(
        "field", "text", "category", "nearest_variant", "score", "submissions", "respondents"
    )


# --- SQL stating the results above -------------------------------------------

SUBMISSIONS = "SELECT DISTINCT * FROM survey_responses"


def _normalize_sql(field: str) -> str:
    return f"""
WITH t AS (SELECT id, submitted_at, {field}, {clean_sql(field)} AS x FROM ({SUBMISSIONS})),
m AS (SELECT lower(Original_Response) AS k, min(Category) AS c FROM response_mappings
      WHERE field = '{field}' GROUP BY 1)
SELECT id, submitted_at, {field}, CASE WHEN x IS NULL THEN NULL ELSE coalesce(m.c, 'Other') END
       AS {NORMALIZED_FIELDS[field]}
FROM t LEFT JOIN m ON lower(t.x) = m.k
"""


NORMALIZE_ROLE_SQL = _normalize_sql("role")
NORMALIZE_BOTTLENECK_SQL = _normalize_sql("biggest_bottleneck")
NORMALIZE_ORCHESTRATION_SQL = _normalize_sql("orchestration")
NORMALIZE_MODELING_SQL = _normalize_sql("modeling_approach")

STORAGE_CATEGORY_LOOKUP_SQL = f"""
SELECT id, submitted_at, storage_environment, m.Category
FROM ({SUBMISSIONS}) s LEFT JOIN storage_mapping m ON {clean_sql('s.storage_environment')} = m.Original_Response
"""

MANAGEMENT_FLAG_SQL = f"""
SELECT id, submitted_at, role_clean,
       CASE WHEN role_clean = 'Manager / Director / VP' THEN 'Management' ELSE 'Non-Management' END
       AS management_vs_non
FROM ({NORMALIZE_ROLE_SQL})
"""

FIGHTS_FIRES_FLAG_SQL = f"""
SELECT id, submitted_at, list_contains({options_sql('team_focus')}, 'Firefighting / unplanned work') AS fights_fires
FROM ({SUBMISSIONS})
"""


def _pairs_sql(column: str, output: str) -> str:
    return f"""
WITH s AS ({SUBMISSIONS}),
o AS (SELECT id, submitted_at, unnest({options_sql(column)}) AS o FROM s),
p AS (SELECT a.id, a.submitted_at, string_agg(a.o || ' + ' || b.o, ' | ' ORDER BY a.o || ' + ' || b.o) AS v
      FROM o a JOIN o b ON a.id = b.id AND a.submitted_at = b.submitted_at AND a.o < b.o GROUP BY 1, 2)
SELECT s.id, s.submitted_at, p.v AS {output}
FROM s LEFT JOIN p ON s.id = p.id AND s.submitted_at = p.submitted_at
"""


PAIN_POINT_PAIRS_SQL = _pairs_sql("modeling_pain_points", "pain_point_pair")
TEAM_FOCUS_PAIRS_SQL = _pairs_sql("team_focus", "team_focus_pair")

SELECTION_COUNTS_SQL = f"""
SELECT id, submitted_at, CAST(len({options_sql('team_focus')}) AS INTEGER) AS num_focuses,
       CAST(len({options_sql('modeling_pain_points')}) AS INTEGER) AS num_pains
FROM ({SUBMISSIONS})
"""


def _unnest_outer(column: str) -> str:
    opts = options_sql(column)
    return f"unnest(CASE WHEN len({opts}) = 0 THEN [NULL] ELSE {opts} END)"


EXPLODE_MULTISELECT_SQL = f"""
WITH a AS (SELECT id, submitted_at, team_focus AS tf, modeling_pain_points AS mp, ai_helps_with AS ah
           FROM ({SUBMISSIONS})),
b AS (SELECT id, submitted_at, {_unnest_outer('tf')} AS team_focus, mp, ah FROM a),
c AS (SELECT id, submitted_at, team_focus, {_unnest_outer('mp')} AS modeling_pain_points, ah FROM b)
SELECT id, submitted_at, team_focus, modeling_pain_points, {_unnest_outer('ah')} AS ai_helps_with FROM c
"""

LATEST = """
SELECT * FROM (SELECT DISTINCT * FROM survey_responses)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY submitted_at DESC) = 1
"""


def _prepare_sql(source: str) -> str:
    cleaned = ", ".join(f"{clean_sql(c)} AS {c}" for c in ANSWER_COLUMNS)
    lookups = "\n".join(
        f"LEFT JOIN (SELECT lower(Original_Response) AS k, min(Category) AS c FROM response_mappings "
        f"WHERE field = '{f}' GROUP BY 1) m_{f} ON lower(t.{f}) = m_{f}.k"
        for f in NORMALIZED_FIELDS
    )
    normalized = ", ".join(
        f"CASE WHEN t.{f} IS NULL THEN NULL ELSE coalesce(m_{f}.c, 'Other') END AS {out}"
        for f, out in NORMALIZED_FIELDS.items()
    )
    answers = ", ".join(f"t.{c}" for c in ANSWER_COLUMNS if c not in MULTISELECT_COLUMNS)
    return f"""
WITH t AS (SELECT id, {cleaned} FROM ({source})),
n AS (SELECT t.id, {answers}, t.team_focus AS tf, t.modeling_pain_points AS mp, t.ai_helps_with AS ah,
             {normalized}, sm.Category
      FROM t {lookups}
      LEFT JOIN storage_mapping sm ON t.storage_environment = sm.Original_Response),
f AS (SELECT *, CASE WHEN role_clean = 'Manager / Director / VP' THEN 'Management' ELSE 'Non-Management' END
             AS management_vs_non,
             list_contains({options_sql('tf')}, 'Firefighting / unplanned work') AS fights_fires,
             CASE WHEN len({options_sql('mp')}) >= 2 THEN array_to_string(list_sort(flatten(
               list_transform(range(1, len(list_sort({options_sql('mp')})) + 1), lambda i: list_transform(
                 list_sort({options_sql('mp')})[i + 1:], lambda y: list_sort({options_sql('mp')})[i] || ' + ' || y)))), ' | ')
             END AS pain_point_pair,
             CASE WHEN len({options_sql('tf')}) >= 2 THEN array_to_string(list_sort(flatten(
               list_transform(range(1, len(list_sort({options_sql('tf')})) + 1), lambda i: list_transform(
                 list_sort({options_sql('tf')})[i + 1:], lambda y: list_sort({options_sql('tf')})[i] || ' + ' || y)))), ' | ')
             END AS team_focus_pair,
             CAST(len({options_sql('tf')}) AS INTEGER) AS num_focuses,
             CAST(len({options_sql('mp')}) AS INTEGER) AS num_pains
      FROM n),
e1 AS (SELECT *, {_unnest_outer('tf')} AS team_focus FROM f),
e2 AS (SELECT *, {_unnest_outer('mp')} AS modeling_pain_points FROM e1),
e3 AS (SELECT *, {_unnest_outer('ah')} AS ai_helps_with FROM e2)
SELECT {', '.join(['id'] + ANSWER_COLUMNS + ['role_clean', 'bottleneck_clean', 'orchestration_clean',
       'modeling_clean', 'Category', 'management_vs_non', 'fights_fires', 'pain_point_pair',
       'team_focus_pair', 'num_focuses', 'num_pains'])}
FROM e3
"""


PREPARE_SURVEY_SQL = _prepare_sql(LATEST)

UPSERT_SURVEY_RESPONSES_SQL = LATEST

QUARANTINE_INVALID_SUBMISSIONS_SQL = "\nUNION ALL ".join(
    f"SELECT id, submitted_at, '{c}' AS field, {c} AS value FROM ({SUBMISSIONS}) "
    f"WHERE {c} IS NOT NULL AND regexp_replace({c}, '^\\s+|\\s+$', '', 'g') NOT IN ({sql_list(levels)})"
    for c, levels in quality.FIXED_CHOICES.items()
)

LOAD_STORAGE_MAPPING_SQL = "SELECT Original_Response, Category FROM storage_mapping"

EXPORT_EXPANDED_CSV_SQL = "SELECT * FROM survey_expanded"

MERGE_NEW_RESPONSES_SQL = f"""
SELECT * FROM survey_expanded WHERE id NOT IN (SELECT id FROM survey_responses)
UNION ALL
SELECT * FROM ({_prepare_sql(LATEST)})
"""


def _unmapped_sql() -> str:
    parts = [
        f"SELECT DISTINCT id, submitted_at, '{f}' AS field, {clean_sql(f)} AS text, lower({clean_sql(f)}) AS k "
        f"FROM ({SUBMISSIONS})"
        for f in NORMALIZED_FIELDS
    ] + [
        f"SELECT DISTINCT id, submitted_at, 'storage_environment', {clean_sql('storage_environment')}, "
        f"{clean_sql('storage_environment')} FROM ({SUBMISSIONS})"
    ]
    return f"""
WITH a AS ({' UNION ALL '.join(parts)}),
k AS (SELECT field, lower(Original_Response) AS k FROM response_mappings
      UNION SELECT 'storage_environment', Original_Response FROM storage_mapping)
SELECT field, text, count(DISTINCT (id, submitted_at)) AS submissions, count(DISTINCT id) AS respondents
FROM a WHERE text IS NOT NULL AND NOT EXISTS (SELECT 1 FROM k WHERE k.field = a.field AND k.k = a.k)
GROUP BY 1, 2
"""


UNMAPPED_VARIANTS_SQL = _unmapped_sql()


# Jobs of this module, by name.
JOBS = [
    "normalize_role",
    "normalize_bottleneck",
    "normalize_orchestration",
    "normalize_modeling",
    "storage_category_lookup",
    "management_flag",
    "fights_fires_flag",
    "pain_point_pairs",
    "team_focus_pairs",
    "selection_counts",
    "explode_multiselect",
    "prepare_survey",
    "upsert_survey_responses",
    "quarantine_invalid_submissions",
    "load_storage_mapping",
    "export_expanded_csv",
    "merge_new_responses",
    "unmapped_variants",
    "classify_unmapped_text",
]
