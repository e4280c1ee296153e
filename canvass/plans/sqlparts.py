"""SQL fragments shared by the DuckDB statements that state what jobs return."""

from __future__ import annotations


def pct_sql(n: str, d: str) -> str:
    """``n / d * 100`` rounded half to even to one decimal; null when d is 0."""
    return f"(round_even(CAST({n} AS DOUBLE) / NULLIF({d}, 0) * 100 * 10, 0) / 10)"


def sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def selection_sql() -> str:
    """The dashboard's default facet selection as a WHERE condition."""
    from canvass.config import AI_FREQUENCY_LEVELS, ORG_SIZE_LEVELS

    return (
        "role_clean IS NOT NULL AND industry IS NOT NULL AND region IS NOT NULL "
        "AND management_vs_non IS NOT NULL "
        f"AND org_size IN ({sql_list(ORG_SIZE_LEVELS)}) "
        f"AND ai_usage_frequency IN ({sql_list(AI_FREQUENCY_LEVELS)})"
    )


def recodes_sql() -> str:
    """survey_expanded with architecture_clean and education_clean added."""
    from canvass.config import ARCHITECTURE_RECODE, EDUCATION_TOPICS

    cases = " ".join(
        f"WHEN architecture_trend = '{k}' THEN '{v}'" for k, v in ARCHITECTURE_RECODE.items()
    )
    return (
        "SELECT *, CASE " + cases + " ELSE 'Other' END AS architecture_clean, "
        f"CASE WHEN education_topic IN ({sql_list(EDUCATION_TOPICS)}) THEN education_topic "
        "ELSE 'Other' END AS education_clean FROM survey_expanded"
    )


# Commas inside parentheses are masked before splitting; each pass masks one
# comma per parenthesised group, so eight passes cover eight inner commas.
_MASK_PASSES = 8


def options_sql(column: str) -> str:
    """DuckDB list of a multi-select answer's options (trimmed, no blanks, no repeats)."""
    masked = f"coalesce({column}, '')"
    for _ in range(_MASK_PASSES):
        masked = f"regexp_replace({masked}, '(\\([^(),]*),([^()]*\\))', '\\1' || chr(1) || '\\2', 'g')"
    parts = f"list_transform(string_split({masked}, ','), lambda x: replace({trim_sql('x')}, chr(1), ','))"
    return f"list_filter(list_distinct({parts}), lambda x: x <> '')"


def trim_sql(column: str) -> str:
    return f"regexp_replace({column}, '^\\s+|\\s+$', '', 'g')"


def clean_sql(column: str) -> str:
    return f"NULLIF({trim_sql(column)}, '')"
