"""Column expressions shared by the operators; all run JVM-side."""

from canvass.functions.core import (
    hit,
    options,
    pair_list,
    pct,
    trim_text,
    clean_text,
    format_metric,
    whole_pct,
)
