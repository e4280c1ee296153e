"""Percentages, null-safe predicates and multi-select text handling.

Rounding follows the dashboard's convention: a share is ``n / d * 100`` as a
double, rounded half to even to one decimal (``rint`` on the scaled value).
Spark's ``round`` rounds half up on decimals and disagrees on values such as
1/16, so it is not used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from canvass.config import PAIR_JOINER, PAIR_LIST_SEPARATOR

# Two opening or two closing parentheses in a row, or one without its counterpart.
UNEVEN = r"\([^()]*\(|\)[^()]*\)|^[^()]*\)|\([^()]*$"

# In an answer without these, a comma that is not inside parentheses: options such as
# "Cloud (managed, serverless)" keep their inner commas.
OPTION_SEPARATOR = r",(?![^()]*\))"

# Stand for a settled pair of parentheses and a comma inside one.  They are code
# points that no text may hold.
_OPEN, _CLOSE, _COMMA = "\uFDD0", "\uFDD1", "\uFDD2"

# Leading or trailing white space (spaces, tabs, line breaks).
EDGE_SPACE = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct(n, d) -> Column:
    """``n / d * 100`` rounded half to even to one decimal; null when ``d`` is 0."""
    return F.rint(F.try_divide(_col(n), _col(d)) * 100 * 10) / 10


def whole_pct(n, d) -> Column:
    """``n / d * 100`` rounded half to even to a whole number; null when ``d`` is 0."""
    return F.rint(F.try_divide(_col(n), _col(d)) * 100)


def hit(predicate: Column) -> Column:
    """A predicate where null counts as false."""
    return F.coalesce(predicate, F.lit(False))


def trim_text(c) -> Column:
    """Remove leading and trailing white space, including tabs and line breaks."""
    return F.regexp_replace(_col(c), EDGE_SPACE, "")


def clean_text(c) -> Column:
    """Trimmed text, with a blank answer read as null."""
    t = trim_text(c)
    return F.when(t != "", t)


def _outer_commas(text: Column) -> Column:
    """Split at the commas outside parentheses, however deeply these are nested.

    Each step settles the innermost parentheses: one of their commas, or, once they
    have none left, the pair itself.  What is never paired stays ordinary text.
    """
    steps = F.sequence(F.lit(0), F.length(F.regexp_replace(text, "[^(,]", "")))

    def settle(rest: Column, _: Column) -> Column:
        rest = F.regexp_replace(rest, r"\(([^(),]*)\)", f"{_OPEN}$1{_CLOSE}")
        return F.regexp_replace(rest, r"(\([^(),]*),([^()]*\))", f"$1{_COMMA}$2")

    settled = F.aggregate(steps, text, settle)
    return F.transform(F.split(settled, ","), lambda x: F.translate(x, _OPEN + _CLOSE + _COMMA, "(),"))


def options(c) -> Column:
    """The options of a multi-select answer as an array.

    The text is split at commas outside parentheses; options are trimmed,
    blanks and exact repeats dropped (first occurrence kept), case kept.  A
    parenthesis without its counterpart is an ordinary character.
    Null or blank text gives an empty array.
    """
    text = F.coalesce(_col(c), F.lit(""))
    parts = F.when(text.rlike(UNEVEN), _outer_commas(text)).otherwise(F.split(text, OPTION_SEPARATOR))
    return F.array_distinct(F.filter(F.transform(parts, trim_text), lambda x: x != ""))


def pair_list(arr) -> Column:
    """Every unordered pair of distinct options as ``A + B`` (A before B by code
    point), pairs sorted and joined by `` | ``; null with fewer than two options."""

    def joined(a: Column) -> Column:
        pairs = F.flatten(
            F.transform(
                a,
                lambda x, i: F.transform(
                    F.slice(a, i + 2, F.greatest(F.size(a), F.lit(1))),
                    lambda y: F.concat(x, F.lit(PAIR_JOINER), y),
                ),
            )
        )
        return F.when(F.size(a) >= 2, F.array_join(F.array_sort(pairs), PAIR_LIST_SEPARATOR))

    # As an element of an array, the sorted options are computed once, not for each option.
    return F.transform(F.array(F.array_sort(F.array_distinct(_col(arr)))), joined)[0]


def format_metric(c, style: str = "pct1") -> Column:
    """Report label of a number: ``pct0`` (``42%``), ``pct1`` (``42.5%``) or
    ``count`` (``1,234``).  Percentages are rounded half to even first; null stays
    null.  The signs do not depend on the machine's language."""
    x = _col(c)
    if style == "pct0":
        return F.when(x.isNotNull(), F.format_string("%.0f%%", F.rint(x)))
    if style == "pct1":
        return F.when(x.isNotNull(), F.format_string("%.1f%%", F.rint(x * 10) / 10))
    if style == "count":
        return F.format_number(x, 0)
    raise ValueError(f"unknown style {style!r}")
