"""Assigning categories to free-text answers that no lookup matches.

An answer takes the category of its most similar known variant, where
similarity is the Jaccard index of the two texts' sets of character
trigrams (lower-cased, white space collapsed, padded with one space).
Candidates are found by joining on shared trigrams, so every variant that
shares at least one trigram with the answer is scored; an answer sharing
none, or whose best similarity is at most ``min_score``, gets ``Other``.  The variants form a curated lookup, broadcast behind a
size check; the answers are never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.config import OTHER

GRAM = 3


def normalized(text: Column) -> Column:
    """Lower-cased text with runs of white space as one space, padded with a space."""
    return F.concat(F.lit(" "), F.lower(F.regexp_replace(F.trim(text), r"\s+", " ")), F.lit(" "))


def trigrams(normal: Column) -> Column:
    """Distinct character trigrams of a ``normalized`` text.

    Overlapping trigrams are the union of the non-overlapping three-character
    runs starting at offsets 0, 1 and 2, so each text is scanned three times
    in linear time.
    """
    runs = [F.regexp_extract_all(F.substring(normal, k + 1, 1 << 30), F.lit("(.{3})"), 1) for k in range(GRAM)]
    return F.array_distinct(F.concat(*runs))


def _grams(df: DataFrame, text_col: str, keep: list, size_col: str) -> DataFrame:
    normal = df.select(*keep, normalized(F.col(text_col)).alias("_norm"))
    grams = normal.select(*keep, trigrams(F.col("_norm")).alias("_g"))
    return grams.select(*keep, F.size("_g").alias(size_col), F.explode("_g").alias("gram"))


def nearest_category(texts: DataFrame, variants: DataFrame, min_score: float = 0.3) -> DataFrame:
    """Category of each ``(field, text)`` by its nearest variant of the same field.

    ``variants`` holds ``(field, variant, category)``.  Output: field, text,
    category, nearest_variant, score (Jaccard of trigram sets, among
    variants that can pass ``min_score``; 0 with none).  At most
    ``min_score`` the category is ``Other``.  Ties go to the
    variant first in code-point order.
    """
    v = _grams(variants, "variant", ["field", "variant", "category"], "_vn")
    t = _grams(texts, "text", ["field", "text"], "_tn")
    # Jaccard(A, B) <= min(|A|, |B|) / max(|A|, |B|): a variant whose trigram
    # count is too far from the answer's can never pass ``min_score``, so the
    # join skips it (an exact filter, it changes no category).
    sizes_close = F.least(t["_tn"], v["_vn"]) > F.lit(min_score) * F.greatest(t["_tn"], v["_vn"])
    shared = (
        t.join(v, (t["field"] == v["field"]) & (t["gram"] == v["gram"]) & sizes_close)
        .select(t["field"], "text", "variant", "category", "_tn", "_vn")
        .groupBy("field", "text", "variant", "category", "_tn", "_vn")
        .agg(F.count("*").alias("_shared"))
        .withColumn("score", F.col("_shared") / (F.col("_tn") + F.col("_vn") - F.col("_shared")))
    )
    best = shared.withColumn(
        "_r",
        F.row_number().over(
            Window.partitionBy("field", "text").orderBy(F.col("score").desc(), F.col("variant"))
        ),
    ).where(F.col("_r") == 1)
    keep = F.col("score") > F.lit(min_score)
    return (
        texts.select("field", "text").distinct()
        .join(best.select("field", "text", "variant", "category", "score"), ["field", "text"], "left")
        .select(
            "field",
            "text",
            F.when(keep, F.col("category")).otherwise(F.lit(OTHER)).alias("category"),
            F.when(keep, F.col("variant")).alias("nearest_variant"),
            F.coalesce("score", F.lit(0.0)).alias("score"),
        )
    )


def variants_of(mappings: DataFrame) -> DataFrame:
    """``(field, variant, category)`` from the response lookup."""
    return mappings.select(
        "field", F.col("Original_Response").alias("variant"), F.col("Category").alias("category")
    ).distinct()
