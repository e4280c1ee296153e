"""Checks on small curated lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def assert_unique(df: DataFrame, key: str, what: str) -> None:
    """Fail when ``key`` repeats in ``df``."""
    repeated = df.groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise ValueError(f"{what}: {key} {repeated[0][0]!r} occurs {repeated[0][1]} times")
