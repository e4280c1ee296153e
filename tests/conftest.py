import math
import os
from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["survey_expanded", "survey_responses", "game_events", "response_mappings", "storage_mapping"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[8]")
        .appName("canvass-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_for(sf001)


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 6))
    if isinstance(v, (list, tuple)):
        return (2, tuple(_norm(x) for x in v))
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return (3, v.timestamp())
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return (4, int(v))
    if isinstance(v, int):
        return (1, float(v))
    return (5, v)


def rows_of_spark(df):
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql):
    return sorted(tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall())


def assert_same(df, con, sql, columns=None):
    if columns is not None:
        assert df.columns == columns, df.columns
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:5]
