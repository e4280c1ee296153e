"""Declared schemas of the input tables, and a reader that applies them.

Reading with a declared schema keeps a job from depending on type inference
and lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from canvass.config import ANSWER_COLUMNS

_S = T.StringType()

SURVEY_RESPONSES = T.StructType(
    [T.StructField("id", T.LongType(), False), T.StructField("submitted_at", T.TimestampType(), False)]
    + [T.StructField(c, _S) for c in ANSWER_COLUMNS]
)

SURVEY_EXPANDED = T.StructType(
    [T.StructField("id", T.LongType(), False)]
    + [T.StructField(c, _S) for c in ANSWER_COLUMNS]
    + [
        T.StructField("role_clean", _S),
        T.StructField("bottleneck_clean", _S),
        T.StructField("orchestration_clean", _S),
        T.StructField("modeling_clean", _S),
        T.StructField("Category", _S),
        T.StructField("management_vs_non", _S, False),
        T.StructField("fights_fires", T.BooleanType(), False),
        T.StructField("pain_point_pair", _S),
        T.StructField("team_focus_pair", _S),
        T.StructField("num_focuses", T.IntegerType(), False),
        T.StructField("num_pains", T.IntegerType(), False),
    ]
)

RESPONSE_MAPPINGS = T.StructType(
    [
        T.StructField("field", _S, False),
        T.StructField("Original_Response", _S, False),
        T.StructField("Category", _S, False),
    ]
)

STORAGE_MAPPING = T.StructType(
    [T.StructField("Original_Response", _S, False), T.StructField("Category", _S, False)]
)

GAME_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType(), False),
        T.StructField("player_id", T.LongType(), False),
        T.StructField("game_id", T.LongType(), False),
        T.StructField("mode", _S, False),
        T.StructField("event_type", _S, False),
        T.StructField("turn", T.LongType()),
        T.StructField("series_id", _S),
        T.StructField("anchor_label", _S),
        T.StructField("compare_label", _S),
        T.StructField("said_higher", T.BooleanType()),
        T.StructField("question_no", T.IntegerType()),
        T.StructField("guess", T.IntegerType()),
        T.StructField("event_ts", T.TimestampType(), False),
        T.StructField("received_ts", T.TimestampType(), False),
        T.StructField("client", _S, False),
        T.StructField("user_agent", _S),
    ]
)

SCHEMAS = {
    "survey_responses": SURVEY_RESPONSES,
    "survey_expanded": SURVEY_EXPANDED,
    "response_mappings": RESPONSE_MAPPINGS,
    "storage_mapping": STORAGE_MAPPING,
    "game_events": GAME_EVENTS,
}


def nullable(schema: T.StructType) -> T.StructType:
    """The same schema with every field nullable, as file readers require."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` under ``data_dir`` with its declared schema."""
    return spark.read.schema(nullable(SCHEMAS[name])).parquet(table_path(data_dir, name))
