"""Readers for the landed tables, each with a fixed schema checked at the scan.

Reading with an explicit schema means a Parquet file with a missing or retyped column
fails at once instead of being silently reinterpreted, and it lets Catalyst prune
columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SET_LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("title", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("exercise_title", T.StringType()),
        T.StructField("superset_id", T.IntegerType()),
        T.StructField("exercise_notes", T.StringType()),
        T.StructField("set_index", T.IntegerType()),
        T.StructField("set_type", T.StringType()),
        T.StructField("weight_lbs", T.DoubleType()),
        T.StructField("reps", T.IntegerType()),
        T.StructField("distance_miles", T.DoubleType()),
        T.StructField("duration_seconds", T.DoubleType()),
        T.StructField("rpe", T.DoubleType()),
    ]
)

EXPORT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)

ATHLETES_SCHEMA = T.StructType(
    [
        T.StructField("athlete_id", T.LongType()),
        T.StructField("handle", T.StringType()),
        T.StructField("joined_on", T.DateType()),
        T.StructField("home_zone", T.StringType()),
        T.StructField("weight_unit", T.StringType()),
        T.StructField("bodyweight_lbs", T.DoubleType()),
    ]
)

CATEGORY_RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("keyword", T.StringType()),
    ]
)

EXERCISE_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("exercise_title", T.StringType()),
        T.StructField("muscle_group", T.StringType()),
        T.StructField("labeled_by", T.StringType()),
    ]
)

SCHEMAS = {
    "set_log": SET_LOG_SCHEMA,
    "export_files": EXPORT_FILES_SCHEMA,
    "athletes": ATHLETES_SCHEMA,
    "category_rules": CATEGORY_RULES_SCHEMA,
    "exercise_labels": EXERCISE_LABELS_SCHEMA,
}

# The columns of set_log that a raw export line carries (everything but athlete_id).
SET_LOG_LINE_COLUMNS = tuple(f.name for f in SET_LOG_SCHEMA.fields if f.name != "athlete_id")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table from `base_dir/<name>.parquet` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_set_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "set_log")


def read_export_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "export_files")


def read_athletes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "athletes")


def read_category_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "category_rules")


def read_exercise_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "exercise_labels")
