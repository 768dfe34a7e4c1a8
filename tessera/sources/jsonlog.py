"""Append-only JSON logs: one JSON object per line, read back under a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def append_json_log(df: DataFrame, path: str) -> None:
    """Append records to the log folder (new files only; existing files are never rewritten)."""
    df.write.mode("append").option("ignoreNullFields", "false").json(path)


def read_json_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the whole log with an explicit schema (no inference pass)."""
    return spark.read.schema(schema).json(path)
