"""Catalog tables: names, declared schemas and loading.

Every table is one Parquet dataset ``<root>/<name>.parquet``.  Loading stays
lazy so Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schema of the flat HR export (25 columns, dates kept as text).
STAFF_SCHEMA = T.StructType([
    T.StructField("record_id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("version", T.StringType()),
    T.StructField("data_center", T.StringType()),
    T.StructField("employee_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("experience_level", T.StringType()),
    T.StructField("employment_status", T.StringType()),
    T.StructField("salary", T.IntegerType()),
    T.StructField("bonus_eligible", T.BooleanType()),
    T.StructField("stock_options", T.IntegerType()),
    T.StructField("office", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("remote_work_eligible", T.BooleanType()),
    T.StructField("join_date", T.StringType()),
    T.StructField("last_promotion_date", T.StringType()),
    T.StructField("last_review_date", T.StringType()),
    T.StructField("last_rating", T.StringType()),
    T.StructField("rating_date", T.StringType()),
    T.StructField("projects_completed", T.IntegerType()),
])

CATALOG_COLUMNS = ["id", "name", "description", "price", "in_stock", "is_active",
                   "tags", "created", "version"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one catalog table; an explicit schema skips footer inference."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
