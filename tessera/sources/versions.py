"""Output folders that can be written again without deleting anything.

Every write goes to a new version folder.  Only when it is complete does a log
name it as the current one, so readers see the old result or the new one, never
a mixture, and a job can be run again from any process.  Old versions stay
until their owner removes them.

A table divided by one column, such as the month, has a current version per
value: writing some months again leaves the others as they are.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.jsonlog import append_json_log, read_json_log

_LOG = T.StructType([T.StructField("version", T.StringType()), T.StructField("part", T.StringType())])


def new_version() -> str:
    """A name that sorts after those given earlier."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def committed(spark: SparkSession, folder: str) -> DataFrame:
    """``version, part`` of all complete writes (``part`` is null for whole folders); empty for a new folder."""
    try:
        return read_json_log(spark, f"{folder}/versions", _LOG)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LOG)


def publish(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new version folder, make it the current one and return its path."""
    version = new_version()
    path = f"{folder.rstrip('/')}/{version}"
    write(path)
    append_json_log(spark.createDataFrame([(version, None)], _LOG), f"{folder.rstrip('/')}/versions")
    return path


def current(spark: SparkSession, folder: str) -> str | None:
    """Path of the current version, or None if nothing was published."""
    folder = folder.rstrip("/")
    version = committed(spark, folder).agg(F.max("version")).first()[0]
    return f"{folder}/{version}" if version else None


def publish_parts(df: DataFrame, folder: str, part: str) -> None:
    """Write ``df`` so that its values of the text column ``part`` replace earlier rows of the same values."""
    folder, version = folder.rstrip("/"), new_version()
    df.write.partitionBy(part).parquet(f"{folder}/data/version={version}")
    written = df.sparkSession.read.option("basePath", f"{folder}/data").parquet(f"{folder}/data/version={version}")
    append_json_log(written.select(F.lit(version).alias("version"), F.col(part).cast("string").alias("part")).distinct(),
                    f"{folder}/versions")


def read_parts(spark: SparkSession, folder: str, part: str) -> DataFrame:
    """The current rows of every value of ``part``; only their files are read."""
    folder = folder.rstrip("/")
    latest = committed(spark, folder).groupBy(F.col("part").alias(part)).agg(F.max("version").alias("version"))
    data = spark.read.parquet(f"{folder}/data")
    kept = data.join(latest, (data["version"] == latest["version"]) & data[part].cast("string").eqNullSafe(latest[part]),
                     "left_semi")
    return kept.drop("version")
