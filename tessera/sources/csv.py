"""CSV export and import that round-trip exactly.

Nulls are written as an empty unquoted field and empty strings as ``""``;
outer white space is kept; fields with commas, quotes or line breaks are
quoted with RFC 4180 escaping, and reading uses multi-line mode so those
fields come back intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stand-in the reader gives a quoted empty field, so it stays apart from an
# unquoted empty field (null); it is mapped back to "" right after parsing.
_EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"

_COMMON = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "nullValue": "",
           "emptyValue": '""'}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", header: bool = True) -> None:
    (df.write.mode(mode)
     .options(**{**_COMMON, "header": str(header).lower()})
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .option("quoteAll", "false")
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             header: bool = True) -> DataFrame:
    """Read CSV with a declared schema (inference only when none is given)."""
    reader = (spark.read.options(**{**_COMMON, "header": str(header).lower()})
              .option("multiLine", "true")
              .option("emptyValue", _EMPTY_MARK)
              .option("mode", "FAILFAST"))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    return df.select(*[
        F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields])
