"""Identity of table rows.

Document ids can be null or repeat, so operators that keep some rows and drop
others point at rows by where they are stored: file and position in it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.groups import marked
from tessera.session import materialize


def stored(docs: DataFrame) -> DataFrame:
    """``docs`` itself when it reads a Parquet table, else a copy of it written to the shared folder."""
    try:
        docs.select(locator(docs)).schema
        return docs
    except AnalysisException:
        return materialize(docs, "documents")


def locator(docs: DataFrame) -> Column:
    """Where a row of a stored table lies: ``struct<file, row>``."""
    meta = docs.metadataColumn("_metadata")
    return F.struct(meta.getField("file_path").alias("file"), meta.getField("row_index").alias("row"))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows of the stored table ``docs`` whose place is not in ``dropped`` (a column ``at`` of locators).

    Rows that are surely kept stay where they are; only the others are joined.
    """
    dropped = materialize(dropped, "dropped")
    placed = marked(docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), locator(docs).alias("at")),
                    dropped, "at")
    checked = placed.filter("maybe").join(dropped, "at", "left_anti")
    return placed.filter("not maybe").select("row.*").unionByName(checked.select("row.*"))
