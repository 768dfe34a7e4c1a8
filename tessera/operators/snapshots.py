"""Versioned snapshot tables: merge changes into a current table, write a new version.

A snapshot is never rewritten in place: each merge reads version ``n`` and
writes version ``n + 1`` to a new path, so a failed write leaves the last
good version intact and readers never see a half-written table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tessera.operators.reports import latest_per_key


def merge_latest(current: DataFrame | None, changes: DataFrame, key: str, order: Sequence[str],
                 columns: Sequence[str]) -> DataFrame:
    """Upsert ``changes`` into ``current`` keeping, per key, the row with the greatest order tuple.

    Late or repeated records never overwrite newer ones, and applying the
    changes in any order or in any number of increments gives the same table.
    """
    incoming = changes.select(*columns)
    merged = incoming if current is None else current.select(*columns).unionByName(incoming)
    return latest_per_key(merged, key, order, columns).select(*columns)


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Write one snapshot version as Parquet and return it read back lazily."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
