"""Small helpers shared by the Column-level modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def share(cond, digits: int | None = None) -> Column:
    """Fraction of rows where ``cond`` is true; null counts as false."""
    v = F.avg(F.when(cond, 1).otherwise(0))
    return F.round(v, digits) if digits is not None else v


def percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` with null instead of a division error."""
    return F.try_divide(part.cast("double"), whole) * F.lit(100.0)


def rounded_avg(c, digits: int) -> Column:
    return F.round(F.avg(as_col(c)), digits)
