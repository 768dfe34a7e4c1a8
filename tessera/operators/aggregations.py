"""Bucket and metric aggregations.

Every operator is one or two grouped aggregates with map-side partial
aggregation, so hot keys are combined inside each task before the shuffle.
Fixed bucket sets (named filters, ranges, date ranges) are computed as
conditional aggregates in a single scan and turned into rows with
``inline``; bucket spines for histograms are generated from the observed
bounds, so their size is that of the result itself.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import as_col
from tessera.functions.predicates import definitely


def metrics(df: DataFrame, field, prefix: str = "") -> list[Column]:
    """Sum (0 over nothing), average, minimum and maximum of non-null values."""
    v = as_col(field)
    return [
        F.coalesce(F.sum(v), F.lit(0)).cast("double").alias(f"{prefix}sum"),
        F.avg(v).alias(f"{prefix}avg"),
        F.min(v).alias(f"{prefix}min"),
        F.max(v).alias(f"{prefix}max"),
    ]


def stats(df: DataFrame, field) -> DataFrame:
    """Count, minimum, maximum, average and sum in one pass."""
    v = as_col(field)
    return df.agg(F.count(v).alias("count"), F.min(v).alias("min"), F.max(v).alias("max"),
                  F.avg(v).alias("avg"), F.coalesce(F.sum(v), F.lit(0)).alias("sum"))


def cardinality(col, exact: bool = False, rsd: float = 0.01) -> Column:
    """Distinct count: HyperLogLog++ (mergeable across tasks) unless exact is asked for."""
    c = as_col(col)
    return F.count_distinct(c) if exact else F.approx_count_distinct(c, rsd)


def value_count(col, is_array: bool = False) -> Column:
    """Number of values rather than documents."""
    c = as_col(col)
    if is_array:
        return F.coalesce(F.sum(F.size(F.filter(c, lambda x: x.isNotNull()))), F.lit(0)).cast("bigint")
    return F.count(c)


def terms_agg(df: DataFrame, field: str, size: int = 10, is_array: bool = False,
              key_name: str = "key", by_key: bool = False) -> DataFrame:
    """Top buckets by document count, then key (or by key alone); a document counts once per distinct value."""
    c = F.col(field)
    values = F.explode(F.array_distinct(F.filter(c, lambda x: x.isNotNull()))) if is_array else c
    counted = (df.select(values.alias(key_name)).filter(F.col(key_name).isNotNull())
               .groupBy(key_name).agg(F.count(F.lit(1)).alias("doc_count")))
    order = [F.asc(key_name)] if by_key else [F.desc("doc_count"), F.asc(key_name)]
    top = counted.orderBy(*order).limit(size)
    w = Window.orderBy(*order)  # over at most ``size`` rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key_name, "doc_count")


def terms_agg_missing(df: DataFrame, field: str, match: Column, missing: str = "N/A",
                      value: str | None = None, key_name: str | None = None) -> DataFrame:
    """Counts of matching rows per value with a placeholder bucket for nulls.

    Every key seen anywhere in the table gets a row (minimum doc count 0), so
    values that only non-matching rows carry appear with zero counts.  One
    pass: the match condition becomes a conditional aggregate.
    """
    m = definitely(match)
    key = F.coalesce(F.col(field), F.lit(missing)).alias(key_name or field)
    aggs = [F.count_if(m).alias("doc_count")]
    if value:
        aggs.append(F.coalesce(F.sum(F.when(m, F.col(value))), F.lit(0)).cast("double").alias("sum_total"))
    return df.groupBy(key).agg(*aggs)


def filters_agg(df: DataFrame, buckets: Mapping[str, Column], value: str | None = None,
                key_name: str = "bucket") -> DataFrame:
    """Named, possibly overlapping buckets; all are present, empty ones with zero counts."""
    structs = []
    for name, cond in buckets.items():
        m = definitely(cond)
        fields = [F.lit(name).alias(key_name), F.count_if(m).alias("doc_count")]
        if value:
            fields.append(F.avg(F.when(m, F.col(value))).alias("avg_total"))
        structs.append(F.struct(*fields))
    return df.agg(F.array(*structs).alias("b")).select(F.inline("b"))


def _num_key(x) -> str:
    return "*" if x is None else str(float(x))


def range_agg(df: DataFrame, field: str, ranges: Sequence[tuple], value: str | None = None) -> DataFrame:
    """Numeric buckets ``[from, to)`` with open ends; keys like ``'100.0-500.0'`` or ``'*-100.0'``."""
    v = F.col(field)
    buckets = {}
    for lo, hi in ranges:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (v >= F.lit(lo))
        if hi is not None:
            cond = cond & (v < F.lit(hi))
        buckets[f"{_num_key(lo)}-{_num_key(hi)}"] = v.isNotNull() & cond
    structs = []
    for name, cond in buckets.items():
        m = definitely(cond)
        fields = [F.lit(name).alias("key"), F.count_if(m).alias("doc_count")]
        if value:
            fields.append(F.coalesce(F.sum(F.when(m, F.col(value))), F.lit(0)).cast("double").alias("sum_total"))
        structs.append(F.struct(*fields))
    return df.agg(F.array(*structs).alias("b")).select(F.inline("b"))


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month offset, clamped to the last day of the month."""
    y, m = divmod(day.month - 1 + months, 12)
    year, month = day.year + y, m + 1
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return min(dt.date(year, month, day.day), nxt - dt.timedelta(days=1))


def date_range_agg(df: DataFrame, field: str, ranges: Sequence[tuple], value: str,
                   fmt: str = "%Y-%m-%d") -> DataFrame:
    """Date buckets ``[from, to)`` with calendar offsets, keyed by formatted bounds.

    A range is ``(from, to)`` or ``(from, ('+months', n))`` where the end is
    computed from the start; either end may be ``None`` (open).  Bounds are
    UTC instants at midnight, turned into literals so the filter is static.
    """
    t = F.col(field)
    v = F.col(value)
    structs = []
    for lo, hi in ranges:
        if isinstance(hi, tuple):
            hi = add_months(lo, hi[1])
        cond = t.isNotNull()
        if lo is not None:
            cond = cond & (t >= F.lit(dt.datetime(lo.year, lo.month, lo.day, tzinfo=dt.timezone.utc)))
        if hi is not None:
            cond = cond & (t < F.lit(dt.datetime(hi.year, hi.month, hi.day, tzinfo=dt.timezone.utc)))
        key = f"{'*' if lo is None else lo.strftime(fmt)}-{'*' if hi is None else hi.strftime(fmt)}"
        m = definitely(cond)
        mv = F.when(m, v)
        structs.append(F.struct(
            F.lit(key).alias("key"), F.count_if(m).alias("doc_count"),
            F.coalesce(F.sum(mv), F.lit(0)).cast("double").alias("sum_total"),
            F.avg(mv).alias("avg_total"), F.min(mv).alias("min_total"), F.max(mv).alias("max_total")))
    return df.agg(F.array(*structs).alias("b")).select(F.inline("b"))


def histogram(df: DataFrame, field: str, interval: float, extended_bounds: tuple | None = None,
              min_doc_count: int = 0) -> DataFrame:
    """Fixed-width buckets keyed ``floor(x / interval) * interval``; gaps filled with zero counts.

    Extended bounds widen the covered range but never drop data.  Counting
    runs on integer bucket numbers; a distributed range between the observed
    (and extended) bounds is left-joined to the counts.  With
    ``min_doc_count`` only buckets of at least so many rows are returned, and
    gaps are never generated.
    """
    x = F.col(field)
    counts = (df.select(F.floor(x / F.lit(interval)).alias("b")).filter(F.col("b").isNotNull())
              .groupBy("b").agg(F.count(F.lit(1)).alias("doc_count")))
    key = (F.col("b") * F.lit(interval)).cast("double").alias("key")
    if min_doc_count > 0:
        return counts.filter(F.col("doc_count") >= min_doc_count).select(key, "doc_count")
    lo_b, hi_b = F.min("b"), F.max("b")
    if extended_bounds is not None:
        lo_b = F.least(lo_b, F.lit(int(extended_bounds[0] // interval)))
        hi_b = F.greatest(hi_b, F.lit(int(extended_bounds[1] // interval)))
    lo, hi = counts.agg(lo_b, hi_b).first()
    spine = df.sparkSession.range(lo, hi + 1) if lo is not None else df.sparkSession.range(0)
    return (spine.withColumnRenamed("id", "b").join(counts, "b", "left")
            .select(key, F.coalesce(F.col("doc_count"), F.lit(0)).alias("doc_count")))


def monthly_histogram(df: DataFrame, field: str, value: str) -> DataFrame:
    """Orders per calendar month from the first to the last occupied month, gaps filled."""
    month = F.trunc(F.col(field).cast("date"), "month")
    counts = (df.select(month.alias("month"), F.col(value).alias("v")).filter(F.col("month").isNotNull())
              .groupBy("month").agg(F.count(F.lit(1)).alias("doc_count"), F.sum("v").alias("revenue")))
    spine = counts.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).filter(
        F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return (spine.join(counts, "month", "left")
            .select("month", F.coalesce(F.col("doc_count"), F.lit(0)).alias("doc_count"),
                    F.coalesce(F.col("revenue"), F.lit(0.0)).cast("double").alias("revenue")))


def nested_stats(df: DataFrame, key: str, path: str) -> DataFrame:
    """Statistics over array elements rather than parent rows, per key.

    ``explode_outer`` keeps parents with no elements, so their key still appears.
    """
    el = df.select(key, F.explode_outer(path).alias("e"))
    return el.groupBy(key).agg(
        F.count(F.col("e")).alias("line_count"),
        F.coalesce(F.sum(F.col("e.quantity")), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.avg("e.amount").alias("avg_amount"),
        F.min("e.amount").alias("min_amount"),
        F.max("e.amount").alias("max_amount"))


def missing_agg(df: DataFrame, field: str, value: str | None = None) -> DataFrame:
    """Count (and sum of ``value``) over rows where the field is absent or null."""
    m = F.col(field).isNull()
    aggs = [F.count_if(m).alias("doc_count")]
    if value:
        aggs.append(F.coalesce(F.sum(F.when(m, F.col(value))), F.lit(0)).alias("sum"))
    return df.agg(*aggs)
