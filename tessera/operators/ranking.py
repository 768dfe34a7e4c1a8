"""Exact global ordering without a single-partition window.

``Window.orderBy(...)`` with no partition key moves every row into one task.
Here the table is range-partitioned on the full sort key, each partition is
sorted locally, and a row's global position is its local index plus the
number of rows in all earlier partitions.  The only data that reaches the
driver is one count per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                         num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based position under ``order``, which must be a total order up to identical rows.

    The range-partitioned, sorted rows are written as a table to the shared
    folder together with their partition and row ids, so that partition
    membership cannot change between counting and numbering, also when
    executors are lost and tasks re-run.  Reading the table back does not need
    the original file layout: the ids are columns.
    """
    return positions_and_total(df, order, name, num_partitions)[0]


def positions_and_total(df: DataFrame, order: Sequence[Column], name: str = "position",
                        num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """:func:`with_global_position` plus the row count, which the per-partition counts already give."""
    spark = df.sparkSession
    # without an explicit count, adaptive execution can merge small partitions
    by_range = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    ranged = materialize(by_range
                         .sortWithinPartitions(*order)
                         .withColumn("_pid", F.spark_partition_id())
                         .withColumn("_mid", F.monotonically_increasing_id()), "positions")
    counts = {r["_pid"]: r["n"] for r in ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    offset_of = F.array(*[F.lit(o).cast("bigint") for o in offsets]) if offsets else F.array().cast("array<bigint>")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (ranged.withColumn(name, F.get(offset_of, F.col("_pid")) + local + F.lit(1))
            .drop("_pid", "_mid")), running


def equal_count_tile(position: Column, total: int, n: int) -> Column:
    """Tile (1..n) of a 1-based position when ``total`` rows are cut into ``n``
    consecutive tiles whose sizes differ by at most one, larger tiles first."""
    q, r = divmod(total, n)
    big = r * (q + 1)
    first = F.ceil(position / F.lit(q + 1))
    if q == 0:
        return first.cast("int")
    rest = F.lit(r) + F.ceil((position - F.lit(big)) / F.lit(q))
    return F.when(position <= F.lit(big), first).otherwise(rest).cast("int")


def value_rank_ranges(df: DataFrame, value: str) -> tuple[DataFrame, int]:
    """Ranks covered by each distinct value in (value, nulls first) order, and the row count.

    Returns ``(value, _start, _end)`` with 1-based inclusive ranks.  Rows are
    counted per value (a partial aggregate); only the distinct values are
    range-partitioned and sorted, each partition's running sums come from a
    window over that bounded partition, and per-partition totals (one number
    per partition) give the offsets.
    """
    per_value = df.groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    staged = materialize(per_value.repartitionByRange(F.asc_nulls_first(value))
                         .sortWithinPartitions(F.asc_nulls_first(value))
                         .withColumn("_pid", F.spark_partition_id())
                         .withColumn("_mid", F.monotonically_increasing_id()), "value-counts")
    sums = {r["_pid"]: r["s"] for r in staged.groupBy("_pid").agg(F.sum("_c").alias("s")).collect()}
    offsets, total = [], 0
    for pid in range(max(sums, default=-1) + 1):
        offsets.append(total)
        total += sums.get(pid, 0)
    offset_of = (F.array(*[F.lit(o).cast("bigint") for o in offsets]) if offsets
                 else F.array().cast("array<bigint>"))
    w = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = staged.select(value, "_c", (F.get(offset_of, F.col("_pid")) + F.sum("_c").over(w)).alias("_end"))
    return ranges.select(value, (F.col("_end") - F.col("_c") + 1).alias("_start"), "_end"), total


def _values_at_ranks(ranges: DataFrame, value: str, ranks: Sequence[int]) -> dict[int, tuple]:
    """``rank -> (value, start, end)`` for a few ranks (one small collect)."""
    if not ranks:
        return {}
    r = F.explode(F.array(*[F.lit(int(x)) for x in sorted(set(ranks))]))
    hits = (ranges.select(value, "_start", "_end", r.alias("_r"))
            .filter((F.col("_r") >= F.col("_start")) & (F.col("_r") <= F.col("_end"))).collect())
    return {h["_r"]: (h[value], h["_start"], h["_end"]) for h in hits}


def exact_quantiles(df: DataFrame, value: str, quantiles: Sequence[float]) -> list[float | None]:
    """Quantiles of the non-null values by linear interpolation between order statistics.

    For ``h = (N - 1) * q`` the result is ``x[floor h] + (h - floor h) * (x[ceil h] - x[floor h])``
    over the sorted values.  Order statistics come from per-value rank ranges,
    so no task ever holds all values; two rows per quantile reach the driver.
    """
    present = df.filter(F.col(value).isNotNull())
    ranges, total = value_rank_ranges(present, value)
    if total == 0:
        return [None for _ in quantiles]
    plan = []
    for q in quantiles:
        h = (total - 1) * float(q)
        lo, hi = int(h // 1), int(-(-h // 1))
        plan.append((h, lo, hi))
    at = _values_at_ranks(ranges, value, [x + 1 for _, lo, hi in plan for x in (lo, hi)])
    return [float(at[lo + 1][0]) + (h - lo) * (float(at[hi + 1][0]) - float(at[lo + 1][0])) for h, lo, hi in plan]


def _after(v: Column, bound) -> Column:
    """``v`` sorts after ``bound`` in ascending order with nulls first."""
    if bound is None:
        return v.isNotNull()
    return F.coalesce(v > F.lit(bound), F.lit(False))


def equal_count_tiles(df: DataFrame, value: str, tie: str, n: int, out: str = "tile") -> DataFrame:
    """Tile (1..n) of every row when rows ordered by (value, nulls first; tie) are cut into ``n``
    consecutive tiles whose sizes differ by at most one, larger tiles first.

    Tiles are contiguous in value order, so only the values at the ``n - 1``
    tile boundaries matter: a row's tile is one plus the number of boundary
    values below its value - ``n - 1`` literal comparisons, no join.  Rows
    whose value spans a boundary are ranked by ``tie`` within their value, by
    a range-partitioned global position.  No step sorts the whole table, and
    no task gets all rows of a value.
    """
    ranges, total = value_rank_ranges(df, value)
    if total == 0:
        return df.withColumn(out, F.lit(None).cast("int"))
    q, r = divmod(total, n)
    cuts = [t * q + min(t, r) for t in range(1, n) if t * q + min(t, r) > 0]
    at = _values_at_ranks(ranges, value, cuts)
    v = F.col(value)
    base = F.lit(1)
    for c in cuts:
        base = base + F.when(_after(v, at[c][0]), 1).otherwise(0)
    straddling = {}
    for c in cuts:
        val, start, end = at[c]
        if end > c:
            straddling[val] = (start, end)
    if not straddling:
        return df.withColumn(out, base.cast("int"))
    is_hard = F.lit(False)
    for val in straddling:
        is_hard = is_hard | (v.isNull() if val is None else F.coalesce(v == F.lit(val), F.lit(False)))
    easy = df.filter(~is_hard).withColumn(out, base.cast("int"))
    hard_rows = df.filter(is_hard)
    start_of = F.lit(None).cast("bigint")
    for val, (start, _) in straddling.items():
        cond = v.isNull() if val is None else v == F.lit(val)
        start_of = F.when(cond, F.lit(start)).otherwise(start_of)
    pos = with_global_position(hard_rows, [F.asc_nulls_first(value), F.asc(tie)], "_pos")
    # values in rank order take consecutive positions, so each one's first position follows from the rank ranges
    before, first_of = 0, F.lit(None).cast("bigint")
    for val, (start, end) in sorted(straddling.items(), key=lambda item: item[1]):
        cond = v.isNull() if val is None else v == F.lit(val)
        first_of = F.when(cond, F.lit(before + 1)).otherwise(first_of)
        before += end - start + 1
    ranked = pos.withColumn("_rank", start_of + F.col("_pos") - first_of).drop("_pos")
    hard = ranked.withColumn(out, equal_count_tile(F.col("_rank"), total, n)).drop("_rank")
    return easy.unionByName(hard)
