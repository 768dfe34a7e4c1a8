"""HR reports over employee records.

All are grouped aggregates with partial (map-side) aggregation, so a hot
department or office is combined inside each task before the shuffle.  The
only window is the per-department dense rank over distinct salaries, which
Spark limits to the top ranks before shuffling (``WindowGroupLimit``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import share
from tessera.functions.dates import days_since
from tessera.operators.ranking import equal_count_tiles, exact_quantiles

HIGH_RATINGS = ("Exceptional", "Exceeds Expectations")


def high_performer(rating: str = "last_rating") -> Column:
    return F.col(rating).isin(*HIGH_RATINGS)


def group_stats(df: DataFrame, keys: Sequence[str], value: str = "salary", digits: int = 2) -> DataFrame:
    """Count of non-null values, mean, sample deviation, minimum and maximum per group."""
    v = F.col(value)
    return df.groupBy(*keys).agg(
        F.count(v).alias("count"),
        F.round(F.avg(v), digits).alias("mean"),
        F.round(F.stddev_samp(v), digits).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )


def retention(df: DataFrame, key: str = "department", as_of: str = "2025-01-01",
              joined: str = "join_date", value: str = "salary") -> DataFrame:
    """Tenure in days as of a date (strict ``yyyy-MM-dd`` dates), headcount and mean salary."""
    tenure = days_since(joined, as_of)
    return (df.select(key, tenure.alias("tenure_days"), F.col(value))
            .groupBy(key).agg(
                F.round(F.avg("tenure_days"), 2).alias("mean_tenure_days"),
                F.min("tenure_days").alias("min_tenure_days"),
                F.max("tenure_days").alias("max_tenure_days"),
                F.count(F.lit(1)).alias("employee_count"),
                F.round(F.avg(value), 2).alias("mean_salary")))


def ntile_metrics(df: DataFrame, value: str = "salary", n: int = 4, key: str = "department",
                  tie: str = "record_id") -> DataFrame:
    """Equal-count tiles over the whole table, then shares and project totals per key and tile.

    Rows are ordered by ``value`` (nulls first) and ``tie``; tiles come from
    :func:`equal_count_tiles`, which orders distinct values rather than rows,
    so no step sorts the whole table or runs in a single task.
    """
    base = df.select(key, value, tie, "last_rating", "remote_work_eligible", "bonus_eligible",
                     "projects_completed")
    tiled = equal_count_tiles(base, value, tie, n, "salary_tile")
    return tiled.groupBy(key, "salary_tile").agg(
        share(high_performer(), 3).alias("high_performer_ratio"),
        F.round(F.avg("projects_completed"), 2).alias("avg_projects"),
        F.sum("projects_completed").cast("bigint").alias("total_projects"),
        share(F.col("remote_work_eligible"), 3).alias("remote_work_ratio"),
        share(F.col("bonus_eligible"), 3).alias("bonus_eligible_ratio"),
    )


def quantile_metrics(df: DataFrame, value: str = "salary", key: str = "department",
                     quantiles: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Tiers cut at exact quantiles (linear interpolation), right-closed so ties stay together.

    The cut points come from :func:`exact_quantiles` (per-value rank ranges),
    so no single task collects the distinct values.

    Every key present is paired with every tier; an empty pair keeps null
    ratios and a zero total.  One aggregation pass computes all tiers as
    conditional aggregates, then ``inline`` turns them into rows, so no join
    or spine table is needed.
    """
    cuts = exact_quantiles(df, value, quantiles)
    cuts = None if cuts and cuts[0] is None else cuts
    labels = [f"Q{i + 1}" for i in range(len(quantiles) + 1)]
    v = F.col(value)
    tier = F.when(v.isNull(), F.lit(None))
    for label, cut in zip(labels, cuts or []):
        tier = tier.when(v <= F.lit(cut), F.lit(label))
    tier = tier.otherwise(F.lit(labels[-1])) if cuts else F.lit(None)
    t = df.select(key, tier.alias("tier"), high_performer().alias("hp"),
                  F.col("remote_work_eligible").alias("rw"), F.col("bonus_eligible").alias("be"),
                  F.col("projects_completed").alias("pc"))

    aggs = []
    for label in labels:
        in_t = F.col("tier") == F.lit(label)
        n = F.count_if(in_t)
        aggs.append(F.struct(
            F.lit(label).alias("salary_tier"),
            F.round(F.try_divide(F.count_if(in_t & F.col("hp")).cast("double"), n), 3).alias("high_performer_ratio"),
            F.round(F.avg(F.when(in_t, F.col("pc"))), 3).alias("avg_projects"),
            F.coalesce(F.sum(F.when(in_t, F.col("pc"))), F.lit(0)).cast("bigint").alias("total_projects"),
            F.round(F.try_divide(F.count_if(in_t & F.col("rw")).cast("double"), n), 3).alias("remote_work_ratio"),
            F.round(F.try_divide(F.count_if(in_t & F.col("be")).cast("double"), n), 3).alias("bonus_eligible_ratio"),
        ))
    per_key = t.groupBy(key).agg(F.array(*aggs).alias("tiers"))
    return per_key.select(key, F.inline("tiers"))


def location_compensation(df: DataFrame, keys: Sequence[str] = ("country", "office")) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.round(F.avg("salary"), 2).alias("mean_salary"),
        F.round(F.stddev_samp("salary"), 2).alias("std_salary"),
        F.count(F.lit(1)).alias("employee_count"),
        F.round(F.avg("stock_options"), 2).alias("mean_stock_options"),
        F.sum("stock_options").cast("bigint").alias("total_stock_options"),
        share(F.col("bonus_eligible"), 3).alias("bonus_eligible_ratio"),
    )


def top_performers(df: DataFrame, key: str = "department", value: str = "salary", k: int = 10) -> DataFrame:
    """Dense-rank ``value`` per key first, keep ranks <= k among high-rated rows, summarise.

    Rows are first grouped by (key, value) with partial aggregation, which
    collapses tied values (and repeated rows) inside each task; the dense rank
    then runs over distinct values only, with Spark's partial group limit
    before the shuffle.  The rating filter applies after ranking - the
    grouped rows carry counts and sums of their high-rated rows - so it never
    promotes lower salaries, and the summary is exact sums, not a join.
    """
    hp = high_performer()
    v = F.col(value)
    per_value = (df.filter(v.isNotNull())
                 .groupBy(key, value).agg(F.count_if(hp).alias("_n"),
                                          F.sum(F.when(hp, F.col("projects_completed"))).alias("_p")))
    w = Window.partitionBy(key).orderBy(F.desc(value))
    top = per_value.withColumn("_rank", F.dense_rank().over(w)).filter(F.col("_rank") <= k)
    kept = top.filter(F.col("_n") > 0)
    n = F.sum("_n")
    return kept.groupBy(key).agg(
        n.alias("count"),
        F.round(F.sum(v.cast("bigint") * F.col("_n")) / n, 2).alias("mean_salary"),
        F.max(value).alias("max_salary"),
        F.round(F.sum("_p") / n, 2).alias("mean_projects"),
        F.sum("_p").cast("bigint").alias("total_projects"),
    )


def latest_per_key(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    ``max`` over a struct whose leading fields are the order columns is a
    partial aggregate, so a hot key is reduced inside each task before the
    shuffle and the result does not depend on arrival order.
    """
    payload = [c for c in columns if c != key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("best")
    out = df.groupBy(key).agg(best)
    return out.select(key, *[F.col("best")[c].alias(c) for c in list(order) + payload])


def tenure(df: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Per record: days since joining and since the last promotion, longest tenure first.

    Repeated copies of a record are identical, so one row per ``record_id`` is kept.
    """
    return (df.dropDuplicates(["record_id"]).select("record_id", "employee_id", "department", "position", "experience_level",
                      days_since("join_date", as_of).alias("tenure_days"),
                      days_since("last_promotion_date", as_of).alias("days_since_last_promotion"),
                      "last_rating", "salary")
            .orderBy(F.desc_nulls_last("tenure_days"), F.asc("record_id")))
