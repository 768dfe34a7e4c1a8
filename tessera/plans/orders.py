"""Order analytics over ``purchase_orders`` (orders with nested lines) and the product catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.predicates import in_date_range
from tessera.operators import aggregations as agg
from tessera.operators.ranking import with_global_position
from tessera.session import use_utc
from tessera.tables import load


def purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "purchase_orders")


def order_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Count, sum, average, min and max of order totals, plus the number of lines, in one pass."""
    o = purchase_orders(spark, root)
    t = F.col("total_amount")
    return o.agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count(t).alias("value_count"),
        F.coalesce(F.sum(t), F.lit(0.0)).alias("sum_total"),
        F.avg(t).alias("avg_total"), F.min(t).alias("min_total"), F.max(t).alias("max_total"),
        F.coalesce(F.sum(F.size("lines")), F.lit(0)).cast("bigint").alias("line_count"))


ORDER_METRICS_SQL = """
SELECT count(*) AS order_count, count(total_amount) AS value_count, coalesce(sum(total_amount), 0) AS sum_total,
       avg(total_amount) AS avg_total, min(total_amount) AS min_total, max(total_amount) AS max_total,
       coalesce(sum(len(lines)), 0)::BIGINT AS line_count
FROM purchase_orders
"""


def order_distinct_salesmen_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct salesmen and ordered products per channel (HyperLogLog++, 1% rsd).

    One scan over the lines (``explode_outer`` keeps orders without lines);
    the exact order count takes each order's first element or its empty marker.
    """
    o = purchase_orders(spark, root).select("sales_channel", F.col("salesman.id").alias("sid"),
                                             F.posexplode_outer("lines").alias("pos", "line"))
    return o.groupBy("sales_channel").agg(
        agg.cardinality("sid").alias("distinct_salesmen"),
        agg.cardinality("line.product_id").alias("distinct_products"),
        F.count_if(F.coalesce(F.col("pos") == 0, F.lit(True))).alias("order_count"))


def tag_terms_agg(spark: SparkSession, root: str) -> DataFrame:
    """Top five product tags by the number of products carrying them."""
    return agg.terms_agg(load(spark, root, "catalog_products"), "tags", 5, is_array=True, key_name="tag")


TAG_TERMS_AGG_SQL = """
WITH t AS (SELECT tag, count(*) AS doc_count FROM
  (SELECT DISTINCT id, unnest(tags) AS tag FROM catalog_products) WHERE tag IS NOT NULL GROUP BY tag)
SELECT (row_number() OVER (ORDER BY doc_count DESC, tag))::INT AS rank, tag, doc_count
FROM t ORDER BY doc_count DESC, tag LIMIT 5
"""


def tags_by_name(spark: SparkSession, root: str) -> DataFrame:
    """The first ten product tags in alphabetical order, with the number of products carrying them."""
    return agg.terms_agg(load(spark, root, "catalog_products"), "tags", 10, is_array=True, key_name="tag", by_key=True)


TAGS_BY_NAME_SQL = """
WITH t AS (SELECT tag, count(*) AS doc_count FROM
  (SELECT DISTINCT id, unnest(tags) AS tag FROM catalog_products) WHERE tag IS NOT NULL GROUP BY tag)
SELECT (row_number() OVER (ORDER BY tag))::INT AS rank, tag, doc_count FROM t ORDER BY tag LIMIT 10
"""


def status_terms_missing(spark: SparkSession, root: str) -> DataFrame:
    """Large-order counts and totals per status, 'N/A' for missing status, zero buckets kept."""
    o = purchase_orders(spark, root)
    return agg.terms_agg_missing(o, "status", F.col("total_amount") >= 1000, "N/A", "total_amount")


STATUS_TERMS_MISSING_SQL = """
SELECT coalesce(status, 'N/A') AS status, count(*) FILTER (WHERE total_amount >= 1000) AS doc_count,
       coalesce(sum(total_amount) FILTER (WHERE total_amount >= 1000), 0) AS sum_total
FROM purchase_orders GROUP BY 1
"""


def status_sub_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Per status, statistics of web orders' totals beside the mean over all orders.

    One grouped pass computes web statistics and per-status sums and counts
    of all orders; the global mean is then combined over the status groups.
    """
    o = purchase_orders(spark, root)
    web = F.col("sales_channel") == "web"
    t = F.col("total_amount")
    per = o.groupBy("status").agg(
        F.count_if(web).alias("web_count"),
        F.avg(F.when(web, t)).alias("web_avg"),
        F.min(F.when(web, t)).alias("web_min"),
        F.max(F.when(web, t)).alias("web_max"),
        F.sum(t).alias("_s"), F.count(t).alias("_n"))
    # The window spans one row per status value, a handful of rows.
    everything = Window.partitionBy()
    return (per.withColumn("global_avg", F.try_divide(F.sum("_s").over(everything), F.sum("_n").over(everything)))
            .filter(F.col("web_count") > 0).drop("_s", "_n"))


STATUS_SUB_AGGREGATE_SQL = """
SELECT status, count(*) AS web_count, avg(total_amount) AS web_avg, min(total_amount) AS web_min,
       max(total_amount) AS web_max, (SELECT avg(total_amount) FROM purchase_orders) AS global_avg
FROM purchase_orders WHERE sales_channel = 'web' GROUP BY status
"""


def named_filters_agg(spark: SparkSession, root: str) -> DataFrame:
    """Counts and average totals for four named, possibly overlapping order segments."""
    o = purchase_orders(spark, root)
    return agg.filters_agg(o, {
        "large": F.col("total_amount") >= 1000,
        "web": F.col("sales_channel") == "web",
        "no_lines": F.size("lines") == 0,
        "returned": F.col("status").isin("cancelled", "refunded"),
    }, value="total_amount")


NAMED_FILTERS_AGG_SQL = """
SELECT 'large' AS bucket, count(*) FILTER (WHERE total_amount >= 1000) AS doc_count,
       avg(total_amount) FILTER (WHERE total_amount >= 1000) AS avg_total FROM purchase_orders
UNION ALL SELECT 'web', count(*) FILTER (WHERE sales_channel = 'web'),
       avg(total_amount) FILTER (WHERE sales_channel = 'web') FROM purchase_orders
UNION ALL SELECT 'no_lines', count(*) FILTER (WHERE len(lines) = 0),
       avg(total_amount) FILTER (WHERE len(lines) = 0) FROM purchase_orders
UNION ALL SELECT 'returned', count(*) FILTER (WHERE status IN ('cancelled', 'refunded')),
       avg(total_amount) FILTER (WHERE status IN ('cancelled', 'refunded')) FROM purchase_orders
"""

AMOUNT_RANGES = [(None, 100.0), (100.0, 500.0), (500.0, 2000.0), (2000.0, None)]


def amount_range_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Order counts and sums over fixed total ranges, lower bound in, upper bound out."""
    return agg.range_agg(purchase_orders(spark, root), "total_amount", AMOUNT_RANGES, value="total_amount")


AMOUNT_RANGE_BUCKETS_SQL = """
SELECT k AS key, count(o.total_amount) AS doc_count, coalesce(sum(o.total_amount), 0) AS sum_total
FROM (VALUES ('*-100.0', -1e308, 100.0), ('100.0-500.0', 100.0, 500.0), ('500.0-2000.0', 500.0, 2000.0),
             ('2000.0-*', 2000.0, 1e308)) r(k, lo, hi)
LEFT JOIN purchase_orders o ON o.total_amount >= r.lo AND o.total_amount < r.hi
GROUP BY k
"""

DATE_RANGES = [
    (dt.date(2024, 1, 1), ("+months", 6)),
    (dt.date(2024, 7, 1), ("+months", 12)),
    (None, dt.date(2024, 4, 1)),
]


HALVES = {"first_half": ("2024-01-01", "2024-07-01"), "second_half": ("2024-07-01", "2025-01-01")}


def half_year_sales_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Orders and statistics of their totals per sales channel, for each named half of the year."""
    use_utc(spark)
    at = F.col("purchased_at")
    named = F.coalesce(*(F.when((at >= F.lit(a).cast("timestamp")) & (at < F.lit(b).cast("timestamp")), F.lit(name))
                         for name, (a, b) in HALVES.items()))
    orders = purchase_orders(spark, root).withColumn("period", named).filter("period is not null")
    total = F.col("total_amount")
    return orders.groupBy("period", "sales_channel").agg(
        F.count(F.lit(1)).alias("order_count"), F.count(total).alias("value_count"), F.min(total).alias("min_total"),
        F.max(total).alias("max_total"), F.avg(total).alias("avg_total"),
        F.coalesce(F.sum(total), F.lit(0.0)).alias("sum_total"))


HALF_YEAR_SALES_BY_CHANNEL_SQL = """
SELECT CASE WHEN purchased_at < TIMESTAMP '2024-07-01' THEN 'first_half' ELSE 'second_half' END AS period, sales_channel,
       count(*) AS order_count, count(total_amount) AS value_count, min(total_amount) AS min_total,
       max(total_amount) AS max_total, avg(total_amount) AS avg_total, coalesce(sum(total_amount), 0) AS sum_total
FROM purchase_orders WHERE purchased_at >= TIMESTAMP '2024-01-01' AND purchased_at < TIMESTAMP '2025-01-01' GROUP BY ALL
"""


def order_total_audit(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose stated total is missing, can't be checked, or differs from the sum of their lines."""
    lines = F.transform("lines", lambda line: line["amount"] * line["quantity"])
    line_total = F.aggregate(lines, F.lit(0.0), lambda acc, x: acc + x)  # null as soon as one line is
    stated = F.col("total_amount")
    finding = (F.when(stated.isNull(), "missing_total").when(F.col("line_total").isNull(), "missing_value")
               .when(F.abs(stated - F.col("line_total")) > 0.005, "mismatch"))
    return (purchase_orders(spark, root).withColumn("line_total", line_total).withColumn("finding", finding)
            .filter("finding is not null")
            .select("order_id", "finding", "total_amount", "line_total", (stated - F.col("line_total")).alias("difference")))


ORDER_TOTAL_AUDIT_SQL = """
WITH l AS (SELECT order_id, unnest(lines) AS x FROM purchase_orders),
s AS (SELECT order_id, CASE WHEN count(*) = count(x.amount * x.quantity) THEN sum(x.amount * x.quantity) END AS t
      FROM l GROUP BY order_id),
o AS (SELECT order_id, total_amount, CASE WHEN len(lines) = 0 THEN 0 ELSE s.t END AS line_total
      FROM purchase_orders LEFT JOIN s USING (order_id)),
f AS (SELECT *, CASE WHEN total_amount IS NULL THEN 'missing_total' WHEN line_total IS NULL THEN 'missing_value'
                     WHEN abs(total_amount - line_total) > 0.005 THEN 'mismatch' END AS finding FROM o)
SELECT order_id, finding, total_amount, line_total, total_amount - line_total AS difference FROM f WHERE finding IS NOT NULL
"""


def date_range_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Order counts and total statistics over calendar-offset date ranges."""
    use_utc(spark)
    return agg.date_range_agg(purchase_orders(spark, root), "purchased_at", DATE_RANGES, "total_amount")


DATE_RANGE_BUCKETS_SQL = """
SELECT k AS key, count(o.order_id) AS doc_count, coalesce(sum(o.total_amount), 0) AS sum_total,
       avg(o.total_amount) AS avg_total, min(o.total_amount) AS min_total, max(o.total_amount) AS max_total
FROM (VALUES ('2024-01-01-2024-07-01', TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-01'),
             ('2024-07-01-2025-07-01', TIMESTAMP '2024-07-01', TIMESTAMP '2025-07-01'),
             ('*-2024-04-01', TIMESTAMP '0001-01-01', TIMESTAMP '2024-04-01')) r(k, lo, hi)
LEFT JOIN purchase_orders o ON o.purchased_at >= r.lo AND o.purchased_at < r.hi
GROUP BY k
"""


def amount_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of totals in buckets of 250, gaps filled, range extended to [0, 5000]."""
    return agg.histogram(purchase_orders(spark, root), "total_amount", 250.0, extended_bounds=(0.0, 5000.0))


AMOUNT_HISTOGRAM_SQL = """
WITH c AS (SELECT floor(total_amount / 250)::BIGINT AS b, count(*) AS n FROM purchase_orders
           WHERE total_amount IS NOT NULL GROUP BY 1),
bounds AS (SELECT least(min(b), 0) AS lo, greatest(max(b), 20) AS hi FROM c),
spine AS (SELECT unnest(range(lo, hi + 1)) AS b FROM bounds)
SELECT (s.b * 250)::DOUBLE AS key, coalesce(c.n, 0) AS doc_count FROM spine s LEFT JOIN c ON s.b = c.b
"""


def amount_histogram_filled(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of totals in buckets of 250, only those that hold orders."""
    return agg.histogram(purchase_orders(spark, root), "total_amount", 250.0, min_doc_count=1)


AMOUNT_HISTOGRAM_FILLED_SQL = """
SELECT (floor(total_amount / 250) * 250)::DOUBLE AS key, count(*) AS doc_count FROM purchase_orders
WHERE total_amount IS NOT NULL GROUP BY 1
"""


def monthly_order_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per calendar month (UTC), months without orders filled in."""
    use_utc(spark)
    return agg.monthly_histogram(purchase_orders(spark, root), "purchased_at", "total_amount")


MONTHLY_ORDER_HISTOGRAM_SQL = """
WITH c AS (SELECT date_trunc('month', purchased_at)::DATE AS month, count(*) AS n,
                  sum(total_amount) AS revenue FROM purchase_orders GROUP BY 1),
spine AS (SELECT unnest(range(min(month), max(month) + INTERVAL 1 MONTH, INTERVAL 1 MONTH))::DATE AS month FROM c)
SELECT s.month, coalesce(c.n, 0) AS doc_count, coalesce(c.revenue, 0) AS revenue
FROM spine s LEFT JOIN c ON s.month = c.month
"""


def nested_line_stats(spark: SparkSession, root: str) -> DataFrame:
    """Statistics over order lines per sales channel: count, quantity total, amount statistics."""
    return agg.nested_stats(purchase_orders(spark, root), "sales_channel", "lines")


NESTED_LINE_STATS_SQL = """
WITH l AS (SELECT sales_channel, unnest(CASE WHEN len(lines) = 0 THEN [NULL] ELSE lines END) AS e
           FROM purchase_orders)
SELECT sales_channel, count(e) AS line_count, coalesce(sum(e.quantity), 0)::BIGINT AS total_quantity,
       avg(e.amount) AS avg_amount, min(e.amount) AS min_amount, max(e.amount) AS max_amount
FROM l GROUP BY sales_channel
"""


def orders_sorted_nulls_last(spark: SparkSession, root: str) -> DataFrame:
    """Every order ranked by status (nulls last), total descending (nulls last), then id.

    The position comes from a range-partitioned sort, not a single-partition window.
    """
    o = purchase_orders(spark, root).select("order_id", "status", "total_amount")
    ranked = with_global_position(o, [F.asc_nulls_last("status"), F.desc_nulls_last("total_amount"),
                                      F.asc("order_id")], "rank")
    return ranked.select("rank", "order_id", "status", "total_amount")


ORDERS_SORTED_NULLS_LAST_SQL = """
SELECT row_number() OVER (ORDER BY status ASC NULLS LAST, total_amount DESC NULLS LAST, order_id) AS rank,
       order_id, status, total_amount
FROM purchase_orders
"""


def orders_in_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Orders placed from 2024-03-01 through 2024-03-31 in UTC+02:00 (the last day whole).

    The bounds become UTC literals, so the comparison is pushed into the Parquet scan;
    the stored times carry no zone and are UTC, so the session reads them in UTC.
    """
    use_utc(spark)
    tz = dt.timezone(dt.timedelta(hours=2))
    o = purchase_orders(spark, root)
    return o.filter(in_date_range("purchased_at", gte=dt.date(2024, 3, 1), lte=dt.date(2024, 3, 31),
                                  time_zone=tz)).select("order_id", "purchased_at")


ORDERS_IN_DATE_RANGE_SQL = """
SELECT order_id, purchased_at FROM purchase_orders
WHERE purchased_at >= TIMESTAMP '2024-02-29 22:00:00' AND purchased_at < TIMESTAMP '2024-03-31 22:00:00'
"""


def revenue_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Line revenue attributed to each product tag (null tag for untagged products).

    Lines are first reduced per product (partial aggregation absorbs hot
    products), then joined to the catalog on the numeric id and spread over
    the product's distinct tags.
    """
    lines = (purchase_orders(spark, root).select(F.explode("lines").alias("l"))
             .groupBy(F.col("l.product_id").alias("pid"))
             .agg(F.sum(F.col("l.amount") * F.col("l.quantity")).alias("rev"),
                  F.count(F.lit(1)).alias("n")))
    products = load(spark, root, "catalog_products").select(
        F.col("id").try_cast("bigint").alias("pid"),
        F.explode_outer(F.when(F.size("tags") > 0, F.array_distinct("tags"))).alias("tag"))
    joined = lines.join(products, "pid")
    return joined.groupBy("tag").agg(F.coalesce(F.sum("rev"), F.lit(0.0)).alias("revenue"),
                                     F.sum("n").cast("bigint").alias("line_count"))


REVENUE_BY_TAG_SQL = """
WITH l AS (SELECT unnest(lines) AS e FROM purchase_orders),
p AS (SELECT TRY_CAST(id AS BIGINT) AS pid,
             unnest(CASE WHEN tags IS NULL OR len(tags) = 0 THEN [NULL] ELSE list_distinct(tags) END) AS tag
      FROM catalog_products)
SELECT p.tag, coalesce(sum(e.amount * e.quantity), 0) AS revenue, count(*) AS line_count
FROM l JOIN p ON e.product_id = p.pid GROUP BY p.tag
"""


def order_missing_status(spark: SparkSession, root: str) -> DataFrame:
    """Number of orders whose status is missing, and the sum of their totals."""
    return agg.missing_agg(purchase_orders(spark, root), "status", "total_amount").select(
        "doc_count", F.col("sum").cast("double").alias("sum_total"))


ORDER_MISSING_STATUS_SQL = """
SELECT count(*) FILTER (WHERE status IS NULL) AS doc_count,
       coalesce(sum(total_amount) FILTER (WHERE status IS NULL), 0)::DOUBLE AS sum_total
FROM purchase_orders
"""
