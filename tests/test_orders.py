import pytest

from tessera.plans import orders
from tests.oracle import assert_same_rows, duck_rows, spark_rows

CASES = [
    (orders.order_metrics, orders.ORDER_METRICS_SQL),
    (orders.tag_terms_agg, orders.TAG_TERMS_AGG_SQL),
    (orders.status_terms_missing, orders.STATUS_TERMS_MISSING_SQL),
    (orders.status_sub_aggregate, orders.STATUS_SUB_AGGREGATE_SQL),
    (orders.named_filters_agg, orders.NAMED_FILTERS_AGG_SQL),
    (orders.amount_range_buckets, orders.AMOUNT_RANGE_BUCKETS_SQL),
    (orders.date_range_buckets, orders.DATE_RANGE_BUCKETS_SQL),
    (orders.amount_histogram, orders.AMOUNT_HISTOGRAM_SQL),
    (orders.monthly_order_histogram, orders.MONTHLY_ORDER_HISTOGRAM_SQL),
    (orders.nested_line_stats, orders.NESTED_LINE_STATS_SQL),
    (orders.orders_sorted_nulls_last, orders.ORDERS_SORTED_NULLS_LAST_SQL),
    (orders.orders_in_date_range, orders.ORDERS_IN_DATE_RANGE_SQL),
    (orders.revenue_by_tag, orders.REVENUE_BY_TAG_SQL),
    (orders.tags_by_name, orders.TAGS_BY_NAME_SQL),
    (orders.amount_histogram_filled, orders.AMOUNT_HISTOGRAM_FILLED_SQL),
    (orders.half_year_sales_by_channel, orders.HALF_YEAR_SALES_BY_CHANNEL_SQL),
    (orders.order_total_audit, orders.ORDER_TOTAL_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, duck, job, sql):
    assert_same_rows(spark_rows(job(spark, sf_small)), duck_rows(duck, sql))


def test_distinct_estimates_within_bound(spark, sf_small, duck):
    got = {r["sales_channel"]: r for r in orders.order_distinct_salesmen_approx(spark, sf_small).collect()}
    exact = duck.execute("""
        SELECT sales_channel, count(DISTINCT salesman.id), count(*),
               (SELECT count(DISTINCT e.product_id) FROM (SELECT unnest(lines) AS e FROM purchase_orders p
                WHERE p.sales_channel IS NOT DISTINCT FROM o.sales_channel))
        FROM purchase_orders o GROUP BY sales_channel""").fetchall()
    assert len(got) == len(exact)
    for channel, salesmen, n, products in exact:
        row = got[channel]
        assert row["order_count"] == n
        assert abs(row["distinct_salesmen"] - salesmen) <= max(5, 0.05 * salesmen)
        assert abs(row["distinct_products"] - products) <= max(5, 0.05 * products)


def test_date_range_in_a_zone_covers_the_last_day(spark):
    import datetime as dt
    from tessera.functions.predicates import in_date_range
    tz = dt.timezone(dt.timedelta(hours=2))
    rows = [(1, dt.datetime(2024, 2, 29, 21, 59, 59)), (2, dt.datetime(2024, 2, 29, 22, 0, 0)),
            (3, dt.datetime(2024, 3, 31, 21, 59, 59)), (4, dt.datetime(2024, 3, 31, 22, 0, 0)), (5, None)]
    df = spark.createDataFrame(rows, "id int, t timestamp")
    got = {r[0] for r in df.filter(in_date_range("t", gte=dt.date(2024, 3, 1), lte=dt.date(2024, 3, 31),
                                                 time_zone=tz)).collect()}
    assert got == {2, 3}


def test_order_missing_status(spark, sf_small, duck):
    assert_same_rows(spark_rows(orders.order_missing_status(spark, sf_small)), duck_rows(duck, orders.ORDER_MISSING_STATUS_SQL))


def test_staff_envelope_round_trip(spark, sf_small, duck):
    from tessera.plans import streams
    got = spark_rows(streams.staff_envelope_round_trip(spark, sf_small))
    assert_same_rows(got, duck_rows(duck, streams.STAFF_ENVELOPE_ROUND_TRIP_SQL))
