"""Plan checks: no row-at-a-time Python and no whole-table single-partition window."""

import re

import pytest

from tessera.plans import documents, hr, orders, recipes

UNPARTITIONED_WINDOW = re.compile(r"Window \[[^\n]*\], \[\], \[")

# Windows over results already cut to a few rows (a top-k or one row per status).
BOUNDED = [orders.tag_terms_agg, orders.status_sub_aggregate, recipes.paged_search, recipes.vector_top_k,
           documents.document_vector_top_k, documents.english_documents_top10]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BOUNDED, ids=[j.__name__ for j in BOUNDED])
def test_single_partition_windows_only_over_bounded_rows(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "BatchEvalPython" not in plan
    for m in UNPARTITIONED_WINDOW.finditer(plan):
        below = plan[m.end():]
        assert "TakeOrderedAndProject" in below or "HashAggregate" in below or "SortAggregate" in below


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = _plan(hr.count_by_filter(spark, sf_small))
    assert "PushedFilters: [IsNotNull(projects_completed), GreaterThan(projects_completed,10)]" in plan
    assert "ReadSchema: struct<country:string,projects_completed:int>" in plan
    plan = _plan(orders.orders_in_date_range(spark, sf_small))
    assert "GreaterThanOrEqual(purchased_at" in plan and "LessThan(purchased_at" in plan
    spark.conf.unset("spark.sql.maxMetadataStringLength")
