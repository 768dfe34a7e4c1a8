import pytest

from tessera.operators.relations import ancestor_paths
from tessera.plans import org
from tests.oracle import assert_same_rows, duck_rows, spark_rows

CASES = [
    (org.org_children_of_parent, org.ORG_CHILDREN_OF_PARENT_SQL),
    (org.org_children_with_matching_parent, org.ORG_CHILDREN_WITH_MATCHING_PARENT_SQL),
    (org.org_parents_scored_by_children, org.ORG_PARENTS_SCORED_BY_CHILDREN_SQL),
    (org.org_multi_level_match, org.ORG_MULTI_LEVEL_MATCH_SQL),
    (org.org_inner_hits, org.ORG_INNER_HITS_SQL),
    (org.org_ancestor_paths, org.ORG_ANCESTOR_PATHS_SQL),
    (org.org_children_with_parent_hit, org.ORG_CHILDREN_WITH_PARENT_HIT_SQL),
    (org.org_children_scored_by_parent, org.ORG_CHILDREN_SCORED_BY_PARENT_SQL),
    (org.company_payroll_rollup, org.COMPANY_PAYROLL_ROLLUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, duck, job, sql):
    assert_same_rows(spark_rows(job(spark, sf_small)), duck_rows(duck, sql))


def test_ancestor_paths_long_chains_cycles_and_missing_parents(spark):
    # A chain of 40 units, a two-unit cycle, a self loop and a dangling parent.
    rows = [(1, None)] + [(i, i - 1) for i in range(2, 41)]
    rows += [(100, 101), (101, 100), (200, 200), (300, 999), (301, 300)]
    df = spark.createDataFrame(rows, "unit_id bigint, parent_id bigint")
    got = {r["unit_id"]: r for r in ancestor_paths(df).collect()}
    assert got[40]["path"] == list(range(1, 41)) and got[40]["depth"] == 39 and got[40]["root_id"] == 1
    assert got[1]["path"] == [1] and got[1]["depth"] == 0
    for bad in (100, 101, 200, 300, 301):
        assert got[bad]["broken"] and got[bad]["path"] is None and got[bad]["root_id"] is None
