"""Organisation tree jobs over ``org_units`` (companies, departments, suppliers, employees in one table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import relations as rel
from tessera.tables import load


def units(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "org_units")


def org_children_of_parent(spark: SparkSession, root: str) -> DataFrame:
    """All direct children of the company with the smallest unit_id.

    The company id is a one-row aggregate joined by broadcast (its size is one row).
    """
    u = units(spark, root)
    company = rel.split_relation(u, "company").agg(F.min("unit_id").alias("_cid"))
    return u.join(F.broadcast(company), F.col("parent_id") == F.col("_cid")).select("unit_id", "relation", "name")


ORG_CHILDREN_OF_PARENT_SQL = """
SELECT unit_id, relation, name FROM org_units
WHERE parent_id = (SELECT min(unit_id) FROM org_units WHERE relation = 'company')
"""


def org_children_with_matching_parent(spark: SparkSession, root: str) -> DataFrame:
    """Employees whose parent department has a budget of at least one million."""
    u = units(spark, root)
    emps = rel.split_relation(u, "employee")
    depts = rel.split_relation(u, "department")
    return rel.has_parent(emps, depts, F.col("budget") >= 1_000_000).select("unit_id", "parent_id")


ORG_CHILDREN_WITH_MATCHING_PARENT_SQL = """
SELECT e.unit_id, e.parent_id FROM org_units e
WHERE e.relation = 'employee' AND e.parent_id IN
  (SELECT unit_id FROM org_units WHERE relation = 'department' AND budget >= 1000000)
"""


def org_children_with_parent_hit(spark: SparkSession, root: str) -> DataFrame:
    """Employees of departments with a budget of at least one million, with that department's id and name."""
    u = units(spark, root)
    return rel.with_parent(rel.split_relation(u, "employee"), rel.split_relation(u, "department"),
                           F.col("budget") >= 1_000_000, ["unit_id", "name"]).select("unit_id", "parent")


ORG_CHILDREN_WITH_PARENT_HIT_SQL = """
SELECT e.unit_id, {'unit_id': d.unit_id, 'name': d.name} AS parent FROM org_units e JOIN org_units d
ON e.parent_id = d.unit_id WHERE e.relation = 'employee' AND d.relation = 'department' AND d.budget >= 1000000
"""


def org_children_scored_by_parent(spark: SparkSession, root: str) -> DataFrame:
    """Employees of such departments, each with its department's budget in millions as its score."""
    u = units(spark, root)
    rich = rel.split_relation(u, "department").filter(F.col("budget") >= 1_000_000)
    scores = rich.select("unit_id", (F.col("budget").cast("double") / 1_000_000).alias("score"))
    return rel.has_parent_scored(rel.split_relation(u, "employee"), scores, parent_id="unit_id").select("unit_id", "score")


ORG_CHILDREN_SCORED_BY_PARENT_SQL = """
SELECT e.unit_id, d.budget::DOUBLE / 1000000 AS score FROM org_units e JOIN org_units d ON e.parent_id = d.unit_id
WHERE e.relation = 'employee' AND d.relation = 'department' AND d.budget >= 1000000
"""


def org_parents_scored_by_children(spark: SparkSession, root: str) -> DataFrame:
    """Departments scored by their employees skilled in python, kept with 2 to 10 such employees."""
    u = units(spark, root)
    emps = rel.split_relation(u, "employee")
    depts = rel.split_relation(u, "department")
    return rel.has_child_scored(depts, emps, F.lit(1.0), F.array_contains("skills", "python"), "sum", 2, 10)


ORG_PARENTS_SCORED_BY_CHILDREN_SQL = """
SELECT d.unit_id, count(*) AS matching_children, count(*)::DOUBLE AS score
FROM org_units d JOIN org_units e ON e.parent_id = d.unit_id
WHERE d.relation = 'department' AND e.relation = 'employee' AND list_contains(e.skills, 'python')
GROUP BY d.unit_id HAVING count(*) BETWEEN 2 AND 10
"""


def org_multi_level_match(spark: SparkSession, root: str) -> DataFrame:
    """Companies with a department that has a director earning more than 150,000."""
    u = units(spark, root)
    emps = rel.split_relation(u, "employee")
    depts = rel.split_relation(u, "department")
    companies = rel.split_relation(u, "company")
    qualifying_depts = rel.has_child(depts, emps, (F.col("position") == "director") & (F.col("salary") > 150000))
    return rel.has_child(companies, qualifying_depts).select("unit_id", "name")


ORG_MULTI_LEVEL_MATCH_SQL = """
SELECT c.unit_id, c.name FROM org_units c WHERE c.relation = 'company' AND c.unit_id IN (
  SELECT d.parent_id FROM org_units d WHERE d.relation = 'department' AND d.unit_id IN (
    SELECT e.parent_id FROM org_units e
    WHERE e.relation = 'employee' AND e.position = 'director' AND e.salary > 150000))
"""


def org_inner_hits(spark: SparkSession, root: str) -> DataFrame:
    """Departments with SQL-skilled employees, with the first three such employees and their count."""
    u = units(spark, root)
    emps = rel.split_relation(u, "employee")
    depts = rel.split_relation(u, "department").select("unit_id", "name")
    out = rel.inner_hits(depts, emps, F.array_contains("skills", "sql"),
                         ["unit_id", "first_name", "last_name"], size=3, order="unit_id")
    return out.select("unit_id", "name", "total_hits", "hits")


ORG_INNER_HITS_SQL = """
WITH h AS (SELECT parent_id, unit_id, first_name, last_name,
                  row_number() OVER (PARTITION BY parent_id ORDER BY unit_id) AS r
           FROM org_units WHERE relation = 'employee' AND list_contains(skills, 'sql'))
SELECT d.unit_id, d.name, count(*) AS total_hits,
       list({'unit_id': h.unit_id, 'first_name': h.first_name, 'last_name': h.last_name} ORDER BY h.unit_id)
         FILTER (WHERE h.r <= 3) AS hits
FROM org_units d JOIN h ON h.parent_id = d.unit_id WHERE d.relation = 'department'
GROUP BY d.unit_id, d.name
"""


def org_ancestor_paths(spark: SparkSession, root: str) -> DataFrame:
    """Every unit's chain of parents up to its root, with broken chains flagged."""
    return rel.ancestor_paths(units(spark, root))


ORG_ANCESTOR_PATHS_SQL = """
WITH RECURSIVE walk(unit_id, cur, path, bad, done) AS (
  SELECT unit_id, parent_id, [unit_id], false, parent_id IS NULL FROM org_units
  UNION ALL
  SELECT w.unit_id, u.parent_id, list_prepend(u.unit_id, w.path), list_contains(w.path, u.unit_id),
         u.parent_id IS NULL
  FROM walk w JOIN org_units u ON u.unit_id = w.cur
  WHERE NOT w.done AND NOT w.bad)
SELECT o.unit_id, f.path[1] AS root_id, (len(f.path) - 1)::INT AS depth, f.path, f.path IS NULL AS broken
FROM org_units o LEFT JOIN (SELECT unit_id, path FROM walk WHERE done AND NOT bad) f USING (unit_id)
"""


def company_payroll_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Units, staff, payroll and budget of every company, and its departments that pay more than their budget.

    The tree is rolled up from below: each level is summed per parent before it
    meets the level above, so a large department or company costs one row per task.
    """
    u = units(spark, root)
    staff = rel.split_relation(u, "employee").groupBy(F.col("parent_id").alias("unit_id")).agg(
        F.count(F.lit(1)).alias("employees"), F.sum(F.col("salary").cast("double")).alias("payroll"))
    departments = rel.split_relation(u, "department").select(
        "unit_id", "parent_id", F.col("budget").cast("double").alias("budget")).join(staff, "unit_id", "left")
    counted = {"departments": F.lit(1), "suppliers": F.lit(0), "employees": F.col("employees"), "payroll": F.col("payroll"),
               "budget": F.col("budget"), "over_budget": (F.col("payroll") > F.col("budget")).cast("int")}
    below = departments.select("parent_id", *(c.alias(name) for name, c in counted.items())).unionByName(
        rel.split_relation(u, "supplier").select("parent_id", F.lit(1).alias("suppliers")), allowMissingColumns=True)
    sums = below.groupBy(F.col("parent_id").alias("unit_id")).agg(*(F.sum(name).alias(name) for name in counted))
    return rel.split_relation(u, "company").select("unit_id", "name").join(sums, "unit_id", "left").select(
        "unit_id", "name", *(F.coalesce(name, F.lit(0)).alias(name) for name in counted))


COMPANY_PAYROLL_ROLLUP_SQL = """
WITH u AS (SELECT * FROM org_units),
d AS (SELECT d.unit_id, any_value(d.parent_id) AS parent_id, any_value(d.budget)::DOUBLE AS budget, count(e.unit_id) AS employees,
             sum(e.salary::DOUBLE) AS payroll
      FROM u d LEFT JOIN u e ON e.parent_id = d.unit_id AND e.relation = 'employee' WHERE d.relation = 'department' GROUP BY d.unit_id),
s AS (SELECT parent_id, count(*) AS suppliers FROM u WHERE relation = 'supplier' GROUP BY parent_id),
p AS (SELECT parent_id, count(*) AS departments, sum(employees) AS employees, sum(payroll) AS payroll, sum(budget) AS budget,
             count(*) FILTER (payroll > budget) AS over_budget FROM d GROUP BY parent_id)
SELECT c.unit_id, c.name, coalesce(departments, 0) AS departments, coalesce(suppliers, 0) AS suppliers,
       coalesce(employees, 0)::BIGINT AS employees, coalesce(payroll, 0) AS payroll, coalesce(p.budget, 0) AS budget,
       coalesce(over_budget, 0) AS over_budget
FROM u c LEFT JOIN p ON p.parent_id = c.unit_id LEFT JOIN s ON s.parent_id = c.unit_id WHERE c.relation = 'company'
"""
