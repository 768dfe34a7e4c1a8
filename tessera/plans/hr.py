"""HR jobs over the employee records table (``staff_records``).

Each job is a function of ``(spark, tables_dir)``.  The ``*_SQL`` constants
state the same results in plain SQL over the tables as views; the test
suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import reports
from tessera.operators.ranking import positions_and_total, with_global_position
from tessera.operators.snapshots import merge_latest, write_version
from tessera.session import scratch_path
from tessera.sources.csv import read_csv, write_csv
from tessera.sources.versions import publish
from tessera.tables import STAFF_SCHEMA, load

AS_OF = "2025-01-01"


def staff(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "staff_records", STAFF_SCHEMA)


def salary_stats_by_dept_level(spark: SparkSession, root: str) -> DataFrame:
    """Report 1: salary count, mean, sample deviation, min and max per department and level."""
    return reports.group_stats(staff(spark, root), ["department", "experience_level"])


SALARY_STATS_BY_DEPT_LEVEL_SQL = """
SELECT department, experience_level, count(salary) AS count,
       round(avg(salary), 2) AS mean, round(stddev_samp(salary), 2) AS std,
       min(salary) AS min, max(salary) AS max
FROM staff_records GROUP BY department, experience_level
"""


def retention_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Report 2: tenure statistics, headcount and mean salary per department as of 2025-01-01."""
    return reports.retention(staff(spark, root), "department", AS_OF)


RETENTION_BY_DEPARTMENT_SQL = """
WITH t AS (
  SELECT department, salary,
         CASE WHEN regexp_full_match(join_date, '\\d{4}-\\d{2}-\\d{2}')
              THEN date_diff('day', try_strptime(join_date, '%Y-%m-%d')::DATE, DATE '2025-01-01') END AS tenure
  FROM staff_records)
SELECT department, round(avg(tenure), 2) AS mean_tenure_days, min(tenure)::INT AS min_tenure_days,
       max(tenure)::INT AS max_tenure_days, count(*) AS employee_count, round(avg(salary), 2) AS mean_salary
FROM t GROUP BY department
"""


def salary_tile_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Report 3, equal-count form: four salary tiles over the whole table, metrics per department and tile."""
    return reports.ntile_metrics(staff(spark, root), "salary", 4, "department", "record_id")


SALARY_TILE_METRICS_SQL = """
WITH t AS (
  SELECT *, ntile(4) OVER (ORDER BY salary ASC NULLS FIRST, record_id) AS salary_tile FROM staff_records)
SELECT department, salary_tile::INT AS salary_tile,
  round(avg(CASE WHEN last_rating IN ('Exceptional', 'Exceeds Expectations') THEN 1 ELSE 0 END), 3) AS high_performer_ratio,
  round(avg(projects_completed), 2) AS avg_projects, sum(projects_completed)::BIGINT AS total_projects,
  round(avg(CASE WHEN remote_work_eligible THEN 1 ELSE 0 END), 3) AS remote_work_ratio,
  round(avg(CASE WHEN bonus_eligible THEN 1 ELSE 0 END), 3) AS bonus_eligible_ratio
FROM t GROUP BY department, salary_tile
"""


def salary_quartile_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Report 3, quantile form: tiers cut at salary quartiles, every department times every tier."""
    return reports.quantile_metrics(staff(spark, root), "salary", "department")


SALARY_QUARTILE_METRICS_SQL = """
WITH q AS (SELECT quantile_cont(salary, [0.25, 0.5, 0.75]) AS c FROM staff_records),
t AS (
  SELECT s.department,
    CASE WHEN s.salary IS NULL THEN NULL WHEN s.salary <= q.c[1] THEN 'Q1' WHEN s.salary <= q.c[2] THEN 'Q2'
         WHEN s.salary <= q.c[3] THEN 'Q3' ELSE 'Q4' END AS tier,
    s.last_rating, s.remote_work_eligible, s.bonus_eligible, s.projects_completed
  FROM staff_records s, q),
spine AS (SELECT DISTINCT department, tier FROM staff_records, (VALUES ('Q1'), ('Q2'), ('Q3'), ('Q4')) v(tier)),
agg AS (
  SELECT department, tier,
    round(avg(CASE WHEN last_rating IN ('Exceptional', 'Exceeds Expectations') THEN 1 ELSE 0 END), 3) AS hp,
    round(avg(projects_completed), 3) AS ap, sum(projects_completed)::BIGINT AS tp,
    round(avg(CASE WHEN remote_work_eligible THEN 1 ELSE 0 END), 3) AS rw,
    round(avg(CASE WHEN bonus_eligible THEN 1 ELSE 0 END), 3) AS be
  FROM t WHERE tier IS NOT NULL GROUP BY department, tier)
SELECT s.department, s.tier AS salary_tier, a.hp AS high_performer_ratio, a.ap AS avg_projects,
       coalesce(a.tp, 0)::BIGINT AS total_projects, a.rw AS remote_work_ratio, a.be AS bonus_eligible_ratio
FROM spine s LEFT JOIN agg a ON s.department IS NOT DISTINCT FROM a.department AND s.tier = a.tier
"""


def location_compensation(spark: SparkSession, root: str) -> DataFrame:
    """Report 4: compensation per country and office."""
    return reports.location_compensation(staff(spark, root), ["country", "office"])


LOCATION_COMPENSATION_SQL = """
SELECT country, office, round(avg(salary), 2) AS mean_salary, round(stddev_samp(salary), 2) AS std_salary,
       count(*) AS employee_count, round(avg(stock_options), 2) AS mean_stock_options,
       sum(stock_options)::BIGINT AS total_stock_options,
       round(avg(CASE WHEN bonus_eligible THEN 1 ELSE 0 END), 3) AS bonus_eligible_ratio
FROM staff_records GROUP BY country, office
"""


def top_salary_performers(spark: SparkSession, root: str) -> DataFrame:
    """Report 5: top ten distinct salary ranks per department among high-rated rows."""
    return reports.top_performers(staff(spark, root), "department", "salary", 10)


TOP_SALARY_PERFORMERS_SQL = """
WITH r AS (
  SELECT department, salary, last_rating, projects_completed,
         dense_rank() OVER (PARTITION BY department ORDER BY salary DESC) AS rnk
  FROM staff_records WHERE salary IS NOT NULL)
SELECT department, count(*) AS count, round(avg(salary), 2) AS mean_salary, max(salary) AS max_salary,
       round(avg(projects_completed), 2) AS mean_projects, sum(projects_completed)::BIGINT AS total_projects
FROM r WHERE rnk <= 10 AND last_rating IN ('Exceptional', 'Exceeds Expectations')
GROUP BY department
"""


def staff_reports_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Batch HR job: read the records with the declared schema, write the five reports as CSV folders.

    Each report is written by the executors (no report is collected).
    A rerun into the same folder makes its own reports the current ones once
    all are complete.  Returns the first report read back from its folder.
    """
    out = out_dir or scratch_path(spark, "staff-reports")
    records = staff(spark, root)
    built = {
        "salary_stats": reports.group_stats(records, ["department", "experience_level"]),
        "retention": reports.retention(records, "department", AS_OF),
        "salary_tiles": reports.ntile_metrics(records, "salary", 4, "department", "record_id"),
        "location_compensation": reports.location_compensation(records, ["country", "office"]),
        "top_performers": reports.top_performers(records, "department", "salary", 10),
    }

    def write(path: str) -> None:
        for name, report in built.items():
            write_csv(report, f"{path}/{name}")

    return read_csv(spark, f"{publish(spark, out, write)}/salary_stats", built["salary_stats"].schema)


STAFF_REPORTS_JOB_SQL = SALARY_STATS_BY_DEPT_LEVEL_SQL

LATEST_COLUMNS = ["employee_id", "record_id", "timestamp", "name", "email", "department", "position",
                  "experience_level", "salary", "office", "country", "last_rating"]


def employee_latest_snapshot(spark: SparkSession, root: str, out_dir: str | None = None,
                             current: DataFrame | None = None) -> DataFrame:
    """Current table with one row per employee: the newest record wins (timestamp, then record_id).

    Records are merged into ``current``, an earlier snapshot, if there is one.
    The result is written as a new snapshot version; the input is never overwritten.
    """
    merged = merge_latest(current, staff(spark, root), "employee_id", ["timestamp", "record_id"], LATEST_COLUMNS)
    return write_version(merged, out_dir or scratch_path(spark, "employee-snapshot"))


EMPLOYEE_LATEST_SNAPSHOT_SQL = """
SELECT employee_id, record_id, "timestamp", name, email, department, position, experience_level,
       salary, office, country, last_rating
FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY "timestamp" DESC, record_id DESC) AS rn
      FROM staff_records) WHERE rn = 1
"""


def employee_tenure(spark: SparkSession, root: str) -> DataFrame:
    """Per record: days since joining and since the last promotion as of 2025-01-01."""
    return reports.tenure(staff(spark, root), AS_OF)


EMPLOYEE_TENURE_SQL = """
SELECT DISTINCT record_id, employee_id, department, position, experience_level,
  CASE WHEN regexp_full_match(join_date, '\\d{4}-\\d{2}-\\d{2}')
       THEN date_diff('day', try_strptime(join_date, '%Y-%m-%d')::DATE, DATE '2025-01-01')::INT END AS tenure_days,
  CASE WHEN regexp_full_match(last_promotion_date, '\\d{4}-\\d{2}-\\d{2}')
       THEN date_diff('day', try_strptime(last_promotion_date, '%Y-%m-%d')::DATE, DATE '2025-01-01')::INT END
       AS days_since_last_promotion,
  last_rating, salary
FROM staff_records ORDER BY tenure_days DESC NULLS LAST, record_id
"""


def employee_position_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per stretch that an employee spends in the same department and position.

    Records are numbered in order of employee and time.  A record begins a
    stretch if its predecessor differs; the stretch ends where the next one
    begins.  Both are found by joining on the number, so an employee with a
    large share of all records is spread over many tasks.
    """
    where = ["employee_id", "department", "position"]
    once = staff(spark, root).select("record_id", "timestamp", *where).dropDuplicates(["record_id"])
    placed, total = positions_and_total(once, [F.col(c) for c in ("employee_id", "timestamp", "record_id")], "place")
    before = placed.select((F.col("place") + 1).alias("place"), F.struct(*where).alias("before"))
    starts = placed.join(before, "place", "left").filter(~F.struct(*where).eqNullSafe(F.col("before")))
    starts = with_global_position(starts.select("place", "timestamp", *where), [F.col("place")], "no")
    after = starts.select((F.col("no") - 1).alias("no"), F.col("place").alias("end"),
                          F.struct("employee_id", "timestamp").alias("after"))
    first = starts.groupBy("employee_id").agg(F.min("no").alias("first"))
    same = F.col("after.employee_id") == F.col("employee_id")
    return starts.join(after, "no", "left").join(first, "employee_id").select(
        "employee_id", (F.col("no") - F.col("first") + 1).cast("int").alias("stretch_no"), "department", "position",
        F.col("timestamp").alias("valid_from"), F.when(same, F.col("after.timestamp")).alias("valid_to"),
        (F.coalesce("end", F.lit(total + 1)) - F.col("place")).alias("record_count"))


EMPLOYEE_POSITION_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT ON (record_id) * FROM staff_records),
l AS (SELECT *, row_number() OVER w AS rn, lag({'d': department, 'p': position}) OVER w AS before FROM r
      WINDOW w AS (PARTITION BY employee_id ORDER BY "timestamp", record_id)),
s AS (SELECT *, sum((before IS DISTINCT FROM {'d': department, 'p': position})::INT) OVER
             (PARTITION BY employee_id ORDER BY rn) AS no FROM l),
g AS (SELECT employee_id, no, any_value(department) AS department, any_value(position) AS position,
             min("timestamp") AS valid_from, count(*) AS n FROM s GROUP BY employee_id, no)
SELECT employee_id, no::INT AS stretch_no, department, position, valid_from,
       lead(valid_from) OVER (PARTITION BY employee_id ORDER BY no) AS valid_to, n AS record_count FROM g
"""


def count_by_filter(spark: SparkSession, root: str) -> DataFrame:
    """Records with more than ten completed projects, counted per country."""
    s = staff(spark, root)
    return s.filter(F.col("projects_completed") > 10).groupBy("country").agg(F.count(F.lit(1)).alias("count"))


COUNT_BY_FILTER_SQL = """
SELECT country, count(*) AS count FROM staff_records WHERE projects_completed > 10 GROUP BY country
"""


def label_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Department label <-> id tables: ids from 0 in ascending byte order of the label."""
    labels = staff(spark, root).select(F.col("department").alias("label")).dropna().distinct()
    numbered = with_global_position(labels, [F.asc("label")], "pos")
    return numbered.select("label", (F.col("pos") - 1).cast("int").alias("label_id"))


LABEL_MAPPINGS_SQL = """
SELECT label, (row_number() OVER (ORDER BY label) - 1)::INT AS label_id
FROM (SELECT DISTINCT department AS label FROM staff_records WHERE department IS NOT NULL)
"""


def csv_round_trip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Export every record as CSV with a header, read it back under the declared schema."""
    out = out_dir or scratch_path(spark, "staff-csv")
    return read_csv(spark, publish(spark, out, lambda path: write_csv(staff(spark, root), path)), STAFF_SCHEMA)


CSV_ROUND_TRIP_SQL = "SELECT * FROM staff_records"

FILL_COLUMNS = ["record_id", "employee_id", "name", "email", "phone", "department", "version", "join_date",
                "last_rating", "salary", "bonus_eligible", "remote_work_eligible"]


def csv_ingest_fill(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load records as documents with missing text replaced by the placeholder ``'null'``.

    Only string columns are filled; numeric and boolean nulls stay null.
    The documents are written as a new table and returned from it.
    """
    docs = staff(spark, root).select(*FILL_COLUMNS).na.fill("null")
    out = out_dir or scratch_path(spark, "staff-docs")
    docs.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


CSV_INGEST_FILL_SQL = """
SELECT coalesce(record_id, 'null') AS record_id, coalesce(employee_id, 'null') AS employee_id,
       coalesce(name, 'null') AS name, coalesce(email, 'null') AS email, coalesce(phone, 'null') AS phone,
       coalesce(department, 'null') AS department, coalesce(version, 'null') AS version,
       coalesce(join_date, 'null') AS join_date, coalesce(last_rating, 'null') AS last_rating,
       salary, bonus_eligible, remote_work_eligible
FROM staff_records
"""
