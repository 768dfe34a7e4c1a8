import os

import pytest

from tessera.plans import hr
from tessera.sources.versions import current, publish, publish_parts, read_parts
from tests.oracle import assert_same_rows, duck_rows, spark_rows

CASES = [
    (hr.salary_stats_by_dept_level, hr.SALARY_STATS_BY_DEPT_LEVEL_SQL),
    (hr.retention_by_department, hr.RETENTION_BY_DEPARTMENT_SQL),
    (hr.salary_tile_metrics, hr.SALARY_TILE_METRICS_SQL),
    (hr.salary_quartile_metrics, hr.SALARY_QUARTILE_METRICS_SQL),
    (hr.location_compensation, hr.LOCATION_COMPENSATION_SQL),
    (hr.top_salary_performers, hr.TOP_SALARY_PERFORMERS_SQL),
    (hr.staff_reports_job, hr.STAFF_REPORTS_JOB_SQL),
    (hr.employee_latest_snapshot, hr.EMPLOYEE_LATEST_SNAPSHOT_SQL),
    (hr.employee_tenure, hr.EMPLOYEE_TENURE_SQL),
    (hr.count_by_filter, hr.COUNT_BY_FILTER_SQL),
    (hr.label_mappings, hr.LABEL_MAPPINGS_SQL),
    (hr.csv_round_trip, hr.CSV_ROUND_TRIP_SQL),
    (hr.csv_ingest_fill, hr.CSV_INGEST_FILL_SQL),
    (hr.employee_position_history, hr.EMPLOYEE_POSITION_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, duck, job, sql):
    assert_same_rows(spark_rows(job(spark, sf_small)), duck_rows(duck, sql))


def test_tenure_is_ordered(spark, sf_small, duck):
    got = spark_rows(hr.employee_tenure(spark, sf_small))
    assert_same_rows(got, duck_rows(duck, hr.EMPLOYEE_TENURE_SQL), ordered=True)


def test_latest_snapshot_is_independent_of_increments(spark, sf_small):
    from pyspark.sql import functions as F

    from tessera.operators.snapshots import merge_latest
    records = hr.staff(spark, sf_small)
    once = merge_latest(None, records, "employee_id", ["timestamp", "record_id"], hr.LATEST_COLUMNS)
    current = None
    # three increments in an order unrelated to time, each merged into the previous version
    for part in range(3):
        inc = records.filter(F.abs(F.hash("record_id")) % 3 == part)
        current = merge_latest(current, inc, "employee_id", ["timestamp", "record_id"], hr.LATEST_COLUMNS)
    assert sorted(map(tuple, current.collect())) == sorted(map(tuple, once.collect()))


def test_reports_can_be_written_again(spark, sf_small, tmp_path):
    """A rerun gives the same reports and deletes nothing, whoever wrote the folder."""
    out = tmp_path / "reports"
    first = spark_rows(hr.staff_reports_job(spark, sf_small, out_dir=str(out)))
    (out / "keep.txt").write_text("made up for the test")
    before = current(spark, str(out))
    assert_same_rows(spark_rows(hr.staff_reports_job(spark, sf_small, out_dir=str(out))), first)
    assert (out / "keep.txt").read_text() == "made up for the test"
    assert current(spark, str(out)) > before and os.path.isdir(before)


def test_a_failed_write_changes_nothing(spark, tmp_path):
    folder = str(tmp_path / "table")
    assert current(spark, folder) is None
    path = publish(spark, folder, lambda p: spark.range(3).write.parquet(p))

    def fails(p):
        spark.range(5).write.parquet(p)
        raise OSError("made up for the test")

    with pytest.raises(OSError):
        publish(spark, folder, fails)
    assert current(spark, folder) == path and spark.read.parquet(path).count() == 3


def test_only_written_parts_are_replaced(spark, tmp_path):
    folder = str(tmp_path / "months")
    publish_parts(spark.createDataFrame([(1, "2024-01"), (2, "2024-02"), (3, "2024-02")], "id int, month string"), folder, "month")
    publish_parts(spark.createDataFrame([(4, "2024-02"), (5, "2024-03")], "id int, month string"), folder, "month")
    assert sorted(map(tuple, read_parts(spark, folder, "month").collect())) == [(1, "2024-01"), (4, "2024-02"), (5, "2024-03")]
