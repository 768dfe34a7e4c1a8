"""Jobs that combine stream output with batch tables, and topic publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.hr import employee_latest_snapshot
from tessera.session import scratch_path
from tessera.streaming.topics import publish

UNION_COLUMNS = ["source", "record_id", "employee_id", "department", "salary", "bonus_eligible", "timezone", "batch_id"]


def evolve_union(batch_records: DataFrame, stream_records: DataFrame) -> DataFrame:
    """Batch and stream records together, matched by name; fields one side lacks read as null."""
    b = batch_records.select(F.lit("batch").alias("source"), "record_id", "employee_id", "department", "salary",
                             "bonus_eligible", "timezone")
    s = stream_records.select(F.lit("stream").alias("source"), "record_id", "employee_id", "department", "salary",
                              "bonus_eligible", "batch_id")
    return b.unionByName(s, allowMissingColumns=True).select(*UNION_COLUMNS)


def publish_topic_json(spark: SparkSession, root: str, sink_dir: str | None = None) -> DataFrame:
    """Publish the current employee rows as JSON messages keyed by employee id (null fields omitted)."""
    return publish(employee_latest_snapshot(spark, root), "employee_id", sink_dir or scratch_path(spark, "staff-topic"))


def staff_envelope_round_trip(spark: SparkSession, root: str, size: int = 100) -> DataFrame:
    """Employee records packed into topic envelopes of ``size`` records and decoded back.

    Each distinct record comes back once; the envelope format is the one the
    staff stream reads.
    """
    from tessera.plans.hr import staff
    from tessera.streaming.staff import decode_envelopes, pack_envelopes

    records = staff(spark, root).dropDuplicates(["record_id"])
    msgs = pack_envelopes(records, size).select(F.lit(0).alias("partition"), "offset", "value")
    return decode_envelopes(msgs).select("record_id", "employee_id", "department", "salary", "bonus_eligible")


STAFF_ENVELOPE_ROUND_TRIP_SQL = """
SELECT DISTINCT record_id, employee_id, department, salary, bonus_eligible FROM staff_records
"""
