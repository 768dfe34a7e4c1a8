import datetime as dt
import json
import os
import re

from pyspark.sql import functions as F

from tessera.session import scratch_path
from tessera.sources.topics import TopicSource
from tessera.streaming import staff as st
from tessera.streaming import topics as tp
from tessera.streaming.sinks import read_sink
from tessera.tables import load


def _land(spark, df, files):
    path = scratch_path(spark, "landing")
    df.repartition(files).write.parquet(path)
    return path


def brute_records(rows):
    """Decodes each distinct message with the json module."""
    out = set()
    seen = set()
    for part, off, value in rows:
        if (part, off) in seen:
            continue
        seen.add((part, off))
        try:
            env = json.loads(value)
        except ValueError:
            continue
        if not isinstance(env, dict) or not isinstance(env.get("records"), list):
            continue
        for r in env["records"]:
            e, c = r.get("employee") or {}, r.get("compensation") or {}
            d = r.get("dates") or {}

            def day(s):
                return dt.datetime.strptime(s, "%Y-%m-%d").date() if isinstance(s, str) and re.fullmatch(
                    r"\d{4}-\d{2}-\d{2}", s) else None
            out.add((part, off, env.get("batch_id"), (r.get("metadata") or {}).get("record_id"), e.get("id"),
                     e.get("department"), c.get("salary"), day(d.get("join_date")), day(d.get("last_promotion_date"))))
    return out


def _got(df):
    return {(r["partition"], r["offset"], r["batch_id"], r["record_id"], r["employee_id"], r["department"],
             r["salary"], r["join_date"], r["last_promotion_date"]) for r in df.collect()}


def test_ingest_is_exact_across_restarts(spark, sf_small, duck):
    env = load(spark, sf_small, "staff_envelopes")
    rows = duck.execute("SELECT partition, \"offset\", decode(value) FROM staff_envelopes").fetchall()
    want = brute_records(rows)
    land = scratch_path(spark, "restart-landing")
    first, second = env.filter(F.col("offset") % 2 == 0), env.filter(F.col("offset") % 2 == 1)
    first.repartition(2).write.parquet(land)
    sink, ckpt = scratch_path(spark, "sink"), scratch_path(spark, "ckpt")
    src = TopicSource(path=land, schema=env.schema, max_per_trigger=1)
    st.ingest(spark, src, sink, ckpt).awaitTermination()
    # a stop, then more files arrive (with redelivered copies of earlier messages), then a restart
    second.unionByName(first.limit(3)).repartition(2).write.mode("append").parquet(land)
    st.ingest(spark, src, sink, ckpt).awaitTermination()
    assert _got(st.records(spark, sink)) == want
    single = scratch_path(spark, "sink1")
    st.ingest(spark, TopicSource(path=_land(spark, env, 3), schema=env.schema, max_per_trigger=1), single,
              scratch_path(spark, "ckpt1")).awaitTermination()
    assert _got(st.records(spark, single)) == want


def test_replayed_batch_adds_nothing(spark, sf_small):
    env = load(spark, sf_small, "staff_envelopes")
    sink, ckpt = scratch_path(spark, "replay"), scratch_path(spark, "replay-ckpt")
    src = TopicSource(path=_land(spark, env, 3), schema=env.schema, max_per_trigger=1)
    st.ingest(spark, src, sink, ckpt).awaitTermination()
    before = sorted(map(str, st.records(spark, sink).collect()))
    # as after a crash between writing the last batch and noting it as done
    last = max((f for f in os.listdir(f"{ckpt}/commits") if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(f"{ckpt}/commits/{name}")
    written = os.stat(f"{sink}/micro_batch={last}").st_mtime_ns
    st.ingest(spark, src, sink, ckpt).awaitTermination()
    assert os.stat(f"{sink}/micro_batch={last}").st_mtime_ns > written
    assert sorted(map(str, st.records(spark, sink).collect())) == before


def test_reports_over_stream_match_batch(spark, sf_small):
    env = load(spark, sf_small, "staff_envelopes")
    decoded = st.decode_envelopes(env.dropDuplicates(["partition", "offset"]))
    summary = st.batch_summary(decoded).first()
    rows = decoded.collect()
    n = len(rows)
    assert summary["record_count"] == n
    assert abs(summary["remote_pct"] - 100.0 * sum(bool(r["remote_work_eligible"]) for r in rows) / n) < 1e-9
    empty = st.batch_summary(decoded.limit(0)).first()
    assert empty["record_count"] == 0 and empty["avg_salary"] is None and empty["remote_pct"] is None
    out, ckpt = scratch_path(spark, "reports"), scratch_path(spark, "reports-ckpt")
    st.batch_reports(spark, TopicSource(path=_land(spark, env, 3), schema=env.schema, max_per_trigger=1),
                     out, ckpt).awaitTermination()
    per_batch = spark.read.parquet(f"{out}/batch_summary").agg(F.sum("record_count")).first()[0]
    assert per_batch == n


def test_report_values(spark):
    """Every report over four made-up records, with values worked out by hand."""
    columns = ("record_id string, employee_id string, department string, position string, experience_level string, "
               "last_rating string, salary int, bonus_eligible boolean, stock_options int, projects_completed int, "
               "country string, office string, remote_work_eligible boolean, join_date date, last_promotion_date date")
    joined, promoted = dt.date(2024, 12, 2), dt.date(2024, 12, 22)
    df = spark.createDataFrame([
        ("a", "E1", "Ops", "Lead", "Senior", "Good", 100, True, 10, 4, "DE", "Ulm", True, joined, promoted),
        ("b", "E2", "Ops", "Lead", "Senior", "Good", 300, None, 30, 6, "DE", "Ulm", False, joined, None),
        ("c", "E3", "Ops", "Lead", "Senior", "Fair", None, True, None, 1, "DE", "Ulm", None, None, None),
        ("d", "E4", "Lab", "Aide", "Junior", None, 50, False, 0, None, "FR", "Lyon", True, dt.date(2025, 1, 1), None)],
        columns)

    def rows(report):
        return [tuple(r) for r in report.collect()]

    assert rows(st.salary_by_position(df)) == [("Ops", "Lead", 200.0, 3, 300, 100), ("Lab", "Aide", 50.0, 1, 50, 50)]
    remote = rows(st.remote_work(df))
    assert [r[:4] for r in remote] == [("DE", "Ulm", 3, 1), ("FR", "Lyon", 1, 1)]
    assert [round(r[4], 2) for r in remote] == [33.33, 100.0]
    assert set(rows(st.performance_by_level(df))) == {
        ("Lab", "Junior", None, 1, None, 50.0), ("Ops", "Senior", "Good", 2, 5.0, 200.0),
        ("Ops", "Senior", "Fair", 1, 1.0, None)}
    assert set(rows(st.compensation_by_level(df))) == {("Ops", "Senior", 200.0, 2, 20.0, 100, 300),
                                                       ("Lab", "Junior", 50.0, 0, 0.0, 50, 50)}
    assert rows(st.tenure(df)) == [("a", "E1", "Ops", 30, 10), ("b", "E2", "Ops", 30, None),
                                   ("d", "E4", "Lab", 0, None), ("c", "E3", "Ops", None, None)]
    assert rows(st.batch_summary(df)) == [(4, 150.0, 50.0, 50.0)]


def test_throughput_state_survives_restart(spark, sf_small, duck):
    env = load(spark, sf_small, "staff_envelopes")
    land = scratch_path(spark, "tp-landing")
    env.filter(F.col("offset") % 2 == 0).write.parquet(land)
    out, ckpt = scratch_path(spark, "tp"), scratch_path(spark, "tp-ckpt")
    src = TopicSource(path=land, schema=env.schema, max_per_trigger=1)
    st.throughput(spark, src, out, ckpt).awaitTermination()
    env.filter(F.col("offset") % 2 == 1).write.mode("append").parquet(land)
    st.throughput(spark, src, out, ckpt).awaitTermination()
    got = st.throughput_result(spark, out).first()
    rows = duck.execute("SELECT DISTINCT topic, partition, \"offset\", ts, decode(value) FROM staff_envelopes").fetchall()
    assert got["message_count"] == len(rows)
    lat = []
    for _, _, _, ts, v in rows:
        try:
            b = json.loads(v).get("batch_timestamp")
        except (ValueError, AttributeError):
            b = None
        if isinstance(b, (int, float)) and not isinstance(b, bool):
            lat.append((ts - dt.datetime(1970, 1, 1)).total_seconds() * 1000 - b)
    assert abs(got["mean_latency_ms"] - sum(lat) / len(lat)) < 1e-3
    assert got["first_ts"] == min(r[3] for r in rows) and got["last_ts"] == max(r[3] for r in rows)


def test_topic_jobs(spark, sf_small, duck):
    msgs = load(spark, sf_small, "topic_messages")
    land = _land(spark, msgs, 3)
    sink, ckpt = scratch_path(spark, "archive"), scratch_path(spark, "archive-ckpt")
    tp.archive(spark, TopicSource(path=land, schema=msgs.schema, max_per_trigger=1), sink, ckpt).awaitTermination()
    arch = read_sink(spark, sink, msgs.schema)
    want = duck.execute("SELECT DISTINCT * FROM topic_messages").fetchall()
    assert sorted(tuple(r) for r in arch.collect()) == sorted(want)
    table, pub, ck = (scratch_path(spark, n) for n in ("n", "n-out", "n-ckpt"))
    tp.notification_relay(spark, TopicSource(path=land, schema=msgs.schema, topic="notifications", max_per_trigger=1),
                          table, pub, ck).awaitTermination()
    got = {(r["partition"], r["offset"]): (r["message"], r["priority"], r["timestamp"])
           for r in spark.read.parquet(table).collect()}
    expect = {}
    for part, off, ts, v in duck.execute("SELECT DISTINCT partition, \"offset\", ts, value FROM topic_messages "
                                         "WHERE topic = 'notifications'").fetchall():
        try:
            d = json.loads(v)
        except ValueError:
            continue
        if isinstance(d, dict) and isinstance(d.get("message"), str) and isinstance(d.get("priority"), str):
            expect[(part, off)] = (d["message"], d["priority"].lower(), ts.strftime("%Y-%m-%d %H:%M:%S"))
    assert got == expect
    published = spark.read.json(pub).collect()
    assert len(published) == len(expect) and all(json.loads(r["value"])["message"] for r in published)


def _envelope(offset, day, *salaries):
    """A message made up for the test."""
    records = [{"employee": {"department": "Ops", "position": "Lead"}, "compensation": {"salary": s}} for s in salaries]
    return ("staff", 0, offset, dt.datetime(2024, 5, day), None, json.dumps({"records": records}).encode())


def test_running_salaries_with_late_and_repeated_messages(spark):
    schema = "topic string, partition int, offset bigint, ts timestamp, key string, value binary"
    land, out, ckpt = (scratch_path(spark, n) for n in ("days-landing", "days", "days-ckpt"))
    source = TopicSource(path=land, schema=spark.createDataFrame([], schema).schema, max_per_trigger=1)

    def deliver(*messages):
        spark.createDataFrame(messages, schema).coalesce(1).write.mode("append").parquet(land)
        st.salary_by_day(spark, source, out, ckpt).awaitTermination()
        return [tuple(r)[2:] for r in st.running_salary(spark, out).orderBy("day").collect()]

    first, second, third = (dt.date(2024, 5, d) for d in (1, 2, 3))
    assert deliver(_envelope(1, 1, 100, None), _envelope(2, 3, 400)) == [(first, 2, 100.0, 2, 100.0), (third, 1, 400.0, 3, 250.0)]
    # after a restart: one message again, and a late one for the day between
    assert deliver(_envelope(1, 1, 100, None), _envelope(3, 2, 700)) == [
        (first, 2, 100.0, 2, 100.0), (second, 1, 700.0, 3, 400.0), (third, 1, 400.0, 4, 400.0)]


def test_a_message_is_reported_once_over_all_batches(spark):
    schema = "topic string, partition int, offset bigint, ts timestamp, key string, value binary"
    land, out, ckpt = (scratch_path(spark, n) for n in ("again-landing", "again", "again-ckpt"))
    for _ in range(2):
        spark.createDataFrame([_envelope(1, 1, 100, 200)], schema).coalesce(1).write.mode("append").parquet(land)
        source = TopicSource(path=land, schema=spark.createDataFrame([], schema).schema, max_per_trigger=1)
        st.batch_reports(spark, source, out, ckpt).awaitTermination()
    assert [r["record_count"] for r in spark.read.parquet(f"{out}/batch_summary").collect()] == [2]
