"""The staff topic: JSON envelopes of employee records, decoded and summarised as a stream.

Decoding and the reports are ordinary batch transforms; the streaming jobs
call them from ``foreachBatch`` (per micro-batch) or on the ingested table
(over the whole stream), so batch and stream results are computed by the
same code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.columns import percent
from tessera.functions.dates import strict_date
from tessera.sources.topics import TopicSource, read_topic
from tessera.streaming.sinks import for_each_batch, read_sink, write_batch


def _struct(*names_types) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in names_types])


S, I, B = T.StringType(), T.IntegerType(), T.BooleanType()

RECORD_SCHEMA = _struct(
    ("metadata", _struct(("record_id", S), ("timestamp", S), ("version", S), ("data_center", S))),
    ("employee", _struct(("id", S), ("name", S), ("email", S), ("phone", S), ("department", S), ("position", S),
                         ("experience_level", S), ("employment_status", S))),
    ("compensation", _struct(("salary", I), ("bonus_eligible", B), ("stock_options", I))),
    ("location", _struct(("office", S), ("timezone", S), ("country", S), ("remote_work_eligible", B))),
    ("dates", _struct(("join_date", S), ("last_promotion_date", S), ("last_review_date", S))),
    ("performance", _struct(("last_rating", S), ("rating_date", S), ("projects_completed", I))),
)
# batch_timestamp is an epoch-millisecond number; it is read as text and converted.
ENVELOPE_SCHEMA = _struct(("batch_id", S), ("batch_timestamp", S), ("record_count", I),
                          ("records", T.ArrayType(RECORD_SCHEMA)))

RECORD_COLUMNS = ["partition", "offset", "batch_id", "batch_ts", "record_id", "record_ts", "employee_id", "name",
                  "department", "position", "experience_level", "salary", "bonus_eligible", "stock_options",
                  "office", "country", "remote_work_eligible", "join_date", "last_promotion_date", "last_rating",
                  "projects_completed"]


def _millis(text) -> F.Column:
    return F.timestamp_millis(text.try_cast("bigint"))


def decode_envelopes(messages: DataFrame) -> DataFrame:
    """One typed row per record; malformed or empty envelopes give no rows (record_count is ignored)."""
    env = F.from_json(F.col("value").cast("string"), ENVELOPE_SCHEMA)
    e = messages.select("partition", "offset", env.alias("env"))
    r = e.select("partition", "offset", F.col("env.batch_id").alias("batch_id"),
                 _millis(F.col("env.batch_timestamp")).alias("batch_ts"),
                 F.explode(F.col("env.records")).alias("r"))
    return r.select(
        "partition", "offset", "batch_id", "batch_ts",
        F.col("r.metadata.record_id").alias("record_id"),
        _millis(F.col("r.metadata.timestamp")).alias("record_ts"),
        F.col("r.employee.id").alias("employee_id"), F.col("r.employee.name").alias("name"),
        F.col("r.employee.department").alias("department"), F.col("r.employee.position").alias("position"),
        F.col("r.employee.experience_level").alias("experience_level"),
        F.col("r.compensation.salary").alias("salary"), F.col("r.compensation.bonus_eligible").alias("bonus_eligible"),
        F.col("r.compensation.stock_options").alias("stock_options"),
        F.col("r.location.office").alias("office"), F.col("r.location.country").alias("country"),
        F.col("r.location.remote_work_eligible").alias("remote_work_eligible"),
        strict_date(F.col("r.dates.join_date")).alias("join_date"),
        strict_date(F.col("r.dates.last_promotion_date")).alias("last_promotion_date"),
        F.col("r.performance.last_rating").alias("last_rating"),
        F.col("r.performance.projects_completed").alias("projects_completed"))


RECORDS_SCHEMA = _struct(*[(c, t) for c, t in [
    ("partition", I), ("offset", T.LongType()), ("batch_id", S), ("batch_ts", T.TimestampType()), ("record_id", S),
    ("record_ts", T.TimestampType()), ("employee_id", S), ("name", S), ("department", S), ("position", S),
    ("experience_level", S), ("salary", I), ("bonus_eligible", B), ("stock_options", I), ("office", S),
    ("country", S), ("remote_work_eligible", B), ("join_date", T.DateType()), ("last_promotion_date", T.DateType()),
    ("last_rating", S), ("projects_completed", I)]])


# ------------------------------------------------------------------ reports (batch transforms)

def salary_by_position(df: DataFrame) -> DataFrame:
    """Salary average, count, max and min per department and position, highest average first."""
    return (df.groupBy("department", "position").agg(
        F.avg("salary").alias("avg_salary"), F.count(F.lit(1)).alias("employee_count"),
        F.max("salary").alias("max_salary"), F.min("salary").alias("min_salary"))
        .orderBy(F.desc_nulls_last("avg_salary"), "department", "position"))


def remote_work(df: DataFrame) -> DataFrame:
    """Headcount, remote-eligible count and percentage per country and office, largest first."""
    return (df.groupBy("country", "office").agg(
        F.count(F.lit(1)).alias("total_employees"),
        F.count_if(F.col("remote_work_eligible")).alias("remote_eligible_count"))
        .withColumn("remote_eligible_percentage", percent(F.col("remote_eligible_count"), F.col("total_employees")))
        .orderBy(F.desc("total_employees"), "country", "office"))


def performance_by_level(df: DataFrame) -> DataFrame:
    """Record count, average projects and salary per department, level and rating."""
    return (df.groupBy("department", "experience_level", "last_rating").agg(
        F.count(F.lit(1)).alias("employee_count"), F.avg("projects_completed").alias("avg_projects_completed"),
        F.avg("salary").alias("avg_salary")).orderBy("department", "experience_level"))


def compensation_by_level(df: DataFrame) -> DataFrame:
    """Salary statistics, bonus-eligible count and average stock options per department and level."""
    return df.groupBy("department", "experience_level").agg(
        F.avg("salary").alias("avg_salary"), F.count_if(F.col("bonus_eligible")).alias("bonus_eligible_count"),
        F.avg("stock_options").alias("avg_stock_options"), F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"))


def tenure(df: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Per record: days since joining and since the last promotion, longest tenure first."""
    return (df.select("record_id", "employee_id", "department",
                      F.datediff(F.lit(as_of).cast("date"), "join_date").alias("tenure_days"),
                      F.datediff(F.lit(as_of).cast("date"), "last_promotion_date").alias("days_since_last_promotion"))
            .orderBy(F.desc_nulls_last("tenure_days"), "record_id"))


def batch_summary(df: DataFrame) -> DataFrame:
    """Record count, average salary, remote and bonus percentages; nulls, never errors, when empty."""
    n = F.count(F.lit(1))
    return df.agg(n.alias("record_count"), F.avg("salary").alias("avg_salary"),
                  percent(F.count_if(F.col("remote_work_eligible")), n).alias("remote_pct"),
                  percent(F.count_if(F.col("bonus_eligible")), n).alias("bonus_pct"))


def distinct_employees_approx(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct employees (HyperLogLog++, mergeable across tasks) and exact records per department."""
    return df.groupBy("department").agg(F.approx_count_distinct("employee_id", rsd).alias("distinct_employees"),
                                        F.count(F.lit(1)).alias("record_count"))


REPORTS = {
    "salary_by_position": salary_by_position,
    "remote_work": remote_work,
    "performance_by_level": performance_by_level,
    "compensation_by_level": compensation_by_level,
    "tenure": tenure,
    "batch_summary": batch_summary,
}


# ------------------------------------------------------------------ streaming jobs

def ingest(spark: SparkSession, source: TopicSource, sink: str, checkpoint: str,
           available_now: bool = True, processing_time: str = "10 seconds") -> StreamingQuery:
    """Decode the staff topic into the records table at ``sink``, exactly once across restarts."""
    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(decode_envelopes(batch), batch_id, sink)

    return for_each_batch(read_topic(spark, source), ["partition", "offset"], each, checkpoint, available_now,
                          processing_time)


def records(spark: SparkSession, sink: str) -> DataFrame:
    return read_sink(spark, sink, RECORDS_SCHEMA).select(*RECORD_COLUMNS)


def batch_reports(spark: SparkSession, source: TopicSource, out: str, checkpoint: str,
                  as_of: str = "2025-01-01", available_now: bool = True) -> StreamingQuery:
    """Per micro-batch: decode once (persisted), run every report, write each to ``out/<report>/``.

    A message delivered again, also in a later batch, is not reported again.
    Empty batches are skipped; a replayed batch overwrites its own folders.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        rows = decode_envelopes(batch).persist()
        try:
            if rows.isEmpty():
                return
            for name, report in REPORTS.items():
                out_df = report(rows, as_of) if name == "tenure" else report(rows)
                (out_df.withColumn("micro_batch", F.lit(batch_id)).write.mode("overwrite")
                 .parquet(f"{out}/{name}/micro_batch={batch_id}"))
        finally:
            rows.unpersist()

    return for_each_batch(read_topic(spark, source), ["partition", "offset"], each, checkpoint, available_now)


def salary_by_day(spark: SparkSession, source: TopicSource, out: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Salaries per department, position and day of arrival, kept across batches and restarts in ``out``.

    Each micro-batch writes what it adds to the pairs and days that it touches,
    so a late message still changes its day, and a batch costs the same however
    long the stream has run.  :func:`running_salary` adds them up.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        days = batch.select("partition", "offset", F.to_date("ts").alias("day"))
        rows = decode_envelopes(batch).join(days, ["partition", "offset"])
        write_batch(rows.groupBy("department", "position", "day").agg(
            F.count(F.lit(1)).alias("records"), F.count("salary").alias("paid"), F.sum("salary").alias("total")), batch_id, out)

    return for_each_batch(read_topic(spark, source), ["partition", "offset"], each, checkpoint, available_now)


def running_salary(spark: SparkSession, out: str) -> DataFrame:
    """Per department, position and day: records and mean salary of the day, and of all days up to it."""
    pair = ["department", "position"]
    days = spark.read.parquet(out).groupBy(*pair, "day").agg(*(F.sum(c).alias(c) for c in ("records", "paid", "total")))
    so_far = Window.partitionBy(*pair).orderBy("day")  # one row per day and pair
    return days.select(*pair, "day", F.col("records").alias("record_count"),
                       F.try_divide("total", "paid").alias("avg_salary"),
                       F.sum("records").over(so_far).alias("running_count"),
                       F.try_divide(F.sum("total").over(so_far), F.sum("paid").over(so_far)).alias("running_avg_salary"))


def throughput(spark: SparkSession, source: TopicSource, out: str, checkpoint: str,
               available_now: bool = True) -> StreamingQuery:
    """Running message count, mean delivery latency and first/last broker time, exact across restarts.

    Each micro-batch adds its messages to the totals of the batch before it and
    writes the sum, one row, to ``out/totals/micro_batch=<id>``.  A replayed
    batch recomputes the same row from the same inputs.
    """
    env = F.from_json(F.col("value").cast("string"), _struct(("batch_timestamp", S)))
    ts = F.col("ts").cast("timestamp")
    latency = (F.unix_millis(ts) - F.unix_millis(_millis(env["batch_timestamp"]))).cast("double")
    msgs = read_topic(spark, source).select("topic", "partition", "offset", ts.alias("ts"), latency.alias("latency_ms"))
    totals = f"{out}/totals"

    def each(batch: DataFrame, batch_id: int) -> None:
        both = batch.agg(F.count(F.lit(1)).alias("message_count"), F.sum("latency_ms").alias("latency_sum"),
                         F.count("latency_ms").alias("latency_n"), F.min("ts").alias("first_ts"),
                         F.max("ts").alias("last_ts"))
        if batch_id:
            both = both.unionByName(spark.read.parquet(f"{totals}/micro_batch={batch_id - 1}"))
        write_batch(both.agg(F.sum("message_count").alias("message_count"), F.sum("latency_sum").alias("latency_sum"),
                             F.sum("latency_n").alias("latency_n"), F.min("first_ts").alias("first_ts"),
                             F.max("last_ts").alias("last_ts")), batch_id, totals)

    return for_each_batch(msgs, ["topic", "partition", "offset"], each, checkpoint, available_now)


def throughput_result(spark: SparkSession, out: str) -> DataFrame:
    """The latest running totals with mean latency, elapsed seconds and message rate."""
    t = spark.read.parquet(f"{out}/totals").orderBy(F.desc("micro_batch")).limit(1)
    t = t.select("message_count", F.try_divide("latency_sum", "latency_n").alias("mean_latency_ms"),
                 "first_ts", "last_ts")
    elapsed = (F.unix_micros("last_ts") - F.unix_micros("first_ts")).cast("double") / F.lit(1e6)
    return t.select("message_count", "mean_latency_ms", "first_ts", "last_ts", elapsed.alias("elapsed_seconds"),
                    F.when(elapsed > 0, F.col("message_count") / elapsed).alias("messages_per_second"))


def pack_envelopes(records: DataFrame, size: int, order: str = "record_id",
                   batch_prefix: str = "batch") -> DataFrame:
    """Nest flat employee records and wrap every ``size`` of them as one JSON envelope message.

    Records are numbered by a range-partitioned sort (no single-task window),
    so each envelope collects at most ``size`` records.  The envelope holds
    ``batch_id, batch_timestamp`` (the newest record time, epoch ms),
    ``record_count`` and ``records``; :func:`decode_envelopes` reverses it.
    """
    from tessera.operators.ranking import with_global_position

    nested = records.select(
        order,
        F.struct(F.struct("record_id", F.col("timestamp").cast("string").alias("timestamp"), "version",
                          "data_center").alias("metadata"),
                 F.struct(F.col("employee_id").alias("id"), "name", "email", "phone", "department", "position",
                          "experience_level", "employment_status").alias("employee"),
                 F.struct("salary", "bonus_eligible", "stock_options").alias("compensation"),
                 F.struct("office", "timezone", "country", "remote_work_eligible").alias("location"),
                 F.struct("join_date", "last_promotion_date", "last_review_date").alias("dates"),
                 F.struct("last_rating", "rating_date", "projects_completed").alias("performance")).alias("rec"),
        F.col("timestamp").alias("_ts"))
    numbered = with_global_position(nested, [F.asc(order), F.asc("_ts")], "_pos")
    batches = numbered.groupBy(((F.col("_pos") - 1) / F.lit(size)).cast("long").alias("_b")).agg(
        F.sort_array(F.collect_list(F.struct("_pos", "rec"))).alias("_recs"), F.max("_ts").alias("_ts"))
    env = F.struct(F.concat(F.lit(batch_prefix + "-"), F.col("_b").cast("string")).alias("batch_id"),
                   F.col("_ts").alias("batch_timestamp"), F.size("_recs").alias("record_count"),
                   F.transform("_recs", lambda e: e["rec"]).alias("records"))
    return batches.select(F.col("_b").alias("offset"), F.to_json(env).alias("value"))
