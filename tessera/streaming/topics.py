"""Topic jobs: archive, notification relay and prompt scoring, all exactly once across restarts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.models import generate
from tessera.sources.topics import TOPIC_COLUMNS, TopicSource, as_messages, read_topic, write_messages
from tessera.streaming.sinks import for_each_batch, write_batch

KEYS = ["topic", "partition", "offset"]


def archive(spark: SparkSession, source: TopicSource, sink: str, checkpoint: str,
            available_now: bool = True) -> StreamingQuery:
    """Copy messages unchanged into a searchable archive table, each (topic, partition, offset) once."""
    stream = read_topic(spark, source).select(*TOPIC_COLUMNS)

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, sink)

    return for_each_batch(stream, KEYS, each, checkpoint, available_now)


NOTIFICATION = T.StructType([T.StructField("message", T.StringType()), T.StructField("priority", T.StringType())])
_KINDS = T.MapType(T.StringType(), T.VariantType())


def _is_string(m, key: str):
    return F.schema_of_variant(F.try_element_at(m, F.lit(key))) == "STRING"


def relay_notifications(messages: DataFrame) -> DataFrame:
    """Keep messages whose JSON has string ``message`` and ``priority``; lowercase the priority, stamp them."""
    value = F.col("value").cast("string")  # brokers deliver bytes
    kinds = F.from_json(value, _KINDS)
    body = F.from_json(value, NOTIFICATION)
    ok = F.coalesce(_is_string(kinds, "message") & _is_string(kinds, "priority"), F.lit(False))
    return (messages.filter(ok).select(
        "partition", "offset", body["message"].alias("message"), F.lower(body["priority"]).alias("priority"),
        F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("timestamp")))


def notification_relay(spark: SparkSession, source: TopicSource, table: str, publish_dir: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Relay valid notifications to a table and publish each as a JSON message keyed by partition:offset."""
    stream = read_topic(spark, source)

    def each(batch: DataFrame, batch_id: int) -> None:
        keyed = write_batch(relay_notifications(batch), batch_id, table).withColumn(
            "_key", F.concat_ws(":", "partition", "offset"))
        (as_messages(keyed, "_key", ["partition", "offset", "message", "priority", "timestamp"])
         .write.mode("overwrite").json(f"{publish_dir}/micro_batch={batch_id}"))

    return for_each_batch(stream, KEYS, each, checkpoint, available_now)


def split_prompts(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(qualifying prompts, rejects with a reason): a prompt must be a non-empty JSON string."""
    value = F.col("value").cast("string")  # brokers deliver bytes
    kinds = F.from_json(value, _KINDS)
    prompt = F.from_json(value, T.StructType([T.StructField("prompt", T.StringType())]))["prompt"]
    good = F.coalesce(_is_string(kinds, "prompt") & (F.length(prompt) > 0), F.lit(False))
    reason = (F.when(kinds.isNull(), F.lit("value is not a JSON object"))
              .when(~F.coalesce(_is_string(kinds, "prompt"), F.lit(False)), F.lit("prompt is missing or not text"))
              .otherwise(F.lit("prompt is empty")))
    ok = messages.filter(good).select("partition", "offset", "ts", prompt.alias("query"))
    bad = messages.filter(~good).select("partition", "offset", "ts", value.alias("value"), reason.alias("reason"))
    return ok, bad


def prompt_scoring(spark: SparkSession, source: TopicSource, model_loader: Callable, out: str, rejects: str,
                   responses_dir: str, checkpoint: str, max_new_tokens: int = 64,
                   available_now: bool = True) -> StreamingQuery:
    """Score each prompt with the model; results, rejects and published responses are exactly once."""
    stream = read_topic(spark, source)

    def scored(prompts: DataFrame) -> DataFrame:
        res = generate(prompts, "query", model_loader, max_new_tokens)
        return res.select("partition", "offset", F.date_format("ts", "HH:mm:ss").alias("time"), "query",
                          F.col("completion").alias("response"), "error")

    def each(batch: DataFrame, batch_id: int) -> None:
        prompts, unfit = split_prompts(batch)
        write_batch(unfit, batch_id, rejects)
        keyed = write_batch(scored(prompts), batch_id, out).withColumn("_key", F.concat_ws(":", "partition", "offset"))
        (as_messages(keyed, "_key", ["time", "query", "response"])
         .write.mode("overwrite").json(f"{responses_dir}/micro_batch={batch_id}"))

    return for_each_batch(stream, KEYS, each, checkpoint, available_now)


def publish(df: DataFrame, key_col: str, sink_dir: str) -> DataFrame:
    """Publish rows as JSON messages keyed by a column to a file sink; returns the messages written."""
    msgs = as_messages(df, key_col)
    write_messages(msgs, sink_dir)
    return df.sparkSession.read.schema("key string, value string").json(sink_dir)
