"""Message topics: a Kafka topic, or a folder of Parquet files with the same columns.

Both yield ``topic, partition, offset, ts, key, value``.  The folder form
lets the same streaming jobs run where no broker is reachable; its files
are picked up in arrival order, ``max_per_trigger`` files per micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_COLUMNS = ["topic", "partition", "offset", "ts", "key", "value"]


@dataclass(frozen=True)
class TopicSource:
    path: str | None = None
    schema: T.StructType | None = None
    kafka_servers: str | None = None
    topic: str | None = None
    max_per_trigger: int | None = None
    starting: str = "earliest"


def read_topic(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Streaming DataFrame of the topic's messages, from the earliest offset by default."""
    if source.kafka_servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source.kafka_servers)
                  .option("subscribe", source.topic)
                  .option("startingOffsets", source.starting))
        if source.max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(source.max_per_trigger))
        raw = reader.load()
        return raw.select("topic", "partition", "offset", F.col("timestamp").alias("ts"),
                          F.col("key").cast("string").alias("key"), "value")
    reader = spark.readStream.schema(source.schema)
    if source.max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(source.max_per_trigger))
    df = reader.parquet(source.path)
    return df.filter(F.col("topic") == source.topic) if source.topic else df


def as_messages(df: DataFrame, key_col: str, columns: list[str] | None = None) -> DataFrame:
    """``(key, value)`` messages: the key column as text and the row as compact JSON (nulls omitted)."""
    cols = columns or df.columns
    return df.select(F.col(key_col).cast("string").alias("key"), F.to_json(F.struct(*cols)).alias("value"))


def write_messages(messages: DataFrame, sink_path: str | None = None, kafka_servers: str | None = None,
                   topic: str | None = None) -> None:
    """Publish ``(key, value)`` rows to a Kafka topic, or append them as JSON lines to a folder."""
    if kafka_servers:
        (messages.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
         .option("topic", topic).save())
    else:
        messages.write.mode("append").json(sink_path)
