"""Exactly-once tables from topic streams.

A topic can hold redelivered copies of a message, and a micro-batch can be
replayed after a failure.  Message keys therefore pass through a stateful
deduplication first: its state lies on disk, never expires and is versioned
with the checkpoint, so a replayed batch holds the same messages again, and a
batch costs the same however many came before it.  Each batch then overwrites
its own ``micro_batch=<id>`` folder, so a replay adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "micro_batch"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The committed rows of a sink (without the batch column); empty when nothing was written."""
    try:
        return spark.read.parquet(path).drop(BATCH_COL)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def for_each_batch(stream: DataFrame, keys: Sequence[str], each: Callable[[DataFrame, int], None], checkpoint: str,
                   available_now: bool = True, processing_time: str = "10 seconds") -> StreamingQuery:
    """Call ``each(batch, batch_id)`` with the messages whose ``keys`` no earlier message had."""
    spark = stream.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        held = batch.persist()  # several outputs of one batch read the state once
        try:
            each(held, batch_id)
        finally:
            held.unpersist()

    writer = stream.dropDuplicates(list(keys)).writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    before = spark.conf.get(STATE_PROVIDER)
    spark.conf.set(STATE_PROVIDER, ON_DISK)  # a query keeps the settings that it starts with
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_PROVIDER, before)


def write_batch(rows: DataFrame, batch_id: int, sink: str) -> DataFrame:
    """Write the rows of one micro-batch to its own folder of the sink and return them read back."""
    folder = f"{sink}/{BATCH_COL}={batch_id}"
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
