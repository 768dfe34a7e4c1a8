"""Exact deduplication over keyed streaming state.

A stream of text digests feeds an aggregation whose state lives on disk (the
RocksDB state store) and never expires: each digest keeps the identifier and
the place of the row that stays, and how many rows share it.  The finished
state is read back as a table.  Rows whose digest is shared are then compared
byte by byte with the text of the row that stays; texts that differ in spite
of equal digests are grouped by the text itself.

Everything runs on built-in functions.  Only digests and places pass through
the stream; texts move only for the comparison.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import rows
from tessera.llm.groups import marked, with_group
from tessera.session import materialize, scratch_path
from tessera.tables import load

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "400",
    # no disk space set aside ahead of use: each partition has a store of its own, and most are small
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else; null becomes the empty text."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


@contextmanager
def _settings(spark: SparkSession, conf: dict[str, str]):
    before = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def update_state(spark: SparkSession, digests_dir: str, state_dir: str) -> DataFrame:
    """Stream the table of ``digest, id, at`` rows in ``digests_dir`` into the keyed state; return the whole state.

    The state in ``state_dir`` survives between runs: called again after files
    were added to the table, it reads only those.  Result: one row per digest
    with ``keep`` (largest id and its place; equal ids by place) and ``n`` rows.
    """
    schema = spark.read.parquet(digests_dir).schema
    with _settings(spark, STATE_CONF):
        (spark.readStream.schema(schema).parquet(digests_dir)
         .groupBy("digest").agg(F.max(F.struct("id", "at")).alias("keep"), F.count(F.lit(1)).alias("n"))
         .writeStream.format("noop").outputMode("update").option("checkpointLocation", state_dir)
         .trigger(availableNow=True).start().awaitTermination())
        state = spark.read.format("statestore").load(state_dir)
        return materialize(state.select("key.digest", F.col("value.max").alias("keep"),
                                        F.col("value.count").alias("n")), "digest-state")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def exact_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Group rows whose texts are equal up to the case of A-Z; in each group the largest id stays.

    ``docs`` is a stored table (``rows.stored``).  Result, one row per row of
    ``docs``: ``at`` (its place), ``id``, ``digest``, ``keep`` (id and place of
    the row that stays), ``n`` (rows in the group) and ``kept``.

    Null texts count as empty, so they form a group with empty ones.  A null
    id is smaller than any other.  Repeated rows are copies of each other, and
    one of them stays.  An empty table gives an empty result.  Other columns
    are never read.
    """
    spark = docs.sparkSession
    texts = docs.select(rows.locator(docs).alias("at"), docs[id_column].alias("id"),
                        fold_ascii(docs[text_column]).alias("text"))
    texts = texts.withColumn("digest", digest(F.col("text")))
    folder = scratch_path(spark, "digests")
    texts.select("digest", "id", "at").write.parquet(folder)
    state = update_state(spark, folder, scratch_path(spark, "digest-stream"))

    shared = state.filter("n > 1").select("digest", "n")
    copies = marked(texts, shared, "digest").filter("maybe").drop("maybe")
    compared = with_group(copies, shared, "digest").groupBy("digest", "text").agg(F.count(F.lit(1)).alias("n"))
    unequal = materialize(compared.groupBy("digest").count().filter("count > 1").select("digest"), "unequal")
    grouped = with_group(spark.read.parquet(folder), state, "digest")
    if not unequal.isEmpty():
        clashing = texts.join(unequal, "digest")
        by_text = clashing.groupBy("digest", "text").agg(F.max(F.struct("id", "at")).alias("keep"),
                                                         F.count(F.lit(1)).alias("n"))
        regrouped = clashing.join(by_text, ["digest", "text"]).select("digest", "id", "at", "keep", "n")
        grouped = grouped.join(unequal, "digest", "left_anti").unionByName(regrouped)
    return grouped.withColumn("kept", F.col("at") == F.col("keep.at"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    docs = rows.stored(docs)
    return rows.without(docs, exact_groups(docs).filter("not kept").select("at"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: which one of its equal texts stays, and how many there are."""
    groups = exact_groups(load(spark, tables_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.col("keep.id").alias("keep_id"),
                         F.col("n").alias("group_size"), "kept", F.lower(F.hex("digest")).alias("text_sha256"))
