"""Prepare a table of documents for language-model training, from raw rows to packed tokens.

Each stage reads what the one before it wrote.  Given a folder, a run keeps its
results there, and a later run continues after the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import byte_bpe, exact_dedup, language_id, mixing, simhash_dedup
from tessera.session import scratch_path
from tessera.sources.versions import current, publish
from tessera.tables import load


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in no known language go, null and empty texts among them; missing language labels are filled in.

    Repeated rows are decided alike, and an empty table stays empty.
    """
    return language_id.drop_unidentified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each group of equal texts stays, also of repeated rows; null and empty texts are equal."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each group of near duplicates stays; texts without words are near each other."""
    return simhash_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents are repeated or left out until each source has its share of words; a null source is one too."""
    return mixing.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token ids of every document that is left, with its language; a null text has none."""
    return byte_bpe.tokenize(docs, byte_bpe.read_ranks(), ("doc_id", "source", "lang"))


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table; the result has ``doc_id, source, lang, tokens``.

    Stages whose results lie in ``folder`` are not run again.
    """
    folder = folder or scratch_path(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        place = f"{folder}/{name.replace(' ', '-')}"
        done = current(spark, place) or publish(spark, place, stage(spark, docs, sf_dir).write.parquet)
        docs = spark.read.parquet(done)
    return docs
