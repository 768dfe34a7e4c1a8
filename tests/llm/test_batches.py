"""How much text a Python worker is given at once."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, language_id, simhash_dedup

SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
OPERATORS = {
    "languages": language_id.drop_unidentified,
    "near copies": simhash_dedup.drop_near_copies,
    "tokens": lambda docs: byte_bpe.tokenize(docs, byte_bpe.read_ranks()),
}


@pytest.fixture
def unset(spark):
    spark.conf.unset(SETTING)
    yield
    spark.conf.unset(SETTING)


def largest_batch(spark) -> int:
    """Bytes of the largest batch while 20 MB of text pass through one worker."""
    texts = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("word "), 1000).alias("text"))
    sizes = texts.mapInArrow(lambda batches: (pa.record_batch({"size": [b.nbytes]}) for b in batches), "size long")
    return sizes.agg(F.max("size")).first()[0]


@pytest.mark.parametrize("name", OPERATORS)
def test_texts_come_a_few_megabytes_at_a_time(spark, unset, name):
    docs = spark.createDataFrame([(1, "a", "en", "some words of a text")], "doc_id long, source string, lang string, text string")
    assert OPERATORS[name](docs).count() == 1
    assert largest_batch(spark) < 5 << 20


def test_a_setting_of_the_session_stays(spark, unset):
    spark.conf.set(SETTING, "1m")
    docs = spark.createDataFrame([(1, "a", "text")], "doc_id long, source string, text string")
    byte_bpe.tokenize(docs, byte_bpe.read_ranks())
    assert largest_batch(spark) < 2 << 20
