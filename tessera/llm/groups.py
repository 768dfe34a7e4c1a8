"""Joining rows to their groups when one group may hold a large share of all rows, and most rows are in none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 64
#: A group is large if it holds more than one in so many rows, so there are fewer large groups than this.
ONE_IN = 1000
#: Size of the filter for rows whose key may be in a table: so many words of 64 bits.
FILTER_WORDS = 1 << 19


def marked(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` with a column ``maybe``, which is false where ``key`` is surely not among those of ``keys``.

    One bit per key is set in a broadcast table of at most ``FILTER_WORDS``
    rows, however many keys there are.  So rows without a partner can be told
    apart before a join moves them; the more keys, the fewer are.
    """
    word, bit = F.pmod(F.xxhash64(key), F.lit(FILTER_WORDS)), F.pmod(F.xxhash64(key, F.lit(1)), F.lit(64)).cast("int")
    slots = keys.select(word.alias("filter_word"), bit.alias("filter_bit"))
    slots = slots.groupBy("filter_word").agg(F.bit_or(F.expr("shiftleft(1L, filter_bit)")).alias("filter_bits"))
    found = rows.withColumn("filter_word", word).join(F.broadcast(slots), "filter_word", "left")
    maybe = F.coalesce(F.getbit("filter_bits", bit) == 1, F.lit(False))
    return found.withColumn("maybe", maybe).drop("filter_word", "filter_bits")


def with_group(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` (with a place ``at``) to ``groups`` (one row per ``key``, with its number of rows ``n``).

    The rows of a large group are spread over many tasks by their place.  Only
    the keys of large groups are broadcast, which are fewer than ``ONE_IN``.
    """
    total = groups.agg(F.sum("n")).first()[0] or 0
    large = F.col("n") > total / ONE_IN
    busy = groups.filter(large).select(key, F.lit(True).alias("busy"))
    part = F.when(F.col("busy"), F.pmod(F.xxhash64("at"), F.lit(PARTS))).otherwise(0).cast("int")
    spread = rows.join(F.broadcast(busy), key, "left").withColumn("part", part).drop("busy")
    parts = F.when(large, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    return spread.join(groups.withColumn("part", F.explode(parts)), [key, "part"]).drop("part")
