"""Mixing sources to target weights.

Each source gets a share of all words.  Its repetition rate is its target over
its own size: every document is emitted floor(rate) times, and once more with
the probability of the remaining fraction, decided by a hash of the document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import rows
from tessera.operators.ranking import with_global_position
from tessera.session import materialize
from tessera.tables import load

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Per source (null is one too): ``source, size, target, rate``.

    Sources in order of their code points, null last, take the weights in
    turn and share the words of all of them.  A target stops at ``most`` times
    the source's size; the excess is shared again by weight until no target is
    above.  The common level (target per weight) rises from step to step until
    no further source reaches its limit, so only sums reach the driver.
    """
    sizes = docs.groupBy(docs["source"]).agg(F.sum(word_count(docs["text"])).alias("size"))
    placed = with_global_position(sizes, [F.col("source").asc_nulls_last()], "place")
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    placed = placed.withColumn("weight", F.get(cycle, ((F.col("place") - 1) % len(weights)).cast("int")))
    placed = materialize(placed, "source-sizes")

    limit, share, level = F.col("size") * float(most), F.col("weight"), 0.0
    while True:
        full = share * level > limit if level else F.lit(False)
        free_words, free_weight = placed.agg(
            F.sum("size") - F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(share))).first()
        risen = free_words / free_weight if free_weight else level
        if not risen or risen <= level * (1 + 1e-12):
            break
        level = risen
    target = F.least(share * level, limit)
    return placed.select("source", "size", target.alias("target"),
                         F.when(F.col("size") > 0, target / F.col("size")).otherwise(0.0).alias("rate"))


def copies(rate: Column, docs: DataFrame, seed: int = 7) -> Column:
    """How often each row of the stored table ``docs`` is emitted; the same for every run over the same files.

    Repeated rows draw by their places, so that a source of equal rows comes near its target too.
    """
    row = rows.locator(docs).getField("row")
    draw = F.pmod(F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"], row), F.lit(1 << 52)) / float(1 << 52)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def mix(docs: DataFrame) -> DataFrame:
    """``docs`` with each row repeated or left out so that its source comes near its target.

    Null texts have no words, a null source is a source of its own, repeated
    rows are decided one by one, and a source without words is left out.
    """
    docs = rows.stored(docs)
    targets = source_targets(docs)
    joined = docs.join(targets, docs["source"].eqNullSafe(targets["source"]))
    row = F.struct(*(docs[c] for c in docs.columns))
    times = copies(targets["rate"], docs)
    return joined.select(F.explode(F.array_repeat(row, times)).alias("row")).select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    docs = load(spark, tables_dir, "documents")
    targets = source_targets(docs)
    size = word_count(docs["text"])
    return (docs.join(targets, docs["source"].eqNullSafe(targets["source"]))
            .select("doc_id", size.alias("size"), targets["size"].alias("source_size"), "target",
                    (size * copies(targets["rate"], docs)).alias("taken")))
