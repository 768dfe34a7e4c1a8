"""Connected components of a graph that may be too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a, b`` of integers); the root is the smallest node.

    Links are rewired in turns: each node ties its larger neighbours to the
    smallest one it knows, then its smaller ones.  Every component ends as a
    star around its smallest node.  A turn never makes more links than there
    were, and is written before the next begins.
    """
    links, before = materialize(links.filter("a <> b").distinct(), "links"), None
    while True:
        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()  # now every link leads down: a > b
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b")
        links = materialize(smaller.unionByName(least.withColumnRenamed("least", "b")).distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
