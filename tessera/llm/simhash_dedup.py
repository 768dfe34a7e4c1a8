"""Near-duplicate detection by SimHash fingerprints and BK-trees.

Distinct fingerprints go into shards such that any two within the radius meet
in at least one: of ``radius + 1`` bands of bits, such a pair agrees on one.
A shard with too many members is split again by bands of the bits that are
still free, which bounds the members of every shard, so none needs a cap.
Each shard becomes a BK-tree in the task that holds its queries, and only the
ties between a fingerprint and the first of its group leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import rows
from tessera.llm.bk_forest import Forest
from tessera.llm.components import connected
from tessera.llm.groups import with_group
from tessera.session import bound_batches, materialize, ship_library
from tessera.tables import load

SHINGLE, RADIUS = 3, 2
SHARD_SIZE = 4096
_hash = partial(xxhash.xxh64_intdigest, seed=42)


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """Majority of each bit over the hashes of all word shingles; zero for a text without words.

    Words lie between ASCII white space, with A-Z lower-cased.  A text of
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter(map(_hash, shingles), "<u8", len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """SimHash of a text column, as a signed long."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return F.arrow_udf(run, "long")(text)


def bands(mask: int, count: int) -> list[int]:
    """``mask`` joined with each of ``count`` bands of the bits outside it."""
    free = [1 << i for i in range(64) if not mask >> i & 1]
    return [mask | sum(free[i::count]) for i in range(count)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def shards(values: DataFrame, radius: int = RADIUS, most: int = SHARD_SIZE) -> DataFrame:
    """``value, mask, bits``: each fingerprint in every shard it belongs to, a shard being a mask and the bits under it.

    Fingerprints in a shard differ only in the free bits, of which each split
    leaves fewer, so at most ``2 ** free`` members remain.
    """
    done, open_ = None, values.select("value", F.lit(0).cast("long").alias("mask"))
    masks = [0]
    while masks:
        finer = {mask: bands(mask, radius + 1) for mask in masks}
        choice = F.create_map(*(F.lit(x) if isinstance(x, int) else F.array(*map(F.lit, x))
                                for mask, new in finer.items() for x in (_signed(mask), [*map(_signed, new)])))
        split = open_.select("value", F.explode(choice[F.col("mask")]).alias("mask"))
        split = split.withColumn("bits", F.col("value").bitwiseAND(F.col("mask")))
        crowded = materialize(split.groupBy("mask", "bits").count().filter(F.col("count") > most), "crowded")
        masks = [r["mask"] % (1 << 64) for r in crowded.select("mask").distinct().collect()]  # at most (radius + 1) ** step
        small = split.join(crowded, ["mask", "bits"], "left_anti") if masks else split
        done = small if done is None else done.unionByName(small)
        open_ = split.join(crowded, ["mask", "bits"], "left_semi").select("value", "mask")
    return done


def near_links(values: DataFrame, radius: int = RADIUS, most: int = SHARD_SIZE) -> DataFrame:
    """``a, b`` pairs that tie every fingerprint to those within ``radius`` bits, directly or over others."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if parts:
            shard = pa.Table.from_batches(parts)
            value, mask, bits = (shard[c].to_numpy() for c in ("value", "mask", "bits"))
            order = np.lexsort((bits, mask))
            value, mask, bits = value[order], mask[order], bits[order]
            tree = np.cumsum(np.append(0, (np.diff(mask) != 0) | (np.diff(bits) != 0)))
            group = Forest(tree, value.view(np.uint64)).groups(radius)
            tied = group != np.arange(len(group))
            yield pa.record_batch({"a": value[tied], "b": value[group[tied]]})

    return shards(values, radius, most).repartition("mask", "bits").mapInArrow(search, "a long, b long")


def near_groups(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Group rows whose fingerprints are tied by steps of at most ``radius`` bits; the smallest id represents a group.

    ``docs`` is a stored table (``rows.stored``).  Result, one row per row of
    ``docs``: ``at`` (its place), ``id``, ``value`` (fingerprint) and ``keep``
    (id and place of the row that stays).

    Null and empty texts have fingerprint zero and are grouped like others.  A
    null id stays only where a group has no other; equal ids go by place.
    Copies share a fingerprint, and only distinct ones are searched.  An empty
    table gives an empty result.  Other columns are never read.
    """
    ship_library(docs.sparkSession)
    bound_batches(docs.sparkSession)
    found = materialize(docs.select(rows.locator(docs).alias("at"), docs["doc_id"].alias("id"),
                                    fingerprint(docs["text"], shingle).alias("value")), "fingerprints")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "at"))
    values = materialize(found.groupBy("value").agg(first.alias("keep"), F.count(F.lit(1)).alias("n")), "distinct-fingerprints")
    ties = connected(near_links(values, radius=radius))
    rooted = values.join(ties, values["value"] == ties["node"], "left").select(
        "value", "keep", "n", F.coalesce("root", "value").alias("root"))
    chosen = rooted.groupBy("root").agg(F.min("keep").alias("keep"))
    classes = rooted.select("value", "n", "root").join(chosen, "root").select("value", "n", "keep")
    return with_group(found, classes, "value").select("at", "id", "value", "keep")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, all columns unchanged."""
    docs = rows.stored(docs)
    return rows.without(docs, near_groups(docs).filter("at <> keep.at").select("at"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id of its group of near duplicates."""
    groups = near_groups(load(spark, tables_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"),
                         F.col("keep.id").alias("component_id"))
