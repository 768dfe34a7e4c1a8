"""Document fingerprints by consistent weighted sampling.

A text is a bag of weighted terms: pairs of neighbouring words and how often
each occurs.  For every sample, each term draws gamma-distributed values that
depend on the term's 64-bit hash alone, and the
term with the least draw for its weight is taken together with a quantised
weight.  Two texts take the same sample with a probability equal to their
generalised Jaccard similarity (the sum of the smaller weights over the sum of
the larger ones).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import mixed, token_hashes
from tessera.session import ship_library
from tessera.tables import load

SAMPLES = 64
PART = 1 << 16  # draws made at a time, which bounds memory for long texts and fits caches
_U64 = np.uint64


def _draws(terms: np.ndarray, samples: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each term and sample: a gamma value, the logarithm of another, and a uniform shift, all from the term's hash."""
    factors = mixed(np.arange(1, samples + 1, dtype=_U64)) | _U64(1)
    bits = terms[:, None] * factors
    bits ^= bits >> _U64(32)
    bits *= _U64(0xD6E8FEB86659FD93)
    bits ^= bits >> _U64(32)
    more = bits * _U64(0x9E3779B97F4A7C15)
    more ^= more >> _U64(29)
    more *= _U64(0xBF58476D1CE4E5B9)

    def uniform(source: np.ndarray, skip: int, size: int) -> np.ndarray:
        part = (source >> _U64(64 - skip - size)) & _U64((1 << size) - 1)
        return (part.astype(np.float32) + np.float32(0.5)) * np.float32(2.0 ** -size)

    # the sum of two exponential values has the gamma distribution of shape two
    step = -np.log(uniform(more, 0, 20) * uniform(more, 20, 20))
    cost = np.log(-np.log(uniform(bits, 0, 23) * uniform(bits, 23, 23)))
    return step, cost, uniform(more, 40, 20)


def weighted_terms(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the text's word pairs and their counts; the last word pairs with the text's end."""
    words = token_hashes((text or "").lower())
    pairs = mixed(words * _U64(3) + np.append(words[1:], _U64(0))[:len(words)])
    return np.unique(pairs, return_counts=True)


def signature(text: str | None, samples: int = SAMPLES) -> np.ndarray:
    """One 16-bit value per sample; all zero for a text without words."""
    terms, counts = weighted_terms(text)
    if not len(terms):
        return np.zeros(samples, np.uint16)
    least = np.full(samples, np.inf, np.float32)
    taken = np.zeros(samples, np.uint64)
    every = np.arange(samples)
    block = max(1, PART // samples)
    for part in range(0, len(terms), block):
        term, count = terms[part:part + block], counts[part:part + block]
        step, cost, shift = _draws(term, samples)
        level = np.zeros(step.shape, np.float32)
        more = np.flatnonzero(count > 1)  # most terms occur once
        level[more] = np.floor(np.log(count[more]).astype(np.float32)[:, None] / step[more] + shift[more])
        value = cost - step * (level - shift + np.float32(1))
        at = value.argmin(axis=0)
        better = value[at, every] < least
        least = np.where(better, value[at, every], least)
        sample = mixed(term[at] + mixed(level[at, every].astype(np.int64).astype(_U64)))
        taken = np.where(better, sample, taken)
    return (taken % _U64(65535) + _U64(1)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal samples: the estimated similarity of two texts."""
    return float((a == b).mean())


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the beginning of ``following``."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def with_following(docs: DataFrame, blocks: int) -> DataFrame:
    """``doc_id, text, block, last`` sorted by block and falling id, so that each row's successor comes right after it.

    Ids are cut into blocks at their quantiles.  The first document of a block
    also ends the block before it (``last``), and the very first one ends the
    very last block, so every task has all successors of its own documents.
    Null ids come after all others; equal ids are ordered by text.  Only one id
    per block reaches the driver.
    """
    place = F.coalesce(docs["doc_id"], F.lit(-(1 << 63)))
    shares = [i / blocks for i in range(1, blocks)]
    cuts = sorted(set(docs.agg(F.percentile_approx(place, shares or [0.5], 10_000)).first()[0] or []))
    block = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut >= place)) if cuts else F.lit(0)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place.alias("place"), block.alias("block"))
    heads = sorted((r.block, r.head) for r in texts.groupBy("block").agg(F.max("place").alias("head")).collect())
    before = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads)}
    once = F.struct("block", F.lit(False).alias("last"))
    uses = F.array(once)
    if before:
        also = F.create_map(*(F.lit(x) for pair in before.items() for x in pair))[F.col("place")]
        again = F.struct(also.alias("block"), F.lit(True).alias("last"))
        uses = F.when(also.isNotNull(), F.array(once, again)).otherwise(uses)
    spread = texts.select("doc_id", "text", "place", F.explode(uses).alias("use")).select(
        "doc_id", "text", "place", "use.*")
    return (spread.repartitionById(blocks, "block")
            .sortWithinPartitions("block", "last", F.desc("place"), "text").select("doc_id", "text", "block", "last"))


def compare_with_following(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Fingerprint every text and compare it with an edited version of itself and with the next text by falling id.

    Null texts count as empty, and texts without words share one fingerprint.
    A single document is its own successor.
    """
    ship_library(docs.sparkSession)
    spark = docs.sparkSession

    def hex_of(sig: np.ndarray) -> str:
        return sig.astype(">u2").tobytes().hex()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the row whose successor comes next
        for batch in batches:
            out = []
            for doc_id, text, block, last in zip(*(batch[c] for c in ("doc_id", "text", "block", "last")), strict=True):
                text, block, last = text.as_py(), block.as_py(), last.as_py()
                sig = signature(text, samples)
                if held and held[2] == block and not held[4]:
                    changed = edited(held[1], text)
                    changed_sig = signature(changed, samples)
                    out.append((held[0], len(held[1]), hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(),
                                hex_of(held[3]), hex_of(changed_sig), likeness(held[3], changed_sig), likeness(held[3], sig)))
                held = doc_id.as_py(), text, block, sig, last
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)] if out
                                  else [pa.array([], t) for t in types], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return with_following(docs, blocks).mapInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they and the next document are."""
    return compare_with_following(load(spark, tables_dir, "documents").select("doc_id", "text"))
