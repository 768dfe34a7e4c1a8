"""Quality classifier over random-indexing word vectors.

Every word has a sparse random index vector.  A word's own vector is the sum
of the index vectors of its neighbours over the whole corpus, so words used
alike get similar vectors.  A document is pooled from the vectors of its words
(mean, spread, and mean step from word to word) and scored by a small network,
whose probabilities are calibrated by a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.labels import labelled_sample
from tessera.llm.language_id import held_out
from tessera.llm.words import token_hashes
from tessera.session import ship_library
from tessera.tables import load

WORD_SLOTS, SIZE, WINDOW = 1 << 14, 48, 2
TRAINING_ROWS = 20_000
THRESHOLD = 0.3
_BLOCKS = 64
_draw = np.random.default_rng(11)
#: Two non-zero places of each word slot's index vector, with their signs.
_PLACES = _draw.integers(0, SIZE, (WORD_SLOTS, 2))
_SIGNS = _draw.choice([-1.0, 1.0], (WORD_SLOTS, 2))


def slots(text: str | None) -> np.ndarray:
    """Word slots of a text, case and symbols kept apart."""
    return (token_hashes(text or "") % np.uint64(WORD_SLOTS)).astype(np.int64)


def context_sums(texts: list[np.ndarray]) -> np.ndarray:
    """For each word slot, the summed index vectors of its neighbours within the window."""
    gap = np.full(WINDOW, -1)
    row = np.concatenate([x for t in texts for x in (t, gap)]) if texts else gap
    sums = np.zeros(WORD_SLOTS * SIZE)
    for step in range(1, WINDOW + 1):
        for word, other in ((row[:-step], row[step:]), (row[step:], row[:-step])):
            both = (word >= 0) & (other >= 0)
            word, other = word[both], other[both]
            for k in range(2):
                sums += np.bincount(word * SIZE + _PLACES[other, k], _SIGNS[other, k], WORD_SLOTS * SIZE)
    return sums.reshape(WORD_SLOTS, SIZE)


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit word vectors from every row of ``texts``.

    Each task adds up its own rows; the sums meet in blocks of word slots.
    The result has a fixed size (3 MB), whatever the corpus.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held, words = np.zeros((WORD_SLOTS, SIZE)), [], 0
        for batch in batches:
            for text in batch["text"]:
                held.append(slots(text.as_py()))
                words += len(held[-1])
                if words > 500_000:
                    total += context_sums(held)
                    held, words = [], 0
        yield packed(total + context_sums(held))

    def packed(sums: np.ndarray) -> pa.RecordBatch:
        parts = np.split(sums.astype(np.float32), _BLOCKS)
        return pa.record_batch({"block": pa.array(range(_BLOCKS), pa.int32()), "sums": [p.tobytes() for p in parts]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, sums in zip(batch["block"].to_pylist(), batch["sums"].to_pylist(), strict=True):
                found[block] = found.get(block, 0.0) + np.frombuffer(sums, np.float32).astype(np.float64)
        yield pa.record_batch({"block": pa.array(list(found), pa.int32()),
                               "sums": pa.array([x.astype(np.float32).tobytes() for x in found.values()], pa.binary())})

    schema = "block int, sums binary"
    blocks = texts.select("text").mapInArrow(gather, schema).repartition("block").mapInArrow(add, schema).collect()
    sums = np.zeros((_BLOCKS, WORD_SLOTS // _BLOCKS * SIZE), np.float32)
    for block, part in blocks:
        sums[block] = np.frombuffer(part, np.float32)
    vectors = sums.reshape(WORD_SLOTS, SIZE)
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
    return vectors.astype(np.float32)


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """Mean, spread and mean absolute step of the word vectors; zeros for a text without words."""
    found = vectors[slots(text)]
    if not len(found):
        return np.zeros(3 * SIZE, np.float32)
    steps = np.abs(np.diff(found, axis=0)).mean(axis=0) if len(found) > 1 else np.zeros(SIZE, np.float32)
    return np.concatenate((found.mean(axis=0), found.std(axis=0), steps))


@dataclass
class Network:
    """Two layers over standardised features; ``temperature`` divides the output before the logistic function."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def margin(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((features - self.centre) / self.scale @ w1 + b1) @ w2 + b2

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(features) / self.temperature, -30, 30)))


def train(features: np.ndarray, labels: np.ndarray, hidden: int = 24, epochs: int = 40, seed: int = 3) -> Network:
    """Fit by Adam on four fifths of the rows; the rest sets the temperature."""
    draw = np.random.default_rng(seed)
    order = draw.permutation(len(labels))
    cut = max(1, len(labels) * 4 // 5)
    fit, rest = order[:cut], order[cut:]
    net = Network(features[fit].mean(axis=0), features[fit].std(axis=0) + 1e-3,
                  [draw.normal(0, features.shape[1] ** -0.5, (features.shape[1], hidden)), np.zeros(hidden),
                   draw.normal(0, hidden ** -0.5, hidden), np.zeros(1)])
    scaled = (features - net.centre) / net.scale
    first, second = ([np.zeros_like(p) for p in net.layers] for _ in range(2))
    step = 0
    for _ in range(max(epochs, 2000 * 64 // max(len(fit), 1))):
        for part in np.array_split(draw.permutation(fit), max(1, len(fit) // 64)):
            x, y = scaled[part], labels[part]
            inner = np.tanh(x @ net.layers[0] + net.layers[1])
            error = (1 / (1 + np.exp(-np.clip(inner @ net.layers[2] + net.layers[3], -30, 30))) - y) / len(part)
            back = np.outer(error, net.layers[2]) * (1 - inner ** 2)
            step += 1
            for i, grad in enumerate((x.T @ back, back.sum(axis=0), inner.T @ error, error.sum(keepdims=True))):
                grad = grad + 1e-4 * net.layers[i]
                first[i] = 0.9 * first[i] + 0.1 * grad
                second[i] = 0.999 * second[i] + 0.001 * grad ** 2
                net.layers[i] -= 2e-3 * first[i] / (1 - 0.9 ** step) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    if len(rest):
        margin, y = net.margin(features[rest]), labels[rest]
        losses = {t: np.logaddexp(0, np.where(y > 0, -margin, margin) / t).mean() for t in np.geomspace(0.5, 8, 40)}
        net.temperature = min(losses, key=losses.get)
    return net


def score(text: Column, vectors: np.ndarray, net: Network | None) -> Column:
    """Probability of good quality; 0.5 for every text when there were no labels to learn from."""
    def run(texts: pd.Series) -> pd.Series:
        if net is None:
            return pd.Series(0.5, texts.index)
        return pd.Series(net.probability(np.array([pooled(t, vectors) for t in texts]).reshape(len(texts), -1)))

    return F.pandas_udf(run, "double")(text)


def quality_scores(docs: DataFrame, labels: DataFrame, allowed: Column, most: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id, score`` of every row of ``docs``.

    Word vectors come from all texts; labels from at most ``most`` rows whose
    ``doc_id`` is ``allowed``.  Null texts count as empty and get the score
    that the network gives a text without words.
    """
    ship_library(docs.sparkSession)
    vectors = word_vectors(docs)
    pool = F.pandas_udf(lambda texts: texts.map(lambda t: pooled(t, vectors).tolist()), "array<float>")
    known = labelled_sample(docs, labels, "quality", allowed, most).select(pool("text").alias("x"), "label").toPandas()
    net = train(np.stack(known["x"]).astype(np.float64), known["label"].to_numpy(float)) if len(known) else None
    return docs.select(docs["doc_id"], score(docs["text"], vectors, net).alias("score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are not held out."""
    out = held_out(F.col("doc_id"))
    scores = quality_scores(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"), ~out)
    return scores.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
