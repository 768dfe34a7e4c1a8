"""Toxicity scores by weak supervision.

Terms that labelled toxic texts use far more often than others form lexicons
(whole words) and patterns (word beginnings, which also catch other forms of a
word).  Each lexicon and each pattern group votes on a document.  A generative
label model estimates how accurate the voters are and how much they repeat
each other, which gives every document a probability of being toxic.  A linear
classifier over the single terms learns these probabilities and scores texts.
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
from tessera.llm.words import WORD, hashes, tokens
from tessera.session import ship_library
from tessera.tables import load

TRAINING_ROWS = 20_000
THRESHOLD = 0.7
FOLDS, HELD_OUT_FOLD = 3, 1
BEGINNINGS = (4, 5, 6)
TERMS = 2_000
CHANCE = 1e-3
#: Voters: so many lexicons of whole words, then so many groups of word beginnings.
LEXICONS, PATTERNS = 6, 3


def terms(text: str | None) -> np.ndarray:
    """Distinct terms of a text as 64-bit integers; the last two bits are 0 for words and 1 to 3 for their beginnings."""
    codes, starts, ends, kinds = tokens((text or "").lower())
    starts, ends = starts[kinds == WORD], ends[kinds == WORD]
    found = [hashes(codes, starts, ends) & ~np.uint64(3)]
    for kind, length in enumerate(BEGINNINGS, 1):
        longer = starts[ends - starts > length]
        found.append(hashes(codes, longer, longer + length) & ~np.uint64(3) | np.uint64(kind))
    return np.unique(np.concatenate(found)).view(np.int64)


def toxic_terms(known: DataFrame, most: int = TERMS) -> np.ndarray:
    """The ``most`` terms that set the toxic texts of ``known`` (``text, label``) apart, strongest first.

    A term counts when at least three toxic texts have it, at thirty times the
    rate of other texts, and chance would hardly give it so many: the bound on
    that probability (Chernoff's, for as many texts drawn from all) is at most
    ``CHANCE``.  Documents are counted on the executors.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = np.array(batch["label"].to_pylist()) > 0
            found = [terms(t.as_py()) for t in batch["text"]]
            for toxic in (False, True):
                part = [x for x, y in zip(found, label, strict=True) if y == toxic]
                term, n = np.unique(np.concatenate([*part, np.empty(0, np.int64)]), return_counts=True)
                yield pa.record_batch({"term": term, "toxic": n * toxic, "other": n * (not toxic)})

    size = known.agg(F.sum(F.expr("int(label > 0)")), F.sum(F.expr("int(label <= 0)"))).first()
    toxic, other = (x or 0 for x in size)
    counts = known.mapInArrow(count, "term long, toxic long, other long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    lift = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("other") + 0.5) / (other + 1))
    share = (toxic + 0.5) / (toxic + other + 1)
    n = F.col("toxic") + F.col("other")
    surprise = F.col("toxic") * F.log(F.col("toxic") / n / share) + F.when(
        F.col("other") > 0, F.col("other") * F.log(F.col("other") / n / (1 - share))).otherwise(0.0)
    top = counts.filter("toxic >= 3").withColumn("lift", lift).filter(
        (F.col("lift") > np.log(30.0)) & (surprise >= -np.log(CHANCE)))
    top = top.orderBy(F.desc(F.col("lift") * F.sqrt("toxic")), "term").limit(most).select("term").toPandas()
    return top["term"].to_numpy(np.int64)


def hits(text: str | None, lexicon: np.ndarray) -> np.ndarray:
    """Places in the sorted ``lexicon`` of the terms that a text has."""
    found = terms(text)
    if not len(lexicon) or not len(found):
        return np.empty(0, np.int64)
    at = np.minimum(np.searchsorted(lexicon, found), len(lexicon) - 1)
    return at[lexicon[at] == found]


def voter(lexicon: np.ndarray) -> np.ndarray:
    """Which voter each term belongs to."""
    spread = (lexicon >> 2) & 0xFFFF
    return np.where(lexicon & 3 == 0, spread % LEXICONS, LEXICONS + spread % PATTERNS)


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Probability of being toxic for each row of 0/1 ``votes``, by expectation maximisation from ``start``.

    The model holds each voter's rate of firing on toxic and on other texts.
    Voters that fire together beyond what the label explains count less, in
    proportion to their remaining correlations.
    """
    belief = np.clip(start.astype(float), 0.05, 0.95)
    for _ in range(rounds):
        odds = np.log(belief.mean() / (1 - belief.mean()))
        rates = [(votes.T @ b + 0.1) / (b.sum() + 1) for b in (belief, 1 - belief)]
        rest = votes - np.outer(belief, rates[0]) - np.outer(1 - belief, rates[1])
        spread = np.sqrt((rest ** 2).mean(axis=0)) + 0.02  # voters that the label explains fully have no ties left
        ties = np.clip(rest.T @ rest / len(rest) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(ties, 1)
        fired, silent = np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))
        odds = odds + (votes * fired + (1 - votes) * silent) @ (1 / ties.sum(axis=0))
        belief = np.clip(1 / (1 + np.exp(-np.clip(odds, -30, 30))), 1e-6, 1 - 1e-6)
    return belief


@dataclass
class Classifier:
    """A weight for each term of the sorted ``lexicon``, and a bias."""

    lexicon: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[hits(text, self.lexicon)].sum() + self.bias, -30, 30))))


def fit(lexicon: np.ndarray, found: list[np.ndarray], labels: np.ndarray, steps: int = 1500) -> Classifier:
    """Train on the terms ``found`` in each text; ``labels`` only start the label model."""
    row = np.repeat(np.arange(len(found)), [len(x) for x in found])
    term = np.concatenate([*found, np.empty(0, np.int64)]).astype(np.int64)
    votes = np.zeros((len(found), LEXICONS + PATTERNS))
    votes[row, voter(lexicon)[term]] = 1
    belief = label_model(votes, labels)
    # Adam on the logistic loss, with a small penalty on large weights
    params, first, second = (np.zeros(len(lexicon) + 1) for _ in range(3))
    for step in range(1, steps + 1):
        odds = np.bincount(row, params[term], len(found)) + params[-1]
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - belief
        grad = np.append(np.bincount(term, error[row], len(lexicon)), error.sum()) / len(found)
        grad[:-1] += 1e-5 * params[:-1]
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad ** 2
        params -= 0.03 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return Classifier(lexicon, params[:-1], float(params[-1]))


def learn(known: DataFrame) -> Classifier:
    """Learn from labelled texts (``text, label``), whose number the caller bounds; without any, every score is 0."""
    lexicon = np.sort(toxic_terms(known))
    find = F.pandas_udf(lambda texts: texts.map(lambda t: hits(t, lexicon).tolist()), "array<int>")
    rows = known.select(find("text").alias("hits"), "label").toPandas()
    if not (rows["label"] > 0).any():
        return Classifier(lexicon[:0], np.zeros(0), -30.0)
    return fit(lexicon, [np.array(x, np.int64) for x in rows["hits"]], (rows["label"] > 0).to_numpy())


def score(text: Column, model: Classifier) -> Column:
    """Probability that a text is toxic; null texts score as empty ones."""
    return F.pandas_udf(lambda texts: texts.map(model.score).astype(float), "double")(text)


def toxicity_scores(docs: DataFrame, labels: DataFrame, allowed: Column, most: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id, score`` of every row of ``docs``, learned from at most ``most`` labelled rows that are ``allowed``."""
    ship_library(docs.sparkSession)
    model = learn(labelled_sample(docs, labels, "toxic", allowed, most))
    return docs.select(docs["doc_id"], score(docs["text"], model).alias("score"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    out = held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD)
    scores = toxicity_scores(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"), ~out)
    return scores.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
