"""Toxicity scores: the label model on drawn votes, accuracy on held-out documents, and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import toxicity


def test_label_model_discounts_voters_that_repeat_each_other():
    draw = np.random.default_rng(2)
    truth = draw.random(4000) < 0.3
    good = [np.where(truth, draw.random(4000) < 0.7, draw.random(4000) < 0.05) for _ in range(4)]
    noisy = draw.random(4000) < 0.3
    votes = np.stack([*good, noisy, noisy, noisy], axis=1).astype(float)
    belief = toxicity.label_model(votes, votes.mean(axis=1))
    assert ((belief > 0.5) == truth).mean() > 0.93


def test_held_out_accuracy(spark, data_root):
    tables = f"{data_root}/sf0.1"
    got = toxicity.document_toxicity(spark, tables).toPandas()
    both = got.merge(spark.read.parquet(f"{tables}/labels.parquet").toPandas(), on="doc_id")
    both = both[both.held_out]
    assert got.score.between(0, 1).all()
    assert both.predicted[both.toxic == 1].mean() > 0.75
    assert both.predicted[both.toxic == 0].mean() < 0.01


def test_odd_rows(spark):
    # made-up insults
    docs = [(i, f"you are a grumblefoot number{i}") for i in range(12)] + [(i, f"nice day number{i}") for i in range(12, 60)]
    docs += [(None, None), (61, ""), (61, ""), (62, "day " * 100_000)]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, int(i < 12)) for i in range(60)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    got = toxicity.toxicity_scores(frame, labels, F.col("doc_id") % 4 != 0).toPandas()
    assert len(got) == len(docs)
    named = got.dropna().groupby("doc_id").score.first()
    assert (named[range(12)] > 0.7).all() and (named[12:] < 0.3).all()
    assert toxicity.toxicity_scores(frame, labels.limit(0), F.lit(True)).toPandas().score.lt(0.01).all()
    assert toxicity.toxicity_scores(frame.limit(0), labels, F.lit(True)).count() == 0


def test_rare_wording_is_learned_from_many_examples(spark):
    rows = [("common " + "rarer " * (i < 12), 1) for i in range(2000)] + [("harmless", 0)] * 6000
    found = toxicity.toxic_terms(spark.createDataFrame(rows, "text string, label int"))
    assert set(toxicity.terms("rarer")) <= set(found)
