"""Quality scores: accuracy on documents kept from learning, and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import quality


def test_context_sums_by_hand():
    sums = quality.context_sums([np.array([3, 5, 3]), np.array([9])])
    index = np.zeros((quality.WORD_SLOTS, quality.SIZE))
    for k in range(2):
        np.add.at(index, (np.arange(quality.WORD_SLOTS), quality._PLACES[:, k]), quality._SIGNS[:, k])
    assert np.allclose(sums[3], 2 * index[5] + 2 * index[3]) and np.allclose(sums[5], 2 * index[3])
    assert not sums[9].any()


def test_held_out_accuracy(spark, sf_small):
    got = quality.document_quality(spark, sf_small).toPandas()
    labels = spark.read.parquet(f"{sf_small}/labels.parquet").toPandas()
    both = got.merge(labels, on="doc_id")
    both = both[both.held_out]
    assert len(got) == spark.read.parquet(f"{sf_small}/documents.parquet").count()
    assert got.score.between(0, 1).all()
    assert (both.predicted == both.quality).mean() > 0.95


def test_odd_rows(spark):
    docs = [(i, f"plain words number {i} here") for i in range(20)] + [(i, f"junk### {i} ###") for i in range(20, 40)]
    docs += [(None, None), (41, ""), (41, ""), (42, "long " * 100_000)]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(i, int(i < 20)) for i in range(40)] + [(None, 1), (3, None), (3, 1), (99, 0)],
                                   "doc_id long, quality int")
    got = quality.quality_scores(frame, labels, F.lit(True)).toPandas()
    assert len(got) == len(docs) and got.score.between(0, 1).all()
    named = got.dropna().groupby("doc_id").score.first()
    assert named[range(20)].mean() > 0.8 and named[range(20, 40)].mean() < 0.2
    assert quality.quality_scores(frame, labels.limit(0), F.lit(True)).toPandas().score.eq(0.5).all()
    assert quality.quality_scores(frame.limit(0), labels, F.lit(True)).count() == 0
