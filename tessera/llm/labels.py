"""Labelled documents for learning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, allowed: Column, most: int) -> DataFrame:
    """``text, label`` of at most ``most`` labelled documents whose ``doc_id`` is ``allowed``, chosen by a hash of the id.

    Rows without an id or a label are left out; of repeated labels of one
    document the largest counts.  The bound also holds for what is broadcast.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & allowed)
    known = known.groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
