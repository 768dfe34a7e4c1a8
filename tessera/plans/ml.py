"""Dataset preparation, prediction and model scoring jobs.

Jobs that need a model or a tokenizer take a zero-argument loader; it runs
at most once per Python worker.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import models
from tessera.plans.feedback import parse_feedback
from tessera.plans.reviews import accepted_reviews
from tessera.tables import load


def predict_label(spark: SparkSession, root: str) -> DataFrame:
    """Highest-scoring class among the first ten embedding values, and its name."""
    idx, name = models.predict_label("embedding", 10)
    return load(spark, root, "embeddings").select("vec_id", idx.alias("predicted"), name.alias("predicted_name"))


PREDICT_LABEL_SQL = """
SELECT vec_id,
  CASE WHEN len(embedding) >= 10 THEN (list_position(embedding[1:10], list_max(embedding[1:10])) - 1)::INT END
    AS predicted,
  CASE WHEN len(embedding) >= 10
       THEN 'class_' || (list_position(embedding[1:10], list_max(embedding[1:10])) - 1)::VARCHAR END
    AS predicted_name
FROM embeddings
"""


def label_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of embeddings whose predicted class equals their label."""
    idx, _ = models.predict_label("embedding", 10)
    return models.accuracy(load(spark, root, "embeddings").select(idx.alias("predicted"), "label"),
                           "predicted", "label")


LABEL_ACCURACY_SQL = """
WITH p AS (SELECT label, CASE WHEN len(embedding) >= 10
                             THEN list_position(embedding[1:10], list_max(embedding[1:10])) - 1 END AS predicted
           FROM embeddings)
SELECT count(*) FILTER (WHERE label IS NOT NULL AND predicted IS NOT NULL) AS n,
       count(*) FILTER (WHERE label IS NOT NULL AND predicted IS NOT NULL AND predicted = label) AS correct,
       CASE WHEN n > 0 THEN correct / n END AS accuracy
FROM p
"""


def classify_text(spark: SparkSession, root: str, model_loader: Callable) -> DataFrame:
    """Sentiment labels with scores, best first, for every accepted review with content."""
    reviews = accepted_reviews(spark, root).filter(F.col("content").isNotNull()).select("review_id", "content")
    return models.classify(reviews, "content", model_loader).select("review_id", "labels", "top_label")


def generate_completion(spark: SparkSession, root: str, model_loader: Callable) -> DataFrame:
    """One completion (at most 64 new tokens) per user turn; of repeated turns the smallest text counts."""
    turns = (load(spark, root, "conversations").filter(F.col("role") == "user")
             .groupBy("conv_id", "turn").agg(F.min("text").alias("text")))
    return models.generate(turns, "text", model_loader, 64).select("conv_id", "turn", "completion", "error")


def chat_reply(spark: SparkSession, root: str, model_loader: Callable) -> DataFrame:
    """Assistant reply to each usable feedback query sent as a one-message chat."""
    fb = parse_feedback(load(spark, root, "feedback_log")).filter(~F.col("is_junk")).select("entry_no", "query")
    return models.chat_reply(fb, "query", model_loader).select("entry_no", "messages", "reply")


def prepare_lm_dataset(spark: SparkSession, root: str, tokenizer_loader: Callable, end_id: int,
                       max_length: int = 128) -> DataFrame:
    """Fixed-length language-model examples from recipe descriptions."""
    r = load(spark, root, "recipes").filter(F.col("description").isNotNull()).select("recipe_id", "description")
    return models.lm_examples(r, "description", tokenizer_loader, end_id, max_length).select(
        "recipe_id", "input_ids", "attention_mask", "labels")
