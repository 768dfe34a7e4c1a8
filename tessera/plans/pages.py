"""Web page text jobs over ``pages`` (raw HTML)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import analysis
from tessera.tables import load


def page_text_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Strip markup, tokenise, lowercase, drop English stop words, fold accents: ``(page_id, pos, term)``."""
    return analysis.analyze_html(load(spark, root, "pages"), "page_id", "html")
