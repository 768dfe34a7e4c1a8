"""A stored word index that stays current and answers ranked searches.

The index is a table of segments.  The first holds the entries of every
document; each refresh adds one with the new entries of the documents that
changed and never touches earlier files.  An entry counts as long as no later
segment names its document.  A log names the complete segments, so a refresh
that fails half-way has no effect.

Entries lie sorted by field and term, so a search reads those of its own terms
and no text.  Document lengths are kept apart, one row per document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.search import B, K1, FieldStats, saturate
from tessera.sources.versions import committed, publish


def _write_segment(docs: DataFrame, fields: Mapping[str, Callable[[str], Column]], folder: str, changed: DataFrame | None = None) -> str:
    """Entries and lengths of ``docs`` as a new segment; ``changed`` names all ids that it replaces, deleted ones included."""
    spark = docs.sparkSession
    words = F.array(*(F.struct(F.lit(name).alias("field"), analyse(name).alias("tokens")) for name, analyse in fields.items()))
    texts = docs.select("id", F.inline(F.filter(words, lambda f: F.size(f["tokens"]) > 0)))
    entries = (texts.select("id", "field", F.size("tokens").alias("field_len"), F.explode("tokens").alias("term"))
               .groupBy("id", "field", "term").agg(F.count(F.lit(1)).cast("int").alias("tf"), F.first("field_len").alias("field_len")))
    lengths = docs.select("id", F.map_from_entries(F.transform(words, lambda f: F.struct(
        f["field"], F.greatest(F.size(f["tokens"]), F.lit(0))))).alias("lengths"))
    if changed is not None:
        lengths = changed.select("id").distinct().join(lengths, "id", "left")

    def write(path: str) -> None:
        order = ["field", "term", "id"]
        entries.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(f"{path}/entries")
        lengths.write.parquet(f"{path}/documents")

    return publish(spark, folder, write)


def create_index(docs: DataFrame, fields: Mapping[str, Callable[[str], Column]], folder: str) -> None:
    """Index all ``docs`` (with a column ``id``); ``fields`` gives each field's analyzer, which makes
    a token array of a column."""
    _write_segment(docs, fields, folder)


def refresh_index(docs: DataFrame, changed: DataFrame, fields: Mapping[str, Callable[[str], Column]], folder: str) -> None:
    """Bring the index up to date with the table ``docs``, of which the ids in ``changed`` were added, changed or deleted."""
    _write_segment(docs.join(changed.select("id").distinct(), "id", "left_semi"), fields, folder, changed)


def _segments(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Rows of all complete segments, each with the segment's name."""
    found = sorted(r.version for r in committed(spark, folder).collect())  # one per refresh
    read = [spark.read.parquet(f"{folder}/{name}/{table}").withColumn("segment", F.lit(name)) for name in found]
    rows = read[0]
    for more in read[1:]:
        rows = rows.unionByName(more)
    return rows


def _still_valid(rows: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose document no later segment replaces."""
    documents = _segments(spark, folder, "documents")
    first = committed(spark, folder).agg(F.min("version")).first()[0]
    latest = documents.filter(F.col("segment") > first).groupBy("id").agg(F.max("segment").alias("latest"))
    kept = rows.join(latest, "id", "left").filter(F.col("latest").isNull() | (F.col("segment") == F.col("latest")))
    return kept.drop("latest", "segment")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Current entries: ``id, field, term, tf, field_len``."""
    return _still_valid(_segments(spark, folder, "entries"), spark, folder)


def search_index(spark: SparkSession, folder: str, field: str, terms: Sequence[str], operator: str = "or") -> DataFrame:
    """``id, score`` of the documents whose field holds any (``and``: every) term, scored by BM25 from the index alone."""
    terms = sorted(set(terms))
    entries = _segments(spark, folder, "entries").filter((F.col("field") == field) & F.col("term").isin(terms))
    hits = _still_valid(entries, spark, folder)
    length = F.col("lengths")[field]
    documents = _still_valid(_segments(spark, folder, "documents"), spark, folder).filter(length > 0)
    n_docs, avgdl = documents.agg(F.count(F.lit(1)), F.avg(length)).first()
    stats = FieldStats(n_docs, avgdl or 1.0, {r.term: r["count"] for r in hits.groupBy("term").count().collect()})
    idf = F.create_map(*(F.lit(x) for term in terms for x in (term, stats.idf(term)))) if terms else F.lit(None)
    norm = F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col("field_len") / F.lit(stats.avgdl))
    scored = hits.select("id", (idf[F.col("term")] * saturate(F.col("tf").cast("double"), norm)).alias("part"))
    found = scored.groupBy("id").agg(F.sum("part").alias("score"), F.count(F.lit(1)).alias("terms"))
    return found.filter(F.col("terms") >= (len(terms) if operator == "and" else 1)).select("id", "score")
