"""Search and analytics over the shared ``documents`` and ``events`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text
from tessera.operators import aggregations as agg
from tessera.operators import search
from tessera.session import materialize
from tessera.tables import load


def _matches(spark: SparkSession, root: str, terms: list[str], *keep: str) -> DataFrame:
    """Every document's ``tokens`` with only the searched terms left in, stored for statistics and scoring."""
    tokens = search.only_terms(text.standard_tokens(F.col("text")), terms)
    return materialize(load(spark, root, "documents").select("doc_id", *keep, tokens.alias("tokens")), "document-matches")


def english_documents_top10(spark: SparkSession, root: str, query: str = "rewh orre") -> DataFrame:
    """The ten English documents most relevant to a two-word query.

    BM25 statistics cover every document (all languages) before the language
    filter; the score is rounded to 6 decimals and ties go to the smaller id.
    """
    terms = text.analyze_query(query)
    docs = _matches(spark, root, terms, "lang", "source")
    stats = search.field_stats(docs, "tokens", terms)
    scored = (docs.withColumn("score", F.round(search.bm25("tokens", terms, stats), 6))
              .filter(F.col("score").isNotNull() & (F.col("lang") == "en")))
    return search.top_k(scored, 10, "score", "doc_id", rank=None).select("doc_id", "source", "score")


ENGLISH_DOCUMENTS_TOP10_SQL = """
WITH d AS (SELECT doc_id, lang, source,
                  list_transform(regexp_extract_all(text, '[\\p{L}\\p{N}]+(?:[''’]\\p{L}+)*'), lambda x: lower(x)) AS toks
           FROM documents),
st AS (SELECT count(*) AS n, avg(len(toks)) AS avgdl FROM d WHERE len(toks) > 0),
tk AS (SELECT doc_id, len(toks) AS dl, unnest(toks) AS term FROM d),
tf AS (SELECT doc_id, dl, term, count(*) AS tf FROM tk WHERE term IN ('rewh', 'orre') GROUP BY doc_id, dl, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
s AS (SELECT doc_id, round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2
                          / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))), 6) AS score
      FROM tf JOIN df USING (term) CROSS JOIN st GROUP BY doc_id)
SELECT s.doc_id, d.source, s.score FROM s JOIN d USING (doc_id) WHERE d.lang = 'en'
ORDER BY s.score DESC, s.doc_id LIMIT 10
"""


def event_value_histogram(spark: SparkSession, root: str, interval: float = 25.0) -> DataFrame:
    """Events per value bucket of width 25, empty buckets between the lowest and highest filled in."""
    return agg.histogram(load(spark, root, "events"), "value", interval)


EVENT_VALUE_HISTOGRAM_SQL = """
WITH c AS (SELECT floor(value / 25)::BIGINT AS b, count(*) AS n FROM events WHERE value IS NOT NULL GROUP BY 1),
spine AS (SELECT unnest(range(min(b), max(b) + 1)) AS b FROM c)
SELECT (s.b * 25)::DOUBLE AS key, coalesce(c.n, 0) AS doc_count FROM spine s LEFT JOIN c ON s.b = c.b
"""


def document_phrase_search(spark: SparkSession, root: str, phrase: str = "esndha reedes") -> DataFrame:
    """Documents holding a two-word phrase (adjacent, in order), ranked by phrase BM25.

    Statistics cover all documents; returns ``(doc_id, lang, freq, score)``.
    """
    terms = text.analyze_query(phrase)
    docs = _matches(spark, root, terms, "lang")
    stats = search.field_stats(docs, "tokens", terms)
    freq = search.phrase_freq("tokens", terms)
    return (docs.select("doc_id", "lang", "tokens", freq.cast("int").alias("freq"))
            .filter(F.col("freq") >= 1)
            .select("doc_id", "lang", "freq", search.phrase_score(F.col("freq"), "tokens", terms, stats).alias("score")))


DOCUMENT_PHRASE_SEARCH_SQL = """
WITH p AS (SELECT doc_id, lang, len(toks) AS dl, unnest(toks) AS term, generate_subscripts(toks, 1) - 1 AS pos
           FROM (SELECT doc_id, lang, list_transform(regexp_extract_all(text, '[\\p{L}\\p{N}]+(?:[''’]\\p{L}+)*'),
                                                     lambda x: lower(x)) AS toks FROM documents)),
st AS (SELECT count(DISTINCT doc_id) AS n, avg(dl) AS avgdl FROM (SELECT DISTINCT doc_id, dl FROM p)),
df AS (SELECT sum(ln(1 + (st.n - d.df + 0.5) / (d.df + 0.5))) AS idf
       FROM (SELECT term, count(DISTINCT doc_id) AS df FROM p WHERE term IN ('esndha', 'reedes') GROUP BY term) d, st),
m AS (SELECT a.doc_id, any_value(a.lang) AS lang, any_value(a.dl) AS dl, count(*) AS freq FROM p a JOIN p b
      ON a.doc_id = b.doc_id AND b.pos = a.pos + 1 WHERE a.term = 'esndha' AND b.term = 'reedes' GROUP BY a.doc_id)
SELECT m.doc_id, m.lang, m.freq::INT AS freq, df.idf * freq * 2.2 / (freq + 1.2 * (0.25 + 0.75 * dl / st.avgdl)) AS score
FROM m, df, st
"""


def document_sloppy_search(spark: SparkSession, root: str, phrase: str = "esndha reedes", slop: int = 2) -> DataFrame:
    """Documents holding the phrase terms near each other (gaps and swaps up to ``slop``), ranked by closeness.

    Returns ``(doc_id, lang, sloppy_freq, score)``; statistics cover all documents.
    """
    terms = text.analyze_query(phrase)
    docs = _matches(spark, root, terms, "lang")
    stats = search.field_stats(docs, "tokens", terms)
    f = search.sloppy_freq("tokens", terms, slop)
    return (docs.select("doc_id", "lang", "tokens", f.alias("sloppy_freq"))
            .filter(F.col("sloppy_freq") > 0)
            .select("doc_id", "lang", "sloppy_freq",
                    search.phrase_score(F.col("sloppy_freq"), "tokens", terms, stats).alias("score")))


DOCUMENT_SLOPPY_SEARCH_SQL = """
WITH p AS (SELECT doc_id, lang, len(toks) AS dl, unnest(toks) AS term, generate_subscripts(toks, 1) - 1 AS pos
           FROM (SELECT doc_id, lang, list_transform(regexp_extract_all(text, '[\\p{L}\\p{N}]+(?:[''’]\\p{L}+)*'),
                                                     lambda x: lower(x)) AS toks FROM documents)),
st AS (SELECT count(DISTINCT doc_id) AS n, avg(dl) AS avgdl FROM (SELECT DISTINCT doc_id, dl FROM p)),
df AS (SELECT sum(ln(1 + (st.n - d.df + 0.5) / (d.df + 0.5))) AS idf
       FROM (SELECT term, count(DISTINCT doc_id) AS df FROM p WHERE term IN ('esndha', 'reedes') GROUP BY term) d, st),
d AS (SELECT a.doc_id, a.pos, any_value(a.lang) AS lang, any_value(a.dl) AS dl, min(abs(a.pos - (b.pos - 1))) AS dist
      FROM p a JOIN p b ON a.doc_id = b.doc_id WHERE a.term = 'esndha' AND b.term = 'reedes' GROUP BY a.doc_id, a.pos),
m AS (SELECT doc_id, any_value(lang) AS lang, any_value(dl) AS dl, sum(1.0 / (1 + dist)) AS f
      FROM d WHERE dist <= 2 GROUP BY doc_id)
SELECT m.doc_id, m.lang, m.f AS sloppy_freq, df.idf * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * dl / st.avgdl)) AS score
FROM m, df, st
"""


def document_label_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per document language: labelled documents and the shares marked quality and toxic.

    Labels are reduced per document id first (one row each), then joined to
    the documents on the id.
    """
    labels = load(spark, root, "labels").select("doc_id", "quality", "toxic")
    docs = load(spark, root, "documents").select("doc_id", "lang")
    joined = docs.join(labels, "doc_id")
    return joined.groupBy("lang").agg(
        F.count(F.lit(1)).alias("labelled"),
        F.avg(F.col("quality").cast("double")).alias("quality_share"),
        F.avg(F.col("toxic").cast("double")).alias("toxic_share"))


DOCUMENT_LABEL_RATES_SQL = """
SELECT d.lang, count(*) AS labelled, avg(l.quality::DOUBLE) AS quality_share, avg(l.toxic::DOUBLE) AS toxic_share
FROM documents d JOIN labels l USING (doc_id) GROUP BY d.lang
"""


def document_vector_top_k(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Documents nearest (cosine similarity + 1) to the embedding with the smallest id of non-zero norm."""
    emb = load(spark, root, "embeddings").filter(F.col("embedding").isNotNull() & (search.vector_norm("embedding") > 0))
    row = emb.orderBy("vec_id").select("embedding").limit(1).collect()
    q = [float(x) for x in row[0]["embedding"]] if row else []
    docs = load(spark, root, "documents").select("doc_id", "lang")
    scored = (emb.select(F.col("vec_id").alias("doc_id"), (search.cosine("embedding", q) + F.lit(1.0)).alias("score"))
              .join(docs, "doc_id"))
    return search.top_k(scored.filter(F.col("score").isNotNull()), k, "score", "doc_id").select(
        "rank", "doc_id", "lang", "score")


DOCUMENT_VECTOR_TOP_K_SQL = """
WITH q AS (SELECT embedding::DOUBLE[] AS q FROM embeddings
           WHERE embedding IS NOT NULL AND list_sum(list_transform(embedding, lambda x: x::DOUBLE * x)) > 0
           ORDER BY vec_id LIMIT 1),
s AS (SELECT e.vec_id AS doc_id, d.lang, list_cosine_similarity(e.embedding::DOUBLE[], q.q) + 1 AS score
      FROM embeddings e JOIN documents d ON d.doc_id = e.vec_id, q
      WHERE e.embedding IS NOT NULL AND list_sum(list_transform(e.embedding, lambda x: x::DOUBLE * x)) > 0)
SELECT (row_number() OVER (ORDER BY score DESC, doc_id))::INT AS rank, doc_id, lang, score
FROM s ORDER BY score DESC, doc_id LIMIT 10
"""
