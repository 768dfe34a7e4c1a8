"""Ranked search over analysed text fields and dense vectors.

Scoring is split in two steps, as a search engine does:

1. gather statistics for the field and the query terms - document count,
   average length and per-term document frequency - in one aggregate scan
   (one number per query term reaches the driver);
2. score every document with a Column expression over its own token array.

Step 2 is map-only: no shuffle and no join, however many documents there
are, and scores of several fields or clauses of the same row combine as
plain expressions.  BM25 uses ``k1 = 1.2`` and ``b = 0.75``:

    idf   = ln(1 + (N - df + 0.5) / (df + 0.5))
    score = sum over distinct query terms of idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl))
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import as_col
from tessera.functions.text import STANDARD_TOKEN
from tessera.session import ship_library

K1 = 1.2
B = 0.75


@dataclass(frozen=True)
class FieldStats:
    """Corpus statistics of one analysed field: N, average length and document frequencies."""

    n_docs: int
    avgdl: float
    doc_freq: dict[str, int] = field(default_factory=dict)

    def idf(self, term: str) -> float:
        d = self.doc_freq.get(term, 0)
        return math.log(1.0 + (self.n_docs - d + 0.5) / (d + 0.5))


def only_terms(tokens, terms: Sequence[str]) -> Column:
    """The tokens with all but ``terms`` blanked to null.

    Lengths and positions stay, so scores do not change, while a stored column
    takes little more room than its matches.
    """
    wanted = sorted(set(terms))
    return F.transform(as_col(tokens), lambda t: F.when(t.isin(*wanted), t))


def matches_any(tokens, terms: Sequence[str]) -> Column:
    return F.coalesce(F.arrays_overlap(as_col(tokens), _lit_array(sorted(set(terms)))), F.lit(False))


def field_stats(docs: DataFrame, tokens, terms: Sequence[str]) -> FieldStats:
    """Statistics over every document with at least one token, before any filter.

    One pass: each document counts once for every query term that it holds and
    once for itself.  One row per term reaches the driver.
    """
    t = as_col(tokens)
    terms = sorted(set(terms))
    wanted = _lit_array(terms)
    itself = F.array(F.lit(None).cast("string"))
    held = F.array_distinct(F.filter(t, lambda x: F.array_contains(wanted, x)))
    counts = (docs.filter(F.size(t) > 0).select(F.size(t).alias("n"), F.explode(F.concat(itself, held)).alias("term"))
              .groupBy("term").agg(F.count(F.lit(1)).alias("docs"), F.avg("n").alias("avgdl")).collect())
    found = {r["term"]: r for r in counts}
    whole = found.get(None)
    return FieldStats(whole["docs"] if whole else 0, whole["avgdl"] if whole else 0.0,
                      {term: found[term]["docs"] if term in found else 0 for term in terms})


def _lit_array(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")


def _norm(tokens: Column, stats: FieldStats, k1: float, b: float) -> Column:
    dl = F.size(tokens).cast("double")
    return F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * dl / F.lit(stats.avgdl if stats.avgdl else 1.0))


def saturate(freq: Column, norm: Column, k1: float = K1) -> Column:
    return freq * F.lit(k1 + 1.0) / (freq + norm)


def bm25(tokens, terms: Sequence[str], stats: FieldStats, operator: str = "or",
         k1: float = K1, b: float = B) -> Column:
    """BM25 score of a document for the query terms; null when the document does not match.

    With ``operator='and'`` every distinct query term must occur.
    """
    t = as_col(tokens)
    qterms = sorted(set(terms))
    present = [q for q in qterms if stats.doc_freq.get(q, 0) > 0]
    if not present or (operator == "and" and len(present) < len(qterms)):
        return F.lit(None).cast("double")
    idf = F.create_map(*[x for q in present for x in (F.lit(q), F.lit(stats.idf(q)))])
    q_arr = _lit_array(present)
    matched = F.filter(t, lambda x: F.array_contains(q_arr, x))
    norm = _norm(t, stats, k1, b)
    score = F.aggregate(
        F.array_distinct(matched), F.lit(0.0),
        lambda acc, term: acc + F.try_element_at(idf, term) * saturate(
            F.size(F.filter(matched, lambda y: y == term)).cast("double"), norm, k1))
    need = len(present) if operator == "and" else 1
    return F.when(F.size(F.array_distinct(matched)) >= F.lit(need), score)


def phrase_freq(tokens, phrase: Sequence[str]) -> Column:
    """Number of positions where the phrase terms occur adjacent and in order."""
    t = as_col(tokens)
    n = len(phrase)
    starts = F.sequence(F.lit(0), F.size(t) - F.lit(n))

    def hit(p: Column) -> Column:
        return _all([F.get(t, p + F.lit(j)) == F.lit(w) for j, w in enumerate(phrase)])

    return F.when(F.size(t) >= F.lit(n), F.size(F.filter(starts, hit))).otherwise(F.lit(0))


def _all(conds: Sequence[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def positions_of(tokens, term: str) -> Column:
    t = as_col(tokens)
    idx = F.sequence(F.lit(0), F.greatest(F.size(t) - F.lit(1), F.lit(0)))
    return F.filter(idx, lambda i: F.get(t, i) == F.lit(term))


def sloppy_freq(tokens, phrase: Sequence[str], slop: int) -> Column:
    """Sum over occurrences of the first term of ``1 / (1 + distance)`` for distances <= slop.

    Term j's positions are lowered by j, so an exact phrase has all of its
    terms at one place.  The distance of an occurrence is the smallest spread
    (max - min) of any choice of one place per term that includes it.

    The best choice begins at one of the places, and takes from there the next
    place of every term.  Only places within the slop can matter, so the work
    per occurrence is bounded by it.
    """
    t = as_col(tokens)
    firsts = positions_of(t, phrase[0])

    def lowered(j: int) -> Column:
        return F.transform(positions_of(t, phrase[j]), lambda q: q - F.lit(j))

    others = [lowered(j) for j in range(1, len(phrase))]

    def distance(p: Column) -> Column:
        near = [F.filter(qs, lambda q: F.abs(q - p) <= F.lit(slop)) for qs in others]
        if len(near) == 1:
            return F.array_min(F.transform(near[0], lambda q: F.abs(q - p)))
        before = [F.filter(qs, lambda q: q <= p) for qs in near]

        def spread(low: Column) -> Column:
            following = [F.array_min(F.filter(qs, lambda q: q >= low)) for qs in near]
            complete = _all([q.isNotNull() for q in following])
            return F.when(complete, F.greatest(p, *following) - low)

        return F.array_min(F.transform(F.concat(F.array(p), *before), spread))

    dists = F.transform(firsts, distance)
    return F.aggregate(dists, F.lit(0.0), lambda acc, d: acc + F.coalesce(
        F.when(d <= F.lit(slop), F.lit(1.0) / (F.lit(1.0) + d)), F.lit(0.0)))


def phrase_score(freq: Column, tokens, phrase: Sequence[str], stats: FieldStats,
                 k1: float = K1, b: float = B) -> Column:
    """BM25 with the phrase frequency as tf and the summed idf of the phrase terms."""
    idf = sum(stats.idf(w) for w in set(phrase))
    return F.lit(idf) * saturate(freq.cast("double"), _norm(as_col(tokens), stats, k1, b), k1)


def highlight(text_col, terms: Sequence[str], pre: str = "<em>", post: str = "</em>") -> Column:
    """Wrap every whole standard token whose lowercase form is a query term; keep everything else."""
    alts = "|".join(_java_quote(t) for t in sorted(set(terms), key=lambda s: (-len(s), s)))
    pattern = (r"(?iu)(?<![\p{L}\p{N}])(?<![\p{L}\p{N}]['’])(" + alts + r")(?![\p{L}\p{N}])(?!['’]\p{L})")
    return F.regexp_replace(as_col(text_col), pattern, pre.replace("$", r"\$") + "$1" + post.replace("$", r"\$"))


def highlight_words(text_col, words, pre: str = "<em>", post: str = "</em>") -> Column:
    """Wrap every standard token whose lowercase form is in the array ``words``; all other characters stay.

    The text is taken apart into its tokens and what lies between them, so a
    token is marked where it stands, in its original spelling.
    """
    t = as_col(text_col)
    tokens, between = F.regexp_extract_all(t, F.lit(STANDARD_TOKEN), F.lit(0)), F.split(t, STANDARD_TOKEN, -1)
    marked = F.transform(tokens, lambda w: F.when(F.array_contains(as_col(words), F.lower(w)), F.concat(
        F.lit(pre), w, F.lit(post))).otherwise(w))
    pieces = F.zip_with(between, marked, lambda gap, word: F.concat(gap, F.coalesce(word, F.lit(""))))
    return F.array_join(pieces, "")


def _java_quote(s: str) -> str:
    return r"\Q" + s.replace(r"\E", r"\E\\E\Q") + r"\E"


def matching_elements(df: DataFrame, field: str, relevance: Callable[[Column], Column]) -> DataFrame:
    """Rows with matching elements in an array of objects, with their ``match_count`` and mean ``score``.

    ``relevance`` scores one element, null if it doesn't match.
    """
    scores = F.filter(F.transform(as_col(field), relevance), lambda s: s.isNotNull())
    total = F.aggregate("_scores", F.lit(0.0), lambda acc, s: acc + s)
    return (df.withColumn("_scores", scores).filter(F.size("_scores") > 0)
            .withColumns({"match_count": F.size("_scores"), "score": total / F.size("_scores")}).drop("_scores"))


def top_k(hits: DataFrame, k: int, score: str = "score", id_col: str = "id",
          rank: str | None = "rank", offset: int = 0) -> DataFrame:
    """Best ``k`` rows after skipping ``offset``, by score descending then id.

    Spark plans ``orderBy().limit()`` as a per-task top-k followed by a merge
    of at most ``offset + k`` rows per task; the rank window then runs over
    those few rows only.
    """
    order = [F.desc_nulls_last(score), F.asc(id_col)]
    top = hits.orderBy(*order).limit(offset + k)
    if rank is None and offset == 0:
        return top
    ranked = top.withColumn(rank or "_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.filter(F.col(rank or "_rank") > F.lit(offset)).drop(*([] if rank else ["_rank"]))


# ---------------------------------------------------------------- fuzzy terms

def fuzzy_edits(term: str, fuzziness) -> int:
    """Allowed edits: ``'auto'`` gives 0 up to 2 characters, 1 up to 5, else 2."""
    if fuzziness == "auto":
        n = len(term)
        return 0 if n <= 2 else (1 if n <= 5 else 2)
    return int(fuzziness)


def osa_distance(a: str, b: str, transpositions: bool = True) -> int:
    """Optimal string alignment distance: insertions, deletions, substitutions, adjacent swaps."""
    la, lb = len(a), len(b)
    prev2, prev = None, list(range(lb + 1))
    for i in range(1, la + 1):
        cur = [i] + [0] * lb
        for j in range(1, lb + 1):
            cost = 0 if a[i - 1] == b[j - 1] else 1
            cur[j] = min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + cost)
            if transpositions and i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                cur[j] = min(cur[j], prev2[j - 2] + 1)
        prev2, prev = prev, cur
    return prev[lb]


def fuzzy_candidates(vocabulary: DataFrame, queries: Sequence[str], fuzziness="auto",
                     transpositions: bool = True, max_expansions: int | None = None) -> DataFrame:
    """Vocabulary terms within the allowed edits of each query term: ``(query, term, distance)``.

    A length filter and Spark's ``levenshtein`` with a threshold (a swap costs
    it at most 2) prune candidates inside the JVM; only survivors are checked
    with the exact distance in an Arrow-batched UDF.  With ``max_expansions``
    the nearest terms per query term are kept (distance, then term).
    """
    ship_library(vocabulary.sparkSession)
    term = F.col("term")
    pieces = []
    for q in dict.fromkeys(queries):
        k = fuzzy_edits(q, fuzziness)
        near = vocabulary.filter((F.abs(F.length(term) - F.lit(len(q))) <= F.lit(k))
                                 & (F.levenshtein(term, F.lit(q), 2 * k) >= 0))
        pieces.append(near.select(F.lit(q).alias("query"), term, F.lit(k).alias("max_edits")))
    if not pieces:
        return vocabulary.sparkSession.createDataFrame([], "query string, term string, distance int")
    cands = pieces[0]
    for p in pieces[1:]:
        cands = cands.unionByName(p)

    @F.pandas_udf("int")
    def dist(qs: pd.Series, ts: pd.Series) -> pd.Series:
        return pd.Series([osa_distance(q, t, transpositions) for q, t in zip(qs, ts)], dtype="int32")

    scored = (cands.withColumn("distance", dist(F.col("query"), term))
              .filter(F.col("distance") <= F.col("max_edits")).drop("max_edits"))
    if max_expansions is None:
        return scored
    w = Window.partitionBy("query").orderBy(F.asc("distance"), F.asc("term"))
    return scored.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= max_expansions).drop("_r")


def bm25_expanded(tokens, expansions: dict[str, list[str]], stats: FieldStats,
                  k1: float = K1, b: float = B) -> Column:
    """BM25 where each query term is matched by any of its expansion terms.

    Per query term, the contribution is the largest among the expansions the
    document holds; the score sums over query terms and is null without a match.
    """
    t = as_col(tokens)
    all_terms = sorted({e for es in expansions.values() for e in es if stats.doc_freq.get(e, 0) > 0})
    if not all_terms:
        return F.lit(None).cast("double")
    idf = F.create_map(*[x for e in all_terms for x in (F.lit(e), F.lit(stats.idf(e)))])
    matched = F.filter(t, lambda x: F.array_contains(_lit_array(all_terms), x))
    distinct = F.array_distinct(matched)
    norm = _norm(t, stats, k1, b)
    parts = []
    for q, es in expansions.items():
        es = [e for e in es if e in all_terms]
        if not es:
            continue
        mine = F.filter(distinct, lambda x: F.array_contains(_lit_array(es), x))
        contrib = F.transform(mine, lambda term: F.try_element_at(idf, term) * saturate(
            F.size(F.filter(matched, lambda y: y == term)).cast("double"), norm, k1))
        parts.append(F.coalesce(F.array_max(contrib), F.lit(0.0)))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return F.when(F.size(matched) > 0, total)


# ---------------------------------------------------------------- vectors

def vector_norm(v) -> Column:
    c = as_col(v)
    return F.sqrt(F.aggregate(c, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def cosine(v, query: Sequence[float]) -> Column:
    """Cosine similarity in double precision; null for a null or zero-norm vector."""
    c = as_col(v)
    q = F.array(*[F.lit(float(x)) for x in query])
    qn = math.sqrt(sum(float(x) * float(x) for x in query))
    dot = F.aggregate(F.zip_with(c, q, lambda a, b: a.cast("double") * b), F.lit(0.0), lambda acc, x: acc + x)
    n = vector_norm(c)
    return F.when(c.isNotNull() & (n > 0) & F.lit(qn > 0), dot / (n * F.lit(qn if qn else 1.0)))


def dis_max(scores: Sequence[Column], tie_breaker: float = 0.0) -> Column:
    """Best clause score plus ``tie_breaker`` times the other matching clauses; null when none match."""
    arr = F.filter(F.array(*[s.cast("double") for s in scores]), lambda x: x.isNotNull())
    best = F.array_max(arr)
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(arr) > 0, best + F.lit(tie_breaker) * (total - best))


def analyze_string(spark, query: str, char_filters: Sequence = (), tokenizer=None,
                   token_filters: Sequence = ()) -> list[str]:
    """Terms of a query string under an analyzer chain, run by the same Spark code as the field."""
    from tessera.functions import text as tx

    chain = tx.analyze(F.lit(query), char_filters, tokenizer, token_filters)
    row = spark.range(1).select(chain.alias("a")).first()
    return [e["term"] for e in row["a"]]


def match_with_analyzer(docs: DataFrame, tokens, query: str, char_filters: Sequence = (), tokenizer=None,
                        token_filters: Sequence = (), operator: str = "or") -> Column:
    """BM25 of the query analysed with a chosen analyzer (not necessarily the field's own)."""
    terms = analyze_string(docs.sparkSession, query, char_filters, tokenizer, token_filters)
    stats = field_stats(docs, tokens, terms)
    return bm25(tokens, terms, stats, operator)
