"""Corpus analysis jobs: token tables, postings, synonym rules and stemming.

A token table has one row per ``(id, pos, term)``.  Positions are assigned
at tokenisation and kept through later filters, so removed stop words leave
gaps and synonyms share the position of the token they stand for.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import text
from tessera.functions.porter import stem
from tessera.operators.joins import broadcast_if_small
from tessera.session import ship_library


def token_table(df: DataFrame, id_col: str, tokens: Column) -> DataFrame:
    """Explode an analysed array into ``(id, pos, term)`` rows; null arrays give no rows."""
    return df.select(id_col, F.posexplode(tokens).alias("pos", "term")).select(
        id_col, F.col("pos").cast("int").alias("pos"), "term")


def analyze_html(df: DataFrame, id_col: str, field: str, stop_words: Sequence[str] = text.ENGLISH_STOP_WORDS,
                 fold: bool = True) -> DataFrame:
    """Markup stripping, standard tokens, positions, lowercase, stop words, ASCII folding.

    Steps run in this order; stop words are removed after lowercasing, so
    their positions stay as gaps, and folding comes last.
    """
    filters = [text.lowercase_filter(), text.stop_filter(stop_words)]
    if fold:
        filters.append(text.ascii_folding_filter())
    chain = text.analyze(F.col(field), [text.strip_html], None, filters)
    return df.select(id_col, F.inline(chain)).select(id_col, F.col("pos").cast("int").alias("pos"), "term")


def postings(df: DataFrame, id_col: str, tokens: Column) -> DataFrame:
    """Postings ``(id, term, tf, positions, doc_len, df)`` for relevance scoring.

    Document length travels with each token (no join back); document
    frequency is a per-term count joined on the term, which adaptive
    execution splits when one term is very frequent.
    """
    docs = df.select(id_col, tokens.alias("tokens")).filter(F.size("tokens") > 0)
    exploded = docs.select(id_col, F.size("tokens").alias("doc_len"),
                           F.posexplode("tokens").alias("pos", "term"))
    grouped = exploded.groupBy(id_col, "term").agg(
        F.count(F.lit(1)).cast("int").alias("tf"),
        F.sort_array(F.collect_list(F.col("pos").cast("int"))).alias("positions"),
        F.first("doc_len").cast("int").alias("doc_len"))
    dfs = grouped.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return grouped.join(dfs, "term").select(id_col, "term", "tf", "positions", "doc_len", "df")


def _trimmed(c: Column) -> Column:
    return F.btrim(c, F.lit(" \t\r\n\f\v"))


def _rule_terms(c: Column) -> Column:
    return F.transform(F.split(c, ",", -1), lambda t: F.lower(_trimmed(t)))


def synonym_rules(lines: DataFrame, line_col: str = "line", line_no_col: str = "line_no") -> DataFrame:
    """Parse synonym rule lines into ``(term, synonym, replace, line_no)`` pairs.

    ``a => b, c`` replaces (pairs a-b and a-c); ``a, b, c`` makes equivalents
    (every ordered pair, each term with itself).  ``#`` comments, blank
    lines and rules with an empty term are skipped; terms are trimmed and
    lowercased.  One row per distinct pair, with the smallest line number.
    """
    s = _trimmed(F.col(line_col))
    parts = F.split(s, "=>", -1)
    is_replace = F.size(F.col("parts")) == 2
    rules = (lines.select(F.col(line_no_col).alias("line_no"), s.alias("s"), parts.alias("parts"))
             .filter((F.col("s") != "") & ~F.col("s").startswith("#") & (F.size("parts") <= 2))
             .select("line_no",
                     (F.size("parts") == 2).alias("replace"),
                     F.when(is_replace, _rule_terms(F.col("parts")[0])).otherwise(_rule_terms(F.col("s"))).alias("lhs"),
                     F.when(is_replace, _rule_terms(F.col("parts")[1])).otherwise(_rule_terms(F.col("s"))).alias("rhs"))
             .filter(~F.exists("lhs", lambda t: t == "") & ~F.exists("rhs", lambda t: t == "")))
    pairs = rules.select("line_no", "replace", F.explode("lhs").alias("term"), "rhs").select(
        "line_no", "replace", "term", F.explode("rhs").alias("synonym"))
    return pairs.groupBy("term", "synonym").agg(F.bool_or("replace").alias("replace"),
                                                F.min("line_no").alias("line_no"))


def apply_synonyms(tokens: DataFrame, rules: DataFrame, id_col: str, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Replace or expand tokens by the rule pairs, at the token's own position.

    A token with pairs yields one token per synonym (an equivalence pairs a
    term with itself, a replace rule only with its right-hand side); tokens
    without pairs are kept.  Rules apply once.  The rule table is broadcast
    only when its row count is under the limit.
    """
    pairs = broadcast_if_small(rules.select("term", "synonym"), max_broadcast_rows)
    joined = tokens.join(pairs, "term", "left")
    return (joined.select(id_col, "pos", F.coalesce(F.col("synonym"), F.col("term")).alias("term"))
            .dropDuplicates([id_col, "pos", "term"]))


def _stem_ascii(w):
    if isinstance(w, str) and w and all("a" <= ch <= "z" for ch in w):
        return stem(w)
    return w


def _porter_udf():
    @F.pandas_udf(T.StringType())
    def porter(words: pd.Series) -> pd.Series:
        return words.map(_stem_ascii)
    return porter


def stem_tokens(tokens: DataFrame, id_col: str, stemmer: Callable | None = None) -> DataFrame:
    """Porter stems for ``(id, pos, term)`` rows; terms with characters outside a-z stay as they are.

    The stemmer runs once per distinct term (the vocabulary), not per token,
    and its result is joined back on the term.
    """
    ship_library(tokens.sparkSession)
    fn = stemmer or _porter_udf()
    vocab = tokens.select("term").distinct().withColumn("stem", fn(F.col("term")))
    joined = tokens.join(vocab, "term")
    return joined.select(id_col, "pos", F.col("stem").alias("term")).dropDuplicates([id_col, "pos", "term"])
