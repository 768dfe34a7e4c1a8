"""Recipe search: analysis, postings, BM25, phrases, fuzzy terms, highlighting, vectors, facets.

Every ranked query works in two passes over ``recipes``: one aggregate for
field statistics, then a map-only scoring pass.  Clauses on several fields
of the same recipe combine as expressions on that row, so no query here
joins score tables.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import text
from tessera.functions.predicates import definitely, flattened_match, nested_match
from tessera.operators import analysis, search
from tessera.operators.projections import select_source
from tessera.session import materialize, scratch_path
from tessera.tables import load


def recipes(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "recipes")


def _field_tokens(field: str, fold: bool = False) -> Column:
    tokens = text.standard_tokens(F.col(field))
    return text.ascii_fold(tokens) if fold else tokens


def _analysed(spark: SparkSession, root: str, terms: list[str], *fields: str, fold: bool = False,
              keep: tuple[str, ...] = ()) -> DataFrame:
    """What a search for ``terms`` needs of every recipe: ``<field>_tokens`` with only those terms left in.

    Statistics and scoring read this small table, so texts are tokenised once
    and never copied; the columns ``keep`` are held for matching recipes only.
    """
    docs = recipes(spark, root).select("recipe_id", *keep, *(_field_tokens(f, fold).alias(f"{f}_tokens") for f in fields))
    matching = reduce(or_, (search.matches_any(f"{f}_tokens", terms) for f in fields))
    return materialize(docs.select("recipe_id", *(F.when(matching, F.col(c)).alias(c) for c in keep),
                                   *(search.only_terms(f"{f}_tokens", terms).alias(f"{f}_tokens") for f in fields)),
                       "recipe-matches")


def _ranked(spark: SparkSession, root: str, field: str, query: str, operator: str = "or",
            keep: tuple[str, ...] = ()) -> DataFrame:
    terms = text.analyze_query(query)
    docs = _analysed(spark, root, terms, field, keep=keep)
    stats = search.field_stats(docs, f"{field}_tokens", terms)
    score = search.bm25(f"{field}_tokens", terms, stats, operator)
    return docs.withColumn("score", score).filter(F.col("score").isNotNull())


# ------------------------------------------------------------------ reference SQL building blocks

_TOK = "list_transform(regexp_extract_all(FIELD, '[\\p{L}\\p{N}]+(?:[''’]\\p{L}+)*'), lambda x: lower(x))"
_TOK_FOLDED = ("list_transform(regexp_extract_all(FIELD, '[\\p{L}\\p{N}]+(?:[''’]\\p{L}+)*'), "
               "lambda x: strip_accents(lower(x)))")


def _bm25_sql(field: str, terms: list[str], operator: str = "or", name: str = "score", folded: bool = False) -> str:
    tok = (_TOK_FOLDED if folded else _TOK).replace("FIELD", field)
    q = ", ".join("'" + t + "'" for t in dict.fromkeys(terms))
    need = f"WHERE nt = {len(set(terms))}" if operator == "and" else ""
    return f"""(WITH d AS (SELECT recipe_id, {tok} AS toks FROM recipes),
st AS (SELECT count(*) AS n, avg(len(toks)) AS avgdl FROM d WHERE len(toks) > 0),
tk AS (SELECT recipe_id, len(toks) AS dl, unnest(toks) AS term FROM d),
tf AS (SELECT recipe_id, dl, term, count(*) AS tf FROM tk WHERE term IN ({q}) GROUP BY recipe_id, dl, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
s AS (SELECT recipe_id, sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2
                           / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS {name}, count(*) AS nt
      FROM tf JOIN df USING (term) CROSS JOIN st GROUP BY recipe_id)
SELECT recipe_id, {name} FROM s {need})"""


_POSITIONS = """(SELECT recipe_id, len(toks) AS dl, unnest(toks) AS term, generate_subscripts(toks, 1) - 1 AS pos
  FROM (SELECT recipe_id, """ + _TOK.replace("FIELD", "description") + """ AS toks FROM recipes))"""

_IDF_PAIR = """(SELECT sum(ln(1 + (st.n - df.df + 0.5) / (df.df + 0.5))) AS idf, any_value(st.avgdl) AS avgdl
  FROM (SELECT term, count(DISTINCT recipe_id) AS df FROM POS WHERE term IN ('spicy', 'sauce') GROUP BY term) df,
       (SELECT count(DISTINCT recipe_id) AS n, avg(dl) AS avgdl FROM (SELECT DISTINCT recipe_id, dl FROM POS)) st)"""
_IDF_PAIR = _IDF_PAIR.replace("POS", _POSITIONS)


# ------------------------------------------------------------------ ranked text queries

def bm25_match(spark: SparkSession, root: str) -> DataFrame:
    """Recipes ranked by BM25 of their description for 'spicy garlic sauce' (any term)."""
    return _ranked(spark, root, "description", "spicy garlic sauce").select("recipe_id", "score")


BM25_MATCH_SQL = _bm25_sql("description", ["spicy", "garlic", "sauce"])


def bm25_match_all(spark: SparkSession, root: str) -> DataFrame:
    """Recipes whose description holds every term of 'Spicy GARLIC sauce', ranked by BM25."""
    return _ranked(spark, root, "description", "Spicy GARLIC sauce", "and").select("recipe_id", "score")


BM25_MATCH_ALL_SQL = _bm25_sql("description", ["spicy", "garlic", "sauce"], "and")


def multi_field_search(spark: SparkSession, root: str) -> DataFrame:
    """'lemon pasta' over title (boost 2) and description; the best field decides."""
    terms = text.analyze_query("lemon pasta")
    docs = _analysed(spark, root, terms, "title", "description")
    ts = search.field_stats(docs, "title_tokens", terms)
    ds = search.field_stats(docs, "description_tokens", terms)
    score = F.greatest(F.lit(2.0) * search.bm25("title_tokens", terms, ts), search.bm25("description_tokens", terms, ds))
    return docs.select("recipe_id", score.alias("score")).filter(F.col("score").isNotNull())


MULTI_FIELD_SEARCH_SQL = f"""
SELECT recipe_id, greatest(coalesce(2 * t.score, 0), coalesce(d.score, 0)) AS score
FROM {_bm25_sql("title", ["lemon", "pasta"])} t FULL OUTER JOIN {_bm25_sql("description", ["lemon", "pasta"])} d
USING (recipe_id)
"""


def tie_break_search(spark: SparkSession, root: str) -> DataFrame:
    """'lemon pasta' over title and description: the better field counts fully, the other one by 0.3."""
    terms = text.analyze_query("lemon pasta")
    docs = _analysed(spark, root, terms, "title", "description")
    fields = [search.bm25(f, terms, search.field_stats(docs, f, terms)) for f in ("title_tokens", "description_tokens")]
    return docs.select("recipe_id", search.dis_max(fields, 0.3).alias("score")).filter(F.col("score").isNotNull())


TIE_BREAK_SEARCH_SQL = f"""
SELECT recipe_id, greatest(coalesce(t.score, 0), coalesce(d.score, 0))
                  + 0.3 * least(coalesce(t.score, 0), coalesce(d.score, 0)) AS score
FROM {_bm25_sql("title", ["lemon", "pasta"])} t FULL OUTER JOIN {_bm25_sql("description", ["lemon", "pasta"])} d
USING (recipe_id)
"""


def stopword_free_search(spark: SparkSession, root: str) -> DataFrame:
    """Descriptions ranked for 'The sauce with GARLIC', whose stop words the query's own analyzer removes."""
    chain = [text.lowercase_filter(), text.stop_filter()]
    terms = search.analyze_string(spark, "The sauce with GARLIC", token_filters=chain)
    docs = _analysed(spark, root, terms, "description")
    score = search.bm25("description_tokens", terms, search.field_stats(docs, "description_tokens", terms))
    return docs.select("recipe_id", score.alias("score")).filter(F.col("score").isNotNull())


STOPWORD_FREE_SEARCH_SQL = _bm25_sql("description", ["sauce", "garlic"])


def phrase_search(spark: SparkSession, root: str) -> DataFrame:
    """Recipes whose description holds 'spicy sauce' as adjacent terms, ranked by phrase BM25."""
    phrase = text.analyze_query("spicy sauce")
    docs = _analysed(spark, root, phrase, "description")
    stats = search.field_stats(docs, "description_tokens", phrase)
    freq = search.phrase_freq("description_tokens", phrase)
    return (docs.select("recipe_id", "description_tokens", freq.cast("int").alias("freq"))
            .filter(F.col("freq") >= 1)
            .select("recipe_id", "freq",
                    search.phrase_score(F.col("freq"), "description_tokens", phrase, stats).alias("score")))


PHRASE_SEARCH_SQL = f"""
WITH p AS {_POSITIONS},
m AS (SELECT a.recipe_id, any_value(a.dl) AS dl, count(*) AS freq FROM p a JOIN p b
      ON a.recipe_id = b.recipe_id AND b.pos = a.pos + 1 WHERE a.term = 'spicy' AND b.term = 'sauce'
      GROUP BY a.recipe_id)
SELECT recipe_id, freq::INT AS freq,
       i.idf * freq * 2.2 / (freq + 1.2 * (0.25 + 0.75 * dl / i.avgdl)) AS score
FROM m, {_IDF_PAIR} i
"""


def _sloppy(spark: SparkSession, root: str, query: str, slop: int) -> DataFrame:
    phrase = text.analyze_query(query)
    docs = _analysed(spark, root, phrase, "description")
    stats = search.field_stats(docs, "description_tokens", phrase)
    f = search.sloppy_freq("description_tokens", phrase, slop)
    return (docs.select("recipe_id", "description_tokens", f.alias("sloppy_freq"))
            .filter(F.col("sloppy_freq") > 0)
            .select("recipe_id", "sloppy_freq",
                    search.phrase_score(F.col("sloppy_freq"), "description_tokens", phrase, stats).alias("score")))


def sloppy_phrase_search(spark: SparkSession, root: str, slop: int = 2) -> DataFrame:
    """Recipes holding 'spicy sauce' within a slop of 2 (gaps and swaps), ranked by closeness."""
    return _sloppy(spark, root, "spicy sauce", slop)


SLOPPY_PHRASE_SEARCH_SQL = f"""
WITH p AS {_POSITIONS},
d AS (SELECT a.recipe_id, a.pos, any_value(a.dl) AS dl, min(abs(a.pos - (b.pos - 1))) AS dist
      FROM p a JOIN p b ON a.recipe_id = b.recipe_id WHERE a.term = 'spicy' AND b.term = 'sauce'
      GROUP BY a.recipe_id, a.pos),
m AS (SELECT recipe_id, any_value(dl) AS dl, sum(1.0 / (1 + dist)) AS f FROM d WHERE dist <= 2 GROUP BY recipe_id)
SELECT recipe_id, f AS sloppy_freq, i.idf * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * dl / i.avgdl)) AS score
FROM m, {_IDF_PAIR} i
"""


def proximity_boosted_search(spark: SparkSession, root: str) -> DataFrame:
    """Any-term match for 'spicy sauce' plus the sloppy-phrase score (slop 2) when terms are close."""
    phrase = text.analyze_query("spicy sauce")
    docs = _analysed(spark, root, phrase, "description")
    stats = search.field_stats(docs, "description_tokens", phrase)
    base = search.bm25("description_tokens", phrase, stats)
    f = search.sloppy_freq("description_tokens", phrase, 2)
    prox = F.when(f > 0, search.phrase_score(f, "description_tokens", phrase, stats)).otherwise(F.lit(0.0))
    return docs.select("recipe_id", (base + prox).alias("score")).filter(F.col("score").isNotNull())


PROXIMITY_BOOSTED_SEARCH_SQL = f"""
SELECT b.recipe_id, b.score + coalesce(s.score, 0) AS score
FROM {_bm25_sql("description", ["spicy", "sauce"])} b
LEFT JOIN ({SLOPPY_PHRASE_SEARCH_SQL}) s USING (recipe_id)
"""


def bool_scored_search(spark: SparkSession, root: str) -> DataFrame:
    """must: description ~ 'garlic'; filter: time <= 60; must_not: a 'tofu' ingredient; should: title ~ 'quick'."""
    must_terms, should_terms = text.analyze_query("garlic"), text.analyze_query("quick")
    docs = _analysed(spark, root, must_terms + should_terms, "title", "description",
                     keep=("preparation_time_minutes", "ingredients"))
    ms = search.field_stats(docs, "description_tokens", must_terms)
    ss = search.field_stats(docs, "title_tokens", should_terms)
    must = search.bm25("description_tokens", must_terms, ms)
    should = search.bm25("title_tokens", should_terms, ss)
    keep = (must.isNotNull() & definitely(F.col("preparation_time_minutes") <= 60)
            & ~nested_match("ingredients", lambda i: i["name"] == "tofu"))
    return docs.filter(keep).select("recipe_id", (must + F.coalesce(should, F.lit(0.0))).alias("score"))


BOOL_SCORED_SEARCH_SQL = f"""
SELECT m.recipe_id, m.score + coalesce(s.score, 0) AS score
FROM {_bm25_sql("description", ["garlic"])} m
JOIN recipes r USING (recipe_id)
LEFT JOIN {_bm25_sql("title", ["quick"])} s USING (recipe_id)
WHERE r.preparation_time_minutes <= 60
  AND NOT coalesce(len(list_filter(r.ingredients, lambda i: i.name = 'tofu')) > 0, false)
"""


def boosting_search(spark: SparkSession, root: str) -> DataFrame:
    """description ~ 'pasta'; recipes whose title holds 'spicy' keep half their score."""
    terms = text.analyze_query("pasta")
    docs = _analysed(spark, root, [*terms, "spicy"], "title", "description")
    stats = search.field_stats(docs, "description_tokens", terms)
    pos = search.bm25("description_tokens", terms, stats)
    neg = definitely(F.array_contains("title_tokens", "spicy"))
    return (docs.select("recipe_id", F.when(neg, pos * F.lit(0.5)).otherwise(pos).alias("score"))
            .filter(F.col("score").isNotNull()))


BOOSTING_SEARCH_SQL = f"""
SELECT p.recipe_id, CASE WHEN coalesce(list_contains({_TOK.replace("FIELD", "r.title")}, 'spicy'), false)
                         THEN p.score * 0.5 ELSE p.score END AS score
FROM {_bm25_sql("description", ["pasta"])} p JOIN recipes r USING (recipe_id)
"""


def folded_title_search(spark: SparkSession, root: str) -> DataFrame:
    """'Creme brulee JALAPENO' over titles analysed with lowercase and ASCII folding."""
    terms = text.analyze_query("Creme brulee JALAPENO", fold=True)
    docs = _analysed(spark, root, terms, "title", fold=True)
    stats = search.field_stats(docs, "title_tokens", terms)
    return (docs.select("recipe_id", search.bm25("title_tokens", terms, stats).alias("score"))
            .filter(F.col("score").isNotNull()))


FOLDED_TITLE_SEARCH_SQL = _bm25_sql("title", ["creme", "brulee", "jalapeno"], folded=True)


def fuzzy_match_search(spark: SparkSession, root: str) -> DataFrame:
    """'garlik sauze crmee' with automatic fuzziness: each term also matches its 50 nearest vocabulary terms."""
    terms = list(dict.fromkeys(text.analyze_query("garlik sauze crmee")))
    vocab = recipes(spark, root).select(F.explode(_field_tokens("description")).alias("term")).distinct()
    cands = search.fuzzy_candidates(vocab, terms, "auto", True, max_expansions=50)
    # at most 50 expansions per query term reach the driver
    expansions: dict[str, list[str]] = {q: [] for q in terms}
    for r in cands.collect():
        expansions[r["query"]].append(r["term"])
    found = [e for es in expansions.values() for e in es]
    docs = _analysed(spark, root, found, "description")
    stats = search.field_stats(docs, "description_tokens", found)
    score = search.bm25_expanded("description_tokens", expansions, stats)
    return docs.select("recipe_id", score.alias("score")).filter(F.col("score").isNotNull())


def fuzzy_term_search(spark: SparkSession, root: str) -> DataFrame:
    """Title terms within one edit (swaps cost one) of 'crsipy' and of 'CRISPY', the value taken as given."""
    tokens = recipes(spark, root).select("recipe_id", F.explode(_field_tokens("title")).alias("term"))
    vocab = tokens.select("term").distinct()
    cands = search.fuzzy_candidates(vocab, ["crsipy", "CRISPY"], 1, True).select(
        F.col("query").alias("value"), "term")
    hits = tokens.join(cands, "term")
    return hits.groupBy("value", "recipe_id").agg(F.sort_array(F.collect_set("term")).alias("matched_terms"))


def highlight_hits(spark: SparkSession, root: str) -> DataFrame:
    """Top ten hits for 'spicy garlic sauce' with matching description words wrapped in <em> tags."""
    terms = text.analyze_query("spicy garlic sauce")
    hits = _ranked(spark, root, "description", "spicy garlic sauce", keep=("description",)).select(
        "recipe_id", "score", "description")
    top = search.top_k(hits, 10, "score", "recipe_id", rank=None)
    return top.select("recipe_id", "score", search.highlight("description", terms).alias("highlighted"))


def paged_search(spark: SparkSession, root: str) -> DataFrame:
    """Hits 21-30 of the 'garlic' ranking, with their rank in the full order and title."""
    hits = _ranked(spark, root, "description", "garlic", keep=("title",)).select("recipe_id", "title", "score")
    return search.top_k(hits, 10, "score", "recipe_id", rank="rank", offset=20).select(
        "rank", "recipe_id", "title", "score")


PAGED_SEARCH_SQL = f"""
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY s.score DESC, s.recipe_id))::INT AS rank, s.recipe_id, r.title, s.score
  FROM {_bm25_sql("description", ["garlic"])} s JOIN recipes r USING (recipe_id))
WHERE rank > 20 AND rank <= 30
"""


def recipe_search_facets(spark: SparkSession, root: str) -> DataFrame:
    """Facet counts of ingredient names and units over the 'garlic' hits, top ten values per facet."""
    hits = _ranked(spark, root, "description", "garlic", keep=("ingredients",))
    names = hits.select(F.lit("ingredient").alias("facet"),
                        F.explode(F.array_distinct(F.filter(F.col("ingredients.name"), lambda x: x.isNotNull())))
                        .alias("value"))
    units = hits.select(F.lit("unit").alias("facet"),
                        F.explode(F.array_distinct(F.filter(F.col("ingredients.unit"), lambda x: x.isNotNull())))
                        .alias("value"))
    counts = names.unionByName(units).groupBy("facet", "value").agg(F.count(F.lit(1)).alias("doc_count"))
    w = Window.partitionBy("facet").orderBy(F.desc("doc_count"), F.asc("value"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= 10)
    return ranked.select("facet", F.col("rank").cast("int").alias("rank"), "value", "doc_count")


RECIPE_SEARCH_FACETS_SQL = f"""
WITH h AS (SELECT r.* FROM recipes r JOIN {_bm25_sql("description", ["garlic"])} s USING (recipe_id)),
v AS (SELECT 'ingredient' AS facet, unnest(list_distinct(list_filter(list_transform(ingredients, lambda i: i.name),
                                                                     lambda x: x IS NOT NULL))) AS value FROM h
      UNION ALL
      SELECT 'unit', unnest(list_distinct(list_filter(list_transform(ingredients, lambda i: i.unit),
                                                      lambda x: x IS NOT NULL))) FROM h),
c AS (SELECT facet, value, count(*) AS doc_count FROM v GROUP BY facet, value),
r AS (SELECT facet, (row_number() OVER (PARTITION BY facet ORDER BY doc_count DESC, value))::INT AS rank,
             value, doc_count FROM c)
SELECT * FROM r WHERE rank <= 10
"""


# ------------------------------------------------------------------ vectors

def query_vector(spark: SparkSession, root: str) -> list[float]:
    """Embedding of the smallest recipe_id with a non-null, non-zero embedding (one row to the driver)."""
    r = recipes(spark, root)
    row = (r.filter(F.col("embedding").isNotNull() & (search.vector_norm("embedding") > 0))
           .orderBy("recipe_id").select("embedding").limit(1).collect())
    return [float(x) for x in row[0]["embedding"]] if row else []


def vector_top_k(spark: SparkSession, root: str) -> DataFrame:
    """Ten nearest recipes to the query vector by cosine similarity plus one."""
    q = query_vector(spark, root)
    scored = recipes(spark, root).select("recipe_id", (search.cosine("embedding", q) + F.lit(1.0)).alias("score"))
    return search.top_k(scored.filter(F.col("score").isNotNull()), 10, "score", "recipe_id").select(
        "rank", "recipe_id", "score")


_QUERY_VECTOR_SQL = """(SELECT embedding::DOUBLE[] AS q FROM recipes
  WHERE embedding IS NOT NULL AND list_sum(list_transform(embedding, lambda x: x::DOUBLE * x)) > 0
  ORDER BY recipe_id LIMIT 1)"""

VECTOR_TOP_K_SQL = f"""
WITH s AS (SELECT recipe_id, list_cosine_similarity(embedding::DOUBLE[], q) + 1 AS score
           FROM recipes, {_QUERY_VECTOR_SQL} qv
           WHERE embedding IS NOT NULL AND list_sum(list_transform(embedding, lambda x: x::DOUBLE * x)) > 0)
SELECT (row_number() OVER (ORDER BY score DESC, recipe_id))::INT AS rank, recipe_id, score
FROM s ORDER BY score DESC, recipe_id LIMIT 10
"""


def hybrid_text_vector_search(spark: SparkSession, root: str) -> DataFrame:
    """Required text match 'spicy sauce'; ranked by BM25 + cosine similarity + 1, top ten."""
    q = query_vector(spark, root)
    hits = _ranked(spark, root, "description", "spicy sauce", keep=("embedding",))
    scored = hits.select("recipe_id", (F.col("score") + search.cosine("embedding", q) + F.lit(1.0)).alias("score"))
    return search.top_k(scored.filter(F.col("score").isNotNull()), 10, "score", "recipe_id").select(
        "rank", "recipe_id", "score")


HYBRID_TEXT_VECTOR_SEARCH_SQL = f"""
WITH s AS (SELECT b.recipe_id, b.score + list_cosine_similarity(r.embedding::DOUBLE[], q) + 1 AS score
           FROM {_bm25_sql("description", ["spicy", "sauce"])} b JOIN recipes r USING (recipe_id),
                {_QUERY_VECTOR_SQL} qv
           WHERE r.embedding IS NOT NULL AND list_sum(list_transform(r.embedding, lambda x: x::DOUBLE * x)) > 0)
SELECT (row_number() OVER (ORDER BY score DESC, recipe_id))::INT AS rank, recipe_id, score
FROM s ORDER BY score DESC, recipe_id LIMIT 10
"""


# ------------------------------------------------------------------ structure and fields

def recipes_by_avg_rating(spark: SparkSession, root: str) -> DataFrame:
    """Top twenty recipes by the mean of their non-null ratings (empty arrays last)."""
    vals = F.filter("ratings", lambda x: x.isNotNull())
    avg = F.try_divide(F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x.cast("double")), F.size(vals))
    scored = recipes(spark, root).select("recipe_id", avg.alias("avg_rating"))
    return search.top_k(scored, 20, "avg_rating", "recipe_id").select("rank", "recipe_id", "avg_rating")


RECIPES_BY_AVG_RATING_SQL = """
SELECT (row_number() OVER (ORDER BY a DESC NULLS LAST, recipe_id))::INT AS rank, recipe_id, a AS avg_rating
FROM (SELECT recipe_id, list_avg(list_transform(ratings, lambda x: x::DOUBLE)) AS a FROM recipes)
ORDER BY a DESC NULLS LAST, recipe_id LIMIT 20
"""


def recipe_flattened_match(spark: SparkSession, root: str) -> DataFrame:
    """Some ingredient is garlic and some ingredient (maybe another) has amount >= 100."""
    return recipes(spark, root).filter(flattened_match(
        "ingredients", lambda i: i["name"] == "garlic", lambda i: i["amount"] >= 100)).select("recipe_id")


RECIPE_FLATTENED_MATCH_SQL = """
SELECT recipe_id FROM recipes
WHERE len(list_filter(ingredients, lambda i: i.name = 'garlic')) > 0
  AND len(list_filter(ingredients, lambda i: i.amount >= 100)) > 0
"""


def recipe_nested_match(spark: SparkSession, root: str) -> DataFrame:
    """One ingredient is garlic with amount >= 100; return the count and first three matches with offsets."""
    idx = F.transform("ingredients", lambda e, i: F.struct(i.alias("offset"), e["name"].alias("name"),
                                                           e["amount"].alias("amount"), e["unit"].alias("unit")))
    matched = F.filter(idx, lambda e: definitely((e["name"] == "garlic") & (e["amount"] >= 100)))
    return (recipes(spark, root).select("recipe_id", matched.alias("m"))
            .filter(F.size("m") > 0)
            .select("recipe_id", F.size("m").cast("int").alias("match_count"), F.slice("m", 1, 3).alias("matched")))


RECIPE_NESTED_MATCH_SQL = """
WITH m AS (SELECT recipe_id, list_filter(list_transform(ingredients, lambda x, i: {'offset': (i - 1)::INT,
             'name': x.name, 'amount': x.amount, 'unit': x.unit}), lambda s: s.name = 'garlic' AND s.amount >= 100) AS m
           FROM recipes)
SELECT recipe_id, len(m)::INT AS match_count, m[1:3] AS matched FROM m WHERE len(m) > 0
"""


def recipe_source_fields(spark: SparkSession, root: str) -> DataFrame:
    """Chosen fields only: id, title and the smallest serving."""
    return select_source(recipes(spark, root), ["recipe_id", "title", "servings"], ["servings.max"])


RECIPE_SOURCE_FIELDS_SQL = """
SELECT recipe_id, title, CASE WHEN servings IS NOT NULL THEN {'min': servings.min} END AS servings FROM recipes
"""


def copy_to_field(spark: SparkSession, root: str) -> DataFrame:
    """One searchable array: title, description, then each step, nulls left out."""
    parts = F.concat(F.array("title", "description"), F.coalesce(F.col("steps"), F.array().cast("array<string>")))
    return recipes(spark, root).select("recipe_id", F.filter(parts, lambda x: x.isNotNull()).alias("all_text"))


COPY_TO_FIELD_SQL = """
SELECT recipe_id, list_filter([title, description] || coalesce(steps, []::VARCHAR[]), lambda x: x IS NOT NULL)
       AS all_text FROM recipes
"""


def field_views(spark: SparkSession, root: str) -> DataFrame:
    """Alias ``name`` of title, exact view of descriptions up to 256 characters, -1 for missing times."""
    return recipes(spark, root).select(
        "recipe_id", F.col("title").alias("name"),
        F.when(F.length("description") <= 256, F.col("description")).alias("description_exact"),
        F.coalesce(F.col("preparation_time_minutes"), F.lit(-1)).alias("prep_time"))


FIELD_VIEWS_SQL = """
SELECT recipe_id, title AS name, CASE WHEN length(description) <= 256 THEN description END AS description_exact,
       coalesce(preparation_time_minutes, -1) AS prep_time FROM recipes
"""


def train_test_split(spark: SparkSession, root: str, seed: int = 42, test_share: float = 0.1) -> DataFrame:
    """Repeatable 90/10 split decided by a hash of (seed, recipe_id) alone."""
    from tessera.operators.models import hash_split
    return recipes(spark, root).select("recipe_id", hash_split("recipe_id", seed, test_share).alias("split"))


# ------------------------------------------------------------------ analysis tables

def recipe_token_postings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Postings of analysed descriptions, stored as a table sorted by term for later searches."""
    post = analysis.postings(recipes(spark, root), "recipe_id", text.standard_tokens(F.col("description")))
    path = out_dir or scratch_path(spark, "recipe-postings")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    post.repartitionByRange(n, "term", "recipe_id").sortWithinPartitions("term", "recipe_id").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


RECIPE_TOKEN_POSTINGS_SQL = f"""
WITH p AS {_POSITIONS},
g AS (SELECT recipe_id, term, count(*)::INT AS tf, list_sort(list(pos::INT)) AS positions, any_value(dl)::INT AS doc_len
      FROM p GROUP BY recipe_id, term)
SELECT recipe_id, term, tf, positions, doc_len, count(*) OVER (PARTITION BY term) AS df FROM g
"""


def synonym_rule_table(spark: SparkSession, root: str) -> DataFrame:
    """Term-to-synonym pairs parsed from the rules file."""
    return analysis.synonym_rules(load(spark, root, "synonym_rules")).select("term", "synonym", "replace", "line_no")


def _title_tokens(spark: SparkSession, root: str) -> DataFrame:
    return analysis.token_table(recipes(spark, root), "recipe_id", text.standard_tokens(F.col("title")))


def synonym_expanded_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Title tokens with synonym rules applied at each token's position."""
    rules = analysis.synonym_rules(load(spark, root, "synonym_rules"))
    return analysis.apply_synonyms(_title_tokens(spark, root), rules, "recipe_id")


def stemmed_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Synonym-expanded title tokens reduced to Porter stems."""
    return analysis.stem_tokens(synonym_expanded_tokens(spark, root), "recipe_id")


def highlight_synonyms_stems(spark: SparkSession, root: str) -> DataFrame:
    """Descriptions matching 'enjoy work' by synonym or stem, with every matching word marked.

    Synonyms and stems are found once per distinct word.  Words that share a
    term with the query are joined to the descriptions that hold them.
    """
    query = text.analyze_query("enjoy work")
    docs = recipes(spark, root).select("recipe_id", "description", _field_tokens("description").alias("tokens"))
    held = docs.select("recipe_id", F.explode(F.array_distinct("tokens")).alias("word"))
    words = held.select("word").union(spark.createDataFrame([(w,) for w in query], "word string")).distinct()
    rules = analysis.synonym_rules(load(spark, root, "synonym_rules"))
    tokens = words.select("word", F.lit(0).alias("pos"), F.col("word").alias("term"))
    terms = materialize(analysis.stem_tokens(analysis.apply_synonyms(tokens, rules, "word"), "word"), "word-terms")
    wanted = terms.filter(F.col("word").isin(query)).select("term")
    matching = terms.join(wanted, "term", "left_semi").select("word").distinct()
    hits = held.join(matching, "word").groupBy("recipe_id").agg(F.collect_set("word").alias("words"))
    return docs.join(hits, "recipe_id").select(
        "recipe_id", search.highlight_words("description", "words").alias("highlighted"))


def near_phrase_search(spark: SparkSession, root: str, slop: int = 4) -> DataFrame:
    """Recipes holding 'spicy tomato sauce' within a slop of 4 (gaps and swaps), ranked by closeness."""
    return _sloppy(spark, root, "spicy tomato sauce", slop)


NEAR_PHRASE_SEARCH_SQL = f"""
WITH p AS {_POSITIONS},
q AS (SELECT recipe_id, dl, term, pos - CASE term WHEN 'tomato' THEN 1 WHEN 'sauce' THEN 2 ELSE 0 END AS pos
      FROM p WHERE term IN ('spicy', 'tomato', 'sauce')),
d AS (SELECT a.recipe_id, a.pos, any_value(a.dl) AS dl,
             min(greatest(a.pos, b.pos, c.pos) - least(a.pos, b.pos, c.pos)) AS dist
      FROM q a JOIN q b ON a.recipe_id = b.recipe_id AND b.term = 'tomato'
      JOIN q c ON a.recipe_id = c.recipe_id AND c.term = 'sauce' WHERE a.term = 'spicy' GROUP BY a.recipe_id, a.pos),
m AS (SELECT recipe_id, any_value(dl) AS dl, sum(1.0 / (1 + dist)) AS f FROM d WHERE dist <= 4 GROUP BY recipe_id),
st AS (SELECT count(*) AS n, avg(dl) AS avgdl FROM (SELECT DISTINCT recipe_id, dl FROM p)),
i AS (SELECT sum(ln(1 + (st.n - t.df + 0.5) / (t.df + 0.5))) AS idf, any_value(st.avgdl) AS avgdl
      FROM st, (SELECT term, count(DISTINCT recipe_id) AS df FROM q GROUP BY term) t)
SELECT recipe_id, f AS sloppy_freq, idf * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS score FROM m, i
"""


def recipe_returned_fields(spark: SparkSession, root: str) -> DataFrame:
    """Recipes with 'pasta' in the title: servings, and the ingredients without their names."""
    hits = recipes(spark, root).filter(F.array_contains(_field_tokens("title"), "pasta"))
    return select_source(hits, ["recipe_id", "ingredients.*", "servings"], ["ingredients.name"]).select(
        "recipe_id", "ingredients", "servings")


RECIPE_RETURNED_FIELDS_SQL = f"""
SELECT recipe_id, list_transform(ingredients, lambda x: {{'amount': x.amount, 'unit': x.unit}}) AS ingredients, servings
FROM recipes WHERE list_contains({_TOK.replace("FIELD", "title")}, 'pasta')
"""


def recipe_ingredient_relevance(spark: SparkSession, root: str) -> DataFrame:
    """Recipes by the mean relevance of their ingredients that are garlic or lemon, 100 or more of it.

    Every ingredient is scored by itself, with statistics over all ingredients:
    1 for its amount, plus BM25 of its name.
    """
    terms = text.analyze_query("garlic lemon")
    every = recipes(spark, root).select(F.explode("ingredients.name").alias("name"))
    stats = search.field_stats(every.select(_field_tokens("name").alias("tokens")), "tokens", terms)

    def relevance(i: Column) -> Column:
        return F.when(i["amount"] >= 100, 1.0 + search.bm25(text.standard_tokens(i["name"]), terms, stats))

    return search.matching_elements(recipes(spark, root), "ingredients", relevance).select(
        "recipe_id", "match_count", "score")


RECIPE_INGREDIENT_RELEVANCE_SQL = f"""
WITH e AS (SELECT recipe_id, i, unnest(ingredients) AS x FROM (SELECT recipe_id, 1 AS i, ingredients FROM recipes)),
t AS (SELECT row_number() OVER () AS e, recipe_id, x.amount AS amount, {_TOK.replace("FIELD", "x.name")} AS toks FROM e),
st AS (SELECT count(*) AS n, avg(len(toks)) AS avgdl FROM t WHERE len(toks) > 0),
tf AS (SELECT e, term, count(*) AS tf FROM (SELECT e, unnest(toks) AS term FROM t) WHERE term IN ('garlic', 'lemon') GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
s AS (SELECT e, sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(toks) / avgdl))) AS s
      FROM tf JOIN df USING (term) JOIN t USING (e), st GROUP BY e)
SELECT recipe_id, count(*)::INT AS match_count, avg(1 + s) AS score FROM t JOIN s USING (e) WHERE amount >= 100 GROUP BY recipe_id
"""


def follow_feed(spark: SparkSession, root: str) -> DataFrame:
    """For every user, the recipes written by the users they follow."""
    users = load(spark, root, "site_users").select(
        "user_id", F.explode(F.array_distinct("following")).alias("author_id"))
    recs = recipes(spark, root).select("recipe_id", "author_id")
    return users.join(recs, "author_id").select("user_id", "recipe_id", "author_id")


FOLLOW_FEED_SQL = """
SELECT u.user_id, r.recipe_id, r.author_id
FROM (SELECT DISTINCT user_id, unnest(following) AS author_id FROM site_users) u
JOIN recipes r ON r.author_id = u.author_id
"""
