import math
import random
import re

import pytest
import regex

from tessera.functions.text import STANDARD_TOKEN
from tessera.functions.porter import stem
from tessera.operators.projections import select_source
from tessera.operators.search import osa_distance, sloppy_freq
from tessera.plans import recipes as rp
from tests.oracle import assert_same_rows, duck_rows, spark_rows

CASES = [
    (rp.bm25_match, rp.BM25_MATCH_SQL),
    (rp.bm25_match_all, rp.BM25_MATCH_ALL_SQL),
    (rp.multi_field_search, rp.MULTI_FIELD_SEARCH_SQL),
    (rp.phrase_search, rp.PHRASE_SEARCH_SQL),
    (rp.sloppy_phrase_search, rp.SLOPPY_PHRASE_SEARCH_SQL),
    (rp.proximity_boosted_search, rp.PROXIMITY_BOOSTED_SEARCH_SQL),
    (rp.bool_scored_search, rp.BOOL_SCORED_SEARCH_SQL),
    (rp.boosting_search, rp.BOOSTING_SEARCH_SQL),
    (rp.folded_title_search, rp.FOLDED_TITLE_SEARCH_SQL),
    (rp.paged_search, rp.PAGED_SEARCH_SQL),
    (rp.recipe_search_facets, rp.RECIPE_SEARCH_FACETS_SQL),
    (rp.vector_top_k, rp.VECTOR_TOP_K_SQL),
    (rp.hybrid_text_vector_search, rp.HYBRID_TEXT_VECTOR_SEARCH_SQL),
    (rp.recipes_by_avg_rating, rp.RECIPES_BY_AVG_RATING_SQL),
    (rp.recipe_flattened_match, rp.RECIPE_FLATTENED_MATCH_SQL),
    (rp.recipe_nested_match, rp.RECIPE_NESTED_MATCH_SQL),
    (rp.copy_to_field, rp.COPY_TO_FIELD_SQL),
    (rp.field_views, rp.FIELD_VIEWS_SQL),
    (rp.recipe_token_postings, rp.RECIPE_TOKEN_POSTINGS_SQL),
    (rp.follow_feed, rp.FOLLOW_FEED_SQL),
    (rp.tie_break_search, rp.TIE_BREAK_SEARCH_SQL),
    (rp.stopword_free_search, rp.STOPWORD_FREE_SEARCH_SQL),
    (rp.recipe_source_fields, rp.RECIPE_SOURCE_FIELDS_SQL),
    (rp.near_phrase_search, rp.NEAR_PHRASE_SEARCH_SQL),
    (rp.recipe_returned_fields, rp.RECIPE_RETURNED_FIELDS_SQL),
    (rp.recipe_ingredient_relevance, rp.RECIPE_INGREDIENT_RELEVANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, duck, job, sql):
    assert_same_rows(spark_rows(job(spark, sf_small)), duck_rows(duck, sql))


def test_and_is_subset_of_or(spark, sf_small):
    any_term = {r[0]: r[1] for r in rp.bm25_match(spark, sf_small).collect()}
    all_terms = {r[0]: r[1] for r in rp.bm25_match_all(spark, sf_small).collect()}
    assert set(all_terms) <= set(any_term)
    for k, v in all_terms.items():
        assert math.isclose(v, any_term[k], rel_tol=1e-12)


def test_nested_is_subset_of_flattened(spark, sf_small):
    nested = {r[0] for r in rp.recipe_nested_match(spark, sf_small).collect()}
    flat = {r[0] for r in rp.recipe_flattened_match(spark, sf_small).collect()}
    assert nested <= flat


def test_more_slop_never_loses_a_hit(spark, sf_small):
    narrow = {r[0] for r in rp.sloppy_phrase_search(spark, sf_small, slop=1).collect()}
    wide = {r[0] for r in rp.sloppy_phrase_search(spark, sf_small, slop=2).collect()}
    assert narrow <= wide


def test_osa_distance():
    assert osa_distance("lvie", "live") == 1
    assert osa_distance("lvie", "live", transpositions=False) == 2
    assert osa_distance("kitten", "sitting") == 3
    assert osa_distance("", "abc") == 3


def _brute_tokens(s):
    return [t.lower() for t in regex.findall(STANDARD_TOKEN, s)] if s else []


def test_fuzzy_term_search_brute_force(spark, sf_small, duck):
    got = {(r["value"], r["recipe_id"]): list(r["matched_terms"]) for r in rp.fuzzy_term_search(spark, sf_small).collect()}
    want = {}
    for rid, title in duck.execute("SELECT recipe_id, title FROM recipes").fetchall():
        for value in ("crsipy", "CRISPY"):
            m = sorted({t for t in _brute_tokens(title) if osa_distance(value, t) <= 1})
            if m:
                want[(value, rid)] = m
    assert got == want


def test_fuzzy_match_search_brute_force(spark, sf_small, duck):
    rows = duck.execute("SELECT recipe_id, description FROM recipes").fetchall()
    docs = {rid: _brute_tokens(d) for rid, d in rows}
    docs = {k: v for k, v in docs.items() if v}
    n = len(docs)
    avgdl = sum(len(v) for v in docs.values()) / n
    vocab = sorted({t for v in docs.values() for t in v})
    want = {}
    per_q = {}
    for q in ["garlik", "sauze", "crmee"]:
        k = 0 if len(q) <= 2 else (1 if len(q) <= 5 else 2)
        c = sorted(((osa_distance(q, t), t) for t in vocab if osa_distance(q, t) <= k))[:50]
        per_q[q] = [t for _, t in c]
    dfreq = {}
    for v in docs.values():
        for t in set(v):
            dfreq[t] = dfreq.get(t, 0) + 1
    for rid, v in docs.items():
        total, hit = 0.0, False
        for q, exps in per_q.items():
            best = None
            for e in exps:
                tf = v.count(e)
                if tf:
                    idf = math.log(1 + (n - dfreq[e] + 0.5) / (dfreq[e] + 0.5))
                    c = idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(v) / avgdl))
                    best = c if best is None else max(best, c)
            if best is not None:
                hit = True
                total += best
        if hit:
            want[rid] = total
    got = {r[0]: r[1] for r in rp.fuzzy_match_search(spark, sf_small).collect()}
    assert set(got) == set(want)
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-9)


def test_highlight_brute_force(spark, sf_small, duck):
    got = {r["recipe_id"]: r["highlighted"] for r in rp.highlight_hits(spark, sf_small).collect()}
    top = duck.execute(f"SELECT recipe_id FROM ({rp.BM25_MATCH_SQL}) ORDER BY score DESC, recipe_id LIMIT 10").fetchall()
    assert set(got) == {r[0] for r in top}
    terms = {"spicy", "garlic", "sauce"}
    for rid, in top:
        desc = duck.execute("SELECT description FROM recipes WHERE recipe_id = ?", [rid]).fetchall()[0][0]
        out, last = [], 0
        for m in regex.finditer(STANDARD_TOKEN, desc):
            out.append(desc[last:m.start()])
            w = m.group(0)
            out.append(f"<em>{w}</em>" if w.lower() in terms else w)
            last = m.end()
        out.append(desc[last:])
        assert got[rid] == "".join(out)


def test_train_test_split_is_stable_and_disjoint(spark, sf_small):
    a = {r[0]: r[1] for r in rp.train_test_split(spark, sf_small).collect()}
    b = {r[0]: r[1] for r in rp.train_test_split(spark, sf_small).repartition(3).collect()}
    assert a == b
    n = len(a)
    share = sum(1 for v in a.values() if v == "test") / n
    assert abs(share - 0.1) <= 3 * math.sqrt(0.1 * 0.9 / n)


def test_synonyms_and_stems_are_marked_where_they_stand(spark, sf_small, duck):
    rules = {}
    for r in rp.synonym_rule_table(spark, sf_small).collect():
        rules.setdefault(r["term"], set()).add(r["synonym"])

    def terms(word):
        return {stem(t) if re.fullmatch("[a-z]+", t) else t for t in rules.get(word.lower(), {word.lower()})}

    wanted = terms("enjoy") | terms("work")
    want = {}
    for recipe_id, description in duck.execute("SELECT recipe_id, description FROM recipes").fetchall():
        marked = regex.sub(STANDARD_TOKEN, lambda m: f"<em>{m[0]}</em>" if terms(m[0]) & wanted else m[0], description or "")
        if marked != (description or ""):
            want[recipe_id] = marked
    assert want and {r["recipe_id"]: r["highlighted"] for r in rp.highlight_synonyms_stems(spark, sf_small).collect()} == want


def test_three_term_phrases_match_all_choices_of_places(spark):
    draw = random.Random(5)
    texts = [[draw.choice("abcx") for _ in range(draw.randrange(1, 14))] for _ in range(400)]

    def expected(tokens, slop):
        places = [[i - j for i, w in enumerate(tokens) if w == term] for j, term in enumerate("abc")]
        spreads = [min((max(p, b, c) - min(p, b, c) for b in places[1] for c in places[2]), default=99) for p in places[0]]
        return sum(1 / (1 + s) for s in spreads if s <= slop)

    df = spark.createDataFrame(list(enumerate(texts)), "id int, t array<string>")
    for slop in (0, 2, 5):
        got = {r[0]: r[1] for r in df.select("id", sloppy_freq("t", list("abc"), slop)).collect()}
        assert got == {i: pytest.approx(expected(t, slop)) for i, t in enumerate(texts)}


def test_fields_are_chosen_inside_arrays_at_any_depth(spark):
    schema = "id int, a array<struct<x: int, y: struct<p: int, q: array<struct<m: int, n: int>>>>>, s struct<u: int, v: int>"
    df = spark.createDataFrame([(1, [(2, (3, [(4, 5), None])), None], (6, 7)), (2, None, None)], schema)

    def chosen(includes, excludes=()):
        out = select_source(df, includes, excludes).orderBy("id") if "id" in includes or "*" in includes else None
        return [r.asDict(recursive=True) for r in out.collect()]

    assert chosen(["id", "a"], ["a.y.q.n", "a.x"]) == [
        {"id": 1, "a": [{"y": {"p": 3, "q": [{"m": 4}, None]}}, None]}, {"id": 2, "a": None}]
    assert chosen(["*"], ["a", "s.u"]) == [{"id": 1, "s": {"v": 7}}, {"id": 2, "s": None}]
    assert chosen(["id", "a.y.p"]) == [{"id": 1, "a": [{"y": {"p": 3}}, None]}, {"id": 2, "a": None}]
    assert chosen(["id", "s.*"], ["s.u", "s.v"]) == [{"id": 1}, {"id": 2}]
