"""Small worked cases with known answers, built inline."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions import text
from tessera.operators import aggregations as agg
from tessera.operators import mutations as M
from tessera.operators.search import sloppy_freq

TITLES = [(1, "Night Train"), (2, "Night Freight Train"), (3, "Night Freight or Post Train"),
          (4, "Mountain Train (night)"), (5, "Night and early morning Mountain Train")]


def test_sloppy_phrase_distances(spark):
    df = spark.createDataFrame(TITLES, "id int, title string").select("id", text.standard_tokens("title").alias("t"))
    hits = {}
    for slop in range(5):
        hits[slop] = {r[0] for r in df.filter(sloppy_freq("t", ["night", "train"], slop) > 0).select("id").collect()}
    # distances are 0, 1, 3, 2 (a swap) and 4
    assert hits[0] == {1} and hits[1] == {1, 2} and hits[2] == {1, 2, 4}
    assert hits[3] == {1, 2, 3, 4} and hits[4] == {1, 2, 3, 4, 5}
    freq = {r[0]: r[1] for r in df.select("id", sloppy_freq("t", ["night", "train"], 4)).collect()}
    assert freq == {1: 1.0, 2: 0.5, 3: 0.25, 4: 1 / 3, 5: 0.2}


def test_document_update_sequence(spark):
    # A made-up product document, changed step by step.
    schema = "id string, name string, price bigint, in_stock bigint, tags array<string>"
    empty = spark.createDataFrame([], schema)
    docs = M.put(empty, spark.createDataFrame([("100", "Desk Lamp", 49, 4, None)], schema))
    seen = [docs.first()["in_stock"]]

    def patch(df, **fields):
        p = spark.createDataFrame([("100",)], "id string")
        for k, v in fields.items():
            p = p.withColumn(k, F.lit(v) if not isinstance(v, list) else F.array(*[F.lit(x) for x in v]))
        p = p.withColumn("_set", F.array(*[F.lit(k) for k in fields]))
        return M.patch(df, p)

    docs = patch(docs, in_stock=3)
    seen.append(docs.first()["in_stock"])
    docs = patch(docs, tags=["lighting"])
    for expr in (F.col("in_stock") - 1, F.lit(10), F.col("in_stock") - 4):
        docs = M.update_by_query(docs, F.col("id") == "100", {"in_stock": expr.cast("bigint")})
        seen.append(docs.first()["in_stock"])
    steps = [(F.col("in_stock") == 0, F.lit(False)), (F.col("in_stock") <= 0, F.lit(False)),
             (F.lit(False), F.col("in_stock") < 0)]
    for noop, delete in steps:
        docs = M.guarded_update(docs, noop, delete, {"in_stock": F.col("in_stock") - 1}).drop("op")
        seen.append(docs.first()["in_stock"])
    assert seen == [4, 3, 2, 10, 6, 5, 4, 3]
    assert docs.first()["tags"] == ["lighting"]
    ups = spark.createDataFrame([("101",)], "id string")
    defaults = {"name": F.lit("Bookend"), "price": F.lit(399), "in_stock": F.lit(5)}
    once = M.upsert(docs, ups, {"in_stock": F.col("in_stock") + 1}, defaults)
    twice = M.upsert(once, ups, {"in_stock": F.col("in_stock") + 1}, defaults)
    assert {r["id"]: r["in_stock"] for r in once.collect()} == {"100": 3, "101": 5}
    assert {r["id"]: r["in_stock"] for r in twice.collect()} == {"100": 3, "101": 6}
    replaced = M.put(twice, spark.createDataFrame([("100", "Desk Lamp", 79, 4, None)], schema)).filter("id = '100'")
    r = replaced.first()
    assert (r["price"], r["in_stock"], r["tags"]) == (79, 4, None)


def test_missing_status_bucket(spark):
    # Two made-up orders without a status, one with.
    df = spark.createDataFrame([(1, None, 100.0), (2, None, 200.0), (3, "done", 50.0)],
                               "id int, status string, total double")
    r = agg.missing_agg(df, "status", "total").first()
    assert (r["doc_count"], r["sum"]) == (2, 300.0)


def test_query_analyzer_decides_the_match(spark):
    from tessera.operators.search import match_with_analyzer

    field_chain = dict(char_filters=[text.strip_html], tokenizer=None,
                       token_filters=[text.uppercase_filter(), text.stop_filter(text.stop_words("danish")),
                                      text.ascii_folding_filter()])
    doc = spark.createDataFrame([(1, "Was this Anna's half-finished boat?")], "id int, d string")
    analysed = doc.select("id", F.transform(text.analyze(F.col("d"), **field_chain), lambda e: e["term"]).alias("t"))
    assert analysed.first()["t"] == ["WAS", "THIS", "ANNA'S", "HALF", "FINISHED", "BOAT"]
    keyword = match_with_analyzer(analysed, "t", "this", tokenizer=text.keyword_tokens)
    own = match_with_analyzer(analysed, "t", "this", **field_chain)
    r = analysed.select(keyword.alias("k"), own.alias("o")).first()
    assert r["k"] is None and r["o"] is not None


def test_nested_elements_counted_not_parents(spark):
    # Two made-up departments with nested employees.
    rows = [("Harbour", [("Ines", 51), ("Tomas", 33), ("Wilma", 47)]), ("Depot", [("Yusuf", 26), ("Greta", 38)])]
    df = spark.createDataFrame(rows, "name string, employees array<struct<name:string, age:int>>")
    r = df.select(F.inline("employees")).agg(F.count(F.lit(1)).alias("n"), F.min("age").alias("youngest")).first()
    assert (r["n"], r["youngest"]) == (5, 26)


def _departments(spark):
    # A small made-up collection mixing departments (1, 2) and their employees.
    rows = [(1, "department", None, "Harbour", None), (2, "department", None, "Depot", None),
            (3, "employee", 1, "Ines Falk", 28), (4, "employee", 2, "Yusuf Aydin", 44),
            (5, "employee", 1, "Tomas Brandt", 32), (6, "employee", 1, "Wilma Storm", 52),
            (7, "employee", 2, "Greta Lind", 23), (8, "employee", 1, "Oskar Holm", 29)]
    return spark.createDataFrame(rows, "unit_id int, relation string, parent_id int, name string, age int")


def test_children_and_parents(spark):
    from tessera.operators import relations as rel

    units = _departments(spark)
    emps, depts = rel.split_relation(units, "employee"), rel.split_relation(units, "department")
    assert {r[0] for r in rel.children_of(emps, 1).select("unit_id").collect()} == {3, 5, 6, 8}
    assert {r[0] for r in rel.has_child(depts, emps, F.col("age") >= 50).select("unit_id").collect()} == {1}
    older = rel.has_child_scored(depts, emps, F.lit(1.0), F.col("age") >= 30, "sum", 1, 3)
    assert {(r[0], r[1]) for r in older.select("unit_id", "matching_children").collect()} == {(1, 2), (2, 1)}
    young_parent = rel.has_parent(emps, depts, F.col("name") == "Depot")
    assert {r[0] for r in young_parent.select("unit_id").collect()} == {4, 7}


def test_terms_lookup_through_a_follow_list(spark):
    from tessera.operators import relations as rel

    # Made-up users and stories: user 1 follows users 2 and 3.
    users = spark.createDataFrame([(1, [2, 3]), (2, []), (3, [1, 2]), (4, [3, 1])], "id int, following array<int>")
    stories = spark.createDataFrame([(1, 3), (2, 1), (3, 1), (4, 4), (5, 4), (6, 2)], "story int, user int")
    follows = rel.lookup_members(users.filter(F.col("id") == 1), "following", "id", "user")
    got = {r[0] for r in stories.join(follows, "user", "left_semi").select("story").collect()}
    assert got == {1, 6}


def _chain_terms(spark, texts, rule_lines, stem):
    """Tokens -> synonyms -> (optional) stems, per (id, pos)."""
    from tessera.operators import analysis

    rules = analysis.synonym_rules(spark.createDataFrame(list(enumerate(rule_lines, 1)), "line_no bigint, line string"))
    docs = spark.createDataFrame(texts, "id int, t string")
    toks = analysis.token_table(docs, "id", text.standard_tokens(F.col("t")))
    out = analysis.apply_synonyms(toks, rules, "id")
    if stem:
        out = analysis.stem_tokens(out, "id")
    got = {}
    for r in out.collect():
        got.setdefault(r["id"], {}).setdefault(r["pos"], set()).add(r["term"])
    return got


def test_synonym_rules_replace_and_expand(spark):
    # Made-up rule lines and text for the test.
    lines = ["tiny => small", "huge => big, vast", "lorry, van, pickup => truck", "quiet, silent"]
    got = _chain_terms(spark, [(1, "Huge quiet lorry, tiny road")], lines, stem=False)[1]
    assert got == {0: {"big", "vast"}, 1: {"quiet", "silent"}, 2: {"truck"}, 3: {"small"}, 4: {"road"}}


def test_synonyms_then_stems_match_inflected_queries(spark):
    # Made-up rule lines, document and queries for the test.
    lines = ["ship => vessel", "paint, colour"]
    doc = _chain_terms(spark, [(1, "They paint floating parts of a ship!")], lines, stem=True)[1]
    doc_terms = set().union(*doc.values())
    for qid, query in [(2, "colour float"), (3, "paint floating")]:
        q = _chain_terms(spark, [(qid, query)], lines, stem=True)[qid]
        assert all(terms & doc_terms for terms in q.values()), query
    assert {"colour", "paint", "float", "vessel"} <= doc_terms
