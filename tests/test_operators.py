from pyspark.sql import functions as F

from tessera.functions import text
from tessera.functions.predicates import bool_filter, definitely, field_exists, flattened_match, nested_match, term
from tessera.operators import aggregations as agg
from tessera.operators import projections as proj
from tessera.operators import relations as rel
from tessera.operators.search import dis_max
from tessera.streaming.staff import decode_envelopes, pack_envelopes
from tessera.tables import STAFF_SCHEMA, load


def test_standard_tokens_sentence(spark):
    df = spark.createDataFrame([("7 boats leave   the port, and one... SINKS! :-(",)], "t string")
    assert df.select(text.standard_tokens("t")).first()[0] == \
        "7 boats leave the port and one sinks".split()


def test_analyzer_chain_html_lowercase_stop_fold(spark):
    df = spark.createDataFrame([(1, "We&apos;re at the <em>old</em> café&nbsp;-&nbsp;and they <strong>serve</strong> phở!")],
                               "id int, t string")
    chain = text.analyze(F.col("t"), [text.strip_html], None,
                         [text.lowercase_filter(), text.stop_filter(), text.ascii_folding_filter()])
    terms = [e["term"] for e in df.select(chain.alias("a")).first()["a"]]
    assert " ".join(terms) == "we're old cafe serve pho"
    upper_first = text.analyze(F.col("t"), [text.strip_html], None, [text.uppercase_filter(), text.stop_filter()])
    # upper-casing before a lower-case stop list removes nothing
    assert len(df.select(upper_first.alias("a")).first()["a"]) == 9


def test_predicates_are_two_valued(spark):
    df = spark.createDataFrame([(1, None, [None]), (2, "a", []), (3, "b", ["x"]), (4, "a", None)],
                               "id int, s string, tags array<string>")
    assert {r[0] for r in df.filter(~definitely(term("s", "a"))).collect()} == {1, 3}
    assert {r[0] for r in df.filter(field_exists("tags", is_array=True)).collect()} == {3}
    cond = bool_filter(should=[term("s", "a"), term("tags", "x", is_array=True)])
    assert {r[0] for r in df.filter(cond).collect()} == {2, 3, 4}


def test_flattened_and_nested_matches(spark):
    # Made-up ingredients for the test: parmesan 50 and pasta 400 in one recipe.
    df = spark.createDataFrame([(1, [("parmesan", 50), ("pasta", 400)])],
                               "id int, ing array<struct<name:string, amount:int>>")
    flat = flattened_match("ing", lambda i: i["name"] == "parmesan", lambda i: i["amount"] >= 100)
    nested = nested_match("ing", lambda i: (i["name"] == "parmesan") & (i["amount"] >= 100))
    assert df.filter(flat).count() == 1 and df.filter(nested).count() == 0


def test_people_count_by_gender(spark):
    # A small people table (name, age, gender) made up for the test.
    df = spark.createDataFrame([("a", 25, "F"), ("b", 30, "M"), ("c", 17, "M"), ("d", 40, "F")],
                               "name string, age int, gender string")
    got = {r[0]: r[1] for r in df.filter(F.col("age") > 18).groupBy("gender").count().collect()}
    assert got == {"F": 2, "M": 1}


def test_missing_agg_and_nested_stats(spark):
    df = spark.createDataFrame([(1, None, 100.0), (2, None, 200.0), (3, "done", 5.0)], "id int, status string, t double")
    r = agg.missing_agg(df, "status", "t").first()
    assert (r["doc_count"], r["sum"]) == (2, 300.0)
    depts = spark.createDataFrame([("d1", [(25, 1), (30, 2)]), ("d2", [(40, 3), (35, 4), (50, 5)])],
                                  "k string, lines array<struct<amount:int, quantity:int>>")
    s = depts.select(F.lit("all").alias("k"), "lines")
    out = agg.nested_stats(s, "k", "lines").first()
    assert out["line_count"] == 5 and out["min_amount"] == 25


def test_projection_helpers(spark):
    df = spark.createDataFrame([(1, ("x", 2), "keep")], "id int, s struct<a:string, b:int>, c string")
    assert proj.select_source(df, ["s.a", "id"]).first().asDict(recursive=True) == {"id": 1, "s": {"a": "x"}}
    assert proj.select_source(df, ["*"], ["c"]).columns == ["id", "s"]
    d = proj.derive(df, {"twice": F.col("id") * 2}, {"c": "kept"}, flatten=["s"])
    assert d.columns == ["id", "kept", "twice", "a", "b"]
    rows = spark.createDataFrame([(1, None), (2, 5), (3, 1)], "id int, v int")
    assert [r[0] for r in proj.sort_by(rows, [("v", "desc")], "id").collect()] == [2, 3, 1]
    assert [r[0] for r in proj.sort_by(rows, [("v", "asc")], "id").collect()] == [3, 2, 1]
    assert [r[0] for r in proj.head(rows, 2, "id").collect()] == [1, 2]


def test_dis_max_and_parent_scores(spark):
    df = spark.createDataFrame([(1, 1.0, 3.0), (2, None, 2.0), (3, None, None)], "id int, a double, b double")
    got = {r[0]: r[1] for r in df.select("id", dis_max([F.col("a"), F.col("b")], 0.5).alias("s")).collect()}
    assert got == {1: 3.5, 2: 2.0, 3: None}
    kids = spark.createDataFrame([(10, 1), (11, 1), (12, 2), (13, 9)], "id int, parent_id int")
    scores = spark.createDataFrame([(1, 0.7), (2, 0.1)], "id int, score double")
    got = {r["id"]: r["score"] for r in rel.has_parent_scored(kids, scores).collect()}
    assert got == {10: 0.7, 11: 0.7, 12: 0.1}
    assert {r[0] for r in rel.children_of(kids, 1).collect()} == {10, 11}


def test_pack_then_decode_round_trip(spark, sf_small):
    recs = load(spark, sf_small, "staff_records", STAFF_SCHEMA).dropDuplicates(["record_id"])
    packed = pack_envelopes(recs, 7)
    assert packed.agg(F.max(F.get_json_object("value", "$.record_count").cast("int"))).first()[0] <= 7
    msgs = packed.select(F.lit(0).alias("partition"), "offset", "value")
    back = decode_envelopes(msgs).select("record_id", "employee_id", "department", "salary", "bonus_eligible")
    want = recs.select("record_id", "employee_id", "department", "salary", "bonus_eligible")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, want.collect()))


def test_numeric_references(spark):
    """References to impossible code points stay as text."""
    df = spark.createDataFrame([("&#65;&#x42; &#9999999; &#xD800; &#0;",)], "t string")
    assert df.select(text.strip_html("t")).first()[0] == "AB &#9999999; &#xD800; &#0;"


def test_histogram_with_a_far_outlier(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (1e13,)], "x double")
    assert {(r["key"], r["doc_count"]) for r in agg.histogram(df, "x", 250, min_doc_count=1).collect()} == {(0.0, 2), (1e13, 1)}
    filled = agg.histogram(df.filter("x < 1e6"), "x", 1)
    assert [(r["key"], r["doc_count"]) for r in filled.orderBy("key").collect()] == [(1.0, 1), (2.0, 0), (3.0, 1)]


def test_topic_jobs_take_bytes(spark):
    from tessera.streaming import topics

    # made-up messages
    df = spark.createDataFrame([(0, 1, bytearray(b'{"message": "m", "priority": "HIGH"}')), (0, 2, bytearray(b'{"prompt": "p"}'))],
                               "partition int, offset long, value binary").withColumn("ts", F.current_timestamp())
    assert [r.priority for r in topics.relay_notifications(df).collect()] == ["high"]
    assert [r["query"] for r in topics.split_prompts(df)[0].collect()] == ["p"]
