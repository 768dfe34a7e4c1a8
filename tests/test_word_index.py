"""The stored index equals one built anew, and its searches equal those over the texts."""

import os
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from tessera.functions import text
from tessera.functions.text import STANDARD_TOKEN
from tessera.operators import search
from tessera.operators.word_index import create_index, read_index, refresh_index, search_index
from tessera.plans import catalog

FIELDS = {"name": text.standard_tokens}
SCHEMA = "id string, name string"


def entries(products):
    """Every word of name and description, counted in plain Python."""
    found = set()
    for row in products:
        for field in ("name", "description"):
            words = [w.lower() for w in regex.findall(STANDARD_TOKEN, row[field] or "")]
            found |= {(row["id"], field, term, tf, len(words)) for term, tf in Counter(words).items()}
    return found


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_refreshed_index_equals_a_new_one(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    if not os.path.isdir(root):
        pytest.skip("no such tables")
    got = [tuple(r) for r in catalog.catalog_index_refresh(spark, root).collect()]
    want = entries(r.asDict() for r in catalog.catalog_bulk_load(spark, root).collect())
    assert len(got) == len(want) and set(got) == want


def test_search_equals_a_search_through_texts(spark, sf_small):
    got = {r.id: (r.name, r.score) for r in catalog.catalog_index_search(spark, sf_small).collect()}
    products = catalog.catalog_bulk_load(spark, sf_small).withColumn("tokens", text.standard_tokens("name"))
    stats = search.field_stats(products, "tokens", ["garlic", "sauce"])
    scored = products.withColumn("score", search.bm25("tokens", ["garlic", "sauce"], stats)).filter("score is not null")
    want = {r.id: (r.name, pytest.approx(r.score)) for r in scored.collect()}
    assert want and got == want


def files(folder):
    """All data files and when they were written."""
    return {os.path.join(base, f): os.stat(os.path.join(base, f)).st_mtime_ns
            for base, _, names in os.walk(folder) for f in names if f.startswith("part-")}


def test_refresh_leaves_unchanged_entries_alone(spark, tmp_path):
    folder = str(tmp_path / "index")
    create_index(spark.createDataFrame([("1", "red apple"), ("2", "green apple"), ("3", None), ("4", "pear")], SCHEMA), FIELDS, folder)
    before = files(folder)
    now = spark.createDataFrame([("1", "red apple"), ("2", "green plum"), ("3", None), ("5", "apple apple tart")], SCHEMA)
    refresh_index(now, spark.createDataFrame([("2",), ("4",), ("5",), ("5",)], "id string"), FIELDS, folder)
    after = files(folder)
    assert before.items() <= after.items()
    new = {os.path.dirname(os.path.dirname(p)) for p in after.keys() - before.keys() if "entries" in p}
    assert {r.id for path in new for r in spark.read.parquet(f"{path}/entries").collect()} == {"2", "5"}

    rows = {tuple(r) for r in read_index(spark, folder).collect()}
    assert rows == {("1", "name", "red", 1, 2), ("1", "name", "apple", 1, 2), ("2", "name", "green", 1, 2),
                    ("2", "name", "plum", 1, 2), ("5", "name", "apple", 2, 3), ("5", "name", "tart", 1, 3)}
    assert {r.id for r in search_index(spark, folder, "name", ["apple", "pear"]).collect()} == {"1", "5"}
    assert {r.id for r in search_index(spark, folder, "name", ["apple", "red"], "and").collect()} == {"1"}
    assert search_index(spark, folder, "name", ["nothing"]).count() == 0

    # a document that changes twice counts as it is last
    refresh_index(now.filter("id <> '5'"), spark.createDataFrame([("5",)], "id string"), FIELDS, folder)
    assert {r.id for r in search_index(spark, folder, "name", ["apple"]).collect()} == {"1"}


def test_search_reads_its_own_terms_only(spark, tmp_path):
    folder = str(tmp_path / "index")
    create_index(spark.range(100).select(F.col("id").cast("string"), F.concat_ws(" ", F.lit("word"), "id").alias("name")), FIELDS, folder)
    plan = search_index(spark, folder, "name", ["word"])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(field), IsNotNull(term), EqualTo(field,name), EqualTo(term,word)" in plan
