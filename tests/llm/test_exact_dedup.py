"""Grouping of equal texts, compared with a plain dictionary."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tessera.llm import exact_dedup, groups, rows

SCHEMA = "doc_id long, text string, digest string, at string"
DOCS = [(1, "One two"), (2, "oNE TWO"), (3, None), (4, ""), (5, "É a"), (6, "é a"), (6, "é a"), (None, "one two"),
        (7, "x" * 200_000), (8, "X" * 200_000), (9, "alone")]


def make(spark, docs=DOCS):
    return spark.createDataFrame([(i, t, "other", "other") for i, t in docs], SCHEMA)


def expected(docs):
    def fold(t):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")

    groups = {}
    for i, t in docs:
        groups.setdefault(fold(t), []).append(i)
    return sorted((i or 0, max(x or 0 for x in groups[fold(t)]), len(groups[fold(t)])) for i, t in docs)


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.lit(b"same"), lambda text: F.length(text)])
def test_groups(spark, digest):
    """Also right when different texts share a digest."""
    got = exact_dedup.exact_groups(rows.stored(make(spark)), digest=digest).collect()
    assert sorted((r.id or 0, r.keep.id or 0, r.n) for r in got) == expected(DOCS)
    assert sum(r.kept for r in got) == 6


def test_drop_copies_keeps_columns_and_one_row_of_each_text(spark):
    kept = exact_dedup.drop_copies(make(spark))
    assert kept.columns == ["doc_id", "text", "digest", "at"]
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 6, 8, 9]


def test_empty_table(spark):
    assert exact_dedup.drop_copies(make(spark, [])).count() == 0


def test_state_continues(spark, tmp_path):
    """A later run reads new files only and still knows the earlier digests."""
    def add(rows_):
        spark.createDataFrame(rows_, "digest binary, id long, at struct<file string, row long>").write.mode(
            "append").parquet(str(tmp_path / "digests"))
        return {bytes(r.digest): (r.keep.id, r.n) for r in exact_dedup.update_state(
            spark, str(tmp_path / "digests"), str(tmp_path / "state")).collect()}

    assert add([(b"a", 1, ("f", 0)), (b"b", 2, ("f", 1))]) == {b"a": (1, 1), b"b": (2, 1)}
    assert add([(b"a", 5, ("g", 0)), (b"c", 3, ("g", 1))]) == {b"a": (5, 2), b"b": (2, 1), b"c": (3, 1)}


def test_documents_report(spark, sf_small):
    got = exact_dedup.document_copies(spark, sf_small).toPandas().set_index("doc_id")
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").toPandas()
    for i, text in zip(docs.doc_id, docs.text, strict=True):
        assert got.text_sha256[i] == hashlib.sha256((text or "").encode().lower()).hexdigest()
    largest = got.groupby("text_sha256").apply(lambda g: g.index.max())
    assert (got.keep_id == got.text_sha256.map(largest)).all()
    assert (got.kept == (got.index == got.keep_id)).all()


def test_filter_misses_no_key(spark, monkeypatch):
    """Also when there are many more keys than bits."""
    rows, keys = spark.range(3000).withColumnRenamed("id", "k"), spark.range(0, 3000, 3).withColumnRenamed("id", "k")
    for words, most in ((1, 3000), (1 << 19, 1010)):
        monkeypatch.setattr(groups, "FILTER_WORDS", words)
        found = {r.k for r in groups.marked(rows, keys, "k").filter("maybe").collect()}
        assert set(range(0, 3000, 3)) <= found and len(found) <= most
