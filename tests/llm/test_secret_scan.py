"""Secret scans on credentials made up for these tests."""

import random

import pytest

from tessera.llm import secret_scan as ss


def test_known_forms():
    # made-up credentials
    text = 'é Password: "hunter22" token=abc secret : token: abcdefgh AKIA' + "A1" * 8 + " " + "0a" * 12 + " AKIA1"
    assert ss.known_spans(text) == [("assign", 2, 21), ("access", 58, 78), ("hex", 79, 103)]


def test_randomness_separates_keys_from_identifiers():
    draw = random.Random(5)
    keys = ["".join(draw.choices(ss.ALPHABETS["base62"], k=40)) for _ in range(300)]
    names = [f"customer_order_item_{i:04}_archive_table" for i in range(300)]
    assert sum(ss.randomness(k, "base62") < 0.01 for k in keys) <= 12
    assert all(ss.randomness(n, "url base64") < 0.01 for n in names)
    assert ss.inferred_encoding("onlywordsandnothingelse") is None
    assert ss.inferred_encoding("0123456789abcdef0123") == "hex"


@pytest.mark.parametrize("before,alphabet,after", [
    ("AWS_SECRET_ACCESS_KEY=", "base64", ""), ("private_key=", "base62", "=="), ("?id=7&sig=", "url base64", "&x=1"),
    ("https://files.example/my-app_v2/", "base62", "/read-me_first"), ("some-folder_name-", "base64", "_old-copy"),
    ("/home/user/projects/archive/documents/letters/", "base62", "/index/pages/of/the/whole/archive"),
])
def test_keys_joined_to_names_and_paths(before, alphabet, after):
    draw = random.Random(7)
    for _ in range(50):
        key = "x" + "".join(draw.choices(ss.ALPHABETS[alphabet], k=38)) + "7"  # made up
        found = [(text[a:b], p) for text in [before + key + after] for a, b, p in ss.candidates(text, [])]
        assert any(key in value and p > 1e-4 for value, p in found), (key, found)


def test_scan_with_odd_rows(spark):
    draw = random.Random(2)
    key = "".join(draw.choices(ss.ALPHABETS["base62"], k=48))  # made up
    docs = [(i, f"see customer_order_item_{i:04}_archive_table and customerorderitem{i:04}archives") for i in range(40)]
    docs += [(100, f"key {key} end"), (100, f"key {key} end"), (None, None), (101, ""), (102, "a " * 200_000 + "0a" * 12)]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, findings string")
    got = sorted(((r.doc_id or 0, [(s.kind, s.start, s.end) for s in r.secrets]) for r in ss.secrets(frame).collect()))
    assert [g for g in got if g[1]] == [(100, [("random", 4, 52)])] * 2 + [(102, [("hex", 400_000, 400_024)])]
    assert len(got) == len(docs)
    assert ss.secrets(frame.limit(0)).count() == 0


def test_documents(spark, sf_small):
    """Every known form is reported, and few other spans: the tables hold no other keys."""
    got = ss.document_secrets(spark, sf_small).toPandas().set_index("doc_id")
    for doc_id, text in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect():
        spans = sorted(ss.known_spans(text), key=lambda s: (s[1], ss.KINDS.index(s[0])))
        kept = [s for s in got.spans[doc_id].split(",") if s and not s.startswith("random")]
        assert kept == [f"{k}:{a}:{b}" for k, a, b in spans]
    assert got.spans.str.contains("random").mean() < 0.02


def test_many_known_spans_in_one_text():
    """Time grows with the text, not with the square of its findings.  The digests are made up."""
    import hashlib
    import time

    text = " ".join(hashlib.sha256(str(i).encode()).hexdigest() + " x" for i in range(40_000))
    start = time.process_time()
    assert len(ss.findings(text)) == 40_000
    assert time.process_time() - start < 60
