"""Fingerprints against exact similarities, and successors against a plain sort."""

import hashlib

import numpy as np
import pytest

from tessera.llm import fingerprints as fp


def similarity(a, b):
    (ta, ca), (tb, cb) = fp.weighted_terms(a), fp.weighted_terms(b)
    x, y = dict(zip(ta, ca, strict=True)), dict(zip(tb, cb, strict=True))
    keys = x.keys() | y.keys()
    return sum(min(x.get(k, 0), y.get(k, 0)) for k in keys) / sum(max(x.get(k, 0), y.get(k, 0)) for k in keys)


@pytest.mark.parametrize("shared", [0, 100, 250, 400])
def test_collision_rate_is_the_generalised_jaccard_similarity(shared):
    draw = np.random.default_rng(shared)
    words = [f"w{i}" for i in draw.zipf(1.5, 1000) % 300]
    a, b = " ".join(words[:500]), " ".join(words[500 - shared:1000 - shared])
    got = fp.likeness(fp.signature(a, 2048), fp.signature(b, 2048))
    assert got == pytest.approx(similarity(a, b), abs=0.05)


def test_long_unrelated_texts_are_not_alike():
    a, b = (" ".join(f"{side}{i}" for i in range(200_000)) for side in "ab")
    assert fp.likeness(fp.signature(a), fp.signature(b)) < 0.05


def expected(docs):
    order = sorted(docs, key=lambda d: (d[0] is None, -(d[0] or 0), d[1] or ""))
    out = []
    for i, (doc_id, text) in enumerate(order):
        text, after = text or "", order[(i + 1) % len(order)][1] or ""
        third = len(text) // 3
        changed = text[:len(text) - third] + after[:third]
        out.append((doc_id, len(text), hashlib.sha256(changed.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("docs", [
    [(i * 7 % 101, f"text {i} " * (i % 9)) for i in range(101)],
    [(1, "only one here")],
    [(1, "abc def"), (1, "abc def"), (2, None), (None, "xyz \U0001f600 abc"), (3, ""), (4, "long " * 40_000), (5, "q")],
    [],
])
def test_successors(spark, docs):
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, block string")
    got = fp.compare_with_following(frame).collect()
    assert sorted(((r.doc_id, r.n_chars, r.edited_sha256) for r in got), key=str) == expected(docs)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)


def test_documents(spark, sf_small):
    got = fp.document_fingerprints(spark, sf_small).toPandas()
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").toPandas().set_index("doc_id")
    assert len(got) == len(docs)
    assert got.groupby(docs.text[got.doc_id].to_numpy()).fingerprint.nunique().max() == 1
    assert got.near_edited.mean() > 0.45 and got.near_next.mean() < 0.1
    assert (got.near_edited > got.near_next).mean() > 0.97
