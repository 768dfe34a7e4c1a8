"""Runs of repeated words, compared with a search by definition."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm import periodic_runs


def brute_force(words):
    """All maximal stretches of at least 24 words and three periods, each with its smallest period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i - start + period >= max(24, 3 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


stretches = st.lists(st.tuples(st.lists(st.sampled_from("abc"), min_size=1, max_size=30), st.integers(1, 12)), max_size=5)


@settings(max_examples=400, deadline=None)
@given(st.lists(stretches, min_size=1, max_size=4))
def test_runs_match_their_definition(texts):
    texts = [[w for words, times in parts for w in words * times] for parts in texts]
    for words, (own, collapsed) in zip(texts, periodic_runs.search([" ".join(t) for t in texts]), strict=True):
        assert own == brute_force(words)
        dropped = {i for start, length, period in own for i in range(start + period, start + length)}
        assert collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_long_texts():
    words = [f"w{i}" for i in range(5000)]
    texts = ["a " * 300_000, " ".join(words * 4 + words[:10]), "x " + " ".join(["a"] * 999 + ["b"]) * 3, None, "",
             " ".join("a" * 4999 + "b" + "a" * 4900 + "b" + "a" * 4950)]
    found = list(periodic_runs.search(texts))
    assert found[0] == ([(0, 300_000, 1)], "a")
    assert found[1] == ([(0, 20_010, 5000)], " ".join(words))
    assert found[3] == found[4] == ([], "")
    assert found[5][0] == [(0, 4999, 1), (5000, 4900, 1), (9901, 4950, 1)]


def test_equal_hashes_are_checked_word_by_word(monkeypatch):
    """Also when the hash says that all is equal."""
    monkeypatch.setattr(periodic_runs.Spans, "equal", lambda self, start, end, distance: np.ones(len(start), bool))
    words = "x y z " + "a b " * 20 + "c " + "d " * 30
    assert next(periodic_runs.search([words]))[0] == brute_force(words.split())


def test_squared_differences():
    draw = np.random.default_rng(1)
    blocks, windows = draw.integers(0, 1000, (3, 8)), draw.integers(0, 1000, (3, 22))
    got = periodic_runs.squared_differences(blocks.astype(np.uint64), windows.astype(np.uint64))
    assert got.tolist() == [[int(((b - w[i:i + 8]) ** 2).sum()) for i in range(15)] for b, w in zip(blocks, windows, strict=True)]


def test_report_with_odd_rows(spark):
    rows = [(1, "a b\t" * 12 + "c"), (1, "a b\t" * 12 + "c"), (None, None), (2, ""), (3, "no repeats here"),
            (4, "x " * 24 + "y " + "a b " * 24)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, runs int")
    got = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert tuple(got[1]) == (1, 1, 0, 24, 2, 12_000, sha("0,24,2\n"), sha("a b c"))
    assert tuple(got[None]) == (None, 0, None, None, None, None, sha(""), sha(""))
    assert tuple(got[3]) == (3, 0, None, None, None, None, sha(""), sha("no repeats here"))
    # 24 repeats each: the first one counts
    assert tuple(got[4]) == (4, 2, 0, 24, 1, 24_000, sha("0,24,1\n25,48,2\n"), sha("x y a b"))
    assert periodic_runs.run_report(docs).count() == len(rows)
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
