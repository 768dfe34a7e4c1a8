"""Targets against a plain loop; repeated documents stay within their limits."""

import pytest

from tessera.llm import mixing


def targets(sizes):
    """Share all words by weight 1, 2, 3, ...; cap at three times the size and share the excess again."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    total, full = sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in full]
        level = (total - sum(full.values())) / sum(weight[s] for s in free) if free else 0
        above = {s: 3.0 * sizes[s] for s in free if weight[s] * level > 3 * sizes[s]}
        if not above:
            return full | {s: weight[s] * level for s in free}
        full |= above


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1, "c": 100, "￿": 2, "\U0001f600": 3, None: 50}, {"x": 5},
                                   {"a": 0, "b": 4}, {"a": 0}, {chr(97 + i): 4 ** i for i in range(9)}])
def test_targets(spark, sizes):
    docs = spark.createDataFrame([(1, s, " w" * n) for s, n in sizes.items()], "doc_id long, source string, text string")
    got = {r.source: (r.size, r.target) for r in mixing.source_targets(docs).collect()}
    want = targets(sizes)
    assert got.keys() == want.keys()
    assert all(got[s] == (sizes[s], pytest.approx(want[s])) for s in sizes)


def test_mix_repeats_rows(spark):
    docs = [(i, s, f"w{i} x y", "kept") for s, n in (("a", 3000), ("b", 300), (None, 600)) for i in range(n)]
    docs += [(None, None, None, None), (1, "a", "", "kept")]
    frame = spark.createDataFrame(docs, "doc_id long, source string, text string, rate string")
    mixed = mixing.mix(frame)
    assert mixed.columns == frame.columns
    rows = mixed.collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(frame).collect()))
    words = {s: sum(3 for r in rows if r.source == s and r.text) for s in ("a", "b", None)}
    for source, target in targets({"a": 9000, "b": 900, None: 1800}).items():
        assert words[source] == pytest.approx(target, rel=0.1)
    assert mixing.mix(frame.limit(0)).count() == 0


def test_documents_mix(spark, sf_small):
    got = mixing.document_mix(spark, sf_small).toPandas()
    assert len(got) == spark.read.parquet(f"{sf_small}/documents.parquet").count()
    assert (got.taken <= 3 * got["size"]).all()
    assert got.taken.sum() == pytest.approx(got["size"].sum(), rel=0.1)


def test_equal_rows_come_near_their_target(spark):
    docs = [(1, "a", "two words")] * 900 + [(2, "b", "two words")] * 900
    frame = spark.createDataFrame(docs, "doc_id long, source string, text string")
    taken = {r.source: 2 * r["count"] for r in mixing.mix(frame).groupBy("source").count().collect()}
    assert taken == {"a": pytest.approx(1200, rel=0.1), "b": pytest.approx(2400, rel=0.1)}
