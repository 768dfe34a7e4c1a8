"""Near duplicates, compared with all pairs in plain Python."""

import random

import numpy as np
import pytest

from tessera.llm import components, simhash_dedup
from tessera.llm.bk_forest import Forest


def brute_force(values, radius):
    """For each value, the smallest one reachable by steps of at most ``radius`` bits."""
    least = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in least:
            for b in least:
                if (a ^ b).bit_count() <= radius and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def clustered(n, seed=3):
    """Fingerprints of which many lie a few bits apart."""
    draw = random.Random(seed)
    values = [draw.getrandbits(64) for _ in range(n // 3)]
    while len(values) < n:
        values.append(draw.choice(values) ^ sum({1 << draw.randrange(64) for _ in range(draw.randrange(1, 5))}))
    return sorted(set(values))


def test_forest_finds_every_near_pair_of_a_tree():
    values = np.array(clustered(300), np.uint64)
    tree = np.arange(len(values)) % 3
    got = {(int(a), int(b)) for x, y in Forest(tree, values).near(2, block=50) for a, b in zip(x, y, strict=True)}
    assert got == {(a, b) for a in range(len(values)) for b in range(len(values)) if a != b and tree[a] == tree[b]
                   and int(values[a] ^ values[b]).bit_count() <= 2}


@pytest.mark.parametrize("most", [4096, 3])
def test_links_and_components_match_all_pairs(spark, most):
    """Also when small shards have to be split again and again."""
    values = [v - (1 << 64) if v >> 63 else v for v in clustered(240)]
    frame = spark.createDataFrame([(v,) for v in values], "value long")
    from tessera.session import ship_library
    ship_library(spark)
    roots = {r.node: r.root for r in components.connected(simhash_dedup.near_links(frame, most=most)).collect()}
    least = brute_force([v % (1 << 64) for v in values], 2)

    def classes(of):
        found = {}
        for v in values:
            found.setdefault(of(v), set()).add(v)
        return sorted(map(sorted, found.values()))

    assert classes(lambda v: roots.get(v, v)) == classes(lambda v: least[v % (1 << 64)])


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)], "a long, b long")
    assert {r.root for r in components.connected(links).collect()} == {0}


def test_documents_with_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(400))
    docs = [(5, text), (4, text.upper() + " "), (9, text), (9, text), (7, None), (3, ""), (None, " \n"), (8, "alone here"),
            (None, "y " * 50_000)]
    frame = spark.createDataFrame([(i, t, "x", "x") for i, t in docs], "doc_id long, text string, at string, value string")
    kept = simhash_dedup.drop_near_copies(frame)
    assert kept.columns == ["doc_id", "text", "at", "value"]
    assert sorted((r.doc_id or 0, (r.text or "")[:2]) for r in kept.collect()) == [(0, "y "), (3, ""), (4, "W0"), (8, "al")]
    assert simhash_dedup.drop_near_copies(frame.limit(0)).count() == 0


def test_simhash_by_hand():
    import xxhash

    words = "a b c d".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(2)]
    assert simhash_dedup.simhash("A  b\tc\nD") == hashes[0] & hashes[1]
    assert simhash_dedup.simhash("É x") == xxhash.xxh64_intdigest("É x".encode(), 42)
    assert simhash_dedup.simhash(None) == 0
