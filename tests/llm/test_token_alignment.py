"""Groups, links and their corpus counts, compared with whole texts aligned in plain Python."""

import hashlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm import token_alignment as alignment

FILES = alignment.read_file(alignment.BYTE_FILE), alignment.read_file(alignment.PIECE_FILE)
OWN = alignment.Aligner(*FILES)


def brute_force(text):
    """Tokens of both sides and their groups, as lists of ids."""
    if not text:
        return 0, 0, []
    a = OWN.a.encode(" " + text, add_special_tokens=False).ids
    b = OWN.b.encode(text)
    sides = [[OWN.side_a.spelling[i] for i in a], [OWN.side_b.spelling[i] for i in b]]
    if any(b"".join(side) != (" " + text).encode() for side in sides):
        return 0, 0, []
    ends = [list(accumulate(map(len, side))) for side in sides]
    groups, start = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append([[i for i, e in zip(ids, own, strict=True) if start < e <= end]
                       for ids, own in zip((a, b), ends, strict=True)])
        start = end
    return len(a), len(b), groups


def as_text(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("abR's1  \n\t\x1c\x85 é!<|>漢👍▁᠎{}()"), max_size=40), max_size=4))
def test_groups_match_whole_texts(texts):
    for text, chunks in zip(texts, OWN.documents(texts), strict=True):
        n_a, n_b, groups = brute_force(text)
        assert OWN.counts[chunks, :3].sum(0).tolist() == [n_a, n_b, len(groups)]
        assert "".join(OWN.groups[c] for c in chunks)[:-1] == as_text(groups)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60))), min_size=1, max_size=5))
def test_gallop_finds_shared_ends(chunks):
    a, b, shared, start = [], [], [], 0
    for x, y in chunks:
        x, y, start = sorted({i + start for i in x} | {start + 61}), sorted({i + start for i in y} | {start + 61}), start + 61
        a.append(x)
        b.append(y)
        shared += sorted(set(x) & set(y))
    ends_a, ends_b = alignment.flat(a), alignment.flat(b)
    sizes_a, sizes_b = np.array([len(x) for x in a]), np.array([len(y) for y in b])
    in_a, in_b = alignment.shared_ends(ends_a, ends_b, sizes_a, sizes_b)
    assert ends_a[in_a].tolist() == ends_b[in_b].tolist() == shared


def test_corpus_counts_and_odd_rows(spark, tmp_path):
    texts = ["the cat sat on the mat", "the  cat\n", None, "", "a▁b", "the cat sat on the mat", "Zürich 漢字 the", "x" * 3_000, " "]
    rows = [(i if i != 3 else None, text, "other", 0) for i, text in enumerate(texts)]
    schema = "doc_id long, text string, groups string, row int"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in alignment.document_alignment(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)

    links = [Counter((a, b) for in_a, in_b in brute_force(text)[2] for a in in_a for b in in_b) for text in texts]
    held = Counter(pair for doc in links for pair in doc)
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    for (doc_id, text, *_), pairs in zip(rows, links, strict=True):
        n_a, n_b, groups = brute_force(text)
        row = got[doc_id]
        assert (row.n_a, row.n_b, row.n_groups) == (n_a, n_b, len(groups))
        assert row.n_links == sum(pairs.values())
        assert row.n_best == sum(n for (a, b), n in pairs.items() if held[a, b] == most[a])
        assert row.count_sum == sum(n * held[pair] for pair, n in pairs.items())
        assert row.groups_sha256 == (hashlib.sha256(as_text(groups).encode()).hexdigest() if groups else "")


def test_common_and_rare_pairs_sum_alike(spark, monkeypatch):
    texts = [" ".join(f"w{j}" for j in range(i)) for i in range(1, 40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    aligned = alignment.align(docs, *FILES).withColumnRenamed("doc_id", "row")
    counts = alignment.pair_counts(aligned)
    results = []
    for one_in in (1, 50, 10**9):
        monkeypatch.setattr(alignment, "ONE_IN", one_in)
        results.append(sorted(map(tuple, alignment.link_sums(aligned, counts).collect())))
    assert results[0] == results[1] == results[2]
    assert alignment.align(docs.limit(0), *FILES).count() == 0


def test_alphabet_covers_all_bytes():
    assert len(set(alignment.byte_alphabet())) == 256
    assert np.array_equal(alignment.ranges(np.array([5, 0, 9]), np.array([2, 0, 3])), [5, 6, 9, 10, 11])
