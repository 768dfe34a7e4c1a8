"""Packed sequences hold every token of every document once, in order and without gaps."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm import packing

DEFINITION = packing.read_tokenizer()


WHOLE = Tokenizer.from_buffer(DEFINITION)
WHOLE.encode_special_tokens = True


def whole(text):
    return WHOLE.encode(text or "", add_special_tokens=False).ids


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text(st.sampled_from("aB's1 \n\t\x1c\x85 éΣ!?.\"<|>漢"), max_size=40), max_size=5))
def test_words_give_the_tokens_of_the_whole_text(texts):
    assert list(packing.word_tokenizer(DEFINITION).encode(texts)) == [packed(whole(t)) for t in texts]


def pieces(lengths):
    return [packing.Piece(i, 0, packed(range(n)), n) for i, n in enumerate(lengths)]


def check(windows, lengths, capacity):
    """Every token lies in one window, and no window is too long."""
    found = {i: {} for i in range(len(lengths))}
    for window in windows:
        assert 0 < sum(p.length for p in window) <= capacity
        for p in window:
            assert p.start not in found[p.doc_id]
            found[p.doc_id][p.start] = p.tokens
    for i, n in enumerate(lengths):
        assert b"".join(found[i][start] for start in sorted(found[i])) == packed(range(n))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=60), st.integers(1, 5), st.sampled_from([8, 10, 16]))
def test_windows_hold_everything_once(lengths, most, capacity):
    opened = packing.OpenWindows(capacity, most)
    closed = []
    for piece in pieces(lengths):
        closed += opened.add(piece)
        assert len(opened.windows) <= most
    merged = list(packing.merge(list(opened.windows), capacity))
    check(closed + merged, lengths, capacity)
    for window in merged:
        size = sum(p.length for p in window)
        assert size == capacity or size & (size - 1) == 0


def test_best_fit_and_fullest_first():
    opened = packing.OpenWindows(10, 2)
    done = []
    for piece in pieces([7, 6, 3, 5, 4]):
        done.append([[p.doc_id for p in w] for w in opened.add(piece)])
    # 3 completes the window of 7; 5 opens another beside that of 6, which 4 completes
    assert done == [[], [], [[0, 2]], [], [[1, 4]]]
    assert [[p.doc_id for p in w] for w in packing.OpenWindows(10, 1).add(pieces([25])[0])] == [[0], [0]]


@pytest.mark.parametrize("tasks", [1, 20])
def test_documents_with_odd_rows(spark, tasks):
    texts = [(1, "Hello world"), (2, None), (3, ""), (None, "a null id"), (4, "twice"), (4, "twice"), (5, "long one " * 9000)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, offset int").repartition(tasks)
    rows = packing.pack(docs, DEFINITION).collect()
    sequences, documents = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(r.tokens) // 4))
        documents.setdefault(r.doc_id, []).append((r.start, bytes(r.tokens)))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
    texts = dict(texts)
    for doc_id, parts in documents.items():
        times = 2 if doc_id == 4 else 1
        assert b"".join(sorted(t for _, t in parts) if times == 2 else [t for _, t in sorted(parts)]) == \
            packed((whole(texts[doc_id]) + [2]) * times)
    assert packing.pack(docs.limit(0), DEFINITION).count() == 0


def test_table_in_sequences(spark, sf_small):
    rows = packing.document_sequences(spark, sf_small).toPandas()
    filled = rows.groupby("sequence_id")["length"].sum()
    padded = filled.where(np.log2(filled) % 1 == 0, 4096)
    assert filled.max() <= 4096 and filled.sum() / padded.sum() > 0.98
    docs = rows.groupby("doc_id")
    assert (docs["length"].sum() == docs["doc_tokens"].first()).all()
    assert len(docs) == spark.read.parquet(f"{sf_small}/documents.parquet").count()
