"""Tokens equal those of the tokenizer over the whole text, and decode to the same bytes."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.llm import byte_bpe

RANKS = byte_bpe.read_ranks()
WHOLE = byte_bpe.encoding(RANKS, byte_bpe.SPLIT_PATTERN)


def ids(text, length=byte_bpe.PIECE_LENGTH):
    return np.frombuffer(byte_bpe.encode_text(text, RANKS, length=length), "<u4").tolist()


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab's1 \n\t\x1c\x85 é!<|>漢"), max_size=60))
def test_pieces_change_no_token(text):
    assert ids(text, length=3) == WHOLE.encode_ordinary(text)


def test_long_blanks_and_words():
    for text in (" " * 300_000, "a" + " " * 200_000 + "b", "\n" * 150_000 + " c", "d" * 200_000):
        assert WHOLE.decode_bytes(ids(text)) == text.encode()
    for text in (" " * 11_000, "a" + " " * 11_000 + "b", "a" + " \n" * 6_000 + "b", "\t" * 11_000 + "x"):
        assert ids(text) == WHOLE.encode_ordinary(text)


def test_columns(spark):
    docs = spark.createDataFrame([(1, "Hello world", "s"), (2, None, None), (None, "", "s"), (2, "<|endoftext|>", "s")],
                                 "doc_id long, text string, source string")
    out = byte_bpe.tokenize(docs, RANKS).withColumn("bytes", byte_bpe.decode(F.col("tokens"), RANKS)).collect()
    assert [bytes(r["bytes"]).decode() for r in out] == ["Hello world", "", "", "<|endoftext|>"]
    assert byte_bpe.tokenize(docs.limit(0), RANKS).count() == 0


def test_documents_round_trip(spark, sf_small):
    got = {r.doc_id: r for r in byte_bpe.document_tokens(spark, sf_small).collect()}
    for doc_id, text in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").limit(100).collect():
        packed = np.array(WHOLE.encode_ordinary(text), "<u4")
        assert got[doc_id].n_tokens == len(packed)
        assert got[doc_id].ids_sha256 == hashlib.sha256(packed.tobytes()).hexdigest()
        assert got[doc_id].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_long_blank_at_the_end_is_one_match():
    for blank in (" " * 10_001, " " * 10_001 + "\n"):
        assert [m[0] for m in byte_bpe._BLANK.finditer("a" + blank)] == [blank]
    assert [m[0] for m in byte_bpe._BLANK.finditer(" " * 10_001 + "a")] == [" " * 10_000]
