"""Byte-level BPE: encode texts by a file of token ranks, decode tokens to raw bytes.

Token ids are kept packed, four little-endian bytes each, the form in which
training jobs map token files into memory.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import bound_batches, ship_library
from tessera.tables import load

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: How the rank file's vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_LENGTH = 50_000
#: White space as the split pattern takes it (the Unicode property).
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SAFE = re.compile(f"(?<=[^{_WHITE}])[{_WHITE}]")
#: A blank of this length is one token candidate: all of it at a text's end, all but its last character before a word.
_BLANK = re.compile(rf"[{_WHITE}]{{10000,}}\Z|[{_WHITE}]{{10000,}}(?=[{_WHITE}])")


@lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    """The tokenizer for the contents of a rank file; built once in each Python worker."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding(hashlib.sha256(ranks).hexdigest(), pat_str=pattern, mergeable_ranks=table,
                             special_tokens={})


def pieces(text: str, length: int = PIECE_LENGTH) -> Iterator[str]:
    """Cut a text where no token can span: before white space that follows a visible character.

    No match of the split pattern holds a visible character followed by white
    space, so the pieces give the same tokens as the whole.  A stretch without
    such a place stays whole.
    """
    start = 0
    while len(text) - start > length and (cut := _SAFE.search(text, start + length)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(text: str | None, ranks: bytes, pattern: str = SPLIT_PATTERN, length: int = PIECE_LENGTH) -> bytes:
    """Packed token ids of one text.

    Very long blanks would exhaust the pattern's look-ahead; each is encoded
    by itself as the single match that it is.
    """
    words = encoding(ranks, pattern)
    ids: list[int] = []
    for piece in pieces(text or "", length):
        start = 0
        for blank in _BLANK.finditer(piece) if len(piece) >= 10_000 else ():
            ids += words.encode_ordinary(piece[start:blank.start()])
            ids += encoding(ranks, r"\s+").encode_ordinary(blank[0])
            start = blank.end()
        ids += words.encode_ordinary(piece[start:])
    return np.array(ids, "<u4").tobytes()


def decode_ids(packed: bytes | None, ranks: bytes, pattern: str = SPLIT_PATTERN) -> bytes:
    return encoding(ranks, pattern).decode_bytes(np.frombuffer(packed or b"", "<u4").tolist())


def encode(text: Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Packed token ids of a text column; a null text gives no tokens, as an empty one."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.array((encode_text(t.as_py(), ranks, pattern) for t in texts), pa.binary(), size=len(texts))

    return F.arrow_udf(run, "binary")(text)


def decode(tokens: Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """The raw bytes that packed token ids stand for; null ids give no bytes."""
    def run(packed: pd.Series) -> pd.Series:
        return packed.map(lambda ids: decode_ids(ids, ranks, pattern))

    return F.pandas_udf(run, "binary")(tokens)


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """A rank file of the tokenizer folder, by default the one that ``TOKENIZER_DIR`` names (under a megabyte)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def tokenize(docs: DataFrame, ranks: bytes, keep: Sequence[str] = ("doc_id", "source")) -> DataFrame:
    """The columns ``keep`` and the packed ``tokens`` of every row of ``docs``; nulls in them stay."""
    ship_library(docs.sparkSession)
    bound_batches(docs.sparkSession)
    return docs.select(*(docs[c] for c in keep), encode(docs["text"], ranks).alias("tokens"))


def round_trip(text: Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """``struct<tokens, decoded>`` from one pass: the packed ids and the bytes they decode to."""
    def run(texts: pd.Series) -> pd.DataFrame:
        tokens = texts.map(lambda t: encode_text(t, ranks, pattern))
        return pd.DataFrame({"tokens": tokens, "decoded": tokens.map(lambda ids: decode_ids(ids, ranks, pattern))})

    return F.pandas_udf(run, "tokens binary, decoded binary")(text)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, digests of the ids and of the decoded bytes."""
    ship_library(spark)
    both = round_trip(F.col("text"), read_ranks()).alias("both")
    return load(spark, tables_dir, "documents").select("doc_id", both).select(
        "doc_id", (F.octet_length("both.tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("both.tokens", 256).alias("ids_sha256"), F.sha2("both.decoded", 256).alias("decoded_sha256"))
