"""Packing documents into token sequences of a fixed length, in one pass with bounded memory.

Each task keeps a fixed number of open windows.  A document goes where it
leaves the least room; when it fits nowhere, the fullest window is written and
a new one opens.  Documents longer than a window fill whole ones first.  The
windows that are still open at the end are merged across groups of tasks.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.session import materialize, ship_library
from tessera.tables import load

TOKENIZER_FILE = "word_bpe_49k.json"
CAPACITY = 4096
END_OF_DOCUMENT = 2
#: Open windows of a task; more of them leave smaller gaps.
WINDOWS = 64
#: So many tasks merge their last windows together, which bounds a group at every size of the corpus.
TASKS_PER_MERGE = 16

CLOSING = b".,;:!?*&)\"'"

WORDS_KEPT = 1_000_000
SLICE = 2_000_000

SCHEMA = "doc_id long, start long, tokens binary, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    """A stretch of one document's tokens, four little-endian bytes each."""

    doc_id: int | None
    start: int
    tokens: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.tokens) // 4

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (self._replace(tokens=self.tokens[:4 * length]),
                self._replace(tokens=self.tokens[4 * length:], start=self.start + length))


class WordTokenizer:
    """Packed ids of texts whose tokenizer never joins what white space divides: each distinct word is encoded once.

    The tokenizer must ignore the case of A-Z.
    """

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.encode_special_tokens = True
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.ends_word = np.array([(token or "").endswith("</w>") for token in tokens])
        self.known: dict[bytes, bytes] = {}

    def encode_each(self, words: list[str]) -> list[bytes]:
        """Packed ids of words; those of letters only are encoded as one text and told apart by their last tokens."""
        if len(words) > 1 and all(map(str.isalpha, words)):
            ids = np.array(self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
            ends = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
            if len(ends) == len(words):
                packed = ids.tobytes()
                return [packed[i:j] for i, j in pairwise([0, *ends.tolist()])]
        encoded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def learn(self, words: set[bytes]) -> None:
        """Encode new words.  Closing punctuation is a token candidate of its own, so it is encoded apart."""
        stems = {word: stem.lower() if stem.isascii() else stem for word in words
                 if (stem := word.rstrip(CLOSING))[-1:].isalnum()}
        new = {*stems.values(), *(word[len(stem):] for word, stem in stems.items()), *(words - stems.keys())}
        new = {word: word.decode() for word in new - self.known.keys()}
        for letters in (True, False):
            own = [w for w, text in new.items() if text.isalpha() == letters]
            for some in (own[i:i + 1000] for i in range(0, len(own), 1000)):
                self.known.update(zip(some, self.encode_each([new[w] for w in some]), strict=True))
        self.known.update({word: self.known[stem] + self.known[word[len(stem):]] for word, stem in stems.items()})

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text; a null text counts as empty."""
        for part in slices(texts):
            words = [t.encode().split() for t in part]
            if len(self.known) > WORDS_KEPT:
                self.known.clear()
            self.learn(set().union(*words) - self.known.keys())
            for each in words:
                yield b"".join(map(self.known.__getitem__, each))


def slices(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Consecutive texts together, up to about ``SLICE`` characters."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= SLICE:
            yield part
            part, size = [], 0
    if part:
        yield part


@lru_cache(maxsize=2)
def word_tokenizer(definition: bytes) -> WordTokenizer:
    """One tokenizer and its known words per Python worker."""
    return WordTokenizer(definition)


class OpenWindows:
    """A bounded number of partly filled windows, ordered by the room they have left."""

    def __init__(self, capacity: int = CAPACITY, most: int = WINDOWS):
        self.capacity, self.most = capacity, most
        self.room: list[int] = []
        self.windows: list[list[Piece]] = []

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a document; yields the windows that this completes."""
        while piece.length >= self.capacity:
            full, piece = piece.cut(self.capacity)
            yield [full]
        if not piece.length:
            return
        best = bisect_left(self.room, piece.length)
        if best < len(self.room):
            room, window = self.room.pop(best), self.windows.pop(best)
        else:
            if len(self.room) == self.most:
                self.room.pop(0)
                yield self.windows.pop(0)
            room, window = self.capacity, []
        window.append(piece)
        room -= piece.length
        if not room:
            yield window
            return
        at = bisect_left(self.room, room)
        self.room.insert(at, room)
        self.windows.insert(at, window)


def merge(windows: list[list[Piece]], capacity: int = CAPACITY) -> Iterator[list[Piece]]:
    """Full windows out of partly filled ones.

    The emptiest are taken apart to fill the others, cutting documents where
    needed.  What is left in the end goes into windows whose lengths are
    powers of two, which need no padding.
    """
    waiting = deque(sorted(windows, key=lambda w: sum(p.length for p in w)))
    loose: list[Piece] = []
    while waiting or loose:
        window = waiting.pop() if waiting else []
        room = capacity - sum(p.length for p in window)
        while room and (loose or waiting):
            loose = loose or waiting.popleft()
            piece = loose.pop()
            if piece.length > room:
                piece, rest = piece.cut(room)
                loose.append(rest)
            window.append(piece)
            room -= piece.length
        if not room:
            yield window
            continue
        left = capacity - room
        while left:
            size = 1 << (left.bit_length() - 1)
            left -= size
            part = []
            while size:
                piece = window.pop()
                if piece.length > size:
                    piece, rest = piece.cut(size)
                    window.append(rest)
                part.append(piece)
                size -= piece.length
            yield part


def table(windows: Iterable[tuple[int, list[Piece]]]) -> pd.DataFrame:
    """One row per piece of numbered windows, with its place in the window."""
    rows = []
    for number, window in windows:
        offset = 0
        for piece in window:
            rows.append((*piece, number, offset))
            offset += piece.length
    out = pd.DataFrame(rows, columns=["doc_id", "start", "tokens", "doc_tokens", "sequence_id", "offset"])
    return out.astype({"doc_id": "Int64"})


def pack(docs: DataFrame, definition: bytes, capacity: int = CAPACITY, windows: int = WINDOWS) -> DataFrame:
    """Sequences of at most ``capacity`` tokens that hold every token of ``docs`` once.

    Each document is its text's tokens and an end mark.  Result, one row per
    piece of a document: ``doc_id``, ``start`` (the document's tokens before
    it), ``tokens`` (packed ids), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.

    Null and empty texts are documents of the end mark alone.  Repeated rows
    are packed as often as they occur, and null ids stay null.  An empty table
    gives an empty result.  Other columns are never read.
    """
    ship_library(docs.sparkSession)
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 32
        opened, count = OpenWindows(capacity, windows), 0
        for batch in batches:
            done = []
            for doc_id, ids in zip(batch["doc_id"], word_tokenizer(definition).encode(batch["text"])):
                ids += end
                for window in opened.add(Piece(None if pd.isna(doc_id) else int(doc_id), 0, ids, len(ids) // 4)):
                    done.append((first + count, window))
                    count += 1
                if len(done) >= 1000:
                    yield table(done).assign(merge=None)
                    done = []
            yield table(done).assign(merge=None)
        left = ((first + count + i, window) for i, window in enumerate(opened.windows))
        yield table(left).assign(merge=(first >> 32) // TASKS_PER_MERGE)

    def run_merge(group: tuple, left: pd.DataFrame) -> pd.DataFrame:
        left = left.sort_values(["sequence_id", "offset"])
        pieces = [Piece(None if pd.isna(r.doc_id) else int(r.doc_id), r.start, r.tokens, r.doc_tokens)
                  for r in left.itertuples()]
        by_window: dict[int, list[Piece]] = {}
        for number, piece in zip(left["sequence_id"], pieces):
            by_window.setdefault(number, []).append(piece)
        # numbers of the upper half, which no task of the first pass reaches
        first = (group[0] * TASKS_PER_MERGE << 32) + (1 << 31)
        return table((first + i, window) for i, window in enumerate(merge(list(by_window.values()), capacity)))

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    packed = materialize(texts.mapInPandas(run, f"{SCHEMA}, merge long"), "packed")
    merged = packed.filter("merge is not null").groupBy("merge").applyInPandas(run_merge, SCHEMA)
    return packed.filter("merge is null").drop("merge").unionByName(merged)


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> bytes:
    """A tokenizer definition, by default from the folder that ``TOKENIZER_DIR`` names (a few megabytes)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 4096 tokens: the place, length and checksum of each piece."""
    pieces = pack(load(spark, tables_dir, "documents"), read_tokenizer())
    return pieces.select("doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("length"),
                         F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
