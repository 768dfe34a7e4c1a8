"""Aligning the tokens of two tokenizers over the same text.

Both cut a text at byte offsets.  Offsets where tokens of both end divide the
text into groups, and within a group every token of one is linked to every
token of the other.  The shared ends come from a galloping intersection: each
end of the shorter list is searched in the longer one in steps that double,
then by halving.

Neither tokenizer joins what a space after a visible character divides, so
each such chunk is aligned by itself, once for all its occurrences in a task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.session import materialize, ship_library
from tessera.tables import load

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: Token ids have at most so many bits, so a pair of them fits a long beside a row's number in its slice.
ID_BITS = 21
#: Pairs with more than one in so many links are looked up in a broadcast table, which therefore has fewer rows than this.
ONE_IN = 100_000

CHUNKS_KEPT = 200_000
TOGETHER = 16  # chunks encoded as one text
SLICE = 1_000_000

#: White space as either tokenizer may take it; U+180E counts in older Unicode versions.
_CHUNK_END = re.compile(r"(?<=[^\s\u180e])(?= )")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def gallop(values: np.ndarray, ends: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each value its first position in the ascending ``ends[low:high]`` that isn't below it.

    Steps from ``low`` double until they pass the value; halving finds the
    place between the last two.  All values move together.  Each range must
    hold an end that isn't below its value.
    """
    low, top, step = low.copy(), high - 1, 1
    moving, start = np.arange(len(values)), low.copy()
    while len(moving):
        probe = np.minimum(start[moving] + step, top[moving])
        below = ends[probe] < values[moving]
        top[moving[~below]] = probe[~below]
        moving = moving[below]
        low[moving] = probe[below]
        step *= 2
    while (open_ := low < top).any():
        middle = (low + top) // 2
        below = ends[middle] < values
        low = np.where(open_ & below, middle + 1, low)
        top = np.where(open_ & ~below, middle, top)
    return low


def shared_ends(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b`` of the ends that both hold, for many chunks one after another.

    ``sizes_a`` and ``sizes_b`` are the chunks' numbers of tokens.  In each
    chunk the shorter list is searched in the longer one.
    """
    found = []
    for short, long, n_short, n_long, drives in ((a, b, sizes_a, sizes_b, sizes_a <= sizes_b),
                                                 (b, a, sizes_b, sizes_a, sizes_a > sizes_b)):
        chunk = np.repeat(np.arange(len(drives)), n_short)
        at = np.flatnonzero(drives[chunk])
        high = np.cumsum(n_long)
        place = gallop(short[at], long, (high - n_long)[chunk[at]], high[chunk[at]])
        same = long[place] == short[at]
        found.append((at[same], place[same]))
    (a1, b1), (b2, a2) = found
    return np.sort(np.concatenate([a1, a2])), np.sort(np.concatenate([b1, b2]))


def byte_alphabet() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if visible, else one from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


def piece_bytes(piece: str) -> bytes:
    byte = _BYTE_PIECE.fullmatch(piece)
    return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()


class Side:
    """The vocabulary of one tokenizer: the bytes of each id, and each id as text with what may follow it in a group."""

    def __init__(self, spelling: list[bytes], last: str):
        self.spelling = spelling
        self.lengths = np.array([len(s) for s in spelling])
        self.texts = np.array([[f"{i},", f"{i}{last}"] for i in range(len(spelling))], object)

    def spells(self, ids: list[int], chunk: str) -> bool:
        return b"".join([self.spelling[i] for i in ids]) == chunk.encode()


def flat(lists: Iterable[list[int]]) -> np.ndarray:
    """All numbers in one array."""
    return np.fromiter(chain.from_iterable(lists), np.int64)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, one range after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Aligner:
    """Aligns byte-level BPE tokens (A) with the pieces of a sentence-piece model (B), chunk by chunk."""

    def __init__(self, byte_definition: bytes, piece_model: bytes):
        self.a = Tokenizer.from_buffer(byte_definition)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        byte_of = {char: value for value, char in enumerate(byte_alphabet())}
        tokens = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.side_a = Side([bytes(byte_of[c] for c in token) for token in tokens], "|")
        self.space = [self.b.piece_to_id("▁")]
        self.side_b = Side([piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())], ";")
        self.forget()

    def forget(self) -> None:
        #: Each chunk's number, or -1 if a tokenizer doesn't spell it.
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.empty((0, 4), np.int64)  # tokens of A and of B, groups, linked pairs
        self.starts = np.empty(0, np.int64)
        self.pairs = np.empty(0, np.int64)

    def learn(self, chunks: list[str]) -> None:
        """Align new chunks: many read as one text, and those of a text that isn't spelled one by one."""
        closed = [not (c[-1].isspace() or c[-1] == "\u180e") for c in chunks]  # others could join what follows
        alone = [[c] for c, good in zip(chunks, closed, strict=True) if not good]
        chunks = list(compress(chunks, closed))
        failed = self.learn_texts([chunks[i:i + TOGETHER] for i in range(0, len(chunks), TOGETHER)] + alone)
        failed = self.learn_texts([[c] for text in failed for c in text])
        self.known.update((c, -1) for [c] in failed)

    def learn_texts(self, texts: list[list[str]]) -> list[list[str]]:
        """Align the chunks of each text; returns the texts that a tokenizer doesn't spell."""
        joined = ["".join(text) for text in texts]
        encoded = [e.ids for e in self.a.encode_batch_fast(joined, add_special_tokens=False)]
        # the piece model puts a space before a text by itself, unless the text is empty
        pieces = [ids or self.space for ids in self.b.encode([text[1:] for text in joined], num_threads=1)]
        spelled = [self.side_a.spells(x, t) and self.side_b.spells(y, t)
                   for t, x, y in zip(joined, encoded, pieces, strict=True)]
        failed = [text for text, good in zip(texts, spelled, strict=True) if not good]
        chunks = list(chain.from_iterable(compress(texts, spelled)))
        if not chunks:
            return failed

        a, b = flat(compress(encoded, spelled)), flat(compress(pieces, spelled))
        stops_a, stops_b = np.cumsum(self.side_a.lengths[a]), np.cumsum(self.side_b.lengths[b])
        stops = np.cumsum([len(c.encode()) for c in chunks])
        sizes_a, sizes_b = (np.diff(np.searchsorted(x, stops), prepend=-1) for x in (stops_a, stops_b))
        last_a, last_b = shared_ends(stops_a, stops_b, sizes_a, sizes_b)
        in_a, in_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)  # tokens per group
        links = in_a * in_b
        place = ranges(np.zeros_like(links), links)
        wide = np.repeat(in_b, links)
        pairs = (a[np.repeat(last_a - in_a + 1, links) + place // wide] << ID_BITS
                 | b[np.repeat(last_b - in_b + 1, links) + place % wide])

        ends_a, ends_b = np.zeros(len(a), int), np.zeros(len(b), int)
        ends_a[last_a] = ends_b[last_b] = 1
        text = np.empty(len(a) + len(b), object)  # each group's tokens of A, then those of B
        text[np.arange(len(a)) + np.repeat(last_b - in_b + 1, in_a)] = self.side_a.texts[a, ends_a]
        text[np.arange(len(b)) + np.repeat(last_a + 1, in_b)] = self.side_b.texts[b, ends_b]
        text, stop = text.tolist(), np.append(0, np.cumsum(sizes_a + sizes_b)).tolist()
        groups = ["".join(text[i:j]) for i, j in pairwise(stop)]

        per_chunk = np.diff(np.searchsorted(last_a, np.cumsum(sizes_a)), prepend=0)
        n_links = np.add.reduceat(links, np.cumsum(per_chunk) - per_chunk)
        self.known.update(zip(chunks, range(len(self.groups), len(self.groups) + len(chunks)), strict=True))
        self.groups += groups
        self.starts = np.concatenate([self.starts, len(self.pairs) + np.cumsum(n_links) - n_links])
        self.counts = np.concatenate([self.counts, np.stack([sizes_a, sizes_b, per_chunk, n_links], 1)])
        self.pairs = np.concatenate([self.pairs, pairs])
        return failed

    def documents(self, texts: list[str | None]) -> list[np.ndarray]:
        """The numbers of each text's chunks, read with a space before it; none if a text is null, empty or not spelled."""
        split = [_CHUNK_END.split(" " + text) if text else [] for text in texts]
        if len(self.known) > CHUNKS_KEPT:
            self.forget()
        self.learn(list(set().union(*split) - self.known.keys()))
        found = [np.array([self.known[c] for c in chunks], np.int64) for chunks in split]
        return [chunks if (chunks >= 0).all() else chunks[:0] for chunks in found]

    def links(self, documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct linked pairs of each document: where each document's begin and end, the pairs, and how often each is linked."""
        chunks = np.concatenate(documents)
        n = self.counts[chunks, 3]
        owner = np.repeat(np.arange(len(documents)), [self.counts[d, 3].sum() for d in documents])
        found, times = np.unique(owner << 2 * ID_BITS | self.pairs[ranges(self.starts[chunks], n)], return_counts=True)
        owners = np.arange(len(documents) + 1) << 2 * ID_BITS
        return np.searchsorted(found, owners), found & (1 << 2 * ID_BITS) - 1, times


@lru_cache(maxsize=2)
def aligner(byte_definition: bytes, piece_model: bytes) -> Aligner:
    """One aligner and its known chunks per Python worker."""
    return Aligner(byte_definition, piece_model)


def align(docs: DataFrame, byte_definition: bytes, piece_model: bytes) -> DataFrame:
    """Groups and links between the tokens of two tokenizers, for every row of ``docs``.

    Result: ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``groups``
    (ids of both sides, ``a1,a2|b1;a3|b2``), and ``links``, an array with each
    linked ``pair`` of ids (A's id shifted by ``ID_BITS``, plus B's) and how
    often it is linked, ``times``.

    A text is read with a space before it.  Null and empty texts, and texts
    that a tokenizer doesn't spell byte by byte, have no tokens.  Repeated rows
    are rows of their own, null ids stay null, an empty table gives an empty
    result, and other columns are never read.
    """
    ship_library(docs.sparkSession)

    def rows(ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
        own = aligner(byte_definition, piece_model)
        documents = own.documents(texts)
        offsets, pairs, times = own.links(documents)
        links = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(pairs, pa.int64()), pa.array(times, pa.int64())], ["pair", "times"]))
        counts = np.stack([own.counts[chunks, :3].sum(0) for chunks in documents])
        groups = ["".join([own.groups[c] for c in chunks.tolist()])[:-1] for chunks in documents]
        return pa.RecordBatch.from_arrays([ids, *map(pa.array, counts.T), pa.array(groups, pa.string()), links],
                                          ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # only one slice of texts at a time becomes Python strings
            sizes = 1 + pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            starts = np.unique(np.cumsum(sizes) // SLICE, return_index=True)[1]
            for start, end in pairwise([*starts.tolist(), len(sizes)]):
                part = batch.slice(start, end - start)
                yield rows(part["doc_id"], part["text"].to_pylist())

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, groups string, "
                                 "links array<struct<pair: long, times: long>>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Per linked pair of ids: the ``docs`` that hold it, and whether no other pair of its A id is in more (``best``)."""
    counts = aligned.select(F.explode("links.pair").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs"))
    counts = materialize(counts.withColumn("a", F.shiftright("pair", ID_BITS)), "pair-counts")
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    return materialize(counts.join(most, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best")),
                       "pairs")


def link_sums(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Per ``row``: its links, those of a best pair, and the sum of their pairs' document counts.

    Common pairs are looked up where the links are.  Only links of rare pairs
    are shuffled, and no rare pair holds many of them.
    """
    total = counts.agg(F.sum("docs")).first()[0] or 0
    common = F.col("docs") > total / ONE_IN
    links = aligned.select("row", F.inline("links"))
    near = links.join(F.broadcast(counts.filter(common)), "pair")
    far = links.join(F.broadcast(counts.filter(common).select("pair")), "pair", "left_anti").join(
        counts.filter(~common), "pair")
    return near.unionByName(far).groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("docs")).alias("count_sum"))


def read_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file, by default from the folder that ``TOKENIZER_DIR`` names (under two megabytes)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are in the corpus."""
    aligned = align(load(spark, tables_dir, "documents"), read_file(BYTE_FILE), read_file(PIECE_FILE))
    digest = F.when(F.col("n_groups") == 0, "").otherwise(F.sha2("groups", 256))
    aligned = materialize(aligned.withColumn("groups_sha256", digest).drop("groups")
                          .withColumn("row", F.monotonically_increasing_id()), "aligned")
    sums = link_sums(aligned, pair_counts(aligned))
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")), "groups_sha256")
