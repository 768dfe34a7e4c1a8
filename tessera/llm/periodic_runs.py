"""Finding and collapsing word sequences that repeat at least three times in a row.

A run of period q holds, at one of the doubling block lengths, a whole block
that occurs again q words later.  Blocks are compared with all places of the
window behind them at once: the sum of squared differences of their word
numbers, computed with number-theoretic transforms (exact integers modulo a
prime), is zero where the block occurs.  Each such distance is a seed, which is
extended to both sides as far as words that far apart are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import mixed
from tessera.session import ship_library

SHORTEST = 24
REPEATS = 3

#: 15 * 2**27 + 1; 31 generates its multiplicative group, so transforms may have up to 2**27 places.
PRIME, GENERATOR = 2013265921, 31
FIRST_BLOCK = 8
#: Numbers transformed at a time, and characters of texts searched together.
PLACES, SLICE = 1 << 18, 4_000_000

_U64 = np.uint64
_P = _U64(PRIME)
_BASE = _U64(0x9E3779B97F4A7C15)


def _roots(n: int, inverse: bool) -> np.ndarray:
    """Powers 0 .. n/2 - 1 of a root of unity of order ``n``."""
    root = pow(GENERATOR, (PRIME - 1) // n * (n - 1 if inverse else 1), PRIME)
    powers = np.ones(max(n // 2, 1), _U64)
    done = 1
    while done < n // 2:
        more = min(done, n // 2 - done)
        powers[done:done + more] = powers[:more] * _U64(pow(root, done, PRIME)) % _P
        done += more
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row; the result is in bit-reversed order."""
    rows, n = rows.copy(), rows.shape[1]
    powers, half = _roots(n, False), n // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0].copy(), pairs[:, :, 1]
        pairs[:, :, 0], pairs[:, :, 1] = (low + high) % _P, (low + _P - high) * powers[::n // (2 * half)] % _P
        half //= 2
    return rows


def restore(rows: np.ndarray) -> np.ndarray:
    """The rows whose transforms, in bit-reversed order, are given."""
    rows, n = rows.copy(), rows.shape[1]
    powers, half = _roots(n, True), 1
    while half < n:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0].copy(), pairs[:, :, 1] * powers[::n // (2 * half)] % _P
        pairs[:, :, 0], pairs[:, :, 1] = (low + high) % _P, (low + _P - high) % _P
        half *= 2
    return rows * _U64(pow(n, -1, PRIME)) % _P


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """For each block and each place of its window, the sum of squared differences modulo the prime."""
    length, places = blocks.shape[1], windows.shape[1] - blocks.shape[1] + 1
    size = 1 << (windows.shape[1] - 1).bit_length()
    reverse, wide = np.zeros((2, len(blocks), size), _U64)
    reverse[:, :length], wide[:, :windows.shape[1]] = blocks[:, ::-1], windows
    products = restore(transform(reverse) * transform(wide) % _P)[:, length - 1:length - 1 + places]
    squares = np.zeros((len(windows), windows.shape[1] + 1), _U64)
    np.cumsum(windows * windows % _P, axis=1, out=squares[:, 1:])
    own = (blocks * blocks % _P).sum(1, keepdims=True)
    return (own + squares[:, length:] - squares[:, :places] + (_P - products) * _U64(2)) % _P


def next_distance(words: np.ndarray) -> np.ndarray:
    """How far each word's next occurrence is; beyond the end if there is none."""
    order = np.argsort(words, kind="stable")
    distance = np.full(len(words), len(words), np.int64)
    again = words[order[1:]] == words[order[:-1]]
    distance[order[:-1][again]] = np.diff(order)[again]
    return distance


def occurrences(words: np.ndarray, again: np.ndarray, length: int, near: int, far: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the blocks of ``length`` words that occur again ``near`` to ``far`` - 1 words later, and the distances.

    Only blocks all of whose words come again within reach are transformed;
    no other can occur there.
    """
    reach = again[:len(again) // length * length].reshape(-1, length).max(1, initial=0)
    starts = np.flatnonzero(reach < far) * length
    padded = np.append(words, np.zeros(far + length, _U64)) % _P
    width, found = length + far - near - 1, []
    step = max(1, PLACES // (2 * width))
    for part in (starts[i:i + step] for i in range(0, len(starts), step)):
        sums = squared_differences(padded[part[:, None] + np.arange(length)],
                                   padded[part[:, None] + np.arange(near, near + width)])
        block, place = np.nonzero(sums == 0)
        inside = part[block] + place + near + length <= len(words)
        found.append((part[block][inside], place[inside] + near))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(map(np.concatenate, zip(*found, strict=True)))


class Spans:
    """Compares stretches of words with the stretches some distance behind them, by hashes of prefixes."""

    def __init__(self, words: np.ndarray):
        self.powers = np.full(len(words) + 1, _BASE, _U64)
        self.powers[0] = 1
        np.multiply.accumulate(self.powers, out=self.powers)
        self.prefix = np.zeros(len(words) + 1, _U64)
        np.cumsum(mixed(words.astype(_U64) + _U64(1)) * self.powers[:-1], out=self.prefix[1:])

    def equal(self, start: np.ndarray, end: np.ndarray, distance: np.ndarray) -> np.ndarray:
        own = (self.prefix[end] - self.prefix[start]) * self.powers[distance]
        return own == self.prefix[end + distance] - self.prefix[start + distance]

    def extend(self, at: np.ndarray, distance: np.ndarray, most: np.ndarray, sign: int) -> np.ndarray:
        """How many words from ``at`` on (or before it, for sign -1) equal those ``distance`` later, up to ``most``."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            there = at + sign * middle
            same = self.equal(np.minimum(at, there), np.maximum(at, there), distance)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """All runs in a sequence of word numbers from 1 on: start, length and smallest period.

    A run has at least ``SHORTEST`` words and ``REPEATS`` periods, and no
    neighbouring word continues it.  ``longest`` bounds its length.
    """
    again, spans, candidates = next_distance(words), None, []
    length, near = FIRST_BLOCK, 1
    while near * REPEATS <= longest and len(words) >= SHORTEST:
        start, distance = occurrences(words, again, length, near, 2 * length)
        if len(start):
            spans = spans or Spans(words)
            order = np.lexsort((start, distance))
            start, distance = start[order], distance[order]
            # blocks side by side that occur at one distance belong together; what follows them is shorter than a block
            first = np.ones(len(start), bool)
            first[1:] = (np.diff(distance) != 0) | (np.diff(start) != length)
            end, start, distance = start[np.append(first[1:], True)] + length, start[first], distance[first]
            low = start - spans.extend(start, distance, np.minimum(start, length), -1)
            high = end + spans.extend(end, distance, np.clip(len(words) - end - distance, 0, length), 1)
            long = high - low + distance >= np.maximum(SHORTEST, REPEATS * distance)
            candidates.append(np.stack([low[long], high[long] + distance[long], distance[long]], 1))
        near = length = 2 * length

    found: dict[tuple[int, int], int] = {}
    for start, end, period in sorted(map(tuple, np.concatenate(candidates).tolist())) if candidates else ():
        if found.get((start, end), period) < period:
            continue  # several of the smallest period
        # word by word: equal hashes alone prove nothing
        breaks = np.flatnonzero(words[start:end - period] != words[start + period:end]) + start
        for low, high in zip([start, *(breaks + 1).tolist()], [*breaks.tolist(), end - period], strict=True):
            if high - low + period >= max(SHORTEST, REPEATS * period):
                found[low, high + period] = min(period, found.get((low, high + period), period))
    return sorted((start, end - start, period) for (start, end), period in found.items())


def search(texts: list[str | None]) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """The runs of each text, and the text with only the first period of each; words are joined by one space."""
    split = [(text or "").encode().split() for text in texts]
    sizes = [len(words) for words in split]
    # the texts lie one after another, each followed by a word that occurs nowhere else
    joined = [word for i, words in enumerate(split) for word in (*words, i)]
    codes = pd.factorize(np.fromiter(joined, object, len(joined)))[0]
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    starts = np.cumsum([0, *(n + 1 for n in sizes)])
    for start, length, period in runs(codes + 1, max(sizes, default=0)):
        text = int(np.searchsorted(starts, start, "right")) - 1
        found[text].append((start - int(starts[text]), length, period))
    for words, own in zip(split, found, strict=True):
        if own:
            kept = np.ones(len(words), bool)
            for start, length, period in own:
                kept[start + period:start + length] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        yield own, b" ".join(words).decode()


def collapse(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every row of ``docs``, and its text without the repeats.

    Result: ``doc_id``, ``runs`` (``start``, ``length`` and ``period`` in
    words, in order of start and period) and ``collapsed``, the text with only
    the first period of each run.

    Words lie between ASCII white space.  Null and empty texts have no runs and
    an empty collapsed text.  Repeated rows are rows of their own, null ids
    stay null, an empty table gives an empty result, and other columns are
    never read.
    """
    ship_library(docs.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # texts of about SLICE characters are searched together
            part = batch["text"].str.len().fillna(0).cumsum() // SLICE
            for _, rows in batch.groupby(part):
                results = list(search([None if pd.isna(t) else t for t in rows["text"]]))
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"].astype("Int64").array,
                    "runs": [[dict(zip(("start", "length", "period"), r, strict=True)) for r in own] for own, _ in results],
                    "collapsed": [text for _, text in results]})

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    return texts.mapInPandas(run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, "
                                  "collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: how many runs it has, the one with the most repeats, and digests of runs and collapsed text."""
    found = collapse(docs)
    # of equal repeats the first run, then that of the smallest period
    ranked = F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"),
        r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    most = F.col("most")
    period = -most["shorter"]
    return found.withColumn("most", F.array_max(ranked)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-most["before"]).alias("start"),
        most["length"].alias("length"), period.alias("period"),
        F.expr("most.length * 1000 div -most.shorter").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256)
        .alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
