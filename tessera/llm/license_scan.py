"""License scans: find known licence wording anywhere in a text.

Texts are cut into overlapping windows of word shingles.  MinHash values of a
window retrieve the templates that share any of them, and the exact share of a
template's shingles that the window holds decides.

A template of up to ``s`` shingles lies within one window of ``2 s`` shingles
that start every ``s``.  With more than half of ``s`` shingles in the template
and four fifths of them present, the similarity to the window is at least 0.2,
and one of 32 single-value bands collides with a probability of 0.999.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.license_texts import TEMPLATES
from tessera.llm.words import WORD, hashes, mixed, tokens
from tessera.session import ship_library
from tessera.tables import load

SHINGLE, CONTAINMENT, BANDS = 5, 0.8, 32
PART = 1 << 16  # shingles matched at a time, which bounds memory for long texts
LEADING = 22  # bits by which most MinHash values are told from those of all templates at once
_FACTORS = mixed(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)
LICENSES = "array<struct<license: string, start: int, end: int, containment: double>>"


def shingles(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, ignoring case and punctuation, with their starts and ends in the text."""
    lowered = text.lower()
    if len(lowered) != len(text):  # a few capitals become two characters
        lowered = "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
    codes, starts, ends, kinds = tokens(lowered)
    words = kinds == WORD
    starts, ends = starts[words], ends[words]
    n = max(len(starts) - SHINGLE + 1, 0)
    word, found = hashes(codes, starts, ends), np.zeros(n, np.uint64)
    for i in range(SHINGLE):
        found = mixed(found * np.uint64(31) + word[i:i + n])
    return found, starts[:n], ends[SHINGLE - 1:]


def window_minima(found: np.ndarray, sizes: Sequence[int]) -> dict[int, np.ndarray]:
    """For each size ``s``, a power of two: the MinHash values of all windows of ``2 s`` shingles, one every ``s``."""
    values, width, minima = _FACTORS[:, None] * found, 1, {}
    for size in sorted(sizes):
        if size > width:
            values = np.minimum.reduceat(values, np.arange(0, values.shape[1], size // width), axis=1)
            width = size
        minima[size] = np.minimum(values, np.append(values[:, 1:], values[:, -1:], axis=1))
    return minima


@cache
def _templates() -> dict[int, list[tuple[str, np.ndarray, np.ndarray]]]:
    """By window size: licence, distinct shingles and MinHash values of each template that is long enough."""
    out: dict[int, list] = {}
    for name, text in TEMPLATES:
        found = np.unique(shingles(text)[0])
        if len(found):
            out.setdefault(1 << (len(found) - 1).bit_length(), []).append((name, found, (found[:, None] * _FACTORS).min(axis=0)))
    return out


@cache
def _signatures(size: int) -> tuple[np.ndarray, dict[int, list[int]]]:
    """Which leading bits the MinHash values of a size's templates have, and the templates of each value."""
    leading, owners = np.zeros(1 << LEADING, bool), {}
    for i, (_, _, signature) in enumerate(_templates()[size]):
        leading[signature >> np.uint64(64 - LEADING)] = True
        for value in signature.tolist():
            owners.setdefault(value, []).append(i)
    return leading, owners


def licenses(text: str | None, containment: float = CONTAINMENT) -> list[dict]:
    """Licences in a text with their place and the share of the template that is there, in order of place.

    Where templates claim the same words, the one that fits most of them counts.
    """
    every, first, last = shingles(text or "")
    sizes = sorted(_templates())
    hits: dict[tuple[str, int, int], tuple] = {}
    for part in range(0, len(every), PART):  # parts overlap by the longest window
        found = every[part:part + PART + 2 * sizes[-1]]
        for name, share, matched, places in _matches(found, window_minima(found, sizes), containment):
            places = places + part
            start, end = int(places[0]), int(places[-1])
            hit = (2 * matched - (end + 1 - start), share, places)  # words that fit, less those that don't
            hits[name, start, end] = max(hits.get((name, start, end), hit), hit, key=lambda h: h[:2])
    claimed, out = np.zeros(len(every), bool), []
    for (name, start, end), (_, share, places) in sorted(hits.items(), key=lambda h: (-h[1][0], -h[1][1], h[0])):
        if 2 * claimed[places].sum() < len(places):
            claimed[places] = True
            out.append({"license": name, "start": int(first[start]), "end": int(last[end]), "containment": share})
    return sorted(out, key=lambda h: (h["start"], h["license"]))


def _matches(found: np.ndarray, minima: dict[int, np.ndarray], containment: float
             ) -> Iterator[tuple[str, float, int, np.ndarray]]:
    """Licence, share and number of the template's shingles, and their places, wherever a window of ``found`` holds enough."""
    for size, templates in _templates().items():
        leading, owners = _signatures(size)
        bands, windows = np.nonzero(leading[minima[size] >> np.uint64(64 - LEADING)])
        pairs = {(w, i) for w, value in zip(windows.tolist(), minima[size][bands, windows].tolist(), strict=True)
                 for i in owners.get(value, ())}
        for window, i in sorted(pairs):
            name, wanted, _ = templates[i]
            at = window * size
            there = np.flatnonzero(np.isin(found[at:at + 2 * size], wanted)) + at
            rest = [there]
            while rest:  # a window may hold a notice more than once
                there = rest.pop()
                which = found[there].tolist()
                if (matched := len(set(which))) >= containment * len(wanted):
                    a, b = _shortest(which, there)
                    yield name, matched / len(wanted), matched, there[a:b]
                    rest += [there[:a], there[b:]]


def _shortest(which: list[int], there: np.ndarray) -> tuple[int, int]:
    """The shortest stretch that holds every distinct value of ``which``, whose places are ``there``, and what adjoins it."""
    held: dict[int, int] = {}
    distinct, a, best = len(set(which)), 0, (0, len(which))
    for b, value in enumerate(which, 1):
        held[value] = held.get(value, 0) + 1
        while held[which[a]] > 1:
            held[which[a]] -= 1
            a += 1
        if len(held) == distinct and there[b - 1] - there[a] < there[best[1] - 1] - there[best[0]]:
            best = a, b
    a, b = best
    while a and there[a - 1] == there[a] - 1:  # wording that the template repeats
        a -= 1
    while b < len(there) and there[b] == there[b - 1] + 1:
        b += 1
    return a, b


def scan(text: Column) -> Column:
    """Licences of a text column; null and short texts have none."""
    return F.pandas_udf(lambda texts: texts.map(licenses), LICENSES)(text)


def with_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``licenses`` of every row of ``docs``, repeated rows included."""
    ship_library(docs.sparkSession)
    return docs.select(docs["doc_id"], scan(docs["text"]).alias("licenses"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in every document, with their places."""
    return with_licenses(load(spark, tables_dir, "documents"))
