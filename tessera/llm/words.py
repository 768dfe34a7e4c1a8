"""Numpy views of a text: code points, words and word hashes, without a Python loop over words."""

from __future__ import annotations

from functools import cache

import numpy as np

SPACE, WORD, SYMBOL = 0, 1, 2
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_U64 = np.uint64


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


@cache
def character_kinds() -> np.ndarray:
    """For each code point: space, part of a word, or symbol."""
    chars = map(chr, range(0x110000))
    return np.fromiter((WORD if c.isalnum() else SPACE if c.isspace() else SYMBOL for c in chars), np.uint8, 0x110000)


_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. n - 1`` modulo 2**64; the table grows as longer texts come."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 17), base, _U64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the SplitMix64 finaliser)."""
    h = (h ^ (h >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U64(27))) * _U64(0x94D049BB133111EB)
    return h ^ (h >> _U64(31))


def hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``codes``, from prefix sums of one polynomial."""
    n = len(codes)
    prefix = np.zeros(n + 1, _U64)
    np.cumsum((codes.astype(_U64) + _U64(1)) * _powers_of(_BASE, n), out=prefix[1:])
    return mixed((prefix[ends] - prefix[starts]) * _powers_of(pow(_BASE, -1, 1 << 64), n + 1)[starts])


def tokens(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of word characters and runs of symbols: code points, starts, ends and kinds."""
    codes = code_points(text)
    kinds = character_kinds()[codes]
    edges = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1 if len(codes) else np.empty(0, np.int64)
    starts, ends = np.append(0, edges), np.append(edges, len(codes))
    if not len(codes):
        starts = ends = edges
    kept = kinds[starts] != SPACE
    return codes, starts[kept], ends[kept], kinds[starts[kept]]


def token_hashes(text: str) -> np.ndarray:
    codes, starts, ends, _ = tokens(text)
    return hashes(codes, starts, ends)
