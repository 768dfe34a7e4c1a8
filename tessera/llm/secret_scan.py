"""Secret scans: known forms, and a battery of randomness tests for the rest.

Known forms are assignments to names such as ``password``, access keys and
long hexadecimal strings.  Besides, every long run of key characters gets an
inferred encoding and is tested for being random under it: chi-squared
uniformity over the alphabet, the number of runs of digits and letters, and
serial correlation.  Identifiers, paths and words fail the tests; keys
pass.  A run that fails or fits no encoding may be a key within a path or a
name, so its parts between separators are tested too.  How many failures to
expect by chance depends on how many strings there are, and how well a test
tells them apart depends on their length, so the false-discovery rate is
controlled over all documents within each length class.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import materialize, ship_library
from tessera.tables import load

#: Known forms in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")  # trailing padding says nothing, and any other "=" follows a name
#: What lies between the signs that may join a key to a path or a name, for keys with the other two signs and with none.
PARTS = tuple(map(re.compile, ("[^+/]{20,}", "[^_-]{20,}", "[^+/_-]{20,}")))

#: Alphabets by name, the narrowest first.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "upper hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower": "0123456789abcdefghijklmnopqrstuvwxyz",
    "upper": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "url base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
FALSE_DISCOVERY_RATE = 0.05
LENGTH_CLASSES = (24, 32, 40, 64, 128)
_BINS_PER_DECADE = 20


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Known forms, leftmost and non-overlapping within each kind."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return spans + [("hex", *m.span()) for m in HEX.finditer(text)]


def inferred_encoding(value: str) -> str | None:
    """The narrowest alphabet that holds the string; none for plain words and plain numbers."""
    chars = set(value)
    if not any(c.isdigit() for c in chars) or not any(c.isalpha() for c in chars):
        return None
    return next((name for name, alphabet in ALPHABETS.items() if chars <= set(alphabet)), None)


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(value: str, encoding: str) -> float:
    """Probability that a random string under the encoding looks at least as regular: three tests, Bonferroni-combined."""
    alphabet = ALPHABETS[encoding]
    codes = np.array([alphabet.index(c) for c in value])
    n, size = len(codes), len(alphabet)
    counts = np.bincount(codes, minlength=size)
    chi = float(((counts - n / size) ** 2).sum() * size / n)
    # the gamma distribution with the statistic's exact mean and variance, by its cube root (Wilson-Hilferty)
    mean, variance = size - 1, 2 * (size - 1) * (n - 1) / n
    shape = mean * mean / variance
    uniform = 0.5 * math.erfc(((chi / mean) ** (1 / 3) - (1 - 1 / (9 * shape))) * math.sqrt(9 * shape) / math.sqrt(2))
    digit = np.array([c.isdigit() for c in value])
    digits = int(digit.sum())
    runs = 1.0
    if 1 < digits < n - 1:  # else the number of runs says nothing
        expected = 1 + 2 * digits * (n - digits) / n
        spread = math.sqrt((expected - 1) * (expected - 2) / (n - 1))
        runs = _two_sided((int((digit[1:] != digit[:-1]).sum()) + 1 - expected) / spread)
    centred = codes - codes.mean()
    power = float((centred ** 2).sum())
    serial = _two_sided((float((centred[1:] * centred[:-1]).sum()) / power + 1 / n) * math.sqrt(n)) if power else 0.0
    return min(1.0, 3 * min(uniform, runs, serial))


def candidates(text: str, known: list[tuple[str, int, int]], rate: float = FALSE_DISCOVERY_RATE
               ) -> Iterator[tuple[int, int, float]]:
    """Start, end and test result of strings that may be keys, outside known forms.

    A run and its parts may overlap, as which of them are random is only known
    after all documents.  Parts within one whose result can't be dismissed
    are left out.
    """
    taken = bytearray(len(text))
    for _, start, end in known:
        taken[start:end] = b"\1" * (end - start)
    for run in CANDIDATE.finditer(text):
        if not any(map(str.isdigit, run[0])):
            continue
        tested: dict[tuple[int, int], float] = {}
        for pattern in (CANDIDATE, *PARTS):
            for part in pattern.finditer(text, *run.span()):
                value = part[0].strip("-_/")
                start = part.start() + part[0].index(value)
                end = start + len(value)
                if len(value) < 20 or (start, end) in tested or 1 in taken[start:end]:
                    continue
                if kind := inferred_encoding(value):
                    tested[start, end] = max(randomness(value, kind), 1e-30)
            if pattern is CANDIDATE and any(p > rate for p in tested.values()):
                break
        covered = bytearray(len(run[0]))
        for (start, end), p in sorted(tested.items(), key=lambda t: (t[0][0] - t[0][1], t[0])):
            a, b = start - run.start(), end - run.start()
            if 0 in covered[a:b]:
                yield start, end, p
                if p > rate:
                    covered[a:b] = b"\1" * (b - a)


FINDINGS = "array<struct<kind: string, start: int, end: int, length_class: int, bin: int>>"


def findings(text: str | None, rate: float = FALSE_DISCOVERY_RATE) -> list[dict]:
    """Known forms, and candidates outside them with a length class and the bin of their test result."""
    text = text or ""
    known = known_spans(text)
    found = [{"kind": k, "start": a, "end": b} for k, a, b in known]
    for start, end, p in candidates(text, known, rate):
        found.append({"kind": "random", "start": start, "end": end,
                      "length_class": sum(end - start >= c for c in LENGTH_CLASSES),
                      "bin": math.ceil(math.log10(p) * _BINS_PER_DECADE)})
    return found


def scan(text: Column, rate: float = FALSE_DISCOVERY_RATE) -> Column:
    """Findings of a text column; null counts as empty."""
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: findings(text, rate))

    return F.pandas_udf(run, FINDINGS)(text)


def regular_up_to(found: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> dict[int, int]:
    """Per length class, the highest bin whose strings count as not random (Benjamini-Hochberg over all documents).

    The driver gets one count per class and bin, a few hundred bins at most.
    """
    one = found.select(F.explode("findings").alias("f")).filter("f.kind = 'random'")
    counts = one.groupBy("f.length_class", "f.bin").count().toPandas().sort_values(["length_class", "bin"])
    limits = {}
    for length_class, rows in counts.groupby("length_class"):
        passed = 10.0 ** (rows["bin"] / _BINS_PER_DECADE) <= rate * rows["count"].cumsum() / rows["count"].sum()
        if passed.any():
            limits[int(length_class)] = int(rows["bin"][passed].max())
    return limits


def secrets(docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """``doc_id`` and its ``secrets`` (kind, start, end; in order of start, then kind), one row per row of ``docs``.

    Offsets count code points and ends are exclusive.  Texts that are null or
    empty have none; repeated rows are each reported.
    """
    ship_library(docs.sparkSession)
    found = materialize(docs.select(docs["doc_id"], scan(docs["text"], rate).alias("findings")), "secret-findings")
    limits = regular_up_to(found, rate)
    regular = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair)) if limits else None

    def is_secret(f: Column) -> Column:
        known = f["kind"] != "random"
        return known | F.coalesce(f["bin"] > regular[f["length_class"]], F.lit(True)) if limits else F.lit(True)

    order = F.array(*map(F.lit, KINDS))
    kept = F.transform(F.filter("findings", is_secret), lambda f: F.struct(
        f["start"].alias("start"), F.array_position(order, f["kind"]).alias("place"), f["kind"].alias("kind"),
        f["end"].alias("end")))
    return found.select("doc_id", F.sort_array(kept).alias("secrets"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of their places, and all spans."""
    found = secrets(load(spark, tables_dir, "documents"))

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *map(number, KINDS[:3]), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
