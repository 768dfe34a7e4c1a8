"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams (one to three letters,
with word edges) in order of frequency.  A document gets the language whose
profile its own list is out of place with least: the sum, over the document's
n-grams, of the difference in rank, or the profile's length where the language
lacks the n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import code_points
from tessera.session import bound_batches, ship_library
from tessera.tables import load

PROFILE_SIZE = 400
UNKNOWN = "und"
#: A text is foreign to all profiles if it is out of place by more than this share of the greatest distance there is.
FOREIGN = 0.75
#: Texts with fewer different n-grams say too little to be called foreign.
FEWEST_GRAMS = 50
#: N-grams counted in a task before they are passed on, over all languages together.
GRAMS_HELD = 1_000_000
_BITS = 21  # of a code point


def _letters() -> np.ndarray:
    if not hasattr(_letters, "table"):
        _letters.table = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _letters.table


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text, packed into 64-bit integers, and how often each occurs."""
    codes = code_points(text.lower()).astype(np.int64)
    codes[~_letters()[codes]] = 0
    edged = np.concatenate(([0], codes, [0]))
    edged = edged[np.append(True, (edged[1:] != 0) | (edged[:-1] != 0))]  # one mark between words
    if len(edged) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    before, here, after = edged[:-2], edged[1:-1], edged[2:]
    inner = here != 0
    one = here[inner] | (0x1FFFFE << 2 * _BITS)
    two = (edged[:-1] << _BITS) | edged[1:] | (0x1FFFFF << 2 * _BITS)
    three = ((before << 2 * _BITS) | (here << _BITS) | after)[inner]
    return _counted(np.concatenate((one, two, three)))


def _counted(grams: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if weights is None:
        grams = np.sort(grams)
    else:
        order = np.argsort(grams)
        grams, weights = grams[order], weights[order]
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else np.empty(0, np.int64)
    counts = np.diff(np.append(first, len(grams))) if weights is None or not len(first) else np.add.reduceat(weights, first)
    return grams[first], counts


def ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties by code."""
    return grams[np.lexsort((grams, -counts))[:size]]


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def out(lang: str, parts: list) -> pa.RecordBatch:
        grams, counts = _counted(*(np.concatenate(x) for x in zip(*parts, strict=True)))
        return pa.record_batch({"lang": pa.array([lang] * len(grams)), "gram": grams, "n": counts.astype(np.int64)})

    held: dict[str, list] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            held.setdefault(lang, []).append(counted := ngram_counts(text.as_py()))
            size += len(counted[0])
            if size > GRAMS_HELD:
                yield from map(out, held.keys(), held.values())
                held, size = {}, 0
    for lang, parts in held.items():
        yield out(lang, parts)


def learn_profiles(texts: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """Profiles of all languages in ``texts`` (``lang, text``), counted over every row."""
    ship_library(texts.sparkSession)
    texts = texts.filter("lang is not null and text is not null")
    counts = (texts.select("lang", "text").mapInArrow(_count_batches, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)
    found = top.toPandas().sort_values(["lang", "rank"])
    return {lang: rows["gram"].to_numpy() for lang, rows in found.groupby("lang")}


def distance(document: np.ndarray, language: np.ndarray) -> int:
    """How far the ranked n-grams of a document are out of place in a language's profile."""
    order = np.argsort(language)
    at = np.minimum(np.searchsorted(language, document, sorter=order), len(language) - 1)
    found = language[order[at]] == document
    return int(np.where(found, np.abs(order[at] - np.arange(len(document))), len(language)).sum())


def identify(text: str | None, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> tuple[str, float, bool]:
    """Language, a score from 0 to 1 (the runner-up's share of the two smallest distances), and whether the text is foreign."""
    document = ranked(*ngram_counts(text or ""), size)
    if not len(document) or not profiles:
        return UNKNOWN, 0.0, False
    (best, lang), (second, _) = (sorted((distance(document, p), name) for name, p in profiles.items()) + [(1, "")])[:2]
    foreign = len(document) >= FEWEST_GRAMS and best > FOREIGN * len(document) * len(profiles[lang])
    return lang, second / (best + second) if best + second else 0.5, foreign


def language(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """``struct<lang, score, foreign>`` for a text column.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    every text when nothing was learned.  A ``foreign`` text is unlike all
    languages learned, such as one in another script.
    """
    found = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("foreign", pa.bool_())])

    def predict(texts: pa.Array) -> pa.Array:
        return pa.array([identify(t.as_py(), profiles) for t in texts], found)

    # Spark would run a deterministic function again, in a second Python worker, for each filter on its result
    return F.arrow_udf(predict, "lang string, score double, foreign boolean").asNondeterministic()(text)


def held_out(doc_id: Column, folds: int = 5, fold: int = 0) -> Column:
    """Whether a document is kept from learning, by its id; a null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def with_language(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` as ``row``, with ``found`` (language and score), learned from those not held out."""
    ship_library(docs.sparkSession)
    bound_batches(docs.sparkSession)
    known = docs.filter(docs["doc_id"].isNotNull() & ~held_out(docs["doc_id"])).select(docs["lang"], docs["text"])
    found = language(docs["text"], learn_profiles(known))
    return docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), found.alias("found"))


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """``docs`` in the languages that its own labels teach, with missing labels filled in.

    Null texts, texts without a letter and texts foreign to all languages go.
    Where no language could be learned, texts with a letter stay, without a
    label.  All other columns are unchanged, and repeated rows are decided alike.
    """
    found = with_language(docs)
    kept = found.filter(F.col("row.text").rlike(r"\p{L}") & ~F.col("found.foreign"))
    label = F.coalesce(F.col("row.lang"), F.nullif(F.col("found.lang"), F.lit(UNKNOWN)))
    return kept.select(F.col("row").withField("lang", label).alias("row")).select("row.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the four fifths that are not held out."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return with_language(docs).select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"),
                                      F.col("found.lang").alias("lang_pred"), "found.score")
