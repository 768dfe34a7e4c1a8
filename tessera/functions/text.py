"""Text analysis as Column expressions.

An analysed field is an ``array<string>`` of tokens whose array index is the
token position.  Everything here runs inside the JVM (regular expressions,
``transform``/``filter`` lambdas), so no row leaves Spark for Python.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence

import regex

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.columns import as_col

# Standard tokens: runs of Unicode letters and digits, optionally continued by
# an apostrophe (' or ’) followed by letters.
STANDARD_TOKEN = r"[\p{L}\p{N}]+(?:['’]\p{L}+)*"

# English stop words removed by the stop filter.
ENGLISH_STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such that the their "
    "then there these they this to was will with"
).split()

# Letters that have no decomposition but still fold to ASCII.
_EXTRA_FOLDS = {"ß": "ss", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "ø": "o", "Ø": "O",
                "đ": "d", "Đ": "D", "ł": "l", "Ł": "L", "þ": "th", "Þ": "TH", "ð": "d", "Ð": "D"}


def _single_char_folds() -> tuple[str, str]:
    """Accented Latin letters (U+00C0-U+024F, U+1E00-U+1EFF) whose canonical decomposition starts with ASCII."""
    src, dst = [], []
    for cp in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_FROM, _FOLD_TO = _single_char_folds()


def standard_tokens(c, lowercase: bool = True) -> Column:
    """Split text into standard tokens (null text gives null)."""
    toks = F.regexp_extract_all(as_col(c), F.lit(STANDARD_TOKEN), 0)
    return F.transform(toks, lambda t: F.lower(t)) if lowercase else toks


def keyword_tokens(c) -> Column:
    """The whole value is one token."""
    col = as_col(c)
    return F.when(col.isNotNull(), F.array(col))


def fold_case(tokens, upper: bool = False) -> Column:
    return F.transform(as_col(tokens), (lambda t: F.upper(t)) if upper else (lambda t: F.lower(t)))


def ascii_fold_text(c) -> Column:
    """Replace accented Latin letters by their ASCII base letters."""
    out = F.translate(as_col(c), _FOLD_FROM, _FOLD_TO)
    for k, v in _EXTRA_FOLDS.items():
        out = F.replace(out, F.lit(k), F.lit(v))
    return out


def ascii_fold(tokens) -> Column:
    return F.transform(as_col(tokens), ascii_fold_text)


def strip_html(c) -> Column:
    """Remove markup: script and style elements with their content, then every
    tag and comment; decode the basic named entities and numeric references.

    Tags become spaces so that words in adjacent elements stay apart.
    """
    s = F.regexp_replace(as_col(c), r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>", " ")
    s = F.regexp_replace(s, r"(?s)<!--.*?-->", " ")
    s = F.regexp_replace(s, r"<[^>]*>", " ")
    s = _decode_numeric_entities(s)
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
                    ("&apos;", "'"), ("&nbsp;", " ")):
        s = F.replace(s, F.lit(ent), F.lit(ch))
    return F.replace(s, F.lit("&amp;"), F.lit("&"))


def _code_point_char(cp: Column) -> Column:
    """The character of a Unicode code point (big-endian UTF-32 decode of its 4 bytes)."""
    return F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")


def _is_character(cp: Column) -> Column:
    """Whether a number is a code point that can stand alone; references to others stay as they are."""
    return cp.between(1, 0x10FFFF) & ~cp.between(0xD800, 0xDFFF)


def _decode_numeric_entities(s: Column) -> Column:
    dec = F.filter(F.array_distinct(F.regexp_extract_all(s, F.lit(r"&#([0-9]{1,7});"), 1)),
                   lambda d: _is_character(d.cast("bigint")))
    s = F.aggregate(dec, s, lambda acc, d: F.replace(
        acc, F.concat(F.lit("&#"), d, F.lit(";")), _code_point_char(d.cast("bigint"))))
    hexes = F.filter(F.array_distinct(F.regexp_extract_all(s, F.lit(r"&#[xX]([0-9a-fA-F]{1,6});"), 1)),
                     lambda h: _is_character(F.conv(h, 16, 10).cast("bigint")))
    return F.aggregate(hexes, s, lambda acc, h: F.replace(
        F.replace(acc, F.concat(F.lit("&#x"), h, F.lit(";")), _code_point_char(F.conv(h, 16, 10).cast("bigint"))),
        F.concat(F.lit("&#X"), h, F.lit(";")), _code_point_char(F.conv(h, 16, 10).cast("bigint"))))


def positioned(tokens) -> Column:
    """Pair each token with its position: ``array<struct<pos:int, term:string>>``."""
    t = as_col(tokens)
    return F.transform(t, lambda x, i: F.struct(i.alias("pos"), x.alias("term")))


def drop_terms(positioned_tokens, words: Sequence[str]) -> Column:
    """Remove (pos, term) entries whose term is listed; positions keep their gaps."""
    stop = F.array(*[F.lit(w) for w in words])
    return F.filter(as_col(positioned_tokens), lambda e: ~F.array_contains(stop, e["term"]))


def term_frequency(tokens, term: str) -> Column:
    return F.size(F.filter(as_col(tokens), lambda x: x == F.lit(term)))


def term_positions(tokens, term: str) -> Column:
    """Ascending positions of one term in a token array."""
    t = as_col(tokens)
    idx = F.sequence(F.lit(0), F.greatest(F.size(t) - 1, F.lit(0)))
    return F.filter(idx, lambda i: F.get(t, i) == F.lit(term))


_TOKEN_RE = regex.compile(STANDARD_TOKEN)


def fold_ascii_str(s: str) -> str:
    """Python twin of :func:`ascii_fold_text` for query strings."""
    out = s.translate(str.maketrans(_FOLD_FROM, _FOLD_TO))
    for k, v in _EXTRA_FOLDS.items():
        out = out.replace(k, v)
    return out


def analyze_query(query: str, fold: bool = False) -> list[str]:
    """Analyse query text exactly as fields are: standard tokens, lowercase, optional folding."""
    toks = [t.lower() for t in _TOKEN_RE.findall(query)]
    return [fold_ascii_str(t) for t in toks] if fold else toks


# ---------------------------------------------------------------- analyzer chains

def analyze(text_col, char_filters: Sequence = (), tokenizer=None, token_filters: Sequence = ()) -> Column:
    """Run an analyzer chain: character filters on the text, a tokenizer, then token filters.

    Positions are assigned by the tokenizer and kept by every filter, so a
    removed token leaves a gap.  Returns ``array<struct<pos:int, term:string>>``.
    """
    s = as_col(text_col)
    for cf in char_filters:
        s = cf(s)
    toks = (tokenizer or (lambda c: standard_tokens(c, lowercase=False)))(s)
    out = positioned(toks)
    for tf in token_filters:
        out = tf(out)
    return out


def lowercase_filter() -> Callable:
    return lambda toks: F.transform(toks, lambda e: F.struct(e["pos"].alias("pos"), F.lower(e["term"]).alias("term")))


def uppercase_filter() -> Callable:
    return lambda toks: F.transform(toks, lambda e: F.struct(e["pos"].alias("pos"), F.upper(e["term"]).alias("term")))


def stop_filter(words: Sequence[str] = ENGLISH_STOP_WORDS) -> Callable:
    """Case-sensitive stop-word removal (after lowercasing it removes the lowercase list)."""
    return lambda toks: drop_terms(toks, words)


def ascii_folding_filter() -> Callable:
    return lambda toks: F.transform(toks, lambda e: F.struct(e["pos"].alias("pos"),
                                                             ascii_fold_text(e["term"]).alias("term")))


def stop_words(language: str = "english") -> list[str]:
    """Stop words of a language: the short English list above, or Spark ML's default list."""
    if language == "english":
        return list(ENGLISH_STOP_WORDS)
    from pyspark.ml.feature import StopWordsRemover

    return list(StopWordsRemover.loadDefaultStopWords(language))
