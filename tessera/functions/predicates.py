"""Document predicates as Spark Columns.

Predicates are two-valued: a missing field never matches, and a negated
predicate keeps rows that lack the field.  ``definitely`` turns SQL's
three-valued result into that behaviour; plain comparisons are left bare when
not negated so Catalyst can still push them into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.columns import as_col


def definitely(pred: Column) -> Column:
    """True only when the predicate is true; null counts as false."""
    return F.coalesce(pred, F.lit(False))


def match_all() -> Column:
    return F.lit(True)


def term(field, value, case_insensitive: bool = False, is_array: bool = False) -> Column:
    """Exact value match on a scalar, or on any element of an array field."""
    c = as_col(field)
    if is_array:
        if case_insensitive:
            return F.exists(c, lambda x: F.lower(x) == F.lower(F.lit(value)))
        return F.array_contains(c, F.lit(value))
    if case_insensitive:
        return F.lower(c) == F.lower(F.lit(value))
    return c == F.lit(value)


def terms(field, values: Sequence, is_array: bool = False) -> Column:
    """Matches when the field (or any element) equals one of the values."""
    c = as_col(field)
    if is_array:
        return F.arrays_overlap(c, F.array(*[F.lit(v) for v in values]))
    return c.isin(list(values))


def ids(field, values: Sequence) -> Column:
    """Fetch by id; unknown ids simply produce no rows."""
    return as_col(field).isin(list(values))


def in_range(field, gt=None, gte=None, lt=None, lte=None) -> Column:
    """Numeric or timestamp range; any bound may be left open."""
    c = as_col(field)
    conds = []
    if gt is not None:
        conds.append(c > F.lit(gt))
    if gte is not None:
        conds.append(c >= F.lit(gte))
    if lt is not None:
        conds.append(c < F.lit(lt))
    if lte is not None:
        conds.append(c <= F.lit(lte))
    return all_of(conds) if conds else c.isNotNull()


def prefix(field, value: str, case_insensitive: bool = False) -> Column:
    c = as_col(field)
    if case_insensitive:
        return F.lower(c).startswith(value.lower())
    return c.startswith(value)


def wildcard_to_like(pattern: str) -> str:
    """Translate ``?``/``*`` wildcards to a LIKE pattern with ``%``/``_`` escaped."""
    out = []
    for ch in pattern:
        if ch == "?":
            out.append("_")
        elif ch == "*":
            out.append("%")
        elif ch in "%_\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def wildcard(field, pattern: str) -> Column:
    """Whole-value wildcard match: ``?`` is one character, ``*`` any run."""
    return as_col(field).like(wildcard_to_like(pattern))


def regexp(field, pattern: str) -> Column:
    """The regular expression must match the whole value, not a substring."""
    return as_col(field).rlike(f"^(?:{pattern})\\z")


def field_exists(field, is_array: bool = False) -> Column:
    """Has a value; for arrays, at least one non-null element."""
    c = as_col(field)
    if is_array:
        return definitely(F.exists(c, lambda x: x.isNotNull()))
    return c.isNotNull()


def all_of(preds: Iterable[Column]) -> Column:
    preds = list(preds)
    out = F.lit(True)
    for p in preds:
        out = out & p
    return out


def bool_filter(must: Sequence[Column] = (), filter: Sequence[Column] = (),
                must_not: Sequence[Column] = (), should: Sequence[Column] = (),
                minimum_should_match: int | None = None) -> Column:
    """Nestable boolean combination with search-engine semantics.

    ``should`` needs one match when it stands alone and none when ``must`` or
    ``filter`` clauses are present, unless a minimum is given.
    """
    parts = [definitely(p) for p in list(must) + list(filter)]
    if must_not:
        parts.extend(~definitely(p) for p in must_not)
    if should:
        m = minimum_should_match
        if m is None:
            m = 0 if (must or filter) else 1
        if m > 0:
            hits = None
            for p in should:
                h = definitely(p).cast("int")
                hits = h if hits is None else hits + h
            parts.append(hits >= F.lit(m))
    return all_of(parts)


def flattened_match(array_field, *conds) -> Column:
    """Each condition may be met by a different element of an object array."""
    arr = as_col(array_field)
    return all_of(definitely(F.exists(arr, c)) for c in conds)


def nested_match(array_field, cond) -> Column:
    """One element of an object array must meet the whole condition."""
    return definitely(F.exists(as_col(array_field), cond))


def in_date_range(field, gte=None, lte=None, time_zone=None, gt=None, lt=None) -> Column:
    """Calendar date range in a time zone; a date-only ``lte`` covers that whole day.

    Bounds are ``datetime.date`` (whole local days) or ``datetime.datetime``
    values; ``time_zone`` is a ``datetime.tzinfo`` (UTC when omitted).  They
    become UTC literals, so the comparison is pushed into the Parquet scan.
    """
    import datetime as dt

    tz = time_zone or dt.timezone.utc

    def start_of(d):
        if isinstance(d, dt.datetime):
            return (d if d.tzinfo else d.replace(tzinfo=tz)).astimezone(dt.timezone.utc)
        return dt.datetime(d.year, d.month, d.day, tzinfo=tz).astimezone(dt.timezone.utc)

    def after(d):
        if isinstance(d, dt.datetime):
            return None
        return start_of(d + dt.timedelta(days=1))

    c = as_col(field)
    conds = []
    if gte is not None:
        conds.append(c >= F.lit(start_of(gte)))
    if gt is not None:
        conds.append(c >= F.lit(after(gt)) if after(gt) else c > F.lit(start_of(gt)))
    if lte is not None:
        conds.append(c < F.lit(after(lte)) if after(lte) else c <= F.lit(start_of(lte)))
    if lt is not None:
        conds.append(c < F.lit(start_of(lt)))
    return all_of(conds) if conds else c.isNotNull()
