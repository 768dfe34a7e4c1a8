"""Date and time expressions.

Values without an explicit zone are read as UTC by appending a ``Z`` before
parsing with an offset-aware pattern, so results do not depend on the
session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.columns import as_col

ISO_DAY = r"^\d{4}-\d{2}-\d{2}$"
SLASH_DAY = r"^\d{4}/\d{2}/\d{2}$"
SPACE_SECONDS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def strict_date(c, fmt: str = "yyyy-MM-dd", shape: str = ISO_DAY) -> Column:
    """Parse a date only when the text has exactly the given shape; else null."""
    s = as_col(c)
    return F.when(s.rlike(shape), F.try_to_timestamp(s, F.lit(fmt)).cast("date"))


def days_since(c, as_of: str | _dt.date) -> Column:
    """Whole days from a ``yyyy-MM-dd`` text date to ``as_of``; negative for later dates."""
    return F.datediff(F.lit(str(as_of)).cast("date"), strict_date(c))


def _utc(text: Column, fmt: str) -> Column:
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(fmt + "XXX"))


def parse_instant_text(c) -> Column:
    """UTC timestamp from the accepted text forms of a date or instant.

    Accepted: ``yyyy-MM-dd`` (midnight), ISO instants with ``Z`` or an offset
    (converted), ``yyyy-MM-dd HH:mm:ss`` (read as UTC) and ``yyyy/MM/dd``
    (midnight).  Anything else gives null.
    """
    s = as_col(c)
    return (F.when(s.rlike(ISO_DAY), _utc(s, "yyyy-MM-dd"))
            .when(s.rlike(ISO_INSTANT), F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX")))
            .when(s.rlike(SPACE_SECONDS), _utc(s, "yyyy-MM-dd HH:mm:ss"))
            .when(s.rlike(SLASH_DAY), _utc(s, "yyyy/MM/dd")))


def parse_time_text(c) -> Column:
    """As :func:`parse_instant_text`, and whole numbers are milliseconds since 1970."""
    s = as_col(c)
    return F.coalesce(parse_instant_text(s), F.when(s.rlike(r"^-?\d+$"), F.timestamp_millis(s.try_cast("bigint"))))


def epoch_millis_to_timestamp(c) -> Column:
    return F.timestamp_millis(as_col(c).cast("bigint"))


def format_utc(c, pattern: str) -> Column:
    """Render a timestamp with a pattern (session zone is UTC for these jobs)."""
    return F.date_format(as_col(c), pattern)


def iso_millis_z(c) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` with a literal Z."""
    return F.date_format(as_col(c), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def epoch_millis(c) -> Column:
    return F.unix_millis(as_col(c))


def mm_ss_text(c) -> Column:
    """``mm:ss`` of an instant given as text; text that is not a date comes back unchanged."""
    s = as_col(c)
    return F.coalesce(F.date_format(parse_instant_text(s), "mm:ss"), s)
