"""Date parsing and calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of a purchase day accepted from store exports, tried in this order;
# the first one that parses strictly wins.
DATE_PATTERNS: tuple[str, ...] = (
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "MM/dd/yyyy",
    "yyyy/MM/dd",
    "MMM d, yyyy",
    "yyyyMMdd",
)


def _try_all(col: Column, patterns: tuple[str, ...]) -> Column:
    return F.coalesce(*[F.try_to_date(col, p) for p in patterns])


def parse_date(col: Column, patterns: tuple[str, ...] = DATE_PATTERNS) -> Column:
    """First strict match among ``patterns`` as a DateType value, else null.

    For the standard patterns each value is first sent to the one pattern its
    shape (length and separator) points at, so a row costs one parse instead
    of six; values that shape-parse fails fall back to trying every pattern in
    order, which keeps the result exactly "first matching pattern".
    """
    if patterns != DATE_PATTERNS:
        return _try_all(col, patterns)
    n = F.length(col)
    fifth, third = F.substring(col, 5, 1), F.substring(col, 3, 1)
    by_shape = (F.when((n == 10) & (fifth == "-"), F.try_to_date(col, "yyyy-MM-dd"))
                 .when((n == 19) & (fifth == "-"), F.try_to_date(col, "yyyy-MM-dd HH:mm:ss"))
                 .when((n == 10) & (third == "/"), F.try_to_date(col, "MM/dd/yyyy"))
                 .when((n == 10) & (fifth == "/"), F.try_to_date(col, "yyyy/MM/dd"))
                 .when(n == 8, F.try_to_date(col, "yyyyMMdd"))
                 .when(col.contains(","), F.try_to_date(col, "MMM d, yyyy")))
    return F.coalesce(by_shape, _try_all(col, patterns))


def week_start(col: Column) -> Column:
    """The Monday on or before a date."""
    return F.trunc(col, "week")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_midnight(day: Column) -> Column:
    """00:00 UTC on a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400)
