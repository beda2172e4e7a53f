"""Date and ``timestamp_ntz`` expressions. All results are independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.errors import ConfigError

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Regex for each supported date format token.
_FIELD_PATTERNS = {
    "yyyy": "((?!0000)[0-9]{4})",
    "MM": "([0-9]{2})",
    "M": "([0-9]{1,2})",
    "dd": "([0-9]{2})",
    "d": "([0-9]{1,2})",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}

# Inclusive range of dates skipped by the Julian-to-Gregorian calendar cutover.
_GREGORIAN_CUTOVER_GAP = (date(1582, 10, 5), date(1582, 10, 14))


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null for any other input."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_date_by(text: Column, patterns: Sequence[str]) -> Column:
    """Parse a date using the first pattern that fully matches, returning null if none does.

    In a pattern, each letter of ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm`` and ``ss`` matches one
    ASCII digit, and a single ``M`` or ``d`` matches one or two. ``T``, ``Z`` and non-letter
    characters are literals. Any time component must be valid and is discarded.
    """
    return F.coalesce(*(_parse_with_format(text, pattern) for pattern in patterns))


def detect_date_format(text: Column, patterns: Sequence[str]) -> Column:
    """Return the pattern that :func:`parse_date_by` would use, or null if none matches."""
    return F.coalesce(
        *(
            F.when(_parse_with_format(text, pattern).isNotNull(), pattern)
            for pattern in patterns
        )
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null otherwise."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def date_literal(day: date) -> Column:
    """Create a date literal. ``lit`` fails before year 1000 and shifts dates in October 1582."""
    return F.lit(day.isoformat()).cast("date")


def guard_date_pushdown(column: str, filter_dates: Iterable[date | None]) -> Column:
    """Return the date column, blocking predicate pushdown if it is unsafe for any filter date.

    Dates in the Gregorian cutover gap shift when pushed down to a scan, which wrongly skips files.
    """
    gap_start, gap_end = _GREGORIAN_CUTOVER_GAP
    if any(day and gap_start <= day <= gap_end for day in filter_dates):
        return F.date_from_unix_date(F.unix_date(column))
    return F.col(column)


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. ``lit`` would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would convert via the session time zone."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))


def _parse_with_format(text: Column, pattern: str) -> Column:
    tokens = [match[0] for match in re.finditer(r"(.)\1*", pattern, re.DOTALL)]
    field_order = [token[0] for token in tokens if token[0] in "yMd"]
    unknown_tokens = [
        token
        for token in tokens
        if token.isalpha() and token not in (*_FIELD_PATTERNS, "T", "Z")
    ]
    if unknown_tokens or sorted(field_order) != sorted("yMd"):
        raise ConfigError(
            f"date pattern '{pattern}' must name year, month and day once each"
        )
    regex = (
        r"\A"
        + "".join(_FIELD_PATTERNS.get(token) or re.escape(token) for token in tokens)
        + r"\z"
    )
    replacement = "-".join(f"${field_order.index(field) + 1}" for field in "yMd")
    return F.when(
        text.rlike(regex), F.regexp_replace(text, regex, replacement).try_cast("date")
    )
