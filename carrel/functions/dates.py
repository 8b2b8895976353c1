"""Mixed-format date parsing and date key conversion."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from carrel.functions.text import trimmed, matches_trimmed
from carrel.rules import (
    CALENDAR_END,
    CALENDAR_START,
    ISO_DATE_FORMAT,
    FALLBACK_DATE,
    STANDARD_DATE_FORMATS,
)

_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "M": "(?:0?[1-9]|1[0-2])",
    "MM": "(?:0[1-9]|1[0-2])",
    "MMM": "[A-Za-z]{3}",
    "MMMM": "[A-Za-z]{3,9}",
    "d": "(?:0?[1-9]|[12][0-9]|3[01])",
    "dd": "(?:0[1-9]|[12][0-9]|3[01])",
}


def _format_to_regex(date_format: str) -> str:
    """Build a regex that pre-filters strings before they are parsed with ``date_format``."""
    tokens = [match.group() for match in re.finditer(r"(.)\1*", date_format)]
    unsupported = [
        token for token in tokens if token.isalpha() and token not in _FIELD_PATTERNS
    ]
    if unsupported:
        raise ValueError(
            f"Date format {date_format!r} uses {unsupported}; supported are {list(_FIELD_PATTERNS)}"
        )
    return "".join(_FIELD_PATTERNS.get(token, re.escape(token)) for token in tokens)


def parse_date(
    text: Column | str, formats: Sequence[str] = STANDARD_DATE_FORMATS
) -> Column:
    """Parse the whole trimmed string with the first of ``formats`` that yields a valid date, or return null.

    Spark's parser throws an expensive exception on a mismatch, so values are pre-filtered with a regex.
    ISO dates, the most common case, use a cheaper cast.
    """
    trimmed_text = trimmed(text)

    def parse_with_format(date_format: str) -> Column:
        parsed_date = (
            trimmed_text.try_cast("date")
            if date_format == ISO_DATE_FORMAT
            else F.try_to_date(trimmed_text, date_format)
        )
        return F.when(matches_trimmed(text, _format_to_regex(date_format)), parsed_date)

    return F.coalesce(*map(parse_with_format, formats))


def to_date_key(day: date) -> int:
    """Convert a Python date to a yyyyMMdd key."""
    return day.year * 10_000 + day.month * 100 + day.day


def date_key(date_column: Column) -> Column:
    """Convert a date column to a yyyyMMdd key."""
    return F.date_format(date_column, "yyyyMMdd").cast("bigint")


def to_calendar_key(date_column: Column) -> Column:
    """Return a fact's date key, using the fallback date for nulls and clamping to the calendar range."""
    filled_date = F.coalesce(date_column, F.lit(FALLBACK_DATE))
    return date_key(
        F.least(F.greatest(filled_date, F.lit(CALENDAR_START)), F.lit(CALENDAR_END))
    )


def local_time_literal(text: str) -> Column:
    """Convert an ISO date or timestamp to a ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(text).cast("timestamp_ntz")


def is_before(timestamp_column: str, cutoff_date: date) -> Column:
    """Check whether a local timestamp precedes ``cutoff_date``. Nulls yield false, so splitting on it loses no rows."""
    return F.isnotnull(timestamp_column) & (
        F.col(timestamp_column) < local_time_literal(cutoff_date.isoformat())
    )
