"""Business rule constants and configuration options for warehouse loads."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

BOOK, DIGITAL, ROOM = "book", "digital", "room"

# Date formats in the order they are tried; by default, day-first takes precedence over month-first.
ISO_DATE_FORMAT = "yyyy-M-d"
STANDARD_DATE_FORMATS = (
    ISO_DATE_FORMAT,
    "d/M/yyyy",
    "M/d/yyyy",
    "yyyy/M/d",
    "d-M-yyyy",
)
MONTH_FIRST_DATE_FORMATS = (
    ISO_DATE_FORMAT,
    "M/d/yyyy",
    "d/M/yyyy",
    "yyyy/M/d",
    "d-M-yyyy",
)
MONTH_NAME_DATE_FORMATS = ("d-MMM-yyyy", "MMM d, yyyy")
ALL_DATE_FORMATS = STANDARD_DATE_FORMATS + MONTH_NAME_DATE_FORMATS

# Range of the date dimension, and the fallback for facts with an unparseable date.
CALENDAR_START = date(2010, 1, 1)
CALENDAR_END = date(2035, 12, 31)
FALLBACK_DATE = date(2024, 1, 1)

# Unknown dimension members, used for facts whose student, department or room cannot be resolved.
UNKNOWN_STUDENT = "UNKNOWN"
UNKNOWN_DEPARTMENT = "Unknown"
UNKNOWN_ROOM = "R-UNKNOWN"

# A student id is invalid if it contains any of these words (case-insensitive).
BLOCKED_ID_WORDS = ("NULL", "UNKNOWN", "STAFF", "FACULTY", "DIGITAL", "NAN")

# Placeholder that staging writes for a missing string value.
MISSING_TEXT = "NULL"

# Reasons for rejecting a feed row, in the order they are checked.
NO_DATE = "no_date"
NO_STUDENT = "no_student"
NO_RESOURCE = "no_resource"
BAD_HOURS = "bad_hours"
REJECTION_REASONS = (NO_DATE, NO_STUDENT, NO_RESOURCE, BAD_HOURS)

LOAN_PURPOSE = "Book Transaction"
SESSION_PURPOSE = "Digital Usage"

# Seed rows for every warehouse's resource dimension: id, name, type and category.
STANDARD_RESOURCES = (
    ("RES-BOOK", "Physical Book", "Book", "Physical"),
    ("RES-E-BOOK", "E-Book", "E-Book", "Digital"),
    ("RES-JOURNAL", "Journal", "Journal", "Digital"),
    ("RES-ARTICLE", "Article", "Article", "Digital"),
)
LOAN_RESOURCE = "RES-BOOK"

# Case-sensitive aliases for a session's resource; unrecognized values default to e-book.
RESOURCE_ALIASES = {
    "RES-E-BOOK": ("E-Book", "E-book", "e-Book", "ebook"),
    "RES-JOURNAL": ("Journal", "journal"),
    "RES-ARTICLE": ("Article", "article"),
}
DEFAULT_SESSION_RESOURCE = "RES-E-BOOK"

# Defaults for columns absent from a feed or file. Not applied to missing values in an existing column.
SESSION_COLUMN_DEFAULTS = {
    "usage_date": "2024-01-01",
    "resource_type": "E-Book",
    "download_count": "1",
    "duration_minutes": "30",
}
BOOKING_COLUMN_DEFAULTS = {
    "room_number": UNKNOWN_ROOM,
    "duration_hours": "1.0",
    "purpose": "Study",
}

# Maps standard session column names to their target fields.
STANDARD_SESSION_FIELDS = {
    "Date": "usage_date",
    "ResourceType": "resource_type",
    "DownloadCount": "download_count",
    "Duration_Minutes": "duration_minutes",
}


class HeaderRule(NamedTuple):
    """A rule that maps a header to ``standard_name`` if its lowercased name contains any of ``keywords``.

    If ``once`` is set, the rule applies only when the standard name has not already been assigned.
    """

    standard_name: str
    keywords: tuple[str, ...]
    once: bool = False


# In order of precedence. A duplicate ResourceType column holds the actual type and overrides the first.
SESSION_HEADER_RULES = (
    HeaderRule("Date", ("date",), once=True),
    HeaderRule("ResourceType", ("resourcetype_1",)),
    HeaderRule("ResourceType", ("resource",), once=True),
    HeaderRule("DownloadCount", ("download", "count")),
    HeaderRule("Duration_Minutes", ("duration", "minute")),
)

# All date formats the feeds are known to use. The session feed is month-first.
RECOVERY_DATE_FORMATS = {
    BOOK: ALL_DATE_FORMATS,
    DIGITAL: MONTH_FIRST_DATE_FORMATS + MONTH_NAME_DATE_FORMATS,
    ROOM: ALL_DATE_FORMATS,
}


@dataclass(frozen=True)
class LoadPolicy:
    """Load options that reduce the number of facts assigned to fallback dimension members. All are off by default.

    ``date_formats`` maps a feed name to the date formats to try instead of the standard ones.
    ``source_departments`` assigns loans and sessions to their source department instead of ``Unknown``.
    ``time_slots`` maintains the ``dim_time_slot`` dimension and adds a time slot key to each booking.
    """

    date_formats: Mapping[str, Sequence[str]] = field(default_factory=dict)
    source_departments: bool = False
    time_slots: bool = False

    def __post_init__(self) -> None:
        unknown_feeds = sorted(set(self.date_formats) - {BOOK, DIGITAL, ROOM})
        if unknown_feeds:
            raise ValueError(
                f"date_formats names unknown feeds {unknown_feeds}; use {BOOK}, {DIGITAL} or {ROOM}"
            )

    def formats_of(self, feed: str) -> Sequence[str]:
        return self.date_formats.get(feed, STANDARD_DATE_FORMATS)


STANDARD_POLICY = LoadPolicy()
