"""Definitions of the three usage feeds and ``Delivery``, a batch of feed data."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from carrel import rules
from carrel.concurrency import run_concurrently
from carrel.schema import BOOKINGS, LOANS, SESSIONS, Table
from carrel.sources.parquet import read_parquet


@dataclass(frozen=True)
class Feed:
    """Metadata for a source feed: its table, its date, ID and department columns, and defaults for missing columns."""

    name: str
    table: Table
    date_column: str
    id_column: str | None
    department_column: str | None
    absent_columns: Mapping[str, str]


LOAN_FEED = Feed(rules.BOOK, LOANS, "checkout_date", "transaction_id", "department", {})
SESSION_FEED = Feed(
    rules.DIGITAL,
    SESSIONS,
    "usage_date",
    None,
    "faculty",
    rules.SESSION_COLUMN_DEFAULTS,
)
BOOKING_FEED = Feed(
    rules.ROOM,
    BOOKINGS,
    "booking_date",
    "booking_id",
    None,
    rules.BOOKING_COLUMN_DEFAULTS,
)
FEEDS = (LOAN_FEED, SESSION_FEED, BOOKING_FEED)


def _resolve_session_columns(columns: Sequence[str]) -> dict[str, str]:
    """Map each session field to its source column, using the same keyword rules as export file headers."""
    source_by_field = {}
    for column in columns:
        for rule in rules.SESSION_HEADER_RULES:
            field = rules.STANDARD_SESSION_FIELDS[rule.standard_name]
            if any(keyword in column.lower() for keyword in rule.keywords) and not (
                rule.once and field in source_by_field
            ):
                source_by_field[field] = column
                break
    return source_by_field


def _standardize_column_names(df: DataFrame | None, table: Table) -> DataFrame | None:
    if df is None:
        return None
    source_by_field = table.match(df.columns)
    if table is SESSIONS:
        source_by_field |= _resolve_session_columns(df.columns)
    elif table is BOOKINGS:
        source_by_field = {
            "duration_hours": column
            for column in df.columns
            if column.lower() == "duration"
        } | source_by_field
    renames = {
        source: name
        for name, source in source_by_field.items()
        if name not in df.columns
    }
    if not renames:
        return df
    # Spark column names are case-insensitive, so drop unmapped columns that would make a renamed column ambiguous.
    conflicting_columns = [
        column
        for column in df.columns
        if column not in renames and column.lower() in renames.values()
    ]
    return df.drop(*conflicting_columns).withColumnsRenamed(renames)


class Delivery:
    """A batch of data from one or more feeds to be loaded together.

    Column names are matched regardless of naming style, so ``StudentID`` maps to ``student_id``. Session columns are
    also matched by keyword (e.g. ``AccessDate``, ``Downloads``), and a booking's ``Duration`` maps to ``duration_hours``.
    """

    def __init__(
        self,
        loans: DataFrame | None = None,
        sessions: DataFrame | None = None,
        bookings: DataFrame | None = None,
    ) -> None:
        self.loans = _standardize_column_names(loans, LOANS)
        self.sessions = _standardize_column_names(sessions, SESSIONS)
        self.bookings = _standardize_column_names(bookings, BOOKINGS)
        if not list(self):
            raise ValueError(
                "A delivery needs at least one of loans, sessions and bookings"
            )

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, *selected_tables: Table
    ) -> "Delivery":
        """Read the selected feed tables (all three by default) from Parquet, with schema merging enabled."""
        tables = selected_tables or [feed.table for feed in FEEDS]
        readers = (
            partial(read_parquet, spark, data_dir, table.name, merge_schemas=True)
            for table in tables
        )
        df_by_table = dict(zip(tables, run_concurrently(spark, *readers)))
        return cls(*(df_by_table.get(feed.table) for feed in FEEDS))

    def __iter__(self) -> Iterator[tuple[Feed, DataFrame]]:
        """Yield a ``(feed, df)`` pair for each feed present in the delivery."""
        return ((feed, df) for feed, df in zip(FEEDS, self._frames()) if df is not None)

    def where(self, condition: Column) -> "Delivery":
        return Delivery(
            *(None if df is None else df.where(condition) for df in self._frames())
        )

    def _frames(self) -> tuple[DataFrame | None, ...]:
        return self.loans, self.sessions, self.bookings
