"""An append-only table with date pruning, so each streaming micro-batch reads only the days it needs."""

from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.schema import DATE, Table, define_table
from carrel.sources.store import Snapshot, Transaction, new_part_name

# Maximum number of date ranges in a filter. Above this, ranges are merged across the smallest gaps.
MAX_DATE_RANGES = 32

type Stretch = tuple[date, date]


def _partition_date(timestamp: Column) -> Column:
    """Return the date of a timestamp, or 1970-01-01 if it is null."""
    return F.coalesce(F.to_date(timestamp), F.date_from_unix_date(F.lit(0)))


def collect_date_ranges(df: DataFrame, start: Column, end: Column) -> list[Stretch]:
    """Return inclusive (first, last) date ranges that cover every row's interval from ``start`` to ``end``."""
    bounds = (
        df.select(
            _partition_date(start).alias("first"), _partition_date(end).alias("last")
        )
        .distinct()
        .collect()
    )
    days = sorted(
        {
            first + timedelta(offset)
            for first, last in bounds
            for offset in range((last - first).days + 1)
        }
    )
    gaps = [
        (previous_day, next_day)
        for previous_day, next_day in pairwise(days)
        if (next_day - previous_day).days > 1
    ]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_DATE_RANGES - 1]
    )
    endpoints = [*days[:1], *(day for gap in largest_gaps for day in gap), *days[-1:]]
    return list(zip(endpoints[::2], endpoints[1::2]))


@dataclass(frozen=True)
class TimePartitionedLog:
    """An append-only log of intervals bounded by the ``start`` and ``end`` columns, which may be the same column.

    Each part is sorted by time and named after its first and last day. Reads open only the parts that overlap
    the requested dates, and skip non-matching row groups within them.
    """

    table: Table
    start: str
    end: str

    @property
    def _stored(self) -> Table:
        """The table with extra date columns, since Spark can skip row groups by date but not by local timestamp."""
        columns = {field.name: field.dataType for field in self.table.schema}
        return define_table(self.table.name, **columns, first_day=DATE, last_day=DATE)

    def append(self, transaction: Transaction, df: DataFrame) -> None:
        staging_part = new_part_name()
        date_columns = {
            "first_day": _partition_date(F.col(self.start)),
            "last_day": _partition_date(F.col(self.end)),
        }
        transaction.put(
            self._stored, staging_part, df.withColumns(date_columns).orderBy(self.start)
        )
        first, last = (
            transaction.read(self._stored, [staging_part])
            .agg(F.min("first_day"), F.max("last_day"))
            .first()
        )
        if first is None:
            transaction.keep(
                self.table, transaction.parts(self.table).keys() - {staging_part}
            )
        else:
            transaction.rename(
                self.table, staging_part, f"{first} {last} {staging_part}"
            )

    def during(self, snapshot: Snapshot, date_ranges: list[Stretch]) -> DataFrame:
        """Read the rows that overlap any of ``date_ranges``."""

        def overlaps_date_ranges(part_name: str) -> bool:
            part_start, part_end = map(date.fromisoformat, part_name.split()[:2])
            return any(
                part_start <= last and first <= part_end for first, last in date_ranges
            )

        overlap_filters = (
            (F.col("first_day") <= last) & (F.col("last_day") >= first)
            for first, last in date_ranges
        )
        df = snapshot.read(
            self._stored, filter(overlaps_date_ranges, snapshot.parts(self.table))
        )
        return df.where(reduce(or_, overlap_filters, F.lit(False))).select(
            *self.table.columns
        )
