"""Tests that final streaming results match batch results regardless of arrival order, batch size and restarts."""

from datetime import datetime
from pathlib import Path

import pytest

from carrel import schema
from carrel.operators.time_log import TimePartitionedLog, collect_date_ranges
from carrel.plans.maintenance import drop_load
from carrel.plans.upkeep import compact_warehouse
from carrel.reports.sql import DAILY_METRICS
from carrel.sources.literals import create_literal_df
from carrel.sources.store import TableStore
from carrel.streaming import queries, sql, watches
from tests.odd_tables import EDGE_CASE_TABLES
from tests.rows import make_booking
from tests.support import (
    collect_sorted_rows,
    count_scanned_rows,
    write_rows,
    write_tables,
)


class PowerCut(Exception):
    """Raised to simulate a process crash."""


def write_stream_input(input_dir: Path, file_stem: str, row_slice: slice) -> str:
    """Add a file containing a slice of the edge-case rows to each streaming source table."""
    for table in (schema.LOANS, schema.SESSIONS, schema.BOOKINGS, schema.FACTS):
        write_rows(
            input_dir / f"{table.name}.parquet" / f"{file_stem}.parquet",
            table,
            EDGE_CASE_TABLES[table][row_slice],
        )
    return write_tables(input_dir, {schema.DATES: EDGE_CASE_TABLES[schema.DATES]})


def run_with_crash(monkeypatch, run_stream, after_commit: bool) -> None:
    """Run a stream and simulate a crash just before or after it commits a micro-batch to its store."""
    original_commit = TableStore._commit

    def crash_on_commit(store, txn):
        if after_commit:
            original_commit(store, txn)
        raise PowerCut

    with monkeypatch.context() as patch, pytest.raises(Exception, match="PowerCut"):
        patch.setattr(TableStore, "_commit", crash_on_commit)
        run_stream()


def test_batch_with_old_and_new_rows_scans_only_their_date_partitions(
    spark, no_broadcast, location
):
    def create_bookings_df(*days):
        rows = [
            make_booking(recorded_at=datetime(2025, 1, day, 23, 59)) for day in days
        ]
        return create_literal_df(spark, schema.BOOKINGS, rows)

    log = TimePartitionedLog(watches.DISTINCT_BOOKINGS, "recorded_at", "recorded_at")
    batch_df = create_bookings_df(2, 28)
    with TableStore(spark, location).transaction() as txn:
        for start_day in (1, 11, 26):
            log.append(txn, create_bookings_df(*range(start_day, start_day + 5)))
    matched_df = log.during(
        txn, collect_date_ranges(batch_df, batch_df.recorded_at, batch_df.recorded_at)
    )
    assert collect_sorted_rows(matched_df) == collect_sorted_rows(batch_df)
    assert (
        len({Path(file).parent for file in matched_df.inputFiles()})
        == count_scanned_rows(matched_df, log.table)
        == 2
    )
