"""Tests for the warehouse load: stored and rejected rows, failure recovery and idempotency."""

import json
import re
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from carrel import Delivery, LoadPolicy, TableStore, schema
from carrel.plans import queries, sql
from carrel.plans.calendar import audit_calendar, build_calendar, repair_calendar
from carrel.plans.upkeep import compact_warehouse
from carrel.reports.olap import dice_by_category_year
from carrel.rules import CALENDAR_START
from carrel.sources.literals import create_literal_df
from carrel.sources.parquet import write_table
from tests.rows import calendar_day
from tests.support import collect_sorted_rows, write_tables


def make_delivery(spark, loans=(), sessions=(), bookings=()):
    tables = {schema.LOANS: loans, schema.SESSIONS: sessions, schema.BOOKINGS: bookings}
    return Delivery(
        *(create_literal_df(spark, table, rows) for table, rows in tables.items())
    )


def get_student_keys(snapshot):
    return dict(
        collect_sorted_rows(snapshot.read(schema.STUDENTS), "student_id", "student_key")
    )


def test_delivery_requires_at_least_one_feed():
    with pytest.raises(ValueError, match="at least one"):
        Delivery()


@pytest.mark.parametrize(
    ("days", "status"), [(0, "incomplete"), (9000, "incomplete"), (9001, "healthy")]
)
def test_calendar_is_healthy_above_9000_days(spark, days, status):
    calendar_df = build_calendar(spark, end=CALENDAR_START + timedelta(days - 1))
    assert audit_calendar(calendar_df).first().status == status


def test_repair_calendar_rebuilds_sequential_keys_and_is_idempotent(spark, tmp_path):
    sequential_key_rows = [
        {**calendar_day(date(2021, 1, day)), "date_key": day} for day in (1, 2, 3)
    ]
    store = TableStore(
        spark, write_tables(tmp_path, {schema.DATES: sequential_key_rows})
    )
    statuses = []
    for _ in range(2):
        with store.transaction() as txn:
            statuses.append(repair_calendar(txn))
    assert (statuses, store.snapshot().version) == (["broken", "healthy"], 1)
    expected_rows = [
        tuple(calendar_day(CALENDAR_START + timedelta(n)).values()) for n in range(9496)
    ]
    assert collect_sorted_rows(store.snapshot().read(schema.DATES)) == expected_rows
