"""Load and repair jobs for a directory containing the feed tables and a stored warehouse.

The directory is never modified. Jobs that change the warehouse run on a shallow clone at ``output``, which
shares the existing data files, or in scratch space if ``output`` is omitted. If a load has no valid rows, the job
logs an error and returns no facts.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel import rules
from carrel.feeds import Delivery
from carrel.functions.dates import is_before
from carrel.operators.frames import union_all
from carrel.plans import calendar, maintenance, upkeep
from carrel.plans.current_loans import merge_loans
from carrel.quality.spellings import conform_departments
from carrel.schema import (
    BOOKINGS,
    DATES,
    DEPARTMENTS,
    FACTS,
    LOANS,
    RESOURCES,
    ROOMS,
    SESSIONS,
    STUDENTS,
    TIME_SLOTS,
    Table,
)
from carrel.sources.parquet import read_table, write_table
from carrel.sources.scratch import resolve_output_dir
from carrel.sources.store import Snapshot, TableStore, Transaction
from carrel.warehouse import Warehouse

TERM_STARTS = (date(2025, 5, 1), date(2025, 9, 1))
MID_YEAR = date(2025, 7, 1)
SOURCE_DEPARTMENTS_POLICY = rules.LoadPolicy(source_departments=True)
TIME_SLOTS_POLICY = rules.LoadPolicy(time_slots=True)
MIN_FALLBACK_POLICY = rules.LoadPolicy(
    rules.RECOVERY_DATE_FORMATS, source_departments=True
)


def _clone_store(spark: SparkSession, data_dir: str, output: str | None) -> TableStore:
    return TableStore(spark, data_dir).clone(resolve_output_dir(spark, output))


def _get_students_with_first_load(snapshots: list[Snapshot]) -> DataFrame:
    """Return all students, with the index of their first snapshot as ``added_in``. Assumes loads only append parts."""
    student_dfs, seen_parts = [], set()
    for index, snapshot in enumerate(snapshots):
        new_students = snapshot.read(
            STUDENTS, snapshot.parts(STUDENTS).keys() - seen_parts
        )
        student_dfs.append(
            new_students.select(
                "student_id", "student_key", F.lit(index).alias("added_in")
            )
        )
        seen_parts.update(snapshot.parts(STUDENTS))
    return union_all(student_dfs)


def audit_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the date dimension is healthy, incomplete or broken."""
    return calendar.audit_calendar(Warehouse.open(spark, data_dir).dimension(DATES))


def _commit_step(
    store: TableStore, step: Callable[[Transaction], object], table: Table
) -> DataFrame:
    """Run a single load step in its own transaction and return the table it writes."""
    with store.transaction() as txn:
        step(txn)
    return txn.read(table)


def repair_dim_date(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair and return the date dimension."""
    return _commit_step(
        _clone_store(spark, data_dir, output), calendar.repair_calendar, DATES
    )


def audit_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign keys in the fact table that have no matching dimension row."""
    return maintenance.find_orphan_keys(Warehouse.open(spark, data_dir))


def remove_replayed_loads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop duplicate loads and list every load with the one it duplicates, if any."""
    return maintenance.remove_replayed_loads(
        spark, _clone_store(spark, data_dir, output).location
    )


def remap_purged_rooms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Purge invalid rooms, remap their facts to canonical rooms and return the remappings."""
    return maintenance.remap_purged_rooms(
        spark, _clone_store(spark, data_dir, output).location
    )


def find_abandoned_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List partial loads whose facts were appended again by the next load."""
    return maintenance.find_abandoned_loads(Warehouse.open(spark, data_dir))


def rekey_serial_dates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remap facts from legacy serial date keys to yyyyMMdd keys and return the remappings."""
    return maintenance.rekey_serial_dates(
        spark, _clone_store(spark, data_dir, output).location
    )


def merge_department_spellings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remap facts from spelling variants to their canonical departments and return the remappings."""
    store = _clone_store(spark, data_dir, output)
    feeds = Delivery.read(spark, data_dir, LOANS, SESSIONS)
    spellings = conform_departments(
        LOANS.project(feeds.loans),
        SESSIONS.project(feeds.sessions),
        store.snapshot().read(DEPARTMENTS),
    )
    return maintenance.merge_departments(spark, store.location, spellings)


def backfill_booking_departments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill booking departments from each student's latest loan and return totals by department and room."""
    return maintenance.backfill_booking_departments(
        spark, _clone_store(spark, data_dir, output).location
    )


def store_daily_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize and return the daily totals that let most reports avoid a fact table scan."""
    return upkeep.store_daily_totals(
        spark, _clone_store(spark, data_dir, output).location
    )


def upsert_latest_loans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the loan feed, in two half-year batches, into a table holding each loan's latest state."""
    loans = read_table(spark, data_dir, LOANS)
    location = resolve_output_dir(spark, output)
    is_first_half = is_before("recorded_at", MID_YEAR)
    merge_loans(loans.where(is_first_half), location)
    return merge_loans(loans.where(~is_first_half), location)
