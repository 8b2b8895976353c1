"""Audit and repair jobs for data issues caused by earlier loads and manual edits. Each repair is a single commit."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carrel import rules
from carrel.concurrency import run_concurrently
from carrel.functions.dates import date_key
from carrel.functions.members import canonical_room_key
from carrel.operators.frames import union_all
from carrel.operators.joins import JoinKey, lookup, materialize_if_large
from carrel.operators.replays import find_partial_batches, find_duplicate_batches
from carrel.plans.dimensions import rebuild_rooms, without_junk_rooms
from carrel.schema import DATES, DEPARTMENTS, DIMENSIONS, FACTS, ROOMS, Dimension
from carrel.sources.literals import create_empty_df
from carrel.sources.scratch import materialize
from carrel.sources.splits import (
    MAX_JOINED_ROWS_PER_TASK,
    repartition_for_sort,
    small_splits,
)
from carrel.sources.store import BASE_PART, TableStore, Transaction
from carrel.warehouse import Warehouse, load_part_name

Transform = Callable[[DataFrame], DataFrame]


def find_orphan_keys(warehouse: Warehouse) -> DataFrame:
    """Return foreign keys that are missing from their dimension, with the usage that reports omit as a result."""

    def find_orphans(dimension: Dimension) -> DataFrame:
        key = dimension.fact_key
        return (
            warehouse.facts.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(
                F.lit(key).alias("key_column"),
                F.col(key).cast("string").alias("missing_key"),
                F.count("*").alias("facts"),
                F.sum("quantity").alias("total_quantity"),
                F.min("load_id").alias("first_load_id"),
            )
            .join(warehouse.members(dimension.table), key, "left_anti")
            .drop(key)
        )

    return union_all(map(find_orphans, DIMENSIONS))


def find_abandoned_loads(warehouse: Warehouse) -> DataFrame:
    """Return loads whose facts all reappear in the next, larger load, indicating an aborted run that was restarted.

    A very small load can be a false positive, so nothing is deleted. Use ``drop_load`` to remove a load.
    """
    return find_partial_batches(warehouse.facts, "load_id", screen_by="date_key").toDF(
        "load_id", "facts", "completed_by"
    )


def _rewrite_loads(txn: Transaction, affected: DataFrame, transform: Transform) -> None:
    """Apply ``transform`` to the fact table parts that contain a ``load_id`` from ``affected``.

    Other parts are not rewritten. Only one id per load is collected, the same scale as the manifest.
    """
    warehouse = Warehouse(txn)
    load_ids = {
        row["load_id"] for row in affected.select("load_id").distinct().collect()
    }
    separate_load_ids = load_ids.intersection(warehouse.separate_loads)
    parts = {
        load_part_name(load_id): warehouse.facts_of(load_id)
        for load_id in separate_load_ids
    }
    if load_ids - separate_load_ids:
        parts[BASE_PART] = warehouse.base_facts

    def rewrite_part(part: str) -> None:
        txn.put(
            FACTS, part, transform(repartition_for_sort(parts[part], FACTS.filed_by))
        )

    run_concurrently(txn.spark, *(partial(rewrite_part, part) for part in parts))


def _lookup_for_write(
    facts: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Run a ``lookup`` on facts about to be written, keeping the rows per task low even if the join shuffles."""
    return lookup(facts, lookup_df, JoinKey(facts, key, MAX_JOINED_ROWS_PER_TASK), how)


def drop_load(spark: SparkSession, location: str, load_id: int) -> None:
    """Delete a load's facts without rewriting any files. Its dimension, quarantine and audit rows are retained."""
    with TableStore(spark, location).transaction() as txn:
        if Warehouse(txn).facts_of(load_id).isEmpty():
            raise ValueError(f"{location} has no facts of load {load_id}")
        txn.put(FACTS, load_part_name(load_id), create_empty_df(spark, FACTS))


def remove_replayed_loads(spark: SparkSession, location: str) -> DataFrame:
    """Drop loads that exactly duplicate an earlier load and therefore inflate the totals.

    Returns all loads as they were before the repair, with ``replay_of`` set on the dropped ones.
    """
    with TableStore(spark, location).transaction() as txn:
        warehouse = Warehouse(txn)
        loads = warehouse.totals("load_id").select(
            "load_id", "facts", F.col("quantity").alias("total_quantity")
        )
        replays = materialize(find_duplicate_batches(warehouse.facts, "load_id"))
        _rewrite_loads(
            txn,
            replays,
            lambda facts: _lookup_for_write(facts, replays, "load_id", "left_anti"),
        )
    return loads.join(replays, "load_id", "left")


def _remap_fact_keys(
    txn: Transaction, key: str, assign_new_keys: Transform
) -> DataFrame:
    """Remap the ``key`` column of selected facts. Returns each old key with its ``new_key`` and the affected totals.

    ``assign_new_keys`` takes the totals per key and load, and returns the rows to remap with a ``new_key`` column.
    """
    with small_splits(txn.spark):
        affected = materialize(
            assign_new_keys(
                Warehouse(txn).totals(key, "load_id").where(F.col(key).isNotNull())
            )
        )
    remapped = affected.groupBy(key, "new_key").agg(
        F.sum("facts").alias("facts"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("minutes").alias("total_minutes"),
    )
    key_mapping = materialize_if_large(remapped.select(key, "new_key"))

    def remap_keys(facts: DataFrame) -> DataFrame:
        return _lookup_for_write(facts, key_mapping, key).withColumn(
            key, F.coalesce("new_key", key)
        )

    _rewrite_loads(txn, affected, remap_keys)
    return remapped


def remap_purged_rooms(spark: SparkSession, location: str) -> DataFrame:
    """Purge invalid rooms and remap orphaned facts to their canonical room, falling back to the unknown room.

    Returns one row per old key with the remapped totals.
    """
    with TableStore(spark, location).transaction() as txn:
        valid_rooms = without_junk_rooms(Warehouse(txn).members(ROOMS))
        targets = valid_rooms.select(
            F.col("room_key").alias("canonical_key"), F.col("room_key").alias("new_key")
        )

        def assign_new_keys(totals: DataFrame) -> DataFrame:
            orphans = totals.where(F.col("room_key") != rules.UNKNOWN_ROOM).join(
                valid_rooms, "room_key", "left_anti"
            )
            canonicalized = orphans.withColumn(
                "canonical_key", canonical_room_key("room_key")
            )
            return lookup(canonicalized, targets, "canonical_key").fillna(
                {"new_key": rules.UNKNOWN_ROOM}
            )

        rebuild_rooms(txn)
        remapped = _remap_fact_keys(txn, "room_key", assign_new_keys)
    return remapped.drop("total_quantity").withColumnsRenamed(
        {"room_key": "old_room_key", "new_key": "new_room_key"}
    )


def rekey_serial_dates(spark: SparkSession, location: str) -> DataFrame:
    """Replace serial date keys with yyyyMMdd keys in the date dimension and the fact table.

    Run this before loading into a warehouse whose date dimension has only serial keys: the load would discard that
    dimension, and its facts would drop out of reports. Returns one row per old key with the remapped totals.
    """
    with TableStore(spark, location).transaction() as txn:
        calendar = (
            Warehouse(txn)
            .dimension(DATES)
            .withColumn("new_key", date_key(F.col("full_date")))
        )
        is_serial = F.col("date_key") != F.col("new_key")
        serial_keys = calendar.where(is_serial).select("date_key", "new_key")
        remapped = _remap_fact_keys(
            txn, "date_key", lambda totals: totals.join(serial_keys, "date_key")
        )
        # Deduplicate by date, preferring the row that already has the correct key.
        preferred_row = F.min_by(
            F.struct(*DATES.columns), F.struct(is_serial, "date_key")
        ).alias("day")
        deduplicated = (
            calendar.groupBy("new_key").agg(preferred_row).select("new_key", "day.*")
        )
        txn.replace(DATES, deduplicated.withColumn("date_key", F.col("new_key")))
    return remapped.drop("total_minutes").withColumnsRenamed(
        {"date_key": "old_date_key", "new_key": "new_date_key"}
    )


def merge_departments(
    spark: SparkSession, location: str, spellings: DataFrame
) -> DataFrame:
    """Remap facts from spelling variants of a department to the canonical department.

    ``spellings`` has one row per ``spelling`` with its canonical ``department_id``, as returned by
    ``conform_departments`` or corrected manually. The variants remain in the dimension with no facts.
    """
    with TableStore(spark, location).transaction() as txn:
        departments = Warehouse(txn).members(DEPARTMENTS, "department_name")
        variants = (
            departments.toDF("department_key", "spelling")
            .join(
                spellings.select("spelling", F.col("department_id").alias("new_key")),
                "spelling",
            )
            .join(departments.toDF("new_key", "department_name"), "new_key")
            .where(F.col("department_key") != F.col("new_key"))
            .transform(materialize)
        )
        remapped = _remap_fact_keys(
            txn,
            "department_key",
            lambda totals: totals.join(variants, "department_key"),
        )
    return remapped.join(variants, "department_key").select(
        "spelling", "department_name", "facts", "total_quantity"
    )


def _get_latest_loan_departments(
    warehouse: Warehouse, unknown_key: int | None
) -> DataFrame:
    """Return the latest known loan department as ``new_key`` for each student and day with an ``Unknown`` booking.

    Facts are pre-aggregated by student and day, so no window partition has more rows than the date dimension.
    """
    is_unknown = F.col("department_key") == F.lit(unknown_key)
    is_target = F.col("is_booking") & is_unknown
    is_source = ~F.col("is_booking") & F.col("is_loan") & ~is_unknown
    usage = warehouse.usage(
        "is_booking", "is_loan", "full_date", "department_name", "student_id"
    )
    has_known_date = F.col("date_key") != date_key(F.lit(rules.FALLBACK_DATE))
    student_days = (
        usage.where(
            (is_target | is_source)
            & has_known_date
            & (F.col("student_id") != rules.UNKNOWN_STUDENT)
        )
        .groupBy("student_key", "date_key", "full_date")
        .agg(
            F.min(F.when(is_source, F.col("department_key"))).alias("offered"),
            F.bool_or(is_target).alias("wanted"),
        )
    )
    # A date can have two keys. The default window frame includes all rows with the current date.
    student_window = Window.partitionBy("student_key").orderBy("full_date")
    candidate = F.when(
        F.col("offered").isNotNull(), F.struct(-F.unix_date("full_date"), "offered")
    )
    filled = student_days.withColumn(
        "new_key", F.min(candidate).over(student_window)["offered"]
    )
    return filled.where(F.col("wanted") & F.col("new_key").isNotNull()).select(
        "student_key", "date_key", "new_key"
    )


def backfill_booking_departments(spark: SparkSession, location: str) -> DataFrame:
    """Backfill ``Unknown`` booking departments from the student's latest loan on or before the booking date.

    Only loans with a known date, student and department are used. Same-day ties go to the smallest department key.
    Returns ``bookings``, the ``backfilled`` count and ``total_minutes`` by department and room.
    """
    with TableStore(spark, location).transaction() as txn:
        warehouse = Warehouse(txn)
        unknown_rows = warehouse.dimension(DEPARTMENTS).where(
            F.col("department_name") == rules.UNKNOWN_DEPARTMENT
        )
        unknown_key = unknown_rows.agg(F.min("department_id")).first()[0]
        student_day = F.struct("student_key", "date_key").alias("student_day")
        key_mapping = materialize(
            _get_latest_loan_departments(warehouse, unknown_key).select(
                student_day, "new_key"
            )
        )
        needs_backfill = F.col("room_key").isNotNull() & F.col(
            "department_key"
        ).eqNullSafe(unknown_key)

        def lookup_new_keys(facts: DataFrame) -> DataFrame:
            return _lookup_for_write(
                facts.where(needs_backfill).select("*", student_day),
                key_mapping,
                "student_day",
            )

        def backfill(facts: DataFrame) -> DataFrame:
            updated = lookup_new_keys(facts).withColumn(
                "department_key", F.coalesce("new_key", "department_key")
            )
            return facts.where(~needs_backfill).unionByName(
                updated.select(*facts.columns)
            )

        counts = materialize(
            lookup_new_keys(warehouse.facts)
            .groupBy("load_id", "new_key", "room_key")
            .count()
            .dropna()
        )
        _rewrite_loads(txn, counts, backfill)
    room_totals = (
        Warehouse(txn)
        .totals("department_key", "room_key")
        .where(F.col("room_key").isNotNull())
    )
    combined = union_all(
        [room_totals, counts.withColumnRenamed("new_key", "department_key")]
    )
    return combined.groupBy("department_key", "room_key").agg(
        F.sum("facts").alias("bookings"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("backfilled"),
        F.sum("minutes").alias("total_minutes"),
    )
