"""Streaming queries that monitor incoming feeds. None uses a watermark, so late rows are never dropped.

State that grows with the row count lives in the output table rather than in Spark's state store.
Each micro-batch reads only the dates it affects from that table.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carrel.functions.dates import parse_date
from carrel.functions.members import is_valid_student_id
from carrel.operators.joins import lookup, materialize_if_large
from carrel.operators.spans import merge_intervals
from carrel.operators.time_log import TimePartitionedLog, collect_date_ranges
from carrel.operators.upsert import TimePartitionedTable
from carrel.schema import BOOKINGS, LOCAL_TIME, LONG, TEXT, Table, define_table
from carrel.sources.scratch import materialize
from carrel.sources.store import Snapshot, Transaction
from carrel.streaming.sink import start_stream

DISTINCT_BOOKINGS = Table("distinct_bookings", BOOKINGS.schema)
FEED_LATENESS = define_table(
    "feed_lateness",
    hour_start=LOCAL_TIME,
    sessions=LONG,
    undated=LONG,
    late=LONG,
    postdated=LONG,
)
VISITS = define_table(
    "visits",
    student_id=TEXT,
    visit_start=LOCAL_TIME,
    visit_end=LOCAL_TIME,
    records=LONG,
)
ABSORBED_VISITS = Table("absorbed_visits", VISITS.schema)

VISIT_GAP = timedelta(minutes=30)

_BOOKING_LOG = TimePartitionedLog(DISTINCT_BOOKINGS, "recorded_at", "recorded_at")
_VISIT_LOG, _ABSORBED_LOG = (
    TimePartitionedLog(table, "visit_start", "visit_end")
    for table in (VISITS, ABSORBED_VISITS)
)


def deduplicate_bookings(
    bookings: DataFrame, location: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Deduplicate bookings on all columns and append the new rows to ``DISTINCT_BOOKINGS``.

    Duplicates share the same ``recorded_at``, so a micro-batch reads only its own dates and shuffles only the stored
    rows matching its timestamps, regardless of how long the stream has run or how late a duplicate arrives.
    """
    recorded_at = F.col("recorded_at")
    # Wrap the join key in a struct for null-safe equality.
    join_key = F.struct(recorded_at).alias("moment")

    def append_new_bookings(txn: Transaction, batch: DataFrame) -> None:
        existing = _BOOKING_LOG.during(
            txn, collect_date_ranges(batch, recorded_at, recorded_at)
        )
        if not existing.isEmpty():
            batch_keys = materialize_if_large(batch.select(join_key).distinct())
            existing = lookup(
                existing.select("*", join_key), batch_keys, "moment", "left_semi"
            ).drop("moment")
        # Unlike an anti-join, aggregating the union combines duplicates before the shuffle.
        combined = batch.withColumn("is_new", F.lit(True)).unionByName(
            existing.withColumn("is_new", F.lit(False))
        )
        deduplicated = combined.groupBy(*BOOKINGS.columns).agg(
            F.bool_and("is_new").alias("is_new")
        )
        _BOOKING_LOG.append(txn, deduplicated.where("is_new"))

    return start_stream(
        bookings,
        location,
        DISTINCT_BOOKINGS.name,
        append_new_bookings,
        trigger_interval,
    )


def monitor_lateness(
    sessions: DataFrame, location: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain counts of undated, late and postdated sessions per arrival hour in ``FEED_LATENESS``.

    The counts live in Spark's state store, which needs only one small row per hour.
    """
    usage_date = F.col("day")
    recorded_date = F.to_date("recorded_at")
    hourly_counts = (
        sessions.select("recorded_at", parse_date("usage_date").alias("day"))
        .groupBy(F.window("recorded_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(usage_date.isNull()).alias("undated"),
            F.count_if(usage_date < recorded_date).alias("late"),
            F.count_if(usage_date > recorded_date).alias("postdated"),
        )
    )

    def upsert_counts(txn: Transaction, batch: DataFrame) -> None:
        # Hourly counts only increase, so the row with the higher count is the latest.
        TimePartitionedTable(FEED_LATENESS, "hour_start").upsert(
            txn, materialize(batch), "hour_start", ["sessions"]
        )

    return start_stream(
        hourly_counts,
        location,
        FEED_LATENESS.name,
        upsert_counts,
        trigger_interval,
        output_mode="update",
    )


def get_current_visits(snapshot: Snapshot) -> DataFrame:
    """Return the visits written by ``sessionize_visits``, excluding those superseded by a later merge."""
    return snapshot.read(VISITS).join(
        snapshot.read(ABSORBED_VISITS), VISITS.columns, "left_anti"
    )


def sessionize_visits(
    loans: DataFrame,
    location: str,
    gap: timedelta = VISIT_GAP,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Sessionize each student's desk records into visits, splitting on inactivity longer than ``gap``.

    A late record may extend a stored visit or merge two of them. Writes are append-only: a micro-batch merges
    only the visits for its own students and dates, appends the merged visits and logs the ones they supersede.
    Use ``get_current_visits`` to read the result.
    """
    visit_start = F.col("visit_start")

    def merge_visits(txn: Transaction, batch: DataFrame) -> None:
        date_ranges = collect_date_ranges(
            batch, visit_start - F.lit(gap), visit_start + F.lit(gap)
        )
        stored, superseded = (
            log.during(txn, date_ranges) for log in (_VISIT_LOG, _ABSORBED_LOG)
        )
        if stored.isEmpty():
            _VISIT_LOG.append(txn, merge_intervals(batch, *VISITS.columns, gap))
            return
        student_visits = lookup(
            stored,
            materialize_if_large(batch.select("student_id").distinct()),
            "student_id",
            "left_semi",
        )
        current = materialize(
            student_visits.join(superseded, VISITS.columns, "left_anti")
        )
        merged = materialize(
            merge_intervals(current.unionByName(batch), *VISITS.columns, gap)
        )
        _VISIT_LOG.append(txn, merged.join(current, VISITS.columns, "left_anti"))
        _ABSORBED_LOG.append(txn, current.join(merged, VISITS.columns, "left_anti"))

    # Treat each record as a zero-length visit.
    records = loans.where(is_valid_student_id(F.col("student_id"))).select(
        "student_id", "recorded_at", "recorded_at", F.lit(1).cast("bigint")
    )
    return start_stream(
        records.toDF(*VISITS.columns),
        location,
        VISITS.name,
        merge_visits,
        trigger_interval,
    )
