"""Room analytics on the booking feed: demand, duplicates, conflicts and study groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrel.functions import time_slots
from carrel.functions.dates import parse_date
from carrel.functions.members import (
    canonical_room_key,
    is_valid_student_id,
    normalize_room_key,
)
from carrel.operators.components import connected_components
from carrel.operators.frames import computed_once
from carrel.operators.joins import lookup, materialize_if_large
from carrel.operators.spans import count_boundaries, with_active_count
from carrel.rules import ALL_DATE_FORMATS
from carrel.sources.scratch import materialize

TEAM_PURPOSE = "Team Work"
_ROOM_DAY_KEYS = ["room_key", "booking_day"]


def parse_valid_bookings(bookings: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``room_key``, ``booking_day`` and ``columns``, dropping bookings with an unparseable room or date."""
    room_key = normalize_room_key("room_number").alias("room_key")
    booking_day = parse_date("booking_date", ALL_DATE_FORMATS).alias("booking_day")
    return computed_once(bookings.select(room_key, booking_day, *columns)).dropna(
        subset=_ROOM_DAY_KEYS
    )


def count_bookings_by_day_part(bookings: DataFrame) -> DataFrame:
    """Count bookings by room and day part, with each day part's share of the room's total."""
    room_key = canonical_room_key("room_number")
    day_part = time_slots.day_part("time_slot")
    return (
        bookings.groupBy(room_key.alias("room_key"), "time_slot")
        .count()
        .groupBy("room_key", day_part.alias("day_part"))
        .agg(F.sum("count").alias("bookings"))
        .withColumn(
            "share",
            F.col("bookings") / F.sum("bookings").over(Window.partitionBy("room_key")),
        )
    )


def detect_duplicate_bookings(bookings: DataFrame) -> DataFrame:
    """Find (room, date, student) keys with more than one row after normalizing the room and date."""
    identified_bookings = bookings.where(is_valid_student_id(F.col("student_id")))
    return (
        parse_valid_bookings(identified_bookings, "student_id", "booking_id")
        .groupBy(*_ROOM_DAY_KEYS, "student_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("booking_id").alias("booking_ids"),
            F.min("booking_id").alias("first_booking_id"),
        )
        .where(F.col("row_count") > 1)
    )


def find_booking_conflicts(bookings: DataFrame) -> DataFrame:
    """Return the overlapping pair count and peak concurrency for each room and date with overlapping hour ranges.

    Pairs are counted without being enumerated: a booking overlaps those already active when it starts and those
    with the same start hour. Each room and date aggregates to at most 24 rows, regardless of booking volume.
    """
    hour_columns = time_slots.start_hour("time_slot").alias(
        "start"
    ), time_slots.end_hour("time_slot").alias("end")
    range_bookings = bookings.where(
        F.col("booking_id").isNotNull() & F.col("time_slot").contains("-")
    )
    intervals = (
        parse_valid_bookings(range_bookings, "booking_id", *hour_columns)
        .where(F.col("end") > F.col("start"))
        .distinct()
    )
    starts, active = F.col("starts"), F.col("running")
    new_pairs = starts * (active - starts) + F.shiftright(starts * (starts - 1), 1)
    return (
        with_active_count(
            count_boundaries(intervals, "start", "end", _ROOM_DAY_KEYS), _ROOM_DAY_KEYS
        )
        .groupBy(*_ROOM_DAY_KEYS)
        .agg(
            F.sum(starts).alias("bookings"),
            F.sum(new_pairs).alias("overlapping_pairs"),
            F.max(active).alias("peak"),
        )
        .where(F.col("overlapping_pairs") > 0)
    )


def find_study_groups(bookings: DataFrame) -> DataFrame:
    """Label each student who has team bookings with the minimum student ID and size of their connected component.

    Attendees are linked to the meeting's minimum student ID (the host) rather than pairwise, which yields the
    same components with one edge per booking.
    """
    team_bookings = bookings.where(
        (F.col("purpose") == TEAM_PURPOSE)
        & F.col("time_slot").isNotNull()
        & is_valid_student_id(F.col("student_id"))
    )
    meeting_key = F.struct(*_ROOM_DAY_KEYS, "time_slot").alias("meeting")
    attendees = materialize(
        parse_valid_bookings(team_bookings, "time_slot", "student_id").select(
            meeting_key, "student_id"
        )
    )
    hosts = materialize_if_large(
        attendees.groupBy("meeting").agg(F.min("student_id").alias("host"))
    )
    edges = (
        lookup(attendees, hosts, "meeting", "inner")
        .select("student_id", "host")
        .distinct()
    )
    members = connected_components(edges).toDF("student_id", "component")
    groups = members.groupBy("component").agg(
        F.min("student_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup(members, materialize_if_large(groups), "component", "inner").drop(
        "component"
    )
