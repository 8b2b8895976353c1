"""Audits of how the load's cleaning rules handle each distinct raw value, with affected row counts.

Values are aggregated before cleaning, so each distinct value is parsed only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel import rules
from carrel.feeds import Delivery, Feed
from carrel.functions import members, numbers
from carrel.functions.dates import to_calendar_key, parse_date
from carrel.operators.frames import computed_once, add_missing_columns, union_all
from carrel.operators.joins import lookup


def _get_raw_dates(feed: Feed, df: DataFrame) -> DataFrame:
    raw_dates = df.groupBy(F.col(feed.date_column).alias("raw_date")).agg(
        F.count("*").alias("row_count")
    )
    return raw_dates.withColumn("feed", F.lit(feed.name))


def audit_date_parsing(
    delivery: Delivery, policy: rules.LoadPolicy = rules.STANDARD_POLICY
) -> DataFrame:
    """Return each feed's raw dates with their date key and outcome: ``parsed``, ``clamped`` or ``defaulted``."""
    parsed_date = F.col("day")
    outcome = (
        F.when(parsed_date.isNull(), "defaulted")
        .when(parsed_date.between(rules.CALENDAR_START, rules.CALENDAR_END), "parsed")
        .otherwise("clamped")
    )
    return union_all(
        _get_raw_dates(feed, df).withColumn(
            "day", parse_date("raw_date", policy.formats_of(feed.name))
        )
        for feed, df in delivery
    ).select(
        "feed",
        "raw_date",
        to_calendar_key(parsed_date).alias("date_key"),
        outcome.alias("outcome"),
        "row_count",
    )


def find_recoverable_dates(delivery: Delivery) -> DataFrame:
    """Return raw dates whose date key differs between the standard and feed-specific formats.

    ``cause`` is ``month_name`` if the standard formats cannot parse the value, otherwise ``swapped``.
    """
    raw_dates = union_all(
        _get_raw_dates(feed, df).withColumn(
            "own", parse_date("raw_date", rules.RECOVERY_DATE_FORMATS[feed.name])
        )
        for feed, df in delivery
    )
    return (
        raw_dates.withColumn("standard", parse_date("raw_date"))
        .select(
            "feed",
            "raw_date",
            to_calendar_key(F.col("standard")).alias("standard_key"),
            to_calendar_key(F.col("own")).alias("recovered_key"),
            F.when(F.col("standard").isNull(), "month_name")
            .otherwise("swapped")
            .alias("cause"),
            "row_count",
        )
        .transform(computed_once)
        .where(F.col("standard_key") != F.col("recovered_key"))
    )


def audit_measure_parsing(sessions: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return each raw measure with its integer value and outcome: ``parsed``, ``defaulted`` or ``rejected``."""
    sources_by_field = {
        "download_count": sessions,
        "duration_minutes": sessions,
        "duration_hours": bookings,
    }
    raw_values = union_all(
        df.groupBy(F.col(field).alias("raw_value")).agg(
            F.count("*").alias("row_count"), F.lit(field).alias("field")
        )
        for field, df in sources_by_field.items()
    )
    number = F.col("number")
    is_hours = F.col("field") == "duration_hours"
    scaled = F.when(is_hours, number * numbers.MINUTES_PER_HOUR).otherwise(number)
    is_rejected = is_hours & numbers.is_infinite(number)
    outcome = (
        F.when(is_rejected, "rejected")
        .when(numbers.truncate_to_long(scaled).isNull(), "defaulted")
        .otherwise("parsed")
    )
    return raw_values.withColumn("number", numbers.parse_number("raw_value")).select(
        "field",
        "raw_value",
        F.when(~is_rejected, numbers.to_integer_measure(scaled)).alias("whole_value"),
        outcome.alias("outcome"),
        "row_count",
    )


def map_room_spellings(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Map each room spelling to its canonical key and its key in the room dimension."""
    counts = bookings.groupBy("room_number").agg(F.count("*").alias("bookings"))
    spellings = counts.withColumn(
        "canonical_key", members.canonical_room_key("room_number")
    )
    return (
        lookup(
            spellings,
            rooms.select("room_key", F.col("room_key").alias("canonical_key")),
            "canonical_key",
        )
        .fillna({"room_key": rules.UNKNOWN_ROOM})
        .select("room_number", "canonical_key", "room_key", "bookings")
    )


def map_resource_spellings(sessions: DataFrame, resources: DataFrame) -> DataFrame:
    """Map each resource spelling to its resource id and, if one exists, its surrogate key."""
    resource_keys = resources.groupBy("resource_id").agg(
        F.min("resource_key").alias("resource_key")
    )
    return (
        sessions.groupBy("resource_type")
        .agg(F.count("*").alias("sessions"))
        .withColumn("resource_id", members.session_resource_id("resource_type"))
        .withColumn(
            "is_alias", members.resolve_resource_alias("resource_type").isNotNull()
        )
        .transform(lookup, resource_keys, "resource_id")
        .select("resource_type", "resource_id", "is_alias", "resource_key", "sessions")
    )


def validate_student_ids(loans: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return each distinct student id with its source feeds, validity and matching blocklist word, if any.

    A feed without a student column contributes no ids.
    """
    student_ids = union_all(
        add_missing_columns(df, {"student_id": None}).select(
            F.col("student_id").cast("string"), F.lit(is_loan).alias("is_loan")
        )
        for df, is_loan in ((loans, True), (bookings, False))
    )
    return (
        student_ids.where(F.col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(
            F.bool_or("is_loan").alias("in_books"),
            F.bool_or(~F.col("is_loan")).alias("in_rooms"),
        )
        .withColumn("is_valid", members.is_valid_student_id(F.col("student_id")))
        .withColumn("blocked_by", members.blocking_word(F.col("student_id")))
    )
