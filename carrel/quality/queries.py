"""Read-only data quality checks for a directory containing the feed tables and a stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from carrel.feeds import Delivery
from carrel.quality import cleaning
from carrel.quality.profile import profile_delivery
from carrel.quality.spellings import conform_departments
from carrel.schema import BOOKINGS, DEPARTMENTS, LOANS, RESOURCES, ROOMS, SESSIONS
from carrel.sources.parquet import read_table
from carrel.warehouse import Warehouse


def derive_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date key for each raw date, flagging values that are clamped or defaulted to the fallback date."""
    return cleaning.audit_date_parsing(Delivery.read(spark, data_dir))


def recover_feed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw dates for which feed-specific formats would avoid the fallback date or a day/month swap."""
    return cleaning.find_recoverable_dates(Delivery.read(spark, data_dir))


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integer that each raw download count and duration (minutes or hours) is coerced to."""
    return cleaning.audit_measure_parsing(
        read_table(spark, data_dir, SESSIONS), read_table(spark, data_dir, BOOKINGS)
    )


def canonicalize_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each room spelling in the booking feed to its canonical room."""
    rooms = Warehouse.open(spark, data_dir).dimension(ROOMS)
    return cleaning.map_room_spellings(read_table(spark, data_dir, BOOKINGS), rooms)


def conform_resource_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each resource spelling in the session feed to its canonical resource."""
    resources = Warehouse.open(spark, data_dir).dimension(RESOURCES)
    return cleaning.map_resource_spellings(
        read_table(spark, data_dir, SESSIONS), resources
    )


def screen_student_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the student ids in the loan and booking feeds as valid or blocked."""
    return cleaning.validate_student_ids(
        read_table(spark, data_dir, LOANS), read_table(spark, data_dir, BOOKINGS)
    )


def profile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column in the three feeds."""
    return profile_delivery(Delivery.read(spark, data_dir))


def conform_department_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each department spelling and abbreviation to its canonical name."""
    departments = Warehouse.open(spark, data_dir).dimension(DEPARTMENTS)
    return conform_departments(
        read_table(spark, data_dir, LOANS),
        read_table(spark, data_dir, SESSIONS),
        departments,
    )
