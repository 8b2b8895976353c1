"""Build, audit and repair the date dimension."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.functions.dates import date_key, to_date_key
from carrel.rules import CALENDAR_END, CALENDAR_START
from carrel.schema import DATES
from carrel.sources.store import Transaction

log = logging.getLogger(__name__)

HEALTHY = "healthy"
INCOMPLETE = "incomplete"
BROKEN = "broken"

# If all keys are below this limit, they are sequential IDs rather than date keys.
SERIAL_KEY_LIMIT = 1_000_000
# A calendar with more in-range days than this is considered healthy and is not repaired.
MIN_CALENDAR_DAYS = 9_000
_SATURDAY = 5


def in_calendar_range(key: Column) -> Column:
    return key.between(to_date_key(CALENDAR_START), to_date_key(CALENDAR_END))


def build_calendar(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Generate one row per day, with ISO weeks but calendar years. Holidays must be flagged manually."""
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(0, (end - start).days + 1, numPartitions=1).select(
        date_key(day).alias("date_key"),
        day.alias("full_date"),
        F.date_format(day, "EEEE").alias("day_of_week"),
        F.dayofmonth(day).alias("day_of_month"),
        F.dayofyear(day).alias("day_of_year"),
        F.weekofyear(day).alias("week_of_year"),
        F.month(day).alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.quarter(day).alias("quarter"),
        F.year(day).alias("year"),
        (F.weekday(day) >= _SATURDAY).cast("int").alias("is_weekend"),
        F.lit(0).alias("is_holiday"),
    )


def audit_calendar(calendar: DataFrame) -> DataFrame:
    """Return one row with the calendar's key range, row counts and ``status``."""
    status = (
        F.when(F.col("max_key") < SERIAL_KEY_LIMIT, BROKEN)
        .when(F.col("keys_in_range") > MIN_CALENDAR_DAYS, HEALTHY)
        .otherwise(INCOMPLETE)
    )
    return calendar.agg(
        F.min("date_key").alias("min_key"),
        F.max("date_key").alias("max_key"),
        F.count("*").alias("row_count"),
        F.count_if(in_calendar_range(F.col("date_key"))).alias("keys_in_range"),
    ).withColumn("status", status)


def repair_calendar(changes: Transaction) -> str:
    """Rebuild a broken calendar or backfill an incomplete one. Return the status before the repair."""
    existing = changes.read(DATES)
    status = audit_calendar(existing).first()["status"]
    log.info("The calendar is %s", status)
    if status == BROKEN:
        changes.replace(DATES, build_calendar(changes.spark))
    elif status == INCOMPLETE:
        changes.append(
            DATES, build_calendar(changes.spark).join(existing, "date_key", "left_anti")
        )
    return status
