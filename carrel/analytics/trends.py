"""Usage trend analytics on the warehouse fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrel import rules
from carrel.warehouse import Warehouse, build_fact_type_flags

# A 52-week lag keeps year-over-year comparisons on the same weekday.
DAYS_IN_52_WEEKS = 364

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A percentile's rank error is at most the group size divided by this value.
PERCENTILE_ACCURACY = 2_000


def compute_daily_usage_trend(warehouse: Warehouse) -> DataFrame:
    """Compute gap-filled daily usage per resource category with a 7-day average, year-to-date and prior-year usage.

    Usage is aggregated first, so the windows process one row per category and date.
    """
    category_window = Window.partitionBy("resource_category").orderBy("full_date")
    ytd_window = Window.partitionBy("resource_category", F.year("full_date")).orderBy(
        "full_date"
    )
    gap_end_date = F.coalesce(
        F.date_sub(F.lead("full_date").over(category_window), 1), "full_date"
    )
    return (
        warehouse.usage("resource_category", "full_date")
        .where(F.col("resource_category").isNotNull())
        .groupBy("resource_category", "full_date")
        .agg(F.sum("quantity").alias("quantity"))
        .withColumn("days", F.sequence("full_date", gap_end_date))
        .select(
            "resource_category",
            "quantity",
            F.posexplode("days").alias("days_since_use", "full_date"),
        )
        .withColumn(
            "total_usage",
            F.when(F.col("days_since_use") == 0, F.col("quantity")).otherwise(0),
        )
        .select(
            "resource_category",
            "full_date",
            "total_usage",
            F.avg("total_usage")
            .over(category_window.rowsBetween(-6, 0))
            .alias("avg_7_days"),
            F.sum("total_usage").over(ytd_window).alias("year_to_date"),
            F.lag("total_usage", DAYS_IN_52_WEEKS)
            .over(category_window)
            .alias("usage_year_before"),
        )
    )


def estimate_duration_percentiles(warehouse: Warehouse) -> DataFrame:
    """Estimate monthly duration percentiles for bookings and sessions, excluding facts without a positive duration."""
    type_flags = build_fact_type_flags()
    service = (
        F.when(type_flags["is_booking"], rules.ROOM)
        .otherwise(rules.DIGITAL)
        .alias("service")
    )
    estimates = F.percentile_approx(
        "duration_minutes", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        warehouse.facts_with("year", "month")
        .where(
            (F.col("duration_minutes") > 0)
            & (type_flags["is_booking"] | type_flags["is_session"])
        )
        .groupBy(service, "year", "month")
        .agg(
            F.count("*").alias("facts"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )
