"""OLAP views of usage over the date dimension. Drill-downs count facts; the other views sum their quantity."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.reports.standard import aggregate_by_month
from carrel.warehouse import Warehouse

DIGITAL_CATEGORY = "Digital"
CUBE_AXES = ("year", "department_name", "resource_type")


def drilldown_year(warehouse: Warehouse) -> DataFrame:
    """Count facts by year."""
    return (
        warehouse.usage("year")
        .groupBy("year")
        .agg(F.sum("facts").alias("total_usage"))
        .orderBy("year")
    )


def drilldown_month(warehouse: Warehouse) -> DataFrame:
    """Count facts by year and month."""
    usage = warehouse.usage("year", "month", "month_name")
    return aggregate_by_month(usage, F.sum("facts").alias("total_usage"), per_year=True)


def drilldown_day(warehouse: Warehouse) -> DataFrame:
    """Count facts by day, omitting days with no facts."""
    by_day = warehouse.usage("full_date").groupBy("full_date")
    return by_day.agg(F.sum("facts").alias("total_usage")).orderBy("full_date")


def rollup_month(warehouse: Warehouse) -> DataFrame:
    """Sum quantity by year and month."""
    usage = warehouse.usage("year", "month", "month_name")
    return aggregate_by_month(
        usage, F.sum("quantity").alias("total_quantity"), per_year=True
    )


def rollup_year(warehouse: Warehouse) -> DataFrame:
    """Sum quantity by year."""
    return (
        warehouse.usage("year")
        .groupBy("year")
        .agg(F.sum("quantity").alias("total_quantity"))
    )


def slice_by_category(
    warehouse: Warehouse, category: str = DIGITAL_CATEGORY
) -> DataFrame:
    """Sum quantity by day for one resource category."""
    by_day = warehouse.usage("full_date", resource_category=category).groupBy(
        "full_date"
    )
    return by_day.agg(F.sum("quantity").alias("digital_usage"))


def dice_by_category_year(
    warehouse: Warehouse, category: str = DIGITAL_CATEGORY, year: int = 2024
) -> DataFrame:
    """Sum quantity by month for one resource category and year."""
    usage = warehouse.usage(
        "month", "month_name", resource_category=category, year=year
    )
    return aggregate_by_month(
        usage, F.sum("quantity").alias("total_usage"), per_year=False
    )


def usage_cube(warehouse: Warehouse) -> DataFrame:
    """Aggregate fact count, quantity, minutes and exact distinct students for every subset of ``CUBE_AXES``.

    ``level`` is the grouping id, with one bit per rolled-up dimension (4, 2, 1), which distinguishes a subtotal
    from a null resource type. Students are tracked in bitmaps of 64 consecutive keys per row. Bitmaps are
    mergeable, so facts are pre-aggregated before expanding into eight grouping sets, and no task has to hold
    all of a cell's students.
    """
    sums = [
        F.sum(measure).alias(measure)
        for measure in ("facts", "total_quantity", "total_minutes")
    ]
    grouping_sets = [
        axes
        for size in range(len(CUBE_AXES) + 1)
        for axes in combinations(CUBE_AXES, size)
    ]
    pre_aggregated = (
        warehouse.facts_with("year")
        .groupBy(
            "year",
            "department_key",
            "resource_key",
            F.shiftright("student_key", 6).alias("key_block"),
        )
        .agg(
            F.count("*").alias("facts"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("duration_minutes").alias("total_minutes"),
            F.bit_or(F.expr("shiftleft(1L, int(student_key & 63))")).alias(
                "student_bits"
            ),
        )
    )
    return (
        warehouse.with_facts(pre_aggregated)
        .facts_with("department_name", optional=["resource_type"])
        .groupingSets(
            [("key_block", *axes) for axes in grouping_sets], "key_block", *CUBE_AXES
        )
        .agg(
            F.grouping_id().cast("int").alias("level"),
            *sums,
            F.bit_or("student_bits").alias("student_bits")
        )
        .groupBy("level", *CUBE_AXES)
        .agg(*sums, F.sum(F.bit_count("student_bits")).alias("students"))
    )


OLAP_VIEWS = {
    "drilldown_year": drilldown_year,
    "drilldown_month": drilldown_month,
    "drilldown_day": drilldown_day,
    "rollup_month": rollup_month,
    "rollup_year": rollup_year,
    "slice": slice_by_category,
    "dice": dice_by_category_year,
}
