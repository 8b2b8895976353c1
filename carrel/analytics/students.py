"""Student usage analytics on the warehouse fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrel import rules
from carrel.functions.dates import to_date_key
from carrel.schema import DEPARTMENTS, STUDENTS
from carrel.warehouse import Warehouse, build_fact_type_flags

# 2**14 HyperLogLog registers give a standard error of about 0.8 percent.
SKETCH_PRECISION = 14


def get_identified_students(warehouse: Warehouse) -> DataFrame:
    """Return ``student_key`` and ``student_id`` from the student dimension, excluding the unknown member."""
    return warehouse.members(STUDENTS, "student_id").where(
        F.col("student_id") != rules.UNKNOWN_STUDENT
    )


def rank_top_students_per_department(warehouse: Warehouse, top_n: int = 5) -> DataFrame:
    """Return the top identified students by total quantity per year and department, breaking ties by lowest ID.

    Spark applies the ``top_n`` limit within each task before the shuffle, so a single task does not receive
    all the students of a large department.
    """
    rank_window = Window.partitionBy("year", "department_name").orderBy(
        F.desc("total_usage"), "student_id"
    )
    return (
        warehouse.facts_with("year", "department_name")
        .groupBy("year", "department_name", "student_key")
        .agg(F.sum("quantity").alias("total_usage"))
        .join(get_identified_students(warehouse), "student_key")
        .select(
            "year",
            "department_name",
            F.row_number().over(rank_window).alias("place"),
            "student_id",
            "total_usage",
        )
        .where(F.col("place") <= top_n)
    )


def build_usage_profiles(warehouse: Warehouse) -> DataFrame:
    """Summarize loans, bookings, active days and most-booked room per student, including students with no facts."""
    type_flags = build_fact_type_flags()
    activity = (
        warehouse.facts_with(optional=["full_date"])
        .groupBy("student_key", "full_date")
        .agg(F.count_if(type_flags["is_loan"]).alias("loans"))
        .groupBy("student_key")
        .agg(
            F.sum("loans").alias("loans"),
            F.count("full_date").alias("active_days"),
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
        )
    )
    room_usage = (
        warehouse.totals("student_key", "room_key")
        .where(type_flags["is_booking"])
        .groupBy("student_key")
        .agg(
            F.sum("facts").alias("bookings"),
            F.sum("minutes").alias("room_minutes"),
            F.min(F.struct(-F.col("facts"), "room_key"))["room_key"].alias(
                "favourite_room"
            ),
        )
    )
    metric_columns = ["loans", "bookings", "room_minutes", "active_days"]
    return (
        warehouse.members(STUDENTS, "student_id")
        .join(activity, "student_key", "left")
        .join(room_usage, "student_key", "left")
        .select(
            "student_id", *metric_columns, "first_date", "last_date", "favourite_room"
        )
        .fillna(0, metric_columns)
    )


def compute_cohort_retention(warehouse: Warehouse) -> DataFrame:
    """Compute monthly retention for cohorts defined by each student's first active month.

    Facts with the fallback date or the unknown student are excluded because their real date or student is not known.
    The array of months collected per student is bounded by the calendar range.
    """
    cohort_size = F.max("active_students").over(Window.partitionBy("cohort_month"))
    return (
        warehouse.facts_with("full_date")
        .where(F.col("date_key") != to_date_key(rules.FALLBACK_DATE))
        .select("student_key", F.trunc("full_date", "month").alias("month"))
        .distinct()
        .groupBy("student_key")
        .agg(F.collect_list("month").alias("months"))
        .join(get_identified_students(warehouse), "student_key")
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("active_students"))
        .withColumn("retention", F.col("active_students") / cohort_size)
    )


def estimate_active_students(warehouse: Warehouse) -> DataFrame:
    """Count facts and estimate distinct students per department by month, by year and over all time.

    HyperLogLog sketches are built once at monthly grain and merged for the coarser rollups.
    """
    group_columns = ("department_name", "year", "month")
    merged_sketch = F.hll_union_agg("sketch")
    # Union the sketch with itself so the estimate depends only on its registers, not on input row order.
    estimate = F.hll_sketch_estimate(F.hll_union(merged_sketch, merged_sketch))
    return (
        warehouse.facts_with("year", "month")
        .groupBy("department_key", "year", "month")
        .agg(
            F.count("*").alias("facts"),
            F.hll_sketch_agg("student_key", SKETCH_PRECISION).alias("sketch"),
        )
        .join(warehouse.members(DEPARTMENTS, "department_name"), "department_key")
        .groupingSets(
            [group_columns, group_columns[:2], group_columns[:1]], *group_columns
        )
        .agg(F.sum("facts").alias("facts"), estimate.alias("active_students"))
    )
