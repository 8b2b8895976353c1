"""The eleven standard reports. Each joins only the dimensions it references."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrel.warehouse import Warehouse

EBOOK_TYPE = "E-Book"


def sum_where(flag_column: str, measure: str) -> Column:
    """Sum ``measure`` over the rows where ``flag_column`` is true; other rows contribute 0."""
    return F.sum(F.when(F.col(flag_column), F.col(measure)).otherwise(0))


def aggregate_by_month(
    usage: DataFrame, *measures: Column, per_year: bool
) -> DataFrame:
    """Aggregate ``measures`` by month name in calendar order, either per year or across all years."""
    year_columns = ["year"] if per_year else []
    monthly = usage.groupBy(*year_columns, "month_name").agg(
        *measures, F.min("month").alias("month_number")
    )
    return monthly.orderBy(*year_columns, "month_number").drop("month_number")


def total_book_transactions(warehouse: Warehouse) -> DataFrame:
    """Count the book loans."""
    loans = warehouse.totals("is_loan").where("is_loan")
    return loans.agg(F.coalesce(F.sum("facts"), F.lit(0)).alias("total_books"))


def downloads_by_resource_type(warehouse: Warehouse) -> DataFrame:
    """Sum downloads by resource type, in descending order."""
    return (
        warehouse.usage("resource_type", "is_session")
        .where("is_session")
        .groupBy("resource_type")
        .agg(F.sum("quantity").alias("total_downloads"))
        .orderBy(F.desc("total_downloads"), "resource_type")
    )


def avg_duration_by_room(warehouse: Warehouse) -> DataFrame:
    """Compute the average booking duration in minutes by room, longest first. Includes zero-minute bookings."""
    return (
        warehouse.usage("room_number")
        .groupBy("room_number")
        .agg((F.sum("minutes") / F.sum("facts")).alias("avg_duration"))
        .orderBy(F.desc("avg_duration"), "room_number")
    )


def monthly_download_extremes(warehouse: Warehouse) -> DataFrame:
    """Return the maximum and minimum downloads per session for each calendar month, across all years."""
    sessions = warehouse.usage("month", "month_name", "is_session").where("is_session")
    extremes = F.max("max_quantity").alias("max_usage"), F.min("min_quantity").alias(
        "min_usage"
    )
    return aggregate_by_month(sessions, *extremes, per_year=False)


def usage_by_department(warehouse: Warehouse) -> DataFrame:
    """Sum quantity by department, in descending order."""
    return (
        warehouse.usage("department_name")
        .groupBy("department_name")
        .agg(F.sum("quantity").alias("total_usage"))
        .orderBy(F.desc("total_usage"), "department_name")
    )


def ebook_monthly_trend(warehouse: Warehouse) -> DataFrame:
    """Sum e-book downloads by year and month."""
    ebooks = warehouse.usage("year", "month", "month_name", resource_type=EBOOK_TYPE)
    return aggregate_by_month(
        ebooks, F.sum("quantity").alias("monthly_downloads"), per_year=True
    )


def top_students(warehouse: Warehouse, count: int = 5) -> DataFrame:
    """Return the top students by total quantity, including ``UNKNOWN``. Ties are broken by ascending id."""
    return (
        warehouse.usage("student_id", "student_type")
        .select("student_id", "student_type", F.col("quantity").alias("total_usage"))
        .orderBy(F.desc("total_usage"), "student_id")
        .limit(count)
    )


def rank_departments(warehouse: Warehouse) -> DataFrame:
    """Rank departments by downloads of resources in ``dim_resource``. Ties share a rank and leave a gap."""
    return (
        warehouse.usage("department_name", "resource_id", "is_session")
        .where("is_session")
        .groupBy("department_name")
        .agg(F.sum("quantity").alias("digital_usage"))
        # An unpartitioned window is safe here because there is only one row per department.
        .withColumn("rank", F.rank().over(Window.orderBy(F.desc("digital_usage"))))
    )


def room_vs_digital_usage(warehouse: Warehouse) -> DataFrame:
    """Compare total quantity for room bookings and digital sessions. Bookings are loaded with a quantity of 0."""
    return warehouse.totals("is_booking", "is_session").agg(
        sum_where("is_booking", "quantity").alias("total_room_usage"),
        sum_where("is_session", "quantity").alias("total_digital_usage"),
    )


def usage_by_department_category(warehouse: Warehouse) -> DataFrame:
    """Sum quantity by department and resource category, in descending order within each department."""
    return (
        warehouse.usage("department_name", "resource_category")
        .groupBy("department_name", "resource_category")
        .agg(F.sum("quantity").alias("total_usage"))
        .orderBy("department_name", F.desc("total_usage"), "resource_category")
    )


def avg_usage_by_student_resource(warehouse: Warehouse) -> DataFrame:
    """Compute the average quantity per fact by student type and resource type."""
    return (
        warehouse.usage("student_type", "resource_type")
        .groupBy("student_type", "resource_type")
        .agg((F.sum("quantity") / F.sum("facts")).alias("avg_usage"))
        .orderBy("student_type", "resource_type")
    )


STANDARD_REPORTS = (
    total_book_transactions,
    downloads_by_resource_type,
    avg_duration_by_room,
    monthly_download_extremes,
    usage_by_department,
    ebook_monthly_trend,
    top_students,
    rank_departments,
    room_vs_digital_usage,
    usage_by_department_category,
    avg_usage_by_student_resource,
)
