"""Reporting jobs that take a Spark session and a warehouse location.

Jobs that write results accept an ``output`` directory, which defaults to scratch space.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.operators.frames import union_all
from carrel.reports import olap, pivots, standard
from carrel.sources.parquet import write_table
from carrel.sources.scratch import resolve_output_dir
from carrel.warehouse import Warehouse


def total_book_transactions(spark: SparkSession, location: str) -> DataFrame:
    """Count the book loans."""
    return standard.total_book_transactions(Warehouse.open(spark, location))


def downloads_by_resource_type(spark: SparkSession, location: str) -> DataFrame:
    """Sum downloads by resource type."""
    return standard.downloads_by_resource_type(Warehouse.open(spark, location))


def avg_duration_by_room(spark: SparkSession, location: str) -> DataFrame:
    """Compute the average booking duration by room."""
    return standard.avg_duration_by_room(Warehouse.open(spark, location))


def monthly_download_extremes(spark: SparkSession, location: str) -> DataFrame:
    """Return the maximum and minimum downloads per session for each month."""
    return standard.monthly_download_extremes(Warehouse.open(spark, location))


def usage_by_department(spark: SparkSession, location: str) -> DataFrame:
    """Sum usage by department."""
    return standard.usage_by_department(Warehouse.open(spark, location))


def ebook_monthly_trend(spark: SparkSession, location: str) -> DataFrame:
    """Sum e-book downloads by year and month."""
    return standard.ebook_monthly_trend(Warehouse.open(spark, location))


def top_students(spark: SparkSession, location: str) -> DataFrame:
    """Return the top five students by total usage."""
    return standard.top_students(Warehouse.open(spark, location))


def rank_departments(spark: SparkSession, location: str) -> DataFrame:
    """Rank the departments by downloads."""
    return standard.rank_departments(Warehouse.open(spark, location))


def room_vs_digital_usage(spark: SparkSession, location: str) -> DataFrame:
    """Compare total quantity for room bookings and digital sessions."""
    return standard.room_vs_digital_usage(Warehouse.open(spark, location))


def usage_by_department_category(spark: SparkSession, location: str) -> DataFrame:
    """Sum usage by department and resource category."""
    return standard.usage_by_department_category(Warehouse.open(spark, location))


def avg_usage_by_student_resource(spark: SparkSession, location: str) -> DataFrame:
    """Compute the average quantity per fact by student type and resource type."""
    return standard.avg_usage_by_student_resource(Warehouse.open(spark, location))


def drilldown_year(spark: SparkSession, location: str) -> DataFrame:
    """Count facts by year."""
    return olap.drilldown_year(Warehouse.open(spark, location))


def drilldown_month(spark: SparkSession, location: str) -> DataFrame:
    """Count facts by year and month."""
    return olap.drilldown_month(Warehouse.open(spark, location))


def drilldown_day(spark: SparkSession, location: str) -> DataFrame:
    """Count facts by day."""
    return olap.drilldown_day(Warehouse.open(spark, location))


def rollup_month(spark: SparkSession, location: str) -> DataFrame:
    """Sum quantity by year and month."""
    return olap.rollup_month(Warehouse.open(spark, location))


def rollup_year(spark: SparkSession, location: str) -> DataFrame:
    """Sum quantity by year."""
    return olap.rollup_year(Warehouse.open(spark, location))


def slice_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Return the daily usage of digital resources."""
    return olap.slice_by_category(Warehouse.open(spark, location))


def dice_by_category_year(spark: SparkSession, location: str) -> DataFrame:
    """Return the monthly usage of digital resources in 2024."""
    return olap.dice_by_category_year(Warehouse.open(spark, location))


def usage_cube(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the usage cube by year, department and resource type, including all subtotals."""
    cube = olap.usage_cube(Warehouse.open(spark, location))
    return write_table(cube, resolve_output_dir(spark, output), "usage_cube")


def _union_with_labels(tables: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in tables.items()
    )


def _unpivot_measures(report: DataFrame) -> DataFrame:
    """Unpivot a report to two string labels, a measure name and an amount, so that reports can be unioned."""
    labels = [
        name for name, dtype in report.dtypes if dtype == "string" or name == "year"
    ]
    measures = [
        F.col(name).cast("double") for name in report.columns if name not in labels
    ]
    first_label, second_label, *_ = *map(F.col, labels), F.lit(None), F.lit(None)
    label_columns = [
        first_label.cast("string").alias("label_1"),
        second_label.cast("string").alias("label_2"),
    ]
    return report.select(*label_columns, *measures).unpivot(
        ["label_1", "label_2"], None, "measure", "amount"
    )
