"""Analytics jobs that read the feed tables and a stored warehouse from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from carrel.analytics import circulation, rooms, students, trends
from carrel.schema import BOOKINGS, DATES, LOANS
from carrel.sources.parquet import read_table
from carrel.warehouse import Warehouse


def top_students_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five identified students by usage for each department and year."""
    return students.rank_top_students_per_department(Warehouse.open(spark, data_dir))


def student_usage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every student's loans and bookings."""
    return students.build_usage_profiles(Warehouse.open(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new students."""
    return students.compute_cohort_retention(Warehouse.open(spark, data_dir))


def approx_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each department's distinct students by month, by year and over all time."""
    return students.estimate_active_students(Warehouse.open(spark, data_dir))


def daily_usage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily usage per resource category, with a moving average and year-over-year comparison."""
    return trends.compute_daily_usage_trend(Warehouse.open(spark, data_dir))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly median and upper percentiles of booking and session durations."""
    return trends.estimate_duration_percentiles(Warehouse.open(spark, data_dir))


def loans_outstanding_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily checkouts, returns and outstanding loans."""
    calendar = Warehouse.open(spark, data_dir).dimension(DATES)
    return circulation.count_outstanding_loans_by_day(
        read_table(spark, data_dir, LOANS), calendar
    )


def approx_popular_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the titles that account for at least 0.2% of all loans."""
    return circulation.find_popular_titles(read_table(spark, data_dir, LOANS))


def titles_borrowed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title pairs frequently borrowed by the same students."""
    return circulation.find_co_borrowed_titles(read_table(spark, data_dir, LOANS))


def title_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score titles by PageRank to guide retention and purchasing decisions."""
    return circulation.compute_title_pagerank(read_table(spark, data_dir, LOANS))


def room_use_by_time_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings by room and day part."""
    return rooms.count_bookings_by_day_part(read_table(spark, data_dir, BOOKINGS))


def find_duplicate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate bookings that a load would count more than once."""
    return rooms.detect_duplicate_bookings(read_table(spark, data_dir, BOOKINGS))


def room_booking_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rooms and dates with overlapping bookings."""
    return rooms.find_booking_conflicts(read_table(spark, data_dir, BOOKINGS))


def study_group_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of students linked by team bookings."""
    return rooms.find_study_groups(read_table(spark, data_dir, BOOKINGS))
