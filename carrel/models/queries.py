"""Entry points that run the models on a directory containing the feed tables and a stored warehouse.

Models are trained only on data before a cutoff, so that their output can be evaluated against later data.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carrel.functions.dates import is_before
from carrel.models import forecast, long_loans, recommend, segments, session_minutes
from carrel.schema import LOANS, SESSIONS
from carrel.sources.parquet import read_table
from carrel.warehouse import Warehouse


def forecast_daily_usage(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 10, 1),
    end: date = date(2024, 12, 31),
) -> DataFrame:
    """Forecast each department's daily usage for a quarter, alongside the actuals."""
    return forecast.forecast_usage(Warehouse.open(spark, data_dir), start, end)


def recommend_titles(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 10, 1)
) -> DataFrame:
    """Recommend ten new titles to each student, based on loans recorded before the cutoff."""
    loans_df = read_table(spark, data_dir, LOANS)
    return recommend.recommend_titles(loans_df.where(is_before("recorded_at", cutoff)))


def segment_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster students into four segments by their loan and booking counts."""
    return segments.segment_students(Warehouse.open(spark, data_dir))


def predict_long_loans(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 9, 1)
) -> DataFrame:
    """Return the predicted long-loan probability and actual outcome of each completed loan started since the cutoff."""
    return long_loans.score_long_loans(
        read_table(spark, data_dir, LOANS), cutoff
    ).dropna(subset="is_long")


def impute_session_minutes(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 10, 1)
) -> DataFrame:
    """Estimate a duration for each type of session, for imputing missing values."""
    return session_minutes.estimate_session_minutes(
        read_table(spark, data_dir, SESSIONS), cutoff
    )
