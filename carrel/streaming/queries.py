"""Streaming jobs that process all available data in a directory's tables and then stop.

Rerunning a job with the same ``output`` resumes it and processes only new files. Without ``output``, it starts
a new run in scratch space. A backlog is processed in micro-batches of one input split per core.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel import rules
from carrel.feeds import FEEDS, Delivery
from carrel.schema import BOOKINGS, LOANS, SESSIONS, STUDENTS
from carrel.sources.parquet import stream_table
from carrel.sources.scratch import resolve_output_dir
from carrel.streaming import watches
from carrel.streaming.dashboard import refresh_dashboard
from carrel.warehouse import Warehouse


def stream_operational_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream warehouse facts into the daily dashboard, accounting for replaced or dropped loads."""
    return refresh_dashboard(
        Warehouse.open(spark, data_dir), resolve_output_dir(spark, output)
    ).drop("change")
