"""Staging jobs that read a directory of export files, or exports archived as a table with one row per line.

Jobs that write data accept an ``output`` directory, which defaults to scratch space.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.rules import DIGITAL
from carrel.schema import BOOKING_LINES, QUARANTINED_LINES, SESSION_LINES, Table
from carrel.sources.folders import Folder
from carrel.sources.parquet import file_name, read_table, write_table
from carrel.sources.scratch import resolve_output_dir
from carrel.sources.store import TableStore
from carrel.staging.bookings import STAGED_BOOKINGS, stage_bookings


def _store_staged(df: DataFrame, table: Table, output: str | None) -> DataFrame:
    spark = df.sparkSession
    with TableStore(spark, resolve_output_dir(spark, output)).transaction() as txn:
        txn.put_checked(table, QUARANTINED_LINES, table.name, df)
    return txn.read(table)
