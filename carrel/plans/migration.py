"""Migration of an existing star schema from a relational database."""

from functools import partial

from pyspark.sql import SparkSession

from carrel.concurrency import run_concurrently
from carrel.operators.frames import add_missing_columns
from carrel.schema import STAR_TABLES, Table
from carrel.sources.jdbc import Database
from carrel.sources.store import TableStore
from carrel.warehouse import Warehouse

IMPORTED_LOAD_ID = 0


def import_warehouse(spark: SparkSession, source: Database, location: str) -> Warehouse:
    """Copy the six star schema tables into a new warehouse, preserving keys. Facts without a load id get load 0."""
    with TableStore(spark, location).transaction() as txn:
        if txn.tables:
            raise FileExistsError(f"{location} already holds tables")

        def copy_table(table: Table) -> None:
            df = source.table(table.name).read_as(spark, table)
            txn.replace(
                table,
                table.adopt(add_missing_columns(df, {"load_id": IMPORTED_LOAD_ID})),
            )

        run_concurrently(spark, *(partial(copy_table, table) for table in STAR_TABLES))
    return Warehouse(txn)
