"""Small DataFrames built from literals, such as the seed rows of the dimension tables."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from carrel.schema import Table


def create_literal_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of ``table``, filling missing values with nulls.

    Using Arrow embeds the rows in the query plan, so Spark knows their size and starts no Python worker.
    """
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema)), table.schema
    )


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create a DataFrame with the schema of ``table`` that the optimizer recognizes as empty."""
    return table.project(spark.range(0).select()).limit(0)
