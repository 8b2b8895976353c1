"""Small DataFrame utilities shared by several jobs."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_SPLIT_BYTES = 4 * 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def add_missing_columns(rows: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add the columns in ``defaults`` that are missing from ``rows``. Nulls in existing columns are not filled."""
    missing_columns = {
        name: F.lit(value)
        for name, value in defaults.items()
        if name not in rows.columns
    }
    return rows.withColumns(missing_columns) if missing_columns else rows


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: a table's size on disk, or a high estimate for a derived DataFrame."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_across_cores(rows: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition data that is expensive to process but too small on disk to get one input split per core."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores, *unique_key)
        if estimate_size_bytes(rows) < num_cores * _MIN_SPLIT_BYTES
        else rows
    )


def get_column_bounds(rows: DataFrame, column: str) -> tuple[Column, Column]:
    """Return a column's minimum and maximum as literals that enable file skipping in another scan.

    The bounds are collected as strings because Python would convert a local timestamp to an instant.
    """
    bound_strings = rows.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    lower_bound, upper_bound = (
        F.lit(bound).cast(rows.schema[column].dataType) for bound in bound_strings
    )
    return lower_bound, upper_bound


def computed_once(rows: DataFrame) -> DataFrame:
    """Return the same rows behind a predicate pushdown barrier, so that filters reuse computed columns.

    Spark pushes a filter below a projection by inlining the projected expressions, which parses
    every date and number twice. It does not push such a filter below a generator.
    """
    return rows.select(F.inline(F.array(F.struct(*rows.columns))))
