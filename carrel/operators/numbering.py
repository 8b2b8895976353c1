"""Assign consecutive row numbers in sort order without moving all rows to a single partition."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.sources.scratch import materialize


class NumberedRows(NamedTuple):
    rows: DataFrame
    size: int


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str, after: int = 0
) -> NumberedRows:
    """Add ``output_column`` with consecutive row numbers in the given order, starting at ``after + 1``.

    Rows are range-partitioned, sorted and materialized with IDs that are consecutive within each partition.
    Range boundaries come from sampling, so materializing keeps the numbers stable across task retries.
    Only one row per shuffle partition is collected to the driver.
    """
    id_columns = {
        "range_id": F.spark_partition_id(),
        "row_id": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_columns))
    partition_stats = sorted(
        sorted_df.groupBy("range_id").agg(F.count("*"), F.max("row_id")).collect()
    )
    offsets = [0] * (partition_stats[-1].range_id + 1 if partition_stats else 1)
    total_rows = 0
    for partition_id, row_count, max_row_id in partition_stats:
        total_rows += row_count
        offsets[partition_id] = after + total_rows - max_row_id
    row_number = F.col("row_id") + F.lit(offsets)[F.col("range_id")]
    return NumberedRows(
        sorted_df.select(*df.columns, row_number.alias(output_column)), total_rows
    )
