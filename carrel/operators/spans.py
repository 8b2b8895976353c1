"""Merge nearby time intervals and count concurrent ones."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(
    intervals: DataFrame,
    key: str,
    start_column: str,
    end_column: str,
    size_column: str,
    max_gap: timedelta,
) -> DataFrame:
    """Merge each key's intervals that are at most ``max_gap`` apart, summing ``size_column``.

    Intervals starting in the same ``max_gap`` tumbling window always merge, so they are aggregated before the
    shuffle. The window functions then process at most one row per key and tumbling window, even for hot keys.
    """
    aggregations = (
        F.min(start_column).alias(start_column),
        F.max(end_column).alias(end_column),
        F.sum(size_column).alias(size_column),
    )
    key_window = Window.partitionBy(key).orderBy(start_column)
    previous_max_end = F.max(end_column).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(
            key,
            F.window(
                start_column, f"{max_gap // timedelta(microseconds=1)} microseconds"
            ),
        )
        .agg(*aggregations)
        .withColumn(
            "after_gap", F.col(start_column) > previous_max_end + F.lit(max_gap)
        )
        .withColumn("gaps_so_far", F.count_if("after_gap").over(key_window))
        .groupBy(key, "gaps_so_far")
        .agg(*aggregations)
        .drop("gaps_so_far")
    )


def count_boundaries(
    intervals: DataFrame,
    start_column: str,
    end_column: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Count interval ``starts`` and ``ends`` at each ``moment``. A null end means the interval is still open."""
    boundaries = F.array(
        F.struct(F.col(start_column).alias("moment"), F.lit(True).alias("is_start")),
        F.struct(F.col(end_column).alias("moment"), F.lit(False).alias("is_start")),
    )
    return (
        intervals.select(*group_by, F.inline(boundaries))
        .dropna(subset="moment")
        .groupBy(*group_by, "moment")
        .agg(
            F.count_if("is_start").alias("starts"),
            F.count_if(~F.col("is_start")).alias("ends"),
        )
    )


def with_active_count(boundaries: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Add ``running``, the number of active intervals as of each ``moment``. The window has one row per moment."""
    cumulative_window = Window.partitionBy(*group_by).orderBy("moment")
    return boundaries.withColumn(
        "running", F.sum(F.col("starts") - F.col("ends")).over(cumulative_window)
    )
