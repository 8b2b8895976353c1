"""Limit input partition sizes for steps that hold an entire partition in memory.

Spark splits files by their size on disk. A fact row takes about 4 bytes on disk but 150 in a sort, so a default
128 MiB split would need several gigabytes of memory.
"""

import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_BYTES = 8 * 2**20
# Overhead added to each file's size. With Spark's default of 4 MiB, at most two small files would fit in a split.
OPEN_COST_BYTES = 2**20
# If any task exceeds this row count, the table is repartitioned to about half as many rows per partition.
MAX_ROWS_PER_TASK = 4_000_000
# Average rows per task for a shuffle join. Lower because its partitions are skewed and need an extra sort.
MAX_JOINED_ROWS_PER_TASK = MAX_ROWS_PER_TASK // 4

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"

_lock = Lock()
_active_context_counts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str]] = {}


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Cap the input split size at ``SPLIT_BYTES`` for actions in the ``with`` block.

    Reentrant and thread-safe. The session's original settings are restored when the last context exits.
    """
    with _lock:
        if not _active_context_counts[spark]:
            _original_settings[spark] = {
                key: spark.conf.get(key) for key in (_SPLIT_SETTING, _OPEN_COST_SETTING)
            }
            sql_conf = spark._jsparkSession.sessionState().conf()
            spark.conf.set(
                _SPLIT_SETTING, min(sql_conf.filesMaxPartitionBytes(), SPLIT_BYTES)
            )
            spark.conf.set(
                _OPEN_COST_SETTING,
                min(sql_conf.filesOpenCostInBytes(), OPEN_COST_BYTES),
            )
        _active_context_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                for key, value in _original_settings.pop(spark).items():
                    spark.conf.set(key, value)


def repartition_for_sort(scan_df: DataFrame, column: str) -> DataFrame:
    """Range-partition a file scan by ``column`` if any partition is too large even with ``small_splits``.

    This happens when files have large row groups, which cannot be split, or compress unusually well. Row
    position in the scan is the tiebreaker, so a skewed key is spread across partitions even if its rows are identical.
    """
    with small_splits(scan_df.sparkSession):
        total_rows, max_rows = (
            scan_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.sum("count"), F.max("count"))
            .first()
        )
    if not total_rows or max_rows <= MAX_ROWS_PER_TASK:
        return scan_df
    indexed_df = scan_df.withColumn("place", F.monotonically_increasing_id())
    return indexed_df.repartitionByRange(
        math.ceil(2 * total_rows / MAX_ROWS_PER_TASK), column, "place"
    ).drop("place")
