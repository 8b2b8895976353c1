"""Skew-tolerant joins to lookup tables that have one row per join key."""

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DatetimeType, NumericType, StringType

from carrel.operators.frames import estimate_size_bytes
from carrel.sources.scratch import materialize

# A table this small never justifies a shuffle, so it is broadcast unless the session disables broadcasts.
TINY_TABLE_BYTES = 2**20
# Maximum number of hot keys to salt. Any other key has at most about 0.1% of the rows, and adaptive
# query execution handles the remaining skew.
MAX_HOT_KEYS = 1000
# Fraction of the key column sampled to detect hot keys. Affects only partitioning, never the result.
SKEW_SAMPLE_FRACTION = 0.01


def can_broadcast(table: DataFrame) -> bool:
    """Return whether broadcasts are enabled and the estimated size of ``table`` is tiny or within the threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold >= 0 and estimate_size_bytes(table) <= max(
        threshold, TINY_TABLE_BYTES
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``table`` if it passes the size check. Intended for joins without hot keys."""
    return F.broadcast(table) if can_broadcast(table) else table


def materialize_if_large(table: DataFrame) -> DataFrame:
    """Prepare a derived table for ``lookup`` by materializing it unless it can already be broadcast.

    Spark estimates an aggregate to be as large as its input. Materializing the table lets its actual size
    determine whether the other side of the join has to be shuffled.
    """
    return table if can_broadcast(table) else materialize(table)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class JoinKey:
    """A join column and its hot keys, which are detected at most once and only if a join needs a shuffle.

    Pass one to ``lookup`` instead of a column name to reuse the detection across joins, or to run it on a
    plain scan when the rows being joined are expensive to compute. With ``rows_per_task``, the partition count
    is raised above the session setting if partitions would otherwise average more rows than that.
    """

    def __init__(
        self, rows: DataFrame, name: str, rows_per_task: int | None = None
    ) -> None:
        self._rows = rows
        self.name = name
        self._rows_per_task = rows_per_task

    @cached_property
    def partitions(self) -> int:
        """The number of partitions to use for a shuffle join."""
        required_partitions = (
            math.ceil(self._rows.count() / self._rows_per_task)
            if self._rows_per_task
            else 0
        )
        return max(required_partitions, _get_shuffle_partitions(self._rows))

    @cached_property
    def spreads(self) -> DataFrame:
        """Up to ``MAX_HOT_KEYS`` hot keys (``hot_value``), each with its number of salt buckets (``spread``)."""
        sampled_keys = self._rows.select(F.col(self.name).alias("hot_value")).sample(
            SKEW_SAMPLE_FRACTION, seed=0
        )
        key_counts = sampled_keys.groupBy("hot_value").count()
        row_fraction = F.col("count") / key_counts.agg(F.sum("count")).scalar()
        # Use twice as many buckets as needed, because some of them hash to the same partition.
        num_buckets = (
            F.ceil(row_fraction * self.partitions * 2).cast("int").alias("spread")
        )
        hot_keys = key_counts.select("hot_value", num_buckets).where(
            F.col("spread") > 1
        )
        return materialize(hot_keys.orderBy(F.desc("spread")).limit(MAX_HOT_KEYS))


def _with_salt_buckets(rows: DataFrame, join_key: JoinKey) -> DataFrame:
    bucket_counts = F.broadcast(join_key.spreads)
    joined = rows.join(
        bucket_counts, F.col(join_key.name).eqNullSafe(F.col("hot_value")), "left"
    )
    return joined.withColumn("spread", F.coalesce("spread", F.lit(1))).drop("hot_value")


def _row_hash(rows: DataFrame, join_key: JoinKey) -> Column:
    """Return a hash that varies within a key. String and binary columns can be long, so they are only a fallback."""
    non_key_fields = [field for field in rows.schema if field.name != join_key.name]
    fixed_width_fields = [
        field
        for field in non_key_fields
        if isinstance(field.dataType, (NumericType, DatetimeType))
    ]
    variable_width_fields = [
        field
        for field in non_key_fields
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    return F.xxhash64(
        F.spark_partition_id(),
        *(rows[field.name] for field in fixed_width_fields or variable_width_fields)
    )


def lookup(
    rows: DataFrame, table: DataFrame, on: str | JoinKey, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``table`` (inner, left, semi or anti) without sending all rows of a hot key to one task.

    A table that passes the size check is broadcast to avoid a shuffle. Otherwise each hot key, including null,
    is salted across several partitions, and only the table rows for hot keys are replicated. The salt is derived
    from a row's values and its input partition, so a key is distributed whether its rows are identical or
    co-located, and a retried task sends its rows to the same partitions.
    """
    join_key = on if isinstance(on, JoinKey) else JoinKey(rows, on)
    if can_broadcast(table):
        return rows.join(F.broadcast(table), join_key.name, how)
    salt = (
        F.when(F.col("spread") > 1, F.pmod(_row_hash(rows, join_key), F.col("spread")))
        .otherwise(0)
        .cast("int")
    )
    salted = _with_salt_buckets(rows, join_key).withColumn("salt", salt).drop("spread")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("spread") - 1))
    replicated = (
        _with_salt_buckets(table, join_key).withColumn("salt", all_salts).drop("spread")
    )
    if join_key.partitions > _get_shuffle_partitions(rows):
        salted, replicated = (
            side.repartition(join_key.partitions, join_key.name, "salt")
            for side in (salted, replicated)
        )
    return salted.join(replicated, [join_key.name, "salt"], how).drop("salt")
