"""Update a table partitioned by month or day, rewriting only the affected partitions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import IntEnum

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrel.operators.frames import get_column_bounds
from carrel.schema import Table
from carrel.sources.store import Transaction


class PartitionGranularity(IntEnum):
    """The period that a partition covers, expressed as the divisor that turns yyyyMMdd into the partition name."""

    DAY = 1
    MONTH = 100


@dataclass(frozen=True)
class TimePartitionedTable:
    """A table partitioned by its ``time`` column. Finer granularity means smaller rewrites but more files."""

    table: Table
    time: str
    period: PartitionGranularity = PartitionGranularity.MONTH

    def rewrite(
        self,
        transaction: Transaction,
        affected_rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite every partition that occurs in ``affected_rows`` by applying ``transform`` to its stored rows.

        The transformed rows must fall within those same partitions. Null timestamps have their own partition.
        """
        stored_granularity = PartitionGranularity(
            transaction.marks.setdefault(f"{self.table.name}.period", self.period.value)
        )
        if stored_granularity != self.period:
            raise ValueError(
                f"{self.table.name} is stored by {stored_granularity.name}, not by {self.period.name}"
            )
        date_key = (
            F.year(self.time) * 10_000 + F.month(self.time) * 100 + F.day(self.time)
        )
        partition_key = F.coalesce(
            F.floor(date_key / self.period.value), F.lit(0)
        ).alias("period")
        partitions = [
            str(row[0])
            for row in affected_rows.select(partition_key).distinct().collect()
        ]
        transaction.put_many(
            self.table,
            partitions,
            transform(transaction.read(self.table, partitions)).select(
                "*", partition_key
            ),
            by="period",
        )

    def upsert(
        self,
        transaction: Transaction,
        updates: DataFrame,
        key: str,
        order_by: Sequence[str],
    ) -> None:
        """Upsert ``updates``, keeping each key's greatest existing or new row by ``order_by``, with nulls lowest.

        Taking the maximum makes the upsert idempotent and independent of the order in which batches arrive.
        """
        affected_rows = updates.select(self.time)
        if transaction.parts(self.table):
            rows_in_key_range = transaction.read(self.table).where(
                F.col(key).between(*get_column_bounds(updates, key))
            )
            affected_rows = affected_rows.union(
                rows_in_key_range.join(
                    updates.select(key).distinct(), key, "left_semi"
                ).select(self.time)
            )
        row_number = F.row_number().over(
            Window.partitionBy(key).orderBy(*map(F.desc_nulls_last, order_by))
        )

        def merge_updates(existing: DataFrame) -> DataFrame:
            # Spark keeps only each task's top row per key before the shuffle, so hot keys do not cause skew.
            return (
                existing.unionByName(self.table.project(updates))
                .withColumn("place", row_number)
                .where(F.col("place") == 1)
            )

        self.rewrite(transaction, affected_rows, merge_updates)
