"""Pre-aggregation and compaction jobs that speed up queries without changing their results."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.concurrency import run_concurrently
from carrel.schema import ALL_DIMENSIONS, DAILY_GRAIN, DAILY_TOTALS, FACTS
from carrel.sources.splits import repartition_for_sort
from carrel.sources.store import TableStore, Transaction
from carrel.warehouse import Warehouse, totals_part_name


def store_daily_totals(spark: SparkSession, location: str) -> DataFrame:
    """Materialize and return totals by load, day, department, resource and usage type.

    Reports that don't reference students or rooms then read these instead of the facts. Only fact table parts
    without totals are scanned. Reports read such parts directly until the next run, so results are
    never stale.
    """
    with TableStore(spark, location).transaction() as txn:
        fact_parts = {
            totals_part_name(path): part for part, path in txn.parts(FACTS).items()
        }
        txn.keep(DAILY_TOTALS, fact_parts)

        def aggregate_part(name: str) -> None:
            part_warehouse = Warehouse(txn).with_facts(
                txn.read(FACTS, [fact_parts[name]])
            )
            txn.put(DAILY_TOTALS, name, part_warehouse.totals(*DAILY_GRAIN))

        missing_parts = fact_parts.keys() - txn.parts(DAILY_TOTALS).keys()
        run_concurrently(
            spark, *(partial(aggregate_part, name) for name in missing_parts)
        )
    return Warehouse(txn).totals(*DAILY_GRAIN)


def compact_dimensions(txn: Transaction, max_parts: int = 1) -> None:
    """Compact each dimension with more than ``max_parts`` parts into a single part. Every load can add a part."""
    fragmented = (
        dimension.table
        for dimension in ALL_DIMENSIONS
        if len(txn.parts(dimension.table)) > max_parts
    )
    run_concurrently(
        txn.spark,
        *(
            partial(txn.replace, table, txn.read(table).hint("rebalance"))
            for table in fragmented
        ),
    )


def compact_warehouse(
    spark: SparkSession, location: str, include_facts: bool = False
) -> Warehouse:
    """Compact each dimension, and optionally the fact table, into a single part and return the warehouse.

    Facts are rebalanced by year into files of Spark's advisory partition size, so a large year is split across
    many tasks. Load ids are preserved, so rerunning a load still replaces only that load. Readers see the old files
    until the commit.
    """
    with TableStore(spark, location).transaction() as txn:
        compact_dimensions(txn)
        if include_facts and txn.parts(FACTS):
            # Repartition first: rebalancing cannot split a year's rows that come from a single map task.
            facts = repartition_for_sort(Warehouse(txn).facts, FACTS.filed_by)
            facts_with_year = facts.withColumn(
                "year", F.floor(F.col("date_key") / 10_000)
            )
            txn.replace(FACTS, facts_with_year.hint("rebalance", "year"))
    return Warehouse(txn)
