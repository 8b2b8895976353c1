"""Jobs that rewrite the fact table distribute rows across tasks, regardless of the session's configured split size."""

from datetime import date
from random import Random
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from carrel import Warehouse, schema
from carrel.operators.replays import find_duplicate_batches
from carrel.plans import maintenance, upkeep
from carrel.quality.spellings import conform_departments
from carrel.sources.splits import MAX_ROWS_PER_TASK, SPLIT_BYTES, small_splits
from tests.rows import calendar_day, make_fact
from tests.support import (
    create_df,
    in_order,
    collect_sorted_rows,
    settings,
    write_tables,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
FACT_SCHEMA = to_arrow_schema(schema.FACTS.schema)
SERIAL_CALENDAR = {schema.DATES: [{**calendar_day(date(2024, 1, 2)), "date_key": 1}]}


@pytest.fixture
def full_splits(spark):
    """Use full-size input splits, as Spark does when a table has more splits than the cluster has cores."""
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield
    spark.conf.unset("spark.sql.files.minPartitionNum")


def make_large_facts(**overrides):
    """Build enough fact rows to fill three small splits, using random purpose values to resist compression."""
    rng = Random(0)
    return [
        make_fact(purpose=rng.randbytes(2**12).hex(), **overrides)
        for _ in range(3 * SPLIT_BYTES // 2**13)
    ]


def write_warehouse(directory, facts, dimensions):
    fact_table = pa.Table.from_pylist(facts, FACT_SCHEMA)
    pq.write_table(
        fact_table,
        directory / f"{schema.FACTS.name}.parquet",
        row_group_size=100,
        compression="none",
    )
    return write_tables(directory, dimensions)


def get_max_rows_per_file(warehouse):
    """Return the highest row count of any fact file. For single-year data, this is the most rows any task sorted."""
    return max(
        pq.read_metadata(urlparse(uri).path).num_rows
        for uri in warehouse.facts.inputFiles()
    )


def assert_write_split_across_tasks(spark, location, expected_facts):
    warehouse = Warehouse.open(spark, location)
    assert collect_sorted_rows(warehouse.facts) == in_order(
        map(row.get, schema.FACTS.columns) for row in expected_facts
    )
    assert get_max_rows_per_file(warehouse) < len(expected_facts) / 2


def test_rekeying_dates_sorts_one_small_split_per_task(spark, full_splits, tmp_path):
    location = write_warehouse(tmp_path, make_large_facts(date_key=1), SERIAL_CALENDAR)
    maintenance.rekey_serial_dates(spark, location)
    assert_write_split_across_tasks(
        spark, location, make_large_facts(date_key=20240102)
    )


@pytest.mark.parametrize(
    "job, options, date_key",
    [
        (maintenance.rekey_serial_dates, {}, 20240102),
        (upkeep.compact_warehouse, {"include_facts": True}, 1),
    ],
)
def test_large_row_group_of_identical_facts_is_split_across_tasks(
    spark, tmp_path, job, options, date_key
):
    row_count = MAX_ROWS_PER_TASK + 1
    fact = make_fact(date_key=1)
    columns = [
        pa.repeat(pa.scalar(fact.get(field.name), field.type), row_count)
        for field in FACT_SCHEMA
    ]
    pq.write_table(
        pa.table(columns, FACT_SCHEMA),
        tmp_path / f"{schema.FACTS.name}.parquet",
        row_group_size=row_count,
    )
    location = write_tables(tmp_path, SERIAL_CALENDAR)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}):
        job(spark, location, **options)
    warehouse = Warehouse.open(spark, location)
    expected = (*map(make_fact(date_key=date_key).get, schema.FACTS.columns), row_count)
    assert collect_sorted_rows(
        warehouse.facts.groupBy(*schema.FACTS.columns).count()
    ) == [expected]
    assert get_max_rows_per_file(warehouse) < row_count * 0.75


@pytest.mark.parametrize("own, within", [("64m", SPLIT_BYTES), ("4k", 4096)])
def test_split_size_is_restored_only_after_last_context_exits_even_on_error(
    spark, own, within
):
    with settings(spark, {MAX_PARTITION_BYTES_KEY: own}):
        first_context = small_splits(spark)
        first_context.__enter__()
        with pytest.raises(KeyboardInterrupt), small_splits(spark):
            first_context.__exit__(None, None, None)
            assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == str(within)
            raise KeyboardInterrupt
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == own


def test_removing_replayed_loads_sorts_one_small_split_per_task(
    spark, full_splits, tmp_path
):
    expected_facts = [*make_large_facts(), make_fact(load_id=2)]
    location = write_warehouse(tmp_path, [*expected_facts, make_fact(load_id=3)], {})
    maintenance.remove_replayed_loads(spark, location)
    assert_write_split_across_tasks(spark, location, expected_facts)


def test_finding_duplicate_batches_reads_small_splits(spark, full_splits, tmp_path):
    location = write_warehouse(
        tmp_path, [*make_large_facts(), *make_large_facts(load_id=2)], {}
    )
    split_size_check = F.assert_true(
        F.col("_metadata.file_block_length") <= SPLIT_BYTES
    ).isNull()
    facts_df = Warehouse.open(spark, location).facts.where(split_size_check)
    assert collect_sorted_rows(find_duplicate_batches(facts_df, "load_id")) == [(2, 1)]


def test_merging_departments_sorts_one_small_split_per_task(
    spark, full_splits, tmp_path
):
    departments = [
        {"department_id": key, "department_name": name}
        for key, name in enumerate(["Law", "law"], start=1)
    ]
    location = write_warehouse(
        tmp_path, make_large_facts(department_key=2), {schema.DEPARTMENTS: departments}
    )
    maintenance.merge_departments(
        spark,
        location,
        create_df(spark, "spelling string, department_id bigint", [("law", 1)]),
    )
    assert_write_split_across_tasks(spark, location, make_large_facts(department_key=1))


def test_conforming_departments_reads_small_splits(spark, full_splits, tmp_path):
    # Use long random student IDs so the loans fill three small splits.
    loan_rows = [
        {"student_id": row["purpose"], "department": "law"}
        for row in make_large_facts()
    ]
    pq.write_table(
        pa.Table.from_pylist(loan_rows),
        tmp_path / "loans.parquet",
        row_group_size=100,
        compression="none",
    )
    split_size_check = F.assert_true(
        F.col("_metadata.file_block_length") <= SPLIT_BYTES
    ).isNull()
    loans_df = spark.read.parquet(str(tmp_path / "loans.parquet")).where(
        split_size_check
    )
    departments_df = create_df(
        spark, "department_id bigint, department_name string", [(1, "Law")]
    )
    conformed_df = conform_departments(
        loans_df, create_df(spark, "faculty string", [("Law",)]), departments_df
    )
    assert collect_sorted_rows(conformed_df) == [
        ("Law", "Law", 1, 0, 1),
        ("law", "Law", 1, len(loan_rows), 0),
    ]


def test_remapping_rooms_sorts_one_small_split_per_task(spark, full_splits, tmp_path):
    location = write_warehouse(
        tmp_path,
        make_large_facts(room_key="Room 7"),
        {schema.ROOMS: [{"room_key": "R7"}]},
    )
    maintenance.remap_purged_rooms(spark, location)
    assert_write_split_across_tasks(spark, location, make_large_facts(room_key="R7"))


def test_remapping_rooms_with_shuffle_join_scales_tasks_with_row_count(
    spark, no_broadcast, tmp_path
):
    row_count = MAX_ROWS_PER_TASK * 3 // 4
    fact = make_fact(room_key="Room 7")
    columns = {
        field.name: pa.repeat(pa.scalar(fact.get(field.name), field.type), row_count)
        for field in FACT_SCHEMA
    }
    fact_table = pa.table(
        {**columns, "student_key": pa.array(range(row_count))}, FACT_SCHEMA
    )
    pq.write_table(fact_table, tmp_path / f"{schema.FACTS.name}.parquet")
    location = write_tables(tmp_path, {schema.ROOMS: [{"room_key": "R7"}]})
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        maintenance.remap_purged_rooms(spark, location)
    warehouse = Warehouse.open(spark, location)
    room_totals_df = warehouse.facts.groupBy("room_key").agg(
        F.count("*"), F.sum("student_key")
    )
    assert collect_sorted_rows(room_totals_df) == [
        ("R7", row_count, sum(range(row_count)))
    ]
    assert get_max_rows_per_file(warehouse) < row_count * 0.75
