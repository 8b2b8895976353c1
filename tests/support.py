"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from carrel.schema import FACTS, Table
from carrel.sources.literals import create_literal_df
from carrel.sources.store import TableStore
from carrel.warehouse import load_part_name


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def apply_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> dict:
    """Apply a column function to each string and return a mapping from input to output."""
    df = create_df(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", function(df["text"])).collect())


def write_rows(path: Path, table: Table, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema)), path
    )


def write_tables(directory: Path, tables: Mapping[Table, Iterable[Mapping]]) -> str:
    """Write one Parquet file per table and return the directory path."""
    for table, rows in tables.items():
        write_rows(directory / f"{table.name}.parquet", table, rows)
    return str(directory)


def write_files(directory: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write export files with CRLF line endings and return the directory path."""
    directory.mkdir(exist_ok=True)
    for name, lines in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            "".join(f"{line}\r\n" for line in lines).encode()
        )
    return str(directory)


def commit_loads(store: TableStore, *facts: Mapping) -> None:
    """Commit each fact as a single-row load."""
    with store.transaction() as transaction:
        for fact in facts:
            transaction.put(
                FACTS,
                load_part_name(fact["load_id"]),
                create_literal_df(store.spark, FACTS, [fact]),
            )


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def run_query(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return in_order((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, with a float tolerance to allow for summation order."""
    actual = in_order(actual)
    expected = in_order(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            a == b
            or (
                isinstance(a, float)
                and isinstance(b, float)
                and math.isclose(a, b, rel_tol=1e-9)
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, column types and rows as the DuckDB query result."""
    with connect(data_dir) as connection:
        expected = pa.table(connection.sql(sql))
    assert [(field.name, field.type) for field in to_arrow_schema(df.schema)] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(df.collect(), zip(*expected.to_pydict().values()))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    """Override Spark session configuration for the duration of a ``with`` block."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame, table: Table) -> int:
    """Execute ``df`` and count the rows scanned from the table's files, excluding skipped row groups."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    table_scans = (
        scan
        for scan in scans
        if "parquet" in scan.nodeName()
        and table.name in scan.relation().inputFiles()[0]
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in table_scans)
