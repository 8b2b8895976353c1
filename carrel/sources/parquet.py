"""Read and write plain Parquet tables, stored as a file or directory at ``<folder>/<table name>.parquet``."""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from carrel.operators.frames import union_all
from carrel.schema import Table
from carrel.sources.folders import create_file_stream_reader
from carrel.sources.literals import create_empty_df


def file_name(table_name: str) -> str:
    return f"{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(table.schema).parquet(f"{folder}/{file_name(table.name)}")


def read_parquet(
    spark: SparkSession, folder: str, name: str, merge_schemas: bool = False
) -> DataFrame:
    """Read a table, inferring the schema from its first file, or from all files if ``merge_schemas`` is set."""
    return spark.read.parquet(f"{folder}/{file_name(name)}", mergeSchema=merge_schemas)


def is_plain_table(table: Table, path: str) -> bool:
    """Return whether ``path`` is a plain table. Partition discovery applies to these, but not to store parts."""
    return path.endswith(f"/{file_name(table.name)}")


def read_folders(spark: SparkSession, table: Table, paths: Sequence[str]) -> DataFrame:
    """Read and union any number of plain tables and store parts."""
    groups = groupby(
        sorted(paths, key=lambda path: is_plain_table(table, path)),
        lambda path: is_plain_table(table, path),
    )
    scans = [
        spark.read.schema(table.schema).parquet(
            *group, recursiveFileLookup=not is_plain
        )
        for is_plain, group in groups
    ]
    return union_all(scans) if scans else create_empty_df(spark, table)


def stream_folder(
    spark: SparkSession, table: Table, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and newly added files from a plain table or store part."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(table.schema)
    folder, _, name = path.rpartition("/")
    # File streams require a directory or glob; the braces form a glob that also matches a single file.
    return reader.parquet(
        f"{folder}/{{{name}}}", recursiveFileLookup=not is_plain_table(table, path)
    )


def stream_table(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    return stream_folder(
        spark, table, f"{folder}/{file_name(table.name)}", files_per_batch
    )


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path``, which must not exist, and read the result back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``rows`` as a new table in ``folder`` and read the result back."""
    return write_parquet(rows, f"{folder}/{file_name(name)}")
