"""Versioned Parquet storage with atomic multi-table commits.

Spark writes each change to a new directory. A small versioned JSON manifest then lists each table's
directories, keyed by a part name such as a load or a month. Readers use the latest manifest, so they
never see partial writes, and an interrupted job leaves only unreferenced directories. Nothing is
overwritten or deleted. A store supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Container, Iterable, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.schema import STAR_TABLES, Table
from carrel.sources.folders import Folder
from carrel.sources.parquet import file_name, read_folders
from carrel.sources.splits import small_splits

BASE_PART = "base"


def new_part_name() -> str:
    """Generate a unique name for an append-only part."""
    return f"added-{uuid.uuid4().hex}"


class Snapshot:
    """A view of a store's tables at one manifest version, isolated from later commits.

    ``marks`` holds numeric progress markers that jobs commit together with their data.
    """

    def __init__(
        self,
        spark: SparkSession,
        version: int,
        tables: dict[str, dict[str, str]],
        marks: dict[str, int],
    ) -> None:
        self.spark = spark
        self.version = version
        self.tables = tables
        self.marks = marks

    def has(self, table: Table) -> bool:
        return table.name in self.tables

    def parts(self, table: Table) -> dict[str, str]:
        """Return a mapping of part name to path for ``table``."""
        return self.tables.get(table.name, {})

    def read(self, table: Table, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table or the given parts, skipping missing ones. An unwritten table reads as empty."""
        part_paths = self.parts(table)
        paths = [
            part_paths[part]
            for part in (part_paths if parts is None else parts)
            if part in part_paths
        ]
        return read_folders(self.spark, table, paths)


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes, which become visible to other readers on commit.

    Different tables and parts may be written from different threads.
    """

    def __init__(self, start: Snapshot, folder: Folder) -> None:
        tables = {name: dict(parts) for name, parts in start.tables.items()}
        super().__init__(start.spark, start.version + 1, tables, dict(start.marks))
        self._folder = folder

    def put(self, table: Table, part: str, df: DataFrame) -> None:
        """Write a part, replacing any existing part with the same name."""
        self._link(table, part, self._write(table, table.project(df)))

    def append(self, table: Table, df: DataFrame) -> None:
        self.put(table, new_part_name(), df)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Replace the entire table with ``df``, which may be derived from the table itself."""
        self.tables[table.name] = {BASE_PART: self._write(table, table.project(df))}

    def keep(self, table: Table, parts: Container[str]) -> None:
        """Drop all parts except those in ``parts``. Earlier versions are unaffected."""
        self.tables[table.name] = {
            part: path for part, path in self.parts(table).items() if part in parts
        }

    def rename(self, table: Table, part: str, new_name: str) -> None:
        """Rename a part, replacing any existing part named ``new_name``."""
        self._link(table, new_name, self.parts(table).pop(part))

    def clear(self, table: Table) -> None:
        self.keep(table, ())

    def put_many(
        self, table: Table, parts: Collection[str], df: DataFrame, by: str
    ) -> None:
        """Replace ``parts`` in one write. Column ``by`` holds each row's part name; parts with no rows are dropped."""
        folder = Folder(
            self.spark, self._write(table, df.select(*table.columns, by), by)
        )
        prefix = f"{by}="
        written_parts = {
            name.removeprefix(prefix)
            for name in folder.names()
            if name.startswith(prefix)
        }
        if unexpected := written_parts.difference(parts):
            raise ValueError(
                f"Rows of {table.name} fell into parts {sorted(unexpected)}, which were not to be replaced"
            )
        self.keep(table, self.parts(table).keys() - parts)
        for part in sorted(written_parts):
            self._link(table, part, folder.child(prefix + part))

    def put_checked(
        self, valid_table: Table, quarantine_table: Table, part: str, df: DataFrame
    ) -> DataFrame:
        """Write rows with a ``reason`` to ``quarantine_table`` and the rest to ``valid_table`` in a single pass.

        Both tables' files contain every column of ``df``; each table's schema selects its own on read.
        Returns all written rows so callers can count them.
        """
        flagged_df = df.withColumn("rejected", F.col("reason").isNotNull())
        output_dir = Folder(
            self.spark, self._write(valid_table, flagged_df, "rejected")
        )
        for table, name in (
            (valid_table, "rejected=false"),
            (quarantine_table, "rejected=true"),
        ):
            self._link(table, part, output_dir.ensure_subfolder(name))
        return self.spark.read.schema(df.schema).parquet(
            *(self.parts(t)[part] for t in (valid_table, quarantine_table))
        )

    def _link(self, table: Table, part: str, path: str) -> None:
        self.tables.setdefault(table.name, {})[part] = path

    def _write(self, table: Table, df: DataFrame, *partition_by: str) -> str:
        path = self._folder.child(
            f"{table.name}/{self.version:06d}-{uuid.uuid4().hex[:12]}"
        )
        if table.filed_by:
            # Sort within partitions to avoid skew: shuffling by day would send all default-date rows to one task.
            partition_by += ("year",)
            with_year_df = df.withColumn(
                "year", F.floor(F.col(table.filed_by) / 10_000)
            )
            df = with_year_df.sortWithinPartitions(*partition_by, table.filed_by)
        with small_splits(df.sparkSession) if table.filed_by else nullcontext():
            df.write.partitionBy(*partition_by).parquet(path)
        return path


class TableStore:
    """A collection of versioned tables under one root directory.

    If there is no manifest, any plain Parquet star schema tables in the directory form the initial snapshot,
    so an existing warehouse needs no migration.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, location)
        self._manifests = Folder(spark, self._folder.child("_manifests"))
        self.location = self._folder.location

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, defaulting to the latest."""
        if version is None:
            version = self._newest_version()
        if version == 0:
            files = {table.name: file_name(table.name) for table in STAR_TABLES}
            existing_paths = {
                name: self._folder.child(file)
                for name, file in files.items()
                if self._folder.has(file)
            }
            return Snapshot(
                self.spark,
                0,
                {name: {BASE_PART: path} for name, path in existing_paths.items()},
                {},
            )
        if not self._has_version(version):
            raise FileNotFoundError(f"{self.location} has no version {version}")
        manifest = json.loads(self._manifests.read_text(_manifest_name(version)))
        tables = _rebase_paths(manifest["tables"], "./", f"{self.location}/")
        return Snapshot(self.spark, version, tables, manifest["marks"])

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the changes made in the ``with`` block, unless it raises."""
        start = self.snapshot()
        txn = Transaction(start, self._folder)
        yield txn
        if (txn.tables, txn.marks) != (start.tables, start.marks):
            self._commit(txn)

    def clone(self, location: str) -> "TableStore":
        """Create a shallow clone at ``location`` that references this store's current files without copying them."""
        clone = TableStore(self.spark, location)
        with clone.transaction() as txn:
            if txn.tables:
                raise FileExistsError(f"{location} already holds tables")
            txn.tables = self.snapshot().tables
        return clone

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List superseded or orphaned data directories not referenced by the latest ``keep_versions`` versions.

        They can be deleted manually, provided that no job is writing and no clone or reader still needs them.
        """
        latest = self.snapshot()
        retained = map(
            self.snapshot,
            range(max(latest.version - keep_versions, 0) + 1, latest.version),
        )
        referenced = {
            path
            for snapshot in (latest, *retained)
            for parts in snapshot.tables.values()
            for path in parts.values()
        }
        referenced |= {path.rpartition("/")[0] for path in referenced}
        table_dirs = (
            Folder(self.spark, self._folder.child(name))
            for name in latest.tables
            if self._folder.has(name)
        )
        return sorted(
            {
                table_dir.child(name)
                for table_dir in table_dirs
                for name in table_dir.names()
            }
            - referenced
        )

    def _commit(self, txn: Transaction) -> None:
        manifest = {
            "tables": _rebase_paths(txn.tables, f"{self.location}/", "./"),
            "marks": txn.marks,
        }
        try:
            self._manifests.create_file(
                _manifest_name(txn.version), json.dumps(manifest, indent=1).encode()
            )
        except FileExistsError as error:
            raise RuntimeError(
                f"Another writer changed {self.location}; run the job again"
            ) from error

    def _has_version(self, version: int) -> bool:
        return self._manifests.has(_manifest_name(version))

    def _newest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so exponential search avoids listing every manifest."""
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._has_version(version),
        )


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _rebase_paths(
    tables: dict[str, dict[str, str]], old_prefix: str, new_prefix: str
) -> dict[str, dict[str, str]]:
    """Replace a prefix in part paths. Manifests use relative paths for the store's own data so it can be moved."""
    return {
        name: {
            part: (
                new_prefix + path[len(old_prefix) :]
                if path.startswith(old_prefix)
                else path
            )
            for part, path in parts.items()
        }
        for name, parts in tables.items()
    }
