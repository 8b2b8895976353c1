"""Tests for the atomicity and durability of table store transactions."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from carrel.concurrency import run_concurrently
from carrel.schema import DEPARTMENTS, LONG, TEXT, define_table
from carrel.sources.folders import Folder
from carrel.sources.scratch import materialize, get_checkpoint_root, short_lived_scratch
from carrel.sources.store import TableStore
from tests.support import create_df, collect_sorted_rows, write_tables

NUMBERS = define_table("numbers", n=LONG)
REJECTS = define_table("rejects", n=LONG, reason=TEXT)


@pytest.fixture
def numbers(spark):
    return lambda *values: create_df(spark, "n bigint", [(value,) for value in values])


@pytest.fixture
def store(spark, location, numbers):
    store = TableStore(spark, location)
    with store.transaction() as txn:
        txn.put(NUMBERS, "first", numbers(1, 2))
    return store


def read_stored_numbers(store, version=None):
    return [n for n, in collect_sorted_rows(store.snapshot(version).read(NUMBERS))]


def test_unwritten_table_is_empty_with_declared_schema(spark, location):
    df = TableStore(spark, location).snapshot().read(REJECTS)
    assert (df.dtypes, df.count()) == ([("n", "bigint"), ("reason", "string")], 0)


def test_uncommitted_changes_are_visible_only_within_transaction(store, numbers):
    with store.transaction() as txn:
        txn.append(NUMBERS, numbers(3))
        assert txn.read(NUMBERS).count() == 3
        assert read_stored_numbers(store) == [1, 2]
    assert read_stored_numbers(store) == [1, 2, 3]


def test_failed_transaction_rolls_back(store, numbers):
    with pytest.raises(KeyboardInterrupt), store.transaction() as txn:
        txn.replace(NUMBERS, numbers(9))
        txn.marks["progress"] = 1
        raise KeyboardInterrupt
    assert (read_stored_numbers(store), store.snapshot().marks) == ([1, 2], {})


def test_put_overwrites_named_part_and_preserves_earlier_versions(store, numbers):
    with store.transaction() as txn:
        txn.put(NUMBERS, "first", numbers(5))
        txn.put(NUMBERS, "second", numbers(6))
    assert (read_stored_numbers(store), read_stored_numbers(store, version=1)) == (
        [5, 6],
        [1, 2],
    )
    with pytest.raises(FileNotFoundError):
        store.snapshot(3)


def test_snapshot_defaults_to_latest_version(spark, location):
    store = TableStore(spark, location)
    for version in range(1, 19):
        with store.transaction() as txn:
            txn.marks["version"] = version
        assert (store.snapshot().version, store.snapshot().marks) == (
            version,
            {"version": version},
        )


def test_write_conflict_raises_and_preserves_first_commit(store, numbers):
    with pytest.raises(
        RuntimeError, match="Another writer"
    ), store.transaction() as stale_txn:
        stale_txn.append(NUMBERS, numbers(3))
        with store.transaction() as concurrent_txn:
            concurrent_txn.append(NUMBERS, numbers(4))
    assert read_stored_numbers(store) == [1, 2, 4]


def test_put_many_overwrites_multiple_parts_in_one_write(spark, store):
    df = create_df(spark, "n bigint, part string", [(7, "a"), (8, "b")])
    with store.transaction() as txn:
        txn.put_many(NUMBERS, ["first", "a", "b"], df, by="part")
    assert (sorted(store.snapshot().parts(NUMBERS)), read_stored_numbers(store)) == (
        ["a", "b"],
        [7, 8],
    )


def test_put_many_rejects_rows_for_unlisted_part(spark, store):
    with pytest.raises(ValueError, match="first"), store.transaction() as txn:
        txn.put_many(
            NUMBERS,
            ["a"],
            create_df(spark, "n bigint, part string", [(7, "first")]),
            by="part",
        )
    assert read_stored_numbers(store) == [1, 2]


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(2, "odd")], [(1, None), (2, "odd")]]
)
def test_put_checked_splits_valid_and_rejected_rows(spark, location, rows):
    with TableStore(spark, location).transaction() as txn:
        written_df = txn.put_checked(
            NUMBERS, REJECTS, "part", create_df(spark, "n bigint, reason string", rows)
        )
    assert collect_sorted_rows(written_df) == rows
    assert collect_sorted_rows(txn.read(NUMBERS)) == [
        (n,) for n, reason in rows if not reason
    ]
    assert collect_sorted_rows(txn.read(REJECTS)) == [
        (n, reason) for n, reason in rows if reason
    ]


def test_clone_leaves_source_parquet_tables_unchanged(spark, tmp_path, location):
    source_dir = write_tables(
        tmp_path / "plain",
        {DEPARTMENTS: [{"department_id": 1, "department_name": "Law"}]},
    )
    clone = TableStore(spark, source_dir).clone(location)
    with clone.transaction() as txn:
        txn.append(
            DEPARTMENTS,
            create_df(
                spark, "department_id bigint, department_name string", [(2, "Music")]
            ),
        )
    assert collect_sorted_rows(clone.snapshot().read(DEPARTMENTS)) == [
        (1, "Law"),
        (2, "Music"),
    ]
    assert [path.name for path in Path(source_dir).iterdir()] == [
        "dim_department.parquet"
    ]
    with pytest.raises(FileExistsError):
        TableStore(spark, source_dir).clone(location)


def test_unused_folders_lists_paths_unreferenced_by_retained_versions(
    spark, store, numbers
):
    replaced_dir = store.snapshot().parts(NUMBERS)["first"]
    with pytest.raises(KeyboardInterrupt), store.transaction() as aborted_txn:
        aborted_txn.put(NUMBERS, "first", numbers(3))
        raise KeyboardInterrupt
    with store.transaction() as txn:
        txn.put_checked(
            NUMBERS,
            REJECTS,
            "first",
            create_df(spark, "n bigint, reason string", [(4, None)]),
        )
    orphaned_dir = aborted_txn.parts(NUMBERS)["first"]
    assert store.unused_folders() == [replaced_dir, orphaned_dir]
    assert store.unused_folders(keep_versions=2) == [orphaned_dir]


def test_copied_store_reads_from_new_location(spark, store, location, tmp_path):
    copied_store = TableStore(spark, str(shutil.copytree(location, tmp_path / "copy")))
    assert read_stored_numbers(copied_store) == [1, 2]
    assert all(
        "/copy/" in path for path in copied_store.snapshot().read(NUMBERS).inputFiles()
    )


def test_materialize_writes_under_checkpoint_root(spark, numbers):
    root = Folder(spark, get_checkpoint_root(spark)).location.removeprefix("file:")
    df = materialize(numbers(1))
    assert collect_sorted_rows(df) == [(1,)]
    assert all(root in path for path in df.inputFiles())


def test_short_lived_scratch_removes_only_tables_created_in_scope(spark, numbers):
    retained_df = materialize(numbers(1))
    with short_lived_scratch(spark):
        (temp_df,) = run_concurrently(spark, lambda: materialize(numbers(2)))
        assert collect_sorted_rows(temp_df) == [(2,)]
    assert not any(Folder(spark, path).exists() for path in temp_df.inputFiles())
    assert collect_sorted_rows(retained_df) == [(1,)]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_root(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
