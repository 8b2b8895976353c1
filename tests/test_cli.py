"""Test the CLI end to end, from loading feeds to publishing files."""

import json
import shlex
from pathlib import Path

import pytest

from carrel import schema
from carrel.cli import main
from carrel.sources.parquet import read_table
from tests.rows import make_booking, make_loan, session
from tests.support import write_tables


@pytest.fixture
def carrel(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout."""

    def run_command(command: str) -> str:
        main(shlex.split(command), spark)
        return capsys.readouterr().out

    return run_command


def test_repairs_duplicate_load_and_publishes_dashboard(carrel, tmp_path, location):
    tables = {
        schema.LOANS: [make_loan()],
        schema.SESSIONS: [session()],
        schema.BOOKINGS: [make_booking()],
    }
    feeds_dir = write_tables(tmp_path / "feeds", tables)
    audits = [
        json.loads(carrel(f"load --feeds {feeds_dir} --warehouse {location}"))
        for _ in range(2)
    ]
    assert [(audit["load_id"], audit["book"]["accepted"]) for audit in audits] == [
        (1, 1),
        (2, 1),
    ]
    assert "|2 " in carrel(f"run total_book_transactions {location}")

    carrel(f"repair replayed-loads --warehouse {location}")
    carrel(f"compact --facts --warehouse {location}")
    carrel(f"summarize --warehouse {location}")
    carrel(f"publish dashboards --warehouse {location} --output {tmp_path}/out")

    (csv_path,) = Path(tmp_path, "out", "executive_dashboard.csv").glob("*.csv")
    assert (
        csv_path.read_text()
        == "total_books,total_digital,total_room_bookings,total_usage\n1,2,1,3\n"
    )


def test_load_fails_without_valid_rows(carrel, empty_dir, location):
    with pytest.raises(SystemExit, match="no valid row"):
        carrel(f"load --feeds {empty_dir} --warehouse {location}")


def test_compact_fails_when_warehouse_is_missing(carrel, location):
    with pytest.raises(SystemExit, match="no warehouse"):
        carrel(f"compact --warehouse {location}")


@pytest.mark.parametrize(
    "command", ["run no_such_job data", "run top_students data --output out", "load"]
)
def test_invalid_command_is_rejected_before_spark_starts(command):
    with pytest.raises(SystemExit):
        main(command.split())
