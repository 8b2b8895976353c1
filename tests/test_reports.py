"""Tests for report behavior that row-set comparisons miss: row order, exports, query plans and incremental refreshes."""

import calendar
import csv
from datetime import date
from pathlib import Path

import pytest

from carrel import TableStore, Warehouse, schema
from carrel.plans.calendar import repair_calendar
from carrel.reports import olap, standard
from tests.rows import calendar_day, make_fact
from tests.support import (
    get_executed_plan,
    commit_loads,
    collect_sorted_rows,
    write_tables,
)

MONTHS = list(calendar.month_name)


def by_calendar(row):
    return row.asDict().get("year"), MONTHS.index(row.month_name)


SORT_KEYS = {
    standard.downloads_by_resource_type: lambda row: -row.total_downloads,
    standard.avg_duration_by_room: lambda row: -row.avg_duration,
    standard.monthly_download_extremes: by_calendar,
    standard.usage_by_department: lambda row: -row.total_usage,
    standard.ebook_monthly_trend: by_calendar,
    standard.top_students: lambda row: (-row.total_usage, row.student_id),
    standard.usage_by_department_category: lambda row: (
        row.department_name,
        -row.total_usage,
    ),
    standard.avg_usage_by_student_resource: lambda row: row.student_type or "",
    olap.drilldown_year: lambda row: row.year,
    olap.drilldown_month: by_calendar,
    olap.drilldown_day: lambda row: row.full_date,
    olap.rollup_month: by_calendar,
    olap.dice_by_category_year: by_calendar,
}


def read_csv_export(export_dir):
    """Return the header and rows of a CSV export, in part-file order."""
    parts = [
        list(csv.reader(path.read_text().splitlines()))
        for path in sorted(Path(export_dir).glob("part-*"))
    ]
    return parts[0][0], [row for part in parts for row in part[1:]]


@pytest.fixture
def small_dir(tmp_path):
    """Write a warehouse with two loads: sessions for three departments (two tied), then a late-arriving booking."""
    sessions = [
        make_fact(department_key=key, quantity=n, purpose="Digital Usage")
        for key, n in ((1, 9), (2, 9), (3, 4))
    ]
    late_booking = make_fact(
        date_key=20240101,
        resource_key=None,
        room_key="R1",
        quantity=0,
        purpose="Study",
        load_id=2,
    )
    names = enumerate(["Law", "law", 'Art, "Craft"'], start=1)
    tables = {
        schema.FACTS: [*sessions, late_booking],
        schema.DATES: [calendar_day(date(2024, 1, day)) for day in (1, 2, 3)],
        schema.DEPARTMENTS: [
            {"department_id": key, "department_name": name} for key, name in names
        ],
        schema.RESOURCES: [
            {
                "resource_key": 1,
                "resource_id": "RES-JOURNAL",
                "resource_type": "Journal",
            }
        ],
        schema.STUDENTS: [],
    }
    return write_tables(tmp_path / "small", tables)


@pytest.mark.parametrize("report", SORT_KEYS, ids=lambda report: report.__name__)
def test_rows_follow_documented_sort_order(spark, sample_dir, report):
    keys = [
        SORT_KEYS[report](row)
        for row in report(Warehouse.open(spark, sample_dir)).collect()
    ]
    assert len(keys) > 1 and keys == sorted(keys)


def test_tied_departments_share_rank_and_skip_next_rank(spark, small_dir):
    ranks_df = standard.rank_departments(Warehouse.open(spark, small_dir))
    assert collect_sorted_rows(ranks_df, "rank", "digital_usage") == [
        (1, 9),
        (1, 9),
        (3, 4),
    ]


def test_missing_warehouse_raises(spark, location):
    with pytest.raises(FileNotFoundError, match="no warehouse"):
        Warehouse.open(spark, location)


def test_missing_dimension_raises(spark, small_dir):
    with pytest.raises(FileNotFoundError, match="dim_room"):
        standard.avg_duration_by_room(Warehouse.open(spark, small_dir))


def test_unknown_attribute_raises(spark, small_dir):
    with pytest.raises(ValueError, match="faculty"):
        Warehouse.open(spark, small_dir).usage("faculty")


def test_warehouse_snapshot_is_isolated_from_later_loads(spark, small_dir):
    stale_warehouse = Warehouse.open(spark, small_dir)
    commit_loads(TableStore(spark, small_dir), make_fact(load_id=3))
    assert collect_sorted_rows(standard.total_book_transactions(stale_warehouse)) == [
        (0,)
    ]
    assert collect_sorted_rows(
        standard.total_book_transactions(Warehouse.open(spark, small_dir))
    ) == [(1,)]


def test_fact_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_executed_plan(
        standard.downloads_by_resource_type(Warehouse.open(spark, sample_dir))
    )
    assert "EqualTo(purpose,Digital Usage)" in plan
    assert (
        "ReadSchema: struct<resource_key:bigint,quantity:bigint,purpose:string>" in plan
    )


def test_dice_is_lazily_evaluated(spark, sample_dir):
    get_job_count = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    initial_count = get_job_count()
    olap.dice_by_category_year(Warehouse.open(spark, sample_dir))
    assert get_job_count() == initial_count


def test_reports_on_summarized_warehouse_skip_fact_table(spark, small_dir):
    warehouse = Warehouse.open(spark, small_dir)
    report_df = olap.rollup_year(warehouse.summarized(["date_key", "resource_key"]))
    assert not any(schema.FACTS.name in path for path in report_df.inputFiles())
    assert (
        collect_sorted_rows(report_df)
        == collect_sorted_rows(olap.rollup_year(warehouse))
        == [(2024, 22)]
    )
