"""Test analytics queries on a small synthetic dataset, with expected results computed by hand rather than by a reference implementation."""

from datetime import date

import pytest

from carrel import schema
from carrel.analytics import queries as analytics
from carrel.quality.queries import profile_feeds
from carrel.reports.queries import usage_cube
from tests.rows import make_booking, calendar_day, make_fact, make_loan
from tests.support import assert_same_rows, in_order, collect_sorted_rows, write_tables

YEAR_AGO, DEC_31, JAN_1, JAN_2, MAR_5 = DAYS = (
    date(2023, 1, 3),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 1, 2),
    date(2024, 3, 5),
)
STUDENT_IDS = ("UNKNOWN", "a", "B", "c", "d", "e", "f", "idle")


def make_usage_fact(student_id, day, quantity=1, **overrides):
    return make_fact(
        student_key=STUDENT_IDS.index(student_id),
        date_key=int(f"{day:%Y%m%d}"),
        quantity=quantity,
        **overrides,
    )


def make_booking_fact(student_id, day, room_key, minutes):
    return make_usage_fact(
        student_id,
        day,
        0,
        room_key=room_key,
        duration_minutes=minutes,
        resource_key=None,
        purpose="Study",
    )


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    facts = [
        make_usage_fact("a", YEAR_AGO, 4),
        make_usage_fact("a", DEC_31, 3),
        make_usage_fact("a", JAN_2),
        make_usage_fact("a", JAN_2),
        make_usage_fact("B", JAN_2, 2),
    ]
    facts += [
        make_usage_fact("UNKNOWN", JAN_2, 9),
        make_usage_fact("c", JAN_1, 5),
        *(make_usage_fact(student_id, JAN_2, 0) for student_id in "def"),
    ]
    facts += [
        make_booking_fact("B", MAR_5, "R2", 60),
        make_booking_fact("B", date(2030, 1, 1), "R10", 30),
    ]
    loans = [
        make_loan(transaction_id=1, checkout_date="2022-6-1", department="Law"),
        make_loan(transaction_id=2, checkout_date="2023-12-31", department="Law"),
        make_loan(
            transaction_id=2,
            checkout_date=" 2024-01-01",
            return_date="2024-1-2",
            department=" nan ",
        ),
        make_loan(
            transaction_id=3,
            checkout_date="2024-01-01",
            return_date="2024-01-01",
            department="\t",
        ),
        make_loan(
            transaction_id=4,
            checkout_date="2024-01-02",
            return_date="2024-01-01",
            department="Études",
        ),
        make_loan(transaction_id=5, checkout_date="02/01/2024", department="Études"),
        make_loan(transaction_id=6, checkout_date=None),
    ]
    slots = ["9AM-12PM", "10am-11am ", "10AM-1PM", "12PM-2PM", "Morning", "11PM-1AM"]
    bookings = [
        make_booking(booking_id=n, time_slot=slot, student_id=f"S{n}")
        for n, slot in enumerate(slots, 1)
    ]
    bookings += [
        bookings[0],
        make_booking(booking_id=None, room_number="Room 1", booking_date="3-mar-2025"),
    ]
    bookings += [
        make_booking(room_number="R2", student_id="staff", time_slot=slot)
        for slot in ("7AM-8AM", "8AM-9AM")
    ]
    tables = {
        schema.FACTS: facts,
        schema.DATES: list(map(calendar_day, DAYS)),
        schema.STUDENTS: [
            {"student_key": key, "student_id": student_id}
            for key, student_id in enumerate(STUDENT_IDS)
        ],
        schema.DEPARTMENTS: [{"department_id": 1, "department_name": "Law"}],
        schema.RESOURCES: [
            {
                "resource_key": 1,
                "resource_type": "Book",
                "resource_category": "Physical",
            }
        ],
        schema.LOANS: loans,
        schema.SESSIONS: [],
        schema.BOOKINGS: bookings,
    }
    return write_tables(tmp_path_factory.mktemp("examples"), tables)


def test_cohort_retention_excludes_placeholder_student_and_date(spark, example_dir):
    cohort_2023 = date(2023, 1, 1)
    cohort_2024 = date(2024, 1, 1)
    assert collect_sorted_rows(analytics.cohort_retention(spark, example_dir)) == (
        [
            (cohort_2023, 0, 1, 1),
            (cohort_2023, 11, 1, 1),
            (cohort_2023, 12, 1, 1),
            (cohort_2024, 0, 4, 1),
            (cohort_2024, 2, 1, 0.25),
        ]
    )


def test_daily_usage_trend_fills_gaps_resets_ytd_and_lags_364_days(spark, example_dir):
    metrics_by_date = {
        row.full_date: row[2:]
        for row in analytics.daily_usage_trend(spark, example_dir).collect()
    }
    assert len(metrics_by_date) == 365
    assert_same_rows(
        [
            (day, *metrics_by_date[day])
            for day in (YEAR_AGO, date(2023, 1, 4), DEC_31, JAN_1, JAN_2)
        ],
        [
            (YEAR_AGO, 4, 4.0, 4, None),
            (date(2023, 1, 4), 0, 2.0, 4, None),
            (DEC_31, 3, 3 / 7, 7, None),
            (JAN_1, 5, 8 / 7, 5, None),
            (JAN_2, 13, 3.0, 18, 4),
        ],
    )


def test_usage_cube_distinguishes_null_resource_type_from_subtotal(spark, example_dir):
    cube_df = usage_cube(spark, example_dir)
    assert collect_sorted_rows(
        cube_df.where("department_name IS NULL").drop("department_name")
    ) == in_order(
        [
            (2, 2023, "Book", 2, 7, 0, 1),
            (2, 2024, "Book", 8, 18, 0, 7),
            (2, 2024, None, 1, 0, 60, 1),
        ]
        + [(3, 2023, None, 2, 7, 0, 1), (3, 2024, None, 9, 18, 60, 7)]
        + [
            (6, None, "Book", 10, 25, 0, 7),
            (6, None, None, 1, 0, 60, 1),
            (7, None, None, 11, 25, 60, 7),
        ]
    )
    assert (
        cube_df.where("department_name = 'Law' AND level IN (0, 1, 4, 5)").count() == 8
    )


def test_usage_profile_counts_facts_with_unmatched_dates_in_totals_but_not_active_days(
    spark, example_dir
):
    profiles_df = analytics.student_usage_profile(spark, example_dir)
    assert profiles_df.count() == len(STUDENT_IDS)
    assert collect_sorted_rows(
        profiles_df.where("student_id IN ('a', 'B', 'idle')")
    ) == [
        ("B", 1, 2, 90, 2, JAN_2, MAR_5, "R10"),
        ("a", 4, 0, 0, 3, YEAR_AGO, JAN_2, None),
        ("idle", 0, 0, 0, 0, None, None, None),
    ]


def test_top_five_students_ranking_breaks_ties_by_code_point(spark, example_dir):
    assert collect_sorted_rows(
        analytics.top_students_per_department(spark, example_dir).drop(
            "department_name"
        )
    ) == (
        [(2023, 1, "a", 7)]
        + [
            (2024, 1, "c", 5),
            (2024, 2, "B", 2),
            (2024, 3, "a", 2),
            (2024, 4, "d", 0),
            (2024, 5, "e", 0),
        ]
    )


def test_loan_is_outstanding_from_first_checkout_until_return(spark, example_dir):
    assert collect_sorted_rows(
        analytics.loans_outstanding_daily(spark, example_dir)
    ) == (
        [
            (YEAR_AGO, 0, 0, 1),
            (DEC_31, 1, 0, 2),
            (JAN_1, 1, 1, 2),
            (JAN_2, 0, 1, 1),
            (MAR_5, 0, 0, 1),
        ]
    )


def test_adjacent_bookings_do_not_conflict(spark, example_dir):
    assert collect_sorted_rows(
        analytics.room_booking_conflicts(spark, example_dir)
    ) == [("R1", date(2025, 3, 3), 4, 4, 3)]


def test_duplicate_bookings_match_on_normalized_values_and_exclude_blocked_ids(
    spark, example_dir
):
    assert collect_sorted_rows(
        analytics.find_duplicate_bookings(spark, example_dir)
    ) == [("R1", date(2025, 3, 3), "S1", 3, 1, 1)]


def test_column_profile_counts_nulls_blanks_and_missing_value_markers(
    spark, example_dir
):
    assert collect_sorted_rows(
        profile_feeds(spark, example_dir).where(
            "column_name IN ('department', 'book_category')"
        )
    ) == [
        ("book", "book_category", 7, 7, 0, 0, 0, None, None, None),
        ("book", "department", 7, 1, 1, 1, 4, 6, "Law", 2),
    ]
