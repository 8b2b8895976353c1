"""Test analytics with no SQL equivalent: approximations against exact values, graph algorithms against brute force."""

from bisect import bisect_left, bisect_right

import pytest

from carrel import Warehouse
from carrel.analytics import queries, sql
from carrel.analytics.students import estimate_active_students
from tests import brute_force
from tests.support import assert_same_rows, run_query, collect_sorted_rows


def test_active_students_are_estimated_within_five_percent(spark, data_dir):
    exact_rows = run_query(
        data_dir,
        """SELECT department_name, year, month, count(*), count(DISTINCT student_key)
           FROM fact_library_usage JOIN dim_date USING (date_key) JOIN dim_department ON department_key = department_id
           GROUP BY department_name, ROLLUP (year, month)""",
    )
    student_counts = {row[:4]: row[4] for row in exact_rows}
    estimates = queries.approx_active_students(spark, data_dir).collect()
    assert_same_rows((row[:4] for row in estimates), student_counts)
    for row in estimates:
        assert row.active_students == pytest.approx(
            student_counts[row[:4]], rel=0.05, abs=2
        )


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(spark, odd_dir):
    warehouse = Warehouse.open(spark, odd_dir)
    facts_df = spark.range(0, 60_000, numPartitions=1).selectExpr(
        "id AS student_key",
        "if(id < 1000, 20230105L, 20231231L) AS date_key",
        "1L AS department_key",
    )
    estimates, estimates_with_duplicates = (
        collect_sorted_rows(
            estimate_active_students(warehouse.with_facts(df)), "active_students"
        )
        for df in (facts_df, facts_df.union(facts_df).repartition(7))
    )
    assert estimates == estimates_with_duplicates
    assert [n for n, in estimates] == pytest.approx(
        [1_000, 59_000, 60_000, 60_000], rel=0.05
    )


def test_percentiles_are_observed_durations_within_rank_tolerance(spark, data_dir):
    exact_rows = run_query(
        data_dir,
        """SELECT if(room_key ISNULL, 'digital', 'room'), year, month, count(*), list_sort(list(duration_minutes))
           FROM fact_library_usage JOIN dim_date USING (date_key)
           WHERE duration_minutes > 0 AND (room_key NOTNULL OR purpose = 'Digital Usage') GROUP BY ALL""",
    )
    durations = {row[:4]: row[4] for row in exact_rows}
    estimates = queries.approx_duration_percentiles(spark, data_dir).collect()
    assert_same_rows((row[:4] for row in estimates), durations)
    for row in estimates:
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = range(
                bisect_left(durations[row[:4]], value) + 1,
                bisect_right(durations[row[:4]], value) + 1,
            )
            assert (
                min(abs(rank - quantile * row.facts) for rank in ranks)
                <= 0.005 * row.facts + 1
            )


def test_approx_popular_titles_match_exact_results(spark, data_dir):
    exact_sql = """SELECT book_isbn, count(*) AS loans FROM book_transactions WHERE book_isbn NOTNULL
                 GROUP BY book_isbn QUALIFY loans * 500 >= sum(loans) OVER ()"""
    assert_same_rows(
        queries.approx_popular_titles(spark, data_dir).collect(),
        run_query(data_dir, exact_sql),
    )


def test_title_scores_match_reference_pagerank(spark, data_dir):
    expected = brute_force.right_side_pagerank(
        run_query(data_dir, sql.STUDENT_TITLE_PAIRS), iterations=20, damping=0.85
    )
    assert_same_rows(queries.title_influence_rank(spark, data_dir).collect(), expected)


def test_study_groups_match_reference_connected_components(spark, data_dir):
    meetings = run_query(
        data_dir,
        f"""SELECT list(student_id) FROM ({sql.PARSED_BOOKINGS})
            WHERE purpose = 'Team Work' AND is_valid AND room_key NOTNULL AND booking_day NOTNULL AND time_slot NOTNULL
            GROUP BY room_key, booking_day, time_slot""",
    )
    groups = brute_force.components(students for students, in meetings)
    expected = [
        (student, min(group), len(group)) for group in groups for student in group
    ]
    assert_same_rows(
        queries.study_group_components(spark, data_dir).collect(), expected
    )
