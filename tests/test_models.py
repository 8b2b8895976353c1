"""Tests that each model covers the expected rows on any dataset and beats a naive baseline on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from carrel import Warehouse, schema
from carrel.analytics.sql import STUDENT_TITLE_PAIRS, LOAN_PERIODS
from carrel.models import effects, forecast, long_loans, queries, recommend
from carrel.sources.literals import create_literal_df
from tests.rows import calendar_day, make_fact, make_loan
from tests.support import (
    assert_same_rows,
    run_query,
    create_df,
    collect_sorted_rows,
    write_tables,
)

VALID_DURATION_SQL = "(regexp_full_match(duration_minutes, '[0-9]{1,4}') AND try_cast(duration_minutes AS INT) > 0) IS TRUE"


def test_effects_recover_multiplicative_pattern_and_ignore_unseen_values(spark):
    rows = [
        (a, b, 1000, 1000 * x * y)
        for a, x in (("a1", 2), ("a2", 6))
        for b, y in (("b1", 1), ("b2", 4))
    ]
    train_df = create_df(spark, "a string, b string, cases int, outcome int", rows)
    model = effects.fit_effects(
        train_df, ["a", "b"], effects.LOG, prior=1.0, shrinkage=1.0
    )
    scored_df = model.predict(
        create_df(
            spark, "a string, b string", [("a1", "b1"), ("a2", "b2"), ("new", None)]
        )
    )
    assert dict(collect_sorted_rows(scored_df, "a", "prediction")) == pytest.approx(
        {"a1": 2, "a2": 24, "new": 10}, rel=0.01
    )


def test_forecasts(spark, data_dir, sample_dir):
    start = date(2024, 10, 1)
    daily_counts = run_query(
        data_dir,
        """SELECT department_name, full_date, count(*)
           FROM fact_library_usage JOIN dim_date USING (date_key) JOIN dim_department ON department_key = department_id
           WHERE date_key <> 20240101 GROUP BY ALL""",
    )
    actual = {(name, day): n for name, day, n in daily_counts}
    train_totals = Counter()
    for name, day, n in daily_counts:
        if day < start:
            train_totals[name] += n
    expected_keys = [
        (name, start + timedelta(n)) for name in train_totals for n in range(92)
    ]

    rows = queries.forecast_daily_usage(spark, data_dir).collect()

    assert_same_rows(
        (row[:3] for row in rows), ((*key, actual.get(key, 0)) for key in expected_keys)
    )
    assert all(0 <= row.forecast < math.inf for row in rows)
    if data_dir == sample_dir:
        train_days = (start - min(day for _, day in actual)).days
        baseline_error = sum(
            (row.actual - train_totals[row.department_name] / train_days) ** 2
            for row in rows
        )
        assert (
            sum((row.actual - row.forecast) ** 2 for row in rows) < 0.7 * baseline_error
        )


def test_forecast_has_no_leakage_from_forecast_period(spark, tmp_path):
    days = [date(2024, 9, 23) + timedelta(n) for n in range(10)]
    facts = [
        make_fact(date_key=calendar_day(day)["date_key"])
        for day in days
        for _ in range(day.day)
    ]
    departments = [{"department_id": 1, "department_name": "Law"}]
    tables = {
        schema.FACTS: facts,
        schema.DATES: map(calendar_day, days),
        schema.DEPARTMENTS: departments,
    }
    full_warehouse = Warehouse.open(spark, write_tables(tmp_path, tables))
    train_warehouse = full_warehouse.with_facts(
        full_warehouse.facts.where("date_key < 20241001")
    )
    forecasts = (
        forecast.forecast_usage(w, days[-2], days[-1]).drop("actual").collect()
        for w in (full_warehouse, train_warehouse)
    )
    assert_same_rows(*forecasts)


def test_recommendations(spark, monkeypatch, data_dir, sample_dir):
    monkeypatch.setattr(recommend, "_PLACES_PER_STRETCH", 7)
    train_pairs = set(
        run_query(data_dir, f"{STUDENT_TITLE_PAIRS} AND recorded_at < '2025-10-01'")
    )
    test_pairs = set(
        run_query(data_dir, f"{STUDENT_TITLE_PAIRS} AND recorded_at >= '2025-10-01'")
    )
    borrower_counts = Counter(title for _, title in train_pairs)
    by_popularity = sorted(
        borrower_counts, key=lambda title: (-borrower_counts[title], title)
    )
    unread = {
        s: [title for title in by_popularity if (s, title) not in train_pairs]
        for s in dict(train_pairs)
    }

    recommendations = defaultdict(list)
    for row in queries.recommend_titles(spark, data_dir).orderBy("place").collect():
        recommendations[row.student_id].append(row)

    assert recommendations.keys() == {
        student for student, titles in unread.items() if titles
    }
    for student, rows in recommendations.items():
        assert [row.place for row in rows] == list(
            range(1, min(len(unread[student]), 10) + 1)
        )
        assert len(
            {row.book_isbn for row in rows}.intersection(unread[student])
        ) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
    if data_dir == sample_dir:
        baseline_hits = sum(
            (student, title) in test_pairs
            for student, titles in unread.items()
            for title in titles[:10]
        )
        hits = sum(
            (student, row.book_isbn) in test_pairs
            for student, rows in recommendations.items()
            for row in rows
        )
        assert hits > 2 * baseline_hits


def test_segments(spark, data_dir):
    counts_sql = """SELECT student_id, count(*) FILTER (purpose = 'Book Transaction'), count(room_key)
                FROM fact_library_usage JOIN dim_student USING (student_key) WHERE student_id <> 'UNKNOWN' GROUP BY 1"""
    rows = queries.segment_students(spark, data_dir).collect()
    assert_same_rows((row[:3] for row in rows), run_query(data_dir, counts_sql))
    if not rows:
        return
    points = np.log1p([row[1:3] for row in rows])
    segments = np.array([row.segment for row in rows])
    assert set(segments) == {0, 1, 2, 3}
    centers = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centers) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.97
    assert ((points - centers[segments]) ** 2).sum() <= 0.45 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert sorted(centers.sum(axis=1)) == list(centers.sum(axis=1))


def test_students_with_identical_features_share_one_segment(spark, tmp_path):
    students = [{"student_key": key, "student_id": f"S{key}"} for key in (1, 2)]
    tables = {
        schema.FACTS: [make_fact(student_key=1), make_fact(student_key=2)],
        schema.STUDENTS: students,
    }
    assert collect_sorted_rows(
        queries.segment_students(spark, write_tables(tmp_path, tables)), "segment"
    ) == [(0,), (0,)]


def test_long_loan_predictions(spark, data_dir, sample_dir):
    labels_sql = f"""SELECT transaction_id, ended - began > 28 FROM ({LOAN_PERIODS})
                   WHERE began >= '2025-09-01' AND ended NOTNULL"""
    rows = queries.predict_long_loans(spark, data_dir).collect()
    assert_same_rows((row[:2] for row in rows), run_query(data_dir, labels_sql))
    assert all(0 <= row.probability <= 1 for row in rows)
    if data_dir == sample_dir:
        long_scores, short_scores = (
            np.array([row.probability for row in rows if row.is_long is label])
            for label in (True, False)
        )
        roc_auc = (np.sign(long_scores[:, None] - short_scores).mean() + 1) / 2
        assert roc_auc > 0.78


def test_loan_return_date_does_not_leak_into_its_prediction(spark):
    train_loans = [
        make_loan(transaction_id=n, return_date="2025-06-01") for n in range(3)
    ]
    return_dates = {10: "2025-09-30", 11: "2025-10-01", 12: None}
    test_loans = [
        make_loan(transaction_id=n, checkout_date="2025-09-02", return_date=day)
        for n, day in return_dates.items()
    ]
    anonymous_loan = make_loan(
        transaction_id=13,
        student_id=None,
        checkout_date="2025-09-02",
        book_category="New",
    )
    loans_df = create_literal_df(
        spark, schema.LOANS, [*train_loans, *test_loans, anonymous_loan]
    )
    _, labels, probabilities = zip(
        *collect_sorted_rows(long_loans.score_long_loans(loans_df, date(2025, 9, 1)))
    )
    assert labels == (False, True, None, None)
    assert (
        1
        > probabilities[0]
        == probabilities[1]
        == probabilities[2]
        > probabilities[3]
        > 0.5
    )


def test_session_minute_estimates(spark, data_dir, sample_dir):
    counts_sql = f"""SELECT user_type, resource_type, download_count, count(*), count(*) FILTER (NOT {VALID_DURATION_SQL})
                FROM digital_usage GROUP BY ALL"""
    rows = queries.impute_session_minutes(spark, data_dir).collect()
    assert_same_rows((row[:5] for row in rows), run_query(data_dir, counts_sql))
    assert all(0 < row.estimated_minutes < math.inf for row in rows)
    if data_dir == sample_dir:
        durations_sql = f"""SELECT user_type, resource_type, download_count, duration_minutes::INT
                    FROM digital_usage WHERE {VALID_DURATION_SQL}"""
        train_rows, test_rows = (
            run_query(data_dir, f"{durations_sql} AND recorded_at {op} '2025-10-01'")
            for op in ("<", ">=")
        )
        train_mean = np.mean([row[3] for row in train_rows])
        estimates = {row[:3]: row.estimated_minutes for row in rows}
        error = sum(abs(row[3] - estimates[row[:3]]) for row in test_rows)
        assert error < 0.7 * sum(abs(row[3] - train_mean) for row in test_rows)
