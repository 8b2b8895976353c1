"""Factories for synthetic rows with default values, so each test specifies only the relevant columns."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

NOON = datetime(2025, 3, 3, 12)


def make_loan(**overrides) -> dict:
    defaults = {
        "transaction_id": 1,
        "student_id": "S1",
        "book_isbn": "978-1",
        "checkout_date": "2025-03-03",
    }
    return {**defaults, "recorded_at": NOON, **overrides}


def session(**overrides) -> dict:
    defaults = {
        "usage_date": "2025-03-03",
        "resource_type": "Journal",
        "download_count": "2",
    }
    return {**defaults, "duration_minutes": "10", "recorded_at": NOON, **overrides}


def make_booking(**overrides) -> dict:
    defaults = {
        "booking_id": 1,
        "room_number": "R1",
        "booking_date": "2025-03-03",
        "time_slot": "9AM-11AM",
    }
    return {
        **defaults,
        "student_id": "S1",
        "duration_hours": "2",
        "purpose": "Study",
        "recorded_at": NOON,
        **overrides,
    }


def make_fact(**overrides) -> dict:
    dimension_keys = {
        "date_key": 20240102,
        "student_key": 1,
        "department_key": 1,
        "resource_key": 1,
    }
    return {
        **dimension_keys,
        "duration_minutes": 0,
        "quantity": 1,
        "purpose": "Book Transaction",
        "load_id": 1,
        **overrides,
    }


def calendar_day(day: date) -> dict:
    return {
        "date_key": int(f"{day:%Y%m%d}"),
        "full_date": day,
        "day_of_week": f"{day:%A}",
        "day_of_month": day.day,
        "day_of_year": int(f"{day:%j}"),
        "week_of_year": int(f"{day:%V}"),
        "month": day.month,
        "month_name": f"{day:%B}",
        "quarter": (day.month + 2) // 3,
        "year": day.year,
        "is_weekend": int(day.isoweekday() > 5),
        "is_holiday": 0,
    }


def make_line_rows(files: Mapping[str, Sequence[str]], first: int = 1) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=first)
    ]
