"""Value-level tests for the cleaning rules. The invalid values are synthetic."""

from datetime import date

import pytest

from carrel import rules
from carrel.functions import members, numbers, time_slots
from carrel.functions.dates import to_calendar_key, parse_date
from carrel.functions.text import WHITE_SPACE, trimmed
from tests.support import settings, apply_column_function


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Assert that a column function maps each input string to its expected value, with ANSI mode on and off."""

    def assert_maps(function, expected):
        with settings(spark, {"spark.sql.ansi.enabled": request.param}):
            assert apply_column_function(spark, function, expected) == expected

    return assert_maps


def date_key_of(text):
    return to_calendar_key(parse_date(text))


def test_trim_strips_ascii_and_unicode_whitespace(check):
    check(trimmed, {" \t a b\r\n": "a b", " 　a ": "a", " ": "", None: None})


def test_number_and_date_parsing_ignores_surrounding_whitespace(check):
    check(
        numbers.parse_number,
        {f"{space}1{space}": 1 for space in WHITE_SPACE}
        | {"\u200b1": None, "1\x00": None},
    )
    check(date_key_of, {f"{space}2025-1-2{space}": 20250102 for space in WHITE_SPACE})


def test_parse_date_uses_first_format_yielding_valid_date(check):
    check(
        date_key_of,
        {
            "2024-1-5": 20240105,
            "03/01/2024": 20240103,
            "01/15/2024": 20240115,
            "2024/3/7": 20240307,
            "15-01-2024": 20240115,
            " 2024-02-29\t": 20240229,
        },
    )


def test_unparseable_dates_use_default_date_key(check):
    invalid_dates = [
        "31/02/2025",
        "2025-02-29",
        "2025-13-01",
        "0000-01-01",
        "12-31-2025",
    ]
    other_formats = [
        "15-Jan-2025",
        "Jan 25, 2025",
        "01/02/25",
        "2025-01-15 10:00:00",
        "2025-01",
        "２０２５-01-15",
    ]
    check(
        date_key_of,
        dict.fromkeys([None, "", "NULL", *invalid_dates, *other_formats], 20240101),
    )


def test_dates_outside_calendar_range_are_clamped(check):
    check(
        date_key_of,
        {"1999-12-31": 20100101, "1/1/0001": 20100101, "2036-01-01": 20351231},
    )


def test_month_name_formats_are_case_insensitive(check):
    expected = {
        "3-jun-2025": date(2025, 6, 3),
        "JUN 03, 2025": date(2025, 6, 3),
        "June 3, 2025": None,
    }
    check(
        lambda text: parse_date(text, rules.ALL_DATE_FORMATS),
        {**expected, "3-Foo-2025": None},
    )


def test_parse_date_rejects_unsupported_format(spark):
    with pytest.raises(ValueError, match="yy"):
        parse_date("text", ["d.M.yy"])


def test_load_policy_rejects_formats_for_unknown_feed():
    with pytest.raises(ValueError, match="loans"):
        rules.LoadPolicy({"loans": rules.ALL_DATE_FORMATS})


def test_measures_are_truncated_and_invalid_values_default_to_zero(check):
    valid = {
        "3.9": 3,
        "-3.9": -3,
        " +7\t": 7,
        "1E3": 1000,
        ".5": 0,
        "-9223372036854775808": -(2**63),
    }
    invalid = [
        None,
        "",
        "NULL",
        "nan",
        "inf",
        "1,5",
        "12 min",
        "1d",
        "0x10",
        "1e30",
        "9223372036854775808",
        "１",
    ]
    check(
        lambda text: numbers.to_integer_measure(numbers.parse_number(text)),
        valid | dict.fromkeys(invalid, 0),
    )


def test_hours_to_minutes_uses_floating_point_arithmetic(check):
    expected = {"1.5": 90, "4.1": 245, "-1": -60, "two": 0, "1e308": 0}
    check(lambda text: numbers.hours_to_minutes(numbers.parse_number(text)), expected)


def test_is_infinite_detects_infinity_literals_and_overflow(check):
    infinite = dict.fromkeys(["inf", " -INF ", "+Infinity", "1e999"], True)
    not_infinite = dict.fromkeys(["1e308", "nan", "infinite", None], False)
    check(
        lambda text: numbers.is_infinite(numbers.parse_number(text)),
        infinite | not_infinite,
    )


def test_room_key_keeps_all_ascii_digits(check):
    numbered = {"Room 12": "R12", "R-007": "R007", "B2-045": "R2045", "R12": "R12"}
    check(
        members.canonical_room_key,
        numbered | dict.fromkeys(["Atrium", "２１５", "", None], "R-UNKNOWN"),
    )


def test_is_canonical_room_key_requires_full_match(check):
    invalid = dict.fromkeys(
        ["r12", "R12 ", "R12\n", "R12A", "R", "Room12", "R-12", "r-unknown"], False
    )
    check(members.is_canonical_room_key, {"R12": True, "R-UNKNOWN": True, **invalid})


def test_blocked_words_match_anywhere_in_student_id(check):
    blocked = dict.fromkeys(
        [None, "", "staff-2", "Tenant-7", "x-Digital", "null"], False
    )
    check(members.is_valid_student_id, {"STU-1": True, " ": True, **blocked})
    check(
        members.blocking_word,
        {"nan-staff": "STAFF", "Tenant-7": "NAN", "STU-1": None, "": None},
    )


def test_resource_aliases_are_case_sensitive(check):
    aliases = {
        " journal\t": "RES-JOURNAL",
        "Article": "RES-ARTICLE",
        "ebook": "RES-E-BOOK",
    }
    check(
        members.session_resource_id,
        aliases | dict.fromkeys(["JOURNAL", "Video", None], "RES-E-BOOK"),
    )


def test_time_slots_map_to_day_parts(check):
    expected = {
        **dict.fromkeys(["Morning", " am", "12AM-1AM", "11am-2pm"], "morning"),
        **dict.fromkeys(["PM", "12PM-1PM", "5PM-9PM"], "afternoon"),
        **dict.fromkeys(["night", "6PM-7PM", "11PM-1AM"], "evening"),
        **dict.fromkeys(
            ["13PM-15PM", "0AM-1AM", "9AM", "9AM - 11AM", "", None], "unknown"
        ),
    }
    check(time_slots.day_part, expected)
