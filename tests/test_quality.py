"""Tests for conforming department spellings and validating feeds with a missing column. The names are synthetic."""

import pytest

from carrel import schema
from carrel.quality import queries
from carrel.quality.cleaning import validate_student_ids
from carrel.quality.spellings import conform_departments
from carrel.sources.literals import create_literal_df
from tests.rows import make_loan, session
from tests.support import assert_same_rows, run_query, create_df, collect_sorted_rows

STORED_DEPARTMENTS = [
    "Law",
    "law",
    "Archaeology",
    "Architecture",
    "Marine Biology",
    "Études",
    "Music",
    "Musicology",
    "Psych",
]
STORED_DEPARTMENTS += ["Psychology", "Unknown"]

EXPECTED_DEPARTMENT_NAMES = {
    "LAW ": "Law",
    "law": "Law",
    "Legal Studies": "Law",
    "etudes": "Études",
    "MB": "Marine Biology",
    "MarBio": "Marine Biology",
    "BIOL": "Marine Biology",
    "Archeology": "Archaeology",
    "Architectuer": "Architecture",
    "Archit.": "Architecture",
    "PSY": "Psychology",
    "Psych": "Psychology",
    # Matches two departments, with too few borrowers to disambiguate.
    "ARCH": "ARCH",
    # A prefix match alone is not enough to treat this as an abbreviation of Musicology.
    "Music": "Music",
    "Glassblowing": "Glassblowing",
    **dict.fromkeys([None, "", "NULL", "--"], "Unknown"),
}


@pytest.mark.parametrize("plan", ["spark", "no_broadcast"])
def test_spellings_are_grouped_by_similarity_shared_borrowers_and_abbreviation(
    spark, request, plan
):
    request.getfixturevalue(plan)
    student_spellings = {
        f"L{n}": ["Law", "Law", "Legal Studies"][: 2 + n % 2] for n in range(8)
    }
    student_spellings |= {f"M{n}": ["Music", "Music"] for n in range(25)}
    student_spellings |= {"P1": ["Psychology"] * 3, "P2": ["Psychology", "Psych"]}
    student_spellings |= {
        "DESK": ["Law", "Music", "ARCH", "Glassblowing", "Études", "Archaeology"]
    }
    loans = [
        make_loan(student_id=student, department=name)
        for student, names in student_spellings.items()
        for name in names
    ]
    departments = [
        {"department_id": key, "department_name": name}
        for key, name in enumerate(STORED_DEPARTMENTS)
    ]

    conformed_rows = conform_departments(
        create_literal_df(spark, schema.LOANS, loans),
        create_literal_df(
            spark,
            schema.SESSIONS,
            [session(faculty=spelling) for spelling in EXPECTED_DEPARTMENT_NAMES],
        ),
        create_literal_df(spark, schema.DEPARTMENTS, departments),
    ).collect()

    assert {
        row.spelling: row.department_name for row in conformed_rows if row.sessions
    } == EXPECTED_DEPARTMENT_NAMES
    for row in conformed_rows:
        assert row.department_id == (
            STORED_DEPARTMENTS.index(row.department_name)
            if row.department_name in STORED_DEPARTMENTS
            else None
        )


def get_conformed_names(spark, stored_names, student_spellings, scale_factor=1):
    loans = [
        make_loan(student_id=f"S{n}", department=name)
        for n, names in enumerate(student_spellings * scale_factor)
        for name in names
    ]
    departments = [
        {"department_id": key, "department_name": name}
        for key, name in enumerate(stored_names)
    ]
    tables = zip(
        (schema.LOANS, schema.SESSIONS, schema.DEPARTMENTS), (loans, [], departments)
    )
    conformed_df = conform_departments(
        *(create_literal_df(spark, *table) for table in tables)
    )
    return dict(collect_sorted_rows(conformed_df, "spelling", "department_name"))


def test_abbreviations_resolve_to_full_names_found_only_in_feeds(spark):
    groups = {
        "Computer Science": ["CS", "CompSci", "Comp. Sci."],
        "Physics": ["PHYS", "Physicss"],
        "Chemistry": ["Chem"],
        "Statistics": ["Stats"],
        "Earth Sciences": ["Earth Sci"],
        **dict.fromkeys(
            [
                "Art",
                "Artificial Intelligence",
                "Music",
                "Musicology",
                "Surgery I",
                "Surgery II",
            ],
            [],
        ),
    }
    student_spellings = [
        [spelling]
        for name, spellings in groups.items()
        for spelling in (name, name, *spellings)
    ]
    expected = {
        spelling: name
        for name, spellings in groups.items()
        for spelling in (name, *spellings)
    }
    assert get_conformed_names(spark, ["Unknown"], student_spellings) == expected | {
        "Unknown": "Unknown"
    }


@pytest.mark.parametrize("clones", [1, 10])
def test_distinct_departments_and_invalid_names_are_not_merged_at_any_scale(
    spark, clones
):
    long_name = "Institute for " + "Comparative and " * 7 + "Applied Studies"
    invalid_name = "see the note at the desk " * 7
    stored_names = [
        "Art",
        "Artificial Intelligence",
        "Geo",
        "Geodesy",
        "Chemistry",
        "Physics",
        "Nursing",
        "Midwifery",
    ]
    stored_names.append(long_name)
    merged = {
        "Chem": "Chemistry",
        "Phys": "Physics",
        "Care": "Nursing",
        long_name.replace("ppl", "pl"): long_name,
    }
    student_spellings = [["Chem"] * 2] * 19 + [["Phys"] * 2] * 20
    student_spellings += [
        ["Nursing", "Nursing", "Care", invalid_name],
        ["Nursing", "Midwifery"],
    ]
    student_spellings += [["Nursing"] * 19 + ["asdf"], list(merged)[-1:]]
    unmerged = {name: name.strip() for name in [*stored_names, invalid_name, "asdf"]}
    assert (
        get_conformed_names(spark, stored_names, student_spellings, clones)
        == unmerged | merged
    )


def test_every_spelling_maps_to_exactly_one_name(spark, data_dir):
    spellings_sql = """SELECT department FROM book_transactions UNION SELECT faculty FROM digital_usage
                   UNION SELECT department_name FROM dim_department"""
    conformed_rows = queries.conform_department_spellings(spark, data_dir).collect()
    assert_same_rows(
        (row[:1] for row in conformed_rows), run_query(data_dir, spellings_sql)
    )
    assert all(row.department_name for row in conformed_rows)


def test_validation_skips_feed_without_student_id_column(spark):
    loans_df = create_df(spark, "student_id string", [("S1",)])
    bookings_df = create_df(spark, "room_number string", [("R1",)])
    assert collect_sorted_rows(validate_student_ids(loans_df, bookings_df)) == [
        ("S1", True, False, True, None)
    ]
