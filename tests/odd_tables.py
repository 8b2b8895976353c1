"""A small dataset consisting mostly of edge cases. All IDs, names and malformed lines are synthetic."""

import random
from datetime import date, datetime, timedelta

from carrel import schema
from tests.rows import calendar_day, make_line_rows

_random = random.Random(7)

STUDENT_IDS = [
    "S1",
    "S1",
    "S2",
    "s2",
    "S2 ",
    " ",
    "",
    None,
    "NULL",
    "unknown",
    "UNKNOWN",
    "Tenant-7",
    "STAFF-1",
]
STUDENT_IDS += ["STAFF-2", "ÉCH-3", "Ｚ9", "𝒮4", "O'Neil", "S5", "S6", "S7", "S" * 300]
DATE_TEXTS = [
    "2025-03-01",
    "2025-3-2",
    " 2025-03-03\t",
    " 2025-03-01",
    "03/01/2025",
    "03/30/2025",
    "2025/3/4",
]
DATE_TEXTS += [
    "2-3-2025",
    "1-Mar-2025",
    "MAR 2, 2025",
    "31/02/2025",
    "1999-12-31",
    "2040-06-01",
    "01/02/25",
]
DATE_TEXTS += [
    "2025-03-01 10:00:00",
    "2025-03",
    "20250301",
    "2024-02-29",
    "2025-02-29",
    "",
    "NULL",
    None,
]
NUMBER_TEXTS = [
    "3",
    " 6 ",
    "+3",
    "-3.9",
    "4.1",
    ".5",
    "7.",
    "1e2",
    "1e30",
    "1e999",
    "9223372036854775808",
    "007",
]
NUMBER_TEXTS += [
    "nan",
    "inf",
    "-Infinity",
    "1,5",
    "12 min",
    "1d",
    "0x10",
    "１２",
    "0",
    "",
    "NULL",
    None,
]
ROOM_TEXTS = [
    "R12",
    "Room 12",
    "R-12",
    "12",
    "R-012",
    "B2-045",
    "R7",
    "Room ２１５",
    "Atrium",
    "",
    None,
]
TIME_SLOTS = [
    "9AM-11AM",
    "10am-1pm",
    " 11AM-12PM",
    "12PM-6PM",
    "12AM-9AM",
    "6PM-9PM",
    "11PM-1AM",
    "13PM-15PM",
]
TIME_SLOTS += ["Morning", "pm", "NIGHT", "all day", "", None]
DEPARTMENT_TEXTS = [
    "Law",
    "law",
    " Law\t",
    "Nursing",
    "NURS",
    "Études",
    "Unknown",
    "NULL",
    "null",
    " ",
    "",
    None,
]
PURPOSES = [
    "Study",
    "Team Work",
    "Team Work",
    "Book Transaction",
    "Digital Usage",
    'Quiz 🎲, "live"',
    "",
    None,
]

# These timestamps span the start of daylight saving time in the test time zone.
TIMESTAMPS = [
    datetime(2025, 3, 30, 1) + timedelta(minutes=minutes)
    for minutes in (0, 30, 61, 90, 120, 200)
]
TIMESTAMPS += [
    datetime(2025, month, 1) - timedelta(seconds=offset)
    for month in (5, 7, 9, 10)
    for offset in (0, 1)
]


def _generate_random_rows(count: int, **choices: list) -> list[dict]:
    """Generate rows by sampling each column independently, then append duplicates of the first ten."""
    rows = [
        {column: _random.choice(values) for column, values in choices.items()}
        for _ in range(count)
    ]
    return rows + rows[:10]


def _generate_facts() -> list[dict]:
    def generate_load(count: int, date_keys: list[int]) -> list[dict]:
        return _generate_random_rows(
            count,
            date_key=date_keys,
            student_key=[2, 2, 5, 6, 9, 99],
            department_key=[1, 2, 3, 7, 8, 99],
            resource_key=[1, 2, 4, 5, 6, 99, None],
            room_key=[
                None,
                None,
                None,
                "R12",
                "R7",
                "Room12",
                "r7",
                "R12 ",
                "R12\n",
                "R99",
                "R-UNKNOWN",
            ],
            duration_minutes=[0, -60, 30, 45, 245],
            quantity=[0, 1, 1, -2, 7],
            purpose=[
                "Book Transaction",
                "Digital Usage",
                "digital usage",
                "Digital Usage ",
                "自習 🎲",
                "NULL",
            ],
        )

    base_load = generate_load(
        150, [1, 20230105, 20231231, 20240101, 20240104, 20240229, 20241005, 20351231]
    )
    near_duplicate_load = [{**base_load[0], "time_slot_key": 1}, *base_load[1:]]
    loads = {
        1: base_load,
        2: base_load[::-1],
        4: base_load[:80],
        5: near_duplicate_load,
        6: base_load,
        9: generate_load(30, [1, 20250301]),
    }
    return [
        {**fact, "load_id": load_id}
        for load_id, facts in loads.items()
        for fact in facts
    ]


def _make_dimension_rows(table: schema.Table, *rows: tuple) -> list[dict]:
    return [dict(zip(table.columns, row)) for row in rows]


_DAYS = [
    date(2023, 1, 5),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 1, 4),
    date(2024, 2, 29),
]
_DAYS += [date(2024, 10, 5), date(2025, 3, 1), date(2025, 3, 2), date(2025, 3, 4)]

NESTED_FILES = {
    "day=1/usage.csv": ["Downloads", "2"],
    "day=2/usage.csv": ["Minutes", "50"],
    "feb/usage.csv": ["Minutes;Downloads", "40;3"],
    "feb/late/empty.csv": [],
    "_c.csv": ["Downloads", "7"],
    ".old/d.csv": ["Downloads", "8"],
    "_SUCCESS": [],
}

SESSION_FILES = {
    "usual.csv": [
        '"Date;""UserType"";""ResourceType"";""Faculty"";""DownloadCount"";""Duration_Minutes"""',
        '"Jun 03, 2025;""Visitor"";""Journal"";""Law"";""12"";NULL"',
        " \t",
        '\t"2025-03-01;""a""""b"";"" article "";"""";"" 2.9 "";""1e2""" ',
        '"2025-03-01;""Visitor"";""Journal"";""Law; Tax"";""1"";""5"""',
        '"2025-03-02;""Visi',
        '"2025-03-02;""Visi',
        ";;;;;",
        '"Date;""UserType"";""ResourceType"";""Faculty"";""DownloadCount"";""Duration_Minutes"""',
    ],
    "drifted + odd 100%.csv": [
        '"Note"; Note ;Note;AccessDate;ExportDate;ResourceType;ResourceType;ResourceCount;Country;Updated_Minutes',
        "a;b;c;1/2/2025;2025-12-31;kind;Journal;4;9;15",
    ],
    "unrelated.csv": ["Who;Where", "me;here", "me;here;extra"],
    "header_only.csv": ["Date;Downloads"],
    "only_blanks.csv": ["Date;Downloads", "", "  "],
    "only_rejects.csv": ["Date", "2025-03-01;3"],
    "blank_header.csv": ["", "anything"],
}

BOOKING_FILES = {
    "usual.csv": [
        '"BookingID","RoomNumber","BookingDate","TimeSlot","StudentID","DurationHours","Purpose"',
        '"1","Room 12","Mar 01, 2025","AM","S8","4.1","Club ""Owls"", part 2"',
        '"2",NULL,"",,"N/A","two","ends in \\"',
        '3, R7 ,2025-03-02,PM,None," 1.5 "," NULL"',
        '"4","R555","2025-03-01","AM","S-CUT","2',
        '"5","R556","2025-03-01","AM","S-LONG","2","Study","surplus"',
        '"6","R557","2025-03-01","AM","S-INF","-INF","Study"',
        '"7","R7"',
        "",
        f'"8","R7","2025-03-01","AM","S1","1","{'very, ""very"" ' * 3000}"',
    ],
    "both_durations.csv": ["Duration,Purpose,DurationHours", "9,Study,2", "9,,"],
    "old_duration.csv": ["Duration,BookingDate", "1e1,2025-03-01"],
    "no_known_column.csv": ["roomnumber, Purpose", "R1,Nap"],
    "header_only.csv": ["RoomNumber"],
}

EDGE_CASE_TABLES = {
    schema.LOANS: _generate_random_rows(
        300,
        transaction_id=[-(2**62), 2**62, *range(120)],
        student_id=STUDENT_IDS,
        book_isbn=["978-1", "978-1", "9781", "978-2", "978-3", "S1", "", None],
        checkout_date=DATE_TEXTS,
        return_date=[*DATE_TEXTS, None, None],
        department=DEPARTMENT_TEXTS,
        book_category=["Novel", "novel", None],
        recorded_at=TIMESTAMPS,
    ),
    schema.SESSIONS: _generate_random_rows(
        150,
        usage_date=DATE_TEXTS,
        user_type=[None],
        resource_type=[
            "Journal",
            " journal\t",
            "JOURNAL",
            "article",
            "ebook",
            "E-Book",
            "Video",
            "",
            None,
        ],
        faculty=DEPARTMENT_TEXTS,
        download_count=NUMBER_TEXTS,
        duration_minutes=NUMBER_TEXTS,
        recorded_at=TIMESTAMPS,
    ),
    schema.BOOKINGS: _generate_random_rows(
        400,
        booking_id=[None, *range(12)],
        room_number=ROOM_TEXTS,
        booking_date=DATE_TEXTS,
        time_slot=TIME_SLOTS,
        student_id=STUDENT_IDS,
        duration_hours=NUMBER_TEXTS,
        purpose=PURPOSES,
        recorded_at=TIMESTAMPS,
    ),
    schema.SESSION_LINES: make_line_rows(SESSION_FILES, first=3)[::-1],
    schema.BOOKING_LINES: make_line_rows(BOOKING_FILES)[::-1],
    schema.FACTS: _generate_facts(),
    schema.DATES: [
        *map(calendar_day, _DAYS),
        {**calendar_day(_DAYS[0]), "date_key": 1, "is_holiday": 1},
    ],
    schema.STUDENTS: _make_dimension_rows(
        schema.STUDENTS,
        (2, "S1", "Student"),
        (5, "STAFF-1", "student"),
        (6, "ÉCH-3"),
        (9, "S2", "Guest"),
        (11, "S0"),
    ),
    schema.DEPARTMENTS: _make_dimension_rows(
        schema.DEPARTMENTS,
        (1, "Law"),
        (2, "law"),
        (3, "Unknown"),
        (7, "Art, `Craft` & Co."),
        (8, "month_name"),
    ),
    schema.RESOURCES: _make_dimension_rows(
        schema.RESOURCES,
        (1, "RES-BOOK", "Book", "Book", "Physical"),
        (2, "RES-E-BOOK", None, "E-Book", "Digital"),
        (4, "RES-PACK", None, "E-Book", "Digital"),
        (5, "RES-MISC", None, None, "digital"),
        (6, "RES-KIT", None, "", None),
    ),
    schema.ROOMS: _make_dimension_rows(
        schema.ROOMS,
        ("R12", "12"),
        ("Room12", "12"),
        ("R7", None),
        ("R12 ", "x"),
        ("R12\n", "x"),
    ),
}
