"""DuckDB expressions for the cleaning rules, used to build each package's ``sql`` module.

They deliberately share no constants or code with the Spark functions that the tests compare them against.
"""

# Pairs of regex and strptime format. The regex prevents %Y from accepting two-digit years.
ISO = [(r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d")]
_DAY_FIRST = [(r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y")]
_MONTH_FIRST = [(r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y")]
_OTHER_NUMERIC = [
    (r"\d{4}/\d\d?/\d\d?", "%Y/%m/%d"),
    (r"\d\d?-\d\d?-\d{4}", "%d-%m-%Y"),
]
_MONTH_NAME_FORMATS = [
    (r"\d\d?-[A-Za-z]{3}-\d{4}", "%d-%b-%Y"),
    (r"[A-Za-z]{3} \d\d?, \d{4}", "%b %d, %Y"),
]
STANDARD = ISO + _DAY_FIRST + _MONTH_FIRST + _OTHER_NUMERIC
EXTENDED = STANDARD + _MONTH_NAME_FORMATS
EXTENDED_MONTH_FIRST = (
    ISO + _MONTH_FIRST + _DAY_FIRST + _OTHER_NUMERIC + _MONTH_NAME_FORMATS
)

DateFormats = list[tuple[str, str]]


def trim_whitespace(text: str) -> str:
    return rf"regexp_replace({text}, '^[\s\v\p{{Z}}]+|[\s\v\p{{Z}}]+$', '', 'g')"


def day(text: str, formats: DateFormats = STANDARD) -> str:
    parse_exprs = (
        f"if(regexp_full_match({trim_whitespace(text)}, '{pattern}'), try_strptime({trim_whitespace(text)}, '{fmt}'), NULL)"
        for pattern, fmt in formats
    )
    return f"coalesce({', '.join(parse_exprs)})::DATE"


def date_key(text: str, formats: DateFormats = STANDARD) -> str:
    key = f"coalesce(strftime({day(text, formats)}, '%Y%m%d')::BIGINT, 20240101)"
    return f"least(greatest({key}, 20100101), 20351231)"


def number(text: str) -> str:
    trimmed = trim_whitespace(f"{text}::VARCHAR")
    pattern = r"(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)"
    return f"if(regexp_full_match({trimmed}, '{pattern}'), try_cast({trimmed} AS DOUBLE), NULL)"


def whole(value: str) -> str:
    return f"coalesce(try_cast(trunc({value}) AS BIGINT), 0)"


def is_valid(student_id: str) -> str:
    is_blocked = (
        f"regexp_matches(upper({student_id}), 'NULL|UNKNOWN|STAFF|FACULTY|DIGITAL|NAN')"
    )
    return f"coalesce({student_id} <> '' AND NOT {is_blocked}, false)"


def normalize_room_key(text: str) -> str:
    return f"'R' || nullif(regexp_replace({text}, '[^0-9]', '', 'g'), '')"


def room(text: str) -> str:
    return f"coalesce({normalize_room_key(text)}, 'R-UNKNOWN')"


def resource(text: str) -> str:
    return f"""CASE WHEN {trim_whitespace(text)} IN ('Journal', 'journal') THEN 'RES-JOURNAL'
                    WHEN {trim_whitespace(text)} IN ('Article', 'article') THEN 'RES-ARTICLE'
                    ELSE 'RES-E-BOOK' END"""


def department(text: str) -> str:
    return f"nullif(nullif({trim_whitespace(text)}, ''), 'NULL')"
