"""Reference DuckDB SQL for the feed quality checks. Tests compare each check's output with its query."""

from carrel.functions import sql as clean

_RAW_DATES = """
SELECT feed, raw_date, count(*) AS row_count
FROM (SELECT 'book' AS feed, checkout_date AS raw_date FROM book_transactions
      UNION ALL SELECT 'digital', usage_date FROM digital_usage
      UNION ALL SELECT 'room', booking_date FROM room_bookings)
GROUP BY ALL
"""

DATE_PARSING_AUDIT = f"""
SELECT feed, raw_date, {clean.date_key("raw_date")} AS date_key,
       CASE year({clean.day("raw_date")}) BETWEEN 2010 AND 2035
            WHEN true THEN 'parsed' WHEN false THEN 'clamped' ELSE 'defaulted' END AS outcome,
       row_count
FROM ({_RAW_DATES})
"""

RECOVERABLE_DATES = f"""
SELECT feed, raw_date, {clean.date_key("raw_date")} AS standard_key,
       if(feed = 'digital', {clean.date_key("raw_date", clean.EXTENDED_MONTH_FIRST)},
          {clean.date_key("raw_date", clean.EXTENDED)}) AS recovered_key,
       if({clean.day("raw_date")} ISNULL, 'month_name', 'swapped') AS cause, row_count
FROM ({_RAW_DATES}) WHERE standard_key <> recovered_key
"""

MEASURE_PARSING_AUDIT = f"""
WITH texts AS (
    SELECT 'download_count' AS field, download_count AS raw_value, 1 AS factor FROM digital_usage
    UNION ALL SELECT 'duration_minutes', duration_minutes, 1 FROM digital_usage
    UNION ALL SELECT 'duration_hours', duration_hours, 60 FROM room_bookings
), readings AS (
    SELECT *, {clean.number("raw_value")} AS number, try_cast(trunc(number * factor) AS BIGINT) AS whole,
           CASE WHEN factor = 60 AND isinf(number) THEN 'rejected'
                WHEN whole ISNULL THEN 'defaulted' ELSE 'parsed' END AS outcome
    FROM texts
)
SELECT field, raw_value, if(outcome = 'defaulted', 0, whole) AS whole_value, outcome, count(*) AS row_count
FROM readings GROUP BY ALL
"""

ROOM_SPELLINGS = f"""
SELECT room_number, canonical_key,
       if(canonical_key IN (SELECT room_key FROM dim_room), canonical_key, 'R-UNKNOWN') AS room_key, bookings
FROM (SELECT room_number, {clean.room("room_number")} AS canonical_key, count(*) AS bookings
      FROM room_bookings GROUP BY ALL)
"""

RESOURCE_SPELLINGS = f"""
SELECT spelled.resource_type, resource_id, is_alias, resource_key, sessions
FROM (SELECT resource_type, {clean.resource("resource_type")} AS resource_id, count(*) AS sessions,
             regexp_full_match({clean.trim_whitespace("resource_type")}, 'E-[Bb]ook|e-Book|ebook|[Jj]ournal|[Aa]rticle')
             IS TRUE AS is_alias
      FROM digital_usage GROUP BY ALL) spelled
LEFT JOIN dim_resource USING (resource_id)
"""

VALIDATED_STUDENT_IDS = f"""
SELECT student_id, student_id IN (SELECT student_id FROM book_transactions) IS TRUE AS in_books,
       student_id IN (SELECT student_id FROM room_bookings) IS TRUE AS in_rooms,
       {clean.is_valid("student_id")} AS is_valid,
       [word FOR word IN ['NULL', 'UNKNOWN', 'STAFF', 'FACULTY', 'DIGITAL', 'NAN']
        IF contains(upper(student_id), word)][1] AS blocked_by
FROM (SELECT student_id FROM book_transactions UNION SELECT student_id FROM room_bookings) WHERE student_id NOTNULL
"""

_STRING_COLUMNS = {
    (
        "book",
        "book_transactions",
    ): "student_id book_isbn checkout_date return_date department book_category",
    (
        "digital",
        "digital_usage",
    ): "usage_date user_type resource_type faculty download_count duration_minutes",
    (
        "room",
        "room_bookings",
    ): "room_number booking_date time_slot student_id duration_hours purpose",
}

FEED_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, '{column}' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
           count(*) FILTER ({clean.trim_whitespace("v")} = '') AS blank_count,
           count(*) FILTER (upper({clean.trim_whitespace("v")}) IN ('NULL', 'UNKNOWN', 'NAN')) AS marker_count,
           count(DISTINCT v) AS distinct_count, max(length(v))::INT AS max_length,
           first(v ORDER BY copies DESC, v) AS top_value, nullif(max(copies), 0) AS top_count
    FROM (SELECT {column} AS v, count({column}) OVER (PARTITION BY {column}) AS copies FROM {table})
    """
    for (feed, table), columns in _STRING_COLUMNS.items()
    for column in columns.split()
)
