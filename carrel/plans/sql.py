"""DuckDB reference queries for the load and repair jobs. Tests compare each job's output against its query."""

from carrel.functions import sql as clean


def build_usage_sql(
    sessions: str = "digital_usage",
    bookings: str = "room_bookings",
    layouts: clean.DateFormats = clean.STANDARD,
    session_layouts: clean.DateFormats = clean.STANDARD,
    loans: str = "book_transactions",
) -> str:
    """Build a query that unions all three feeds, with both raw and cleaned columns."""
    return f"""
    SELECT *, 'book' AS feed, {clean.date_key("checkout_date", layouts)} AS date_key, 'RES-BOOK' AS resource_id,
           0::BIGINT AS minutes, 1::BIGINT AS quantity, 'Book Transaction' AS fact_purpose
    FROM {loans}
    UNION ALL BY NAME
    SELECT *, 'digital' AS feed, {clean.date_key("usage_date", session_layouts)} AS date_key,
           {clean.resource("resource_type")} AS resource_id,
           {clean.whole(clean.number("duration_minutes"))} AS minutes,
           {clean.whole(clean.number("download_count"))} AS quantity, 'Digital Usage' AS fact_purpose
    FROM {sessions}
    UNION ALL BY NAME
    SELECT *, 'room' AS feed, {clean.date_key("booking_date", layouts)} AS date_key,
           {clean.room("room_number")} AS room_key, {clean.whole(clean.number("duration_hours") + " * 60")} AS minutes,
           0 AS quantity, coalesce(purpose, 'NULL') AS fact_purpose,
           isinf({clean.number("duration_hours")}) AS is_endless
    FROM {bookings}
    """


def build_loaded_facts_sql(
    sessions: str = "digital_usage", bookings: str = "room_bookings"
) -> str:
    """Build a query for the facts produced by loading the given feeds, using natural keys."""
    is_member = f"{clean.is_valid('student_id')} OR student_id IN (SELECT student_id FROM dim_student)"
    return f"""
    SELECT feed, date_key, if({is_member}, student_id, 'UNKNOWN') AS student_id, 'Unknown' AS department_name,
           resource_id, room_key, minutes AS duration_minutes, quantity, fact_purpose AS purpose
    FROM ({build_usage_sql(sessions, bookings)}) WHERE is_endless IS NOT TRUE
    """


LOADED_FACTS = build_loaded_facts_sql()

STUDENTS_AFTER_THREE_LOADS = f"""
WITH named AS (
    SELECT feed, student_id, 1 + (recorded_at >= '2025-05-01')::INT + (recorded_at >= '2025-09-01')::INT AS load
    FROM ({build_usage_sql()})
), wanted AS (
    SELECT student_id, min(load) AS added_in FROM named WHERE {clean.is_valid("student_id")} GROUP BY ALL
    UNION ALL SELECT 'UNKNOWN', 1
), members AS (
    SELECT student_id, student_key, 0 AS added_in FROM dim_student
    UNION ALL
    SELECT student_id, (SELECT coalesce(max(student_key), 0) FROM dim_student)
           + row_number() OVER (ORDER BY added_in, student_id <> 'UNKNOWN', student_id), added_in
    FROM wanted ANTI JOIN dim_student USING (student_id)
), loans AS (
    SELECT if(student_id IN (SELECT student_id FROM members), student_id, 'UNKNOWN') AS student_id, load
    FROM named WHERE feed = 'book'
)
SELECT student_id, student_key, added_in, count(*) FILTER (load = 1) AS loans_1,
       count(*) FILTER (load = 2) AS loans_2, count(*) FILTER (load = 3) AS loans_3
FROM members LEFT JOIN loans USING (student_id) GROUP BY ALL
"""

MONTHLY_USAGE_WITH_OPTIONS = f"""
SELECT coalesce({clean.department("coalesce(department, faculty)")}, 'Unknown') AS department_name,
       (date_key // 10000)::INT AS year, (date_key // 100 % 100)::INT AS month, count(*) AS facts,
       sum(quantity)::BIGINT AS total_quantity, sum(minutes)::BIGINT AS total_minutes
FROM ({build_usage_sql(layouts=clean.EXTENDED, session_layouts=clean.EXTENDED_MONTH_FIRST)})
WHERE is_endless IS NOT TRUE GROUP BY ALL
"""

INITIAL_DAILY_METRICS = f"""
SELECT strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS full_date, sum(quantity)::BIGINT AS total_usage,
       sum(if(feed = 'digital', quantity, 0))::BIGINT AS digital_usage, count(room_key) AS room_bookings
FROM ({build_usage_sql()}) WHERE is_endless IS NOT TRUE GROUP BY ALL
"""

CALENDAR_HEALTH = """
SELECT min(date_key) AS min_key, max(date_key) AS max_key, count(*) AS row_count,
       count(*) FILTER (date_key BETWEEN 20100101 AND 20351231) AS keys_in_range,
       CASE WHEN max_key < 1000000 THEN 'broken'
            WHEN keys_in_range > 9000 THEN 'healthy' ELSE 'incomplete' END AS status
FROM dim_date
"""

FULL_CALENDAR = """
SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d::DATE AS full_date, dayname(d) AS day_of_week,
       day(d)::INT AS day_of_month, dayofyear(d)::INT AS day_of_year, week(d)::INT AS week_of_year,
       month(d)::INT AS month, monthname(d) AS month_name, quarter(d)::INT AS quarter, year(d)::INT AS year,
       (isodow(d) > 5)::INT AS is_weekend, 0 AS is_holiday
FROM generate_series(DATE '2010-01-01', DATE '2035-12-31', INTERVAL 1 DAY) AS days (d)
"""

REPAIRED_CALENDAR = f"""
WITH health AS ({CALENDAR_HEALTH})
FROM dim_date WHERE (SELECT status FROM health) <> 'broken'
UNION ALL
FROM ({FULL_CALENDAR}) ANTI JOIN dim_date USING (date_key) WHERE (SELECT status FROM health) <> 'healthy'
"""

EXTENDED_STUDENTS = f"""
FROM dim_student
UNION ALL
SELECT (SELECT coalesce(max(student_key), 0) FROM dim_student) + row_number() OVER (ORDER BY since, student_id), *, 1
FROM (SELECT 'UNKNOWN' AS student_id, 'Unknown', DATE '2020-01-01' AS since
      UNION SELECT student_id, 'Student', DATE '2024-01-01' FROM ({build_usage_sql()}) WHERE {clean.is_valid("student_id")})
ANTI JOIN dim_student USING (student_id)
"""

_VALID_ROOMS = "FROM dim_room WHERE regexp_full_match(room_key, 'R-UNKNOWN|R[0-9]+')"

REBUILT_ROOMS = f"""
{_VALID_ROOMS}
UNION ALL
SELECT *, NULL, 1
FROM (SELECT 'R-UNKNOWN' AS room_key, 'UNKNOWN', 'Unknown'
      UNION SELECT {clean.normalize_room_key("room_number")} AS key, key, 'Study Room' FROM room_bookings WHERE key NOTNULL)
ANTI JOIN ({_VALID_ROOMS}) USING (room_key)
"""

EXTENDED_RESOURCES = """
FROM dim_resource
UNION ALL
SELECT (SELECT coalesce(max(resource_key), 0) FROM dim_resource) + row_number() OVER (ORDER BY place),
       * EXCLUDE (place), 'Various', 'Various', NULL
FROM (VALUES (1, 'RES-BOOK', 'Physical Book', 'Book', 'Physical'),
             (2, 'RES-E-BOOK', 'E-Book', 'E-Book', 'Digital'),
             (3, 'RES-JOURNAL', 'Journal', 'Journal', 'Digital'),
             (4, 'RES-ARTICLE', 'Article', 'Article', 'Digital')) AS standard (place, resource_id)
ANTI JOIN dim_resource USING (resource_id)
"""

EXTENDED_DEPARTMENTS = f"""
FROM dim_department
UNION ALL
SELECT (SELECT coalesce(max(department_id), 0) FROM dim_department)
       + row_number() OVER (ORDER BY department_name <> 'Unknown', department_name), department_name
FROM (SELECT 'Unknown' AS department_name
      UNION SELECT {clean.department("department")} FROM book_transactions
      UNION SELECT {clean.department("faculty")} FROM digital_usage)
ANTI JOIN dim_department USING (department_name) WHERE department_name NOTNULL
"""

_VALIDATED_ROWS = f"""
SELECT *, CASE WHEN date_key NOT IN (SELECT date_key FROM dim_date) THEN 'no_date'
               WHEN member_key ISNULL THEN 'no_student'
               WHEN feed <> 'room' AND resource_key ISNULL THEN 'no_resource'
               WHEN is_endless THEN 'bad_hours' END AS reason
FROM (SELECT usage.*, resource_key,
             coalesce(student_key, (SELECT student_key FROM dim_student WHERE student_id = 'UNKNOWN')) AS member_key
      FROM ({build_usage_sql()}) usage LEFT JOIN dim_student USING (student_id) LEFT JOIN dim_resource USING (resource_id))
"""


def _build_feed_facts_sql(feed: str) -> str:
    return f"""
    SELECT date_key, member_key AS student_key, department_key, resource_key,
           if(room_key ISNULL OR room_key IN (SELECT room_key FROM dim_room), room_key, 'R-UNKNOWN') AS room_key,
           NULL::INT AS time_slot_key, minutes AS duration_minutes, quantity, fact_purpose AS purpose
    FROM (SELECT *, (SELECT department_id FROM dim_department WHERE department_name = 'Unknown') AS department_key
          FROM ({_VALIDATED_ROWS}))
    WHERE feed = '{feed}' AND reason ISNULL AND department_key NOTNULL
    """


LOAN_FACTS = _build_feed_facts_sql("book")
SESSION_FACTS = _build_feed_facts_sql("digital")
BOOKING_FACTS = _build_feed_facts_sql("room")

REJECTED_ROWS = f"""
SELECT feed, coalesce(transaction_id, booking_id) AS source_id, recorded_at, date_key, reason
FROM ({_VALIDATED_ROWS}) WHERE reason NOTNULL
"""

AUDIT_COUNTS = f"""
WITH checked AS ({_VALIDATED_ROWS}), outcomes AS (
    SELECT feed AS subject, unnest(['read', coalesce(reason, 'accepted')]) AS metric FROM checked
), lines AS (
    SELECT subject, unnest(['read', 'accepted', 'no_date', 'no_student', 'no_resource', 'bad_hours']) AS metric
    FROM (VALUES ('book'), ('digital'), ('room')) AS feeds (subject)
)
SELECT subject, metric, count(outcomes.metric) AS row_count
FROM lines LEFT JOIN outcomes USING (subject, metric) GROUP BY ALL
UNION ALL SELECT 'dim_date', 'members', count(*) FROM dim_date
UNION ALL SELECT 'dim_department', 'members', count(*) FROM dim_department
UNION ALL SELECT 'dim_student', 'members', count(*) FROM dim_student
UNION ALL SELECT 'dim_room', 'members', count(*) FROM dim_room
UNION ALL SELECT 'dim_resource', 'members', count(*) FROM dim_resource
"""

WIDE_USAGE = """
SELECT full_date, year, student_id, student_type, department_name, resource_type, resource_category, room_number,
       duration_minutes, quantity, purpose
FROM fact_library_usage JOIN dim_date USING (date_key) JOIN dim_student USING (student_key)
JOIN dim_department ON department_key = department_id
LEFT JOIN dim_resource USING (resource_key) LEFT JOIN dim_room USING (room_key)
"""

CONTROL_TOTALS = """
SELECT date_key, count(*) AS facts, count(resource_key) AS with_resource, count(room_key) AS with_room,
       sum(duration_minutes)::BIGINT AS total_minutes, sum(quantity)::BIGINT AS total_quantity,
       sum(length(purpose))::BIGINT AS purpose_chars
FROM fact_library_usage GROUP BY date_key
"""

ORPHAN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS key_column, {column}::VARCHAR AS missing_key, count(*) AS facts,
           sum(quantity)::BIGINT AS total_quantity, min(load_id) AS first_load_id
    FROM fact_library_usage WHERE {column} NOTNULL AND {column} NOT IN (SELECT {key} FROM {table}) GROUP BY ALL
    """
    for column, table, key in [
        ("date_key", "dim_date", "date_key"),
        ("student_key", "dim_student", "student_key"),
        ("department_key", "dim_department", "department_id"),
        ("resource_key", "dim_resource", "resource_key"),
        ("room_key", "dim_room", "room_key"),
    ]
)

REPLAYED_LOADS = """
SELECT load_id, facts, total_quantity, nullif(min(load_id) OVER (PARTITION BY contents), load_id) AS replay_of
FROM (SELECT load_id, count(*) AS facts, sum(quantity)::BIGINT AS total_quantity,
             list_sort(list((date_key, student_key, department_key, resource_key, room_key, time_slot_key,
                             duration_minutes, quantity, purpose))) AS contents
      FROM fact_library_usage GROUP BY load_id)
"""

ABANDONED_LOADS = """
WITH loads AS (
    SELECT load_id, count(*) AS facts, lead(load_id) OVER in_order AS completed_by FROM fact_library_usage
    GROUP BY load_id WINDOW in_order AS (ORDER BY load_id) QUALIFY count(*) < lead(count(*)) OVER in_order
), unmatched AS (
    FROM fact_library_usage
    EXCEPT ALL
    SELECT later.* REPLACE (loads.load_id AS load_id)
    FROM fact_library_usage later JOIN loads ON later.load_id = completed_by
)
FROM loads ANTI JOIN unmatched USING (load_id)
"""

DATE_KEY_REMAPPINGS = """
SELECT date_key AS old_date_key, strftime(full_date, '%Y%m%d')::BIGINT AS new_date_key, count(*) AS facts,
       sum(quantity)::BIGINT AS total_quantity
FROM fact_library_usage JOIN dim_date USING (date_key) WHERE old_date_key <> new_date_key GROUP BY ALL
"""

ROOM_KEY_REMAPPINGS = f"""
WITH survivors AS (SELECT room_key {_VALID_ROOMS} UNION SELECT 'R-UNKNOWN')
SELECT room_key AS old_room_key,
       if({clean.room("room_key")} IN (FROM survivors), {clean.room("room_key")}, 'R-UNKNOWN') AS new_room_key,
       count(*) AS facts, sum(duration_minutes)::BIGINT AS total_minutes
FROM fact_library_usage ANTI JOIN survivors USING (room_key) WHERE room_key NOTNULL GROUP BY room_key
"""

DAILY_TOTALS = """
SELECT load_id, date_key, department_key, resource_key, purpose = 'Book Transaction' AS is_loan,
       purpose = 'Digital Usage' AS is_session, room_key NOTNULL AS is_booking, count(*) AS facts,
       sum(f.quantity)::BIGINT AS quantity, sum(duration_minutes)::BIGINT AS minutes,
       min(f.quantity) AS min_quantity, max(f.quantity) AS max_quantity
FROM fact_library_usage f GROUP BY ALL
"""

LATEST_LOANS = """
SELECT DISTINCT ON (transaction_id) * FROM book_transactions
ORDER BY recorded_at DESC, return_date DESC, student_id DESC, book_isbn DESC, checkout_date DESC,
         department DESC, book_category DESC
"""

MEMBER_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS dimension, member_key, label, count(quantity) AS facts,
           coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
           coalesce(sum(quantity) FILTER (purpose = 'Digital Usage'), 0)::BIGINT AS digital_quantity
    FROM (SELECT {key}::VARCHAR AS member_key, {label}::VARCHAR AS label FROM {table} UNION ALL SELECT NULL, NULL)
    LEFT JOIN (SELECT if({column} IN (SELECT {key} FROM {table}), {column}::VARCHAR, NULL) AS used, quantity, purpose
               FROM fact_library_usage) ON used IS NOT DISTINCT FROM member_key
    GROUP BY ALL
    """
    for column, table, key, label in [
        ("date_key", "dim_date", "date_key", "full_date"),
        ("student_key", "dim_student", "student_key", "student_id"),
        ("department_key", "dim_department", "department_id", "department_name"),
        ("resource_key", "dim_resource", "resource_key", "resource_type"),
        ("room_key", "dim_room", "room_key", "room_number"),
    ]
)

TIME_SLOT_USAGE = f"""
WITH hours AS (
    SELECT hour::INT AS hour, (hour + 11) % 12 + 1 || if(hour < 12, 'AM', 'PM') AS name FROM range(24) AS t (hour)
), slots (slot_name, day_part, start_hour, end_hour) AS (
    SELECT a.name || '-' || b.name, ['morning', 'afternoon', 'evening'][1 + (a.hour >= 12)::INT + (a.hour >= 18)::INT],
           a.hour, b.hour
    FROM hours a, hours b
    UNION ALL
    SELECT *, NULL, NULL FROM (VALUES ('MORNING', 'morning'), ('AM', 'morning'), ('AFTERNOON', 'afternoon'),
                                      ('PM', 'afternoon'), ('EVENING', 'evening'), ('NIGHT', 'evening'))
), booked AS (
    SELECT coalesce(slot_name, 'UNKNOWN') AS slot_name, coalesce(day_part, 'unknown') AS day_part, start_hour, end_hour,
           if(is_endless, NULL, minutes) AS minutes
    FROM ({build_usage_sql()}) LEFT JOIN slots ON slot_name = upper({clean.trim_whitespace("time_slot")}) WHERE feed = 'room'
    UNION ALL SELECT 'UNKNOWN', 'unknown', NULL, NULL, NULL
)
SELECT (row_number() OVER (ORDER BY slot_name <> 'UNKNOWN', slot_name))::INT AS time_slot_key, *
FROM (SELECT * EXCLUDE (minutes), count(minutes) AS facts, coalesce(sum(minutes), 0)::BIGINT AS total_minutes
      FROM booked GROUP BY ALL)
"""

BACKFILLED_BOOKINGS = """
WITH facts AS (
    SELECT f.*, full_date, department_name = 'Unknown' AS is_unknown,
           full_date NOTNULL AND student_id <> 'UNKNOWN' AND date_key <> 20240101 AS is_traceable
    FROM fact_library_usage f LEFT JOIN dim_date USING (date_key) LEFT JOIN dim_student USING (student_key)
    LEFT JOIN dim_department ON department_key = department_id
), bookings AS (
    SELECT *, (SELECT first(loan.department_key ORDER BY loan.full_date DESC, loan.department_key) FROM facts loan
               WHERE loan.student_key = booking.student_key AND loan.full_date <= booking.full_date
                 AND loan.room_key ISNULL AND loan.purpose = 'Book Transaction' AND loan.is_traceable
                 AND NOT loan.is_unknown AND booking.is_traceable AND booking.is_unknown) AS new_key
    FROM facts booking WHERE room_key NOTNULL
)
SELECT coalesce(new_key, department_key) AS department_key, room_key, count(*) AS bookings,
       count(new_key) AS backfilled, sum(duration_minutes)::BIGINT AS total_minutes
FROM bookings GROUP BY 1, 2
"""
