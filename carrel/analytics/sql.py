"""DuckDB reference queries for the exact analytics jobs. The tests compare each job's output with its query.

The queries use naive approaches, such as enumerating every pair, and are only intended for small tables.
"""

from carrel.functions import sql as clean

TOP_STUDENTS_PER_DEPARTMENT = """
SELECT year, department_name,
       row_number() OVER (PARTITION BY year, department_name ORDER BY sum(quantity) DESC, student_id)::INT AS place,
       student_id, sum(quantity)::BIGINT AS total_usage
FROM fact_library_usage JOIN dim_date USING (date_key) JOIN dim_student USING (student_key)
JOIN dim_department ON department_key = department_id
WHERE student_id <> 'UNKNOWN' GROUP BY year, department_name, student_id QUALIFY place <= 5
"""

STUDENT_PROFILES = """
WITH favourites AS (
    SELECT DISTINCT ON (student_key) student_key, room_key AS favourite_room
    FROM fact_library_usage WHERE room_key NOTNULL GROUP BY student_key, room_key ORDER BY count(*) DESC, room_key
)
SELECT student_id, count(*) FILTER (purpose = 'Book Transaction') AS loans, count(room_key) AS bookings,
       sum(if(room_key ISNULL, 0, duration_minutes))::BIGINT AS room_minutes, count(DISTINCT full_date) AS active_days,
       min(full_date) AS first_date, max(full_date) AS last_date, favourite_room
FROM dim_student LEFT JOIN favourites USING (student_key) LEFT JOIN fact_library_usage USING (student_key)
LEFT JOIN dim_date USING (date_key) GROUP BY ALL
"""

COHORT_RETENTION = """
WITH activity AS (
    SELECT student_key, full_date, date_trunc('month', min(full_date) OVER (PARTITION BY student_key)) AS cohort
    FROM fact_library_usage JOIN dim_date USING (date_key) JOIN dim_student USING (student_key)
    WHERE student_id <> 'UNKNOWN' AND date_key <> 20240101
), sizes AS (SELECT cohort, count(DISTINCT student_key) AS size FROM activity GROUP BY cohort)
SELECT cohort::DATE AS cohort_month, date_diff('month', cohort, full_date)::INT AS months_since,
       count(DISTINCT student_key) AS active_students, count(DISTINCT student_key) / min(size) AS retention
FROM activity JOIN sizes USING (cohort) GROUP BY ALL
"""

DAILY_TREND = """
WITH used AS (
    SELECT resource_category, full_date, sum(quantity) AS quantity
    FROM fact_library_usage JOIN dim_date USING (date_key) JOIN dim_resource USING (resource_key)
    WHERE resource_category NOTNULL GROUP BY ALL
), days AS (
    SELECT resource_category, full_date, coalesce(quantity, 0)::BIGINT AS total_usage
    FROM (SELECT resource_category,
                 unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS full_date
          FROM used GROUP BY resource_category)
    LEFT JOIN used USING (resource_category, full_date)
)
SELECT *, avg(total_usage) OVER (by_day ROWS 6 PRECEDING) AS avg_7_days,
       sum(total_usage) OVER (PARTITION BY resource_category, year(full_date) ORDER BY full_date)::BIGINT
       AS year_to_date,
       lag(total_usage, 364) OVER by_day AS usage_year_before
FROM days WINDOW by_day AS (PARTITION BY resource_category ORDER BY full_date)
"""

LOAN_PERIODS = f"""
SELECT transaction_id, min({clean.day("checkout_date", clean.ISO)}) AS began,
       max({clean.day("return_date", clean.ISO)}) AS ended
FROM book_transactions GROUP BY transaction_id HAVING began NOTNULL AND (ended ISNULL OR ended >= began)
"""

OUTSTANDING_LOANS = f"""
WITH loans AS MATERIALIZED ({LOAN_PERIODS})
SELECT full_date, (SELECT count(*) FROM loans WHERE began = full_date) AS checked_out,
       (SELECT count(*) FROM loans WHERE ended = full_date) AS returned,
       (SELECT count(*) FROM loans WHERE began <= full_date AND coalesce(ended, 'infinity') > full_date) AS outstanding
FROM (SELECT DISTINCT full_date FROM dim_date)
"""

STUDENT_TITLE_PAIRS = f"""
SELECT DISTINCT student_id, book_isbn FROM book_transactions WHERE {clean.is_valid("student_id")} AND book_isbn NOTNULL
"""

TITLE_PAIRS = f"""
WITH borrowed AS (
    SELECT *, count(*) OVER (PARTITION BY book_isbn) AS borrowers, count(DISTINCT student_id) OVER () AS everyone
    FROM ({STUDENT_TITLE_PAIRS}) QUALIFY borrowers >= 5 AND borrowers * 200 >= everyone
)
SELECT a.book_isbn AS isbn_a, b.book_isbn AS isbn_b, count(*) AS students, students / a.borrowers AS confidence,
       students * a.everyone / (a.borrowers * b.borrowers) AS lift
FROM borrowed a JOIN borrowed b ON a.student_id = b.student_id AND a.book_isbn < b.book_isbn
GROUP BY isbn_a, isbn_b, a.borrowers, b.borrowers, a.everyone HAVING students >= 5 AND students * 200 >= a.everyone
"""

_HOUR_RANGE_PATTERN = "^(0?[1-9]|1[0-2])([AP]M)-(0?[1-9]|1[0-2])([AP]M)$"

PARSED_BOOKINGS = f"""
SELECT *, {clean.normalize_room_key("room_number")} AS room_key, {clean.day("booking_date", clean.EXTENDED)} AS booking_day,
       {clean.is_valid("student_id")} AS is_valid, upper({clean.trim_whitespace("time_slot")}) AS slot,
       if(regexp_matches(slot, '{_HOUR_RANGE_PATTERN}'), hour(try_strptime(split_part(slot, '-', 1), '%I%p')), NULL) AS begins,
       if(regexp_matches(slot, '{_HOUR_RANGE_PATTERN}'), hour(try_strptime(split_part(slot, '-', 2), '%I%p')), NULL) AS ends
FROM room_bookings
"""

ROOM_USE_BY_DAY_PART = f"""
SELECT *, bookings / sum(bookings) OVER (PARTITION BY room_key) AS share
FROM (SELECT coalesce(room_key, 'R-UNKNOWN') AS room_key,
             CASE WHEN slot IN ('MORNING', 'AM') OR begins < 12 THEN 'morning'
                  WHEN slot IN ('AFTERNOON', 'PM') OR begins BETWEEN 12 AND 17 THEN 'afternoon'
                  WHEN slot IN ('EVENING', 'NIGHT') OR begins > 17 THEN 'evening' ELSE 'unknown' END AS day_part,
             count(*) AS bookings
      FROM ({PARSED_BOOKINGS}) GROUP BY ALL)
"""

DUPLICATE_BOOKINGS = f"""
SELECT room_key, booking_day, student_id, count(*) AS row_count, count(DISTINCT booking_id) AS booking_ids,
       min(booking_id) AS first_booking_id
FROM ({PARSED_BOOKINGS}) WHERE room_key NOTNULL AND booking_day NOTNULL AND is_valid GROUP BY ALL HAVING row_count > 1
"""

BOOKING_CONFLICTS = f"""
WITH timed AS MATERIALIZED (
    SELECT DISTINCT booking_id, room_key, booking_day, begins, ends
    FROM ({PARSED_BOOKINGS}) WHERE booking_id NOTNULL AND ends > begins
), neighbours AS (
    SELECT room_key, booking_day, count(*) - 1 AS others, count(*) FILTER (b.begins <= a.begins) AS at_start
    FROM timed a JOIN timed b USING (room_key, booking_day) WHERE a.begins < b.ends AND b.begins < a.ends
    GROUP BY room_key, booking_day, a.booking_id, a.begins, a.ends
)
SELECT room_key, booking_day, count(*) AS bookings, (sum(others) // 2)::BIGINT AS overlapping_pairs,
       max(at_start) AS peak
FROM neighbours GROUP BY ALL HAVING overlapping_pairs > 0
"""
