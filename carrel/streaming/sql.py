"""DuckDB reference queries for the expected output of each stream after it has processed all input."""

from carrel.functions import sql as clean
from carrel.plans.sql import build_usage_sql

FACTS_PER_STUDENT = f"""
SELECT if({clean.is_valid("student_id")}, student_id, 'UNKNOWN') AS student_id,
       count(*) FILTER (feed = 'book') AS loans, count(*) FILTER (feed = 'digital') AS sessions,
       count(*) FILTER (feed = 'room') AS bookings, min(date_key) AS first_date_key, max(date_key) AS last_date_key
FROM ({build_usage_sql()}) WHERE is_endless IS NOT TRUE GROUP BY ALL
"""

DISTINCT_BOOKINGS = "SELECT DISTINCT * FROM room_bookings"

HOURLY_LATENESS = f"""
SELECT date_trunc('hour', recorded_at) AS hour_start, count(*) AS sessions, count(*) - count(used_on) AS undated,
       count(*) FILTER (used_on < recorded_at::DATE) AS late, count(*) FILTER (used_on > recorded_at::DATE) AS postdated
FROM (SELECT recorded_at, {clean.day("usage_date")} AS used_on FROM digital_usage) GROUP BY ALL
"""

DESK_VISITS = f"""
WITH records AS (
    SELECT student_id, recorded_at, recorded_at > lag(recorded_at) OVER in_order + INTERVAL 30 MINUTE AS after_pause
    FROM book_transactions WHERE {clean.is_valid("student_id")}
    WINDOW in_order AS (PARTITION BY student_id ORDER BY recorded_at)
)
SELECT student_id, min(recorded_at) AS visit_start, max(recorded_at) AS visit_end, count(*) AS records
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY student_id ORDER BY recorded_at) AS visit FROM records)
GROUP BY student_id, visit
"""
