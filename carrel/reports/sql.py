"""Reference DuckDB SQL for the reporting jobs. Tests compare each job's output with its query."""

_FACTS = "fact_library_usage"
_DATE = "JOIN dim_date USING (date_key)"
_STUDENT = "JOIN dim_student USING (student_key)"
_DEPARTMENT = "JOIN dim_department ON department_key = department_id"
_RESOURCE = "JOIN dim_resource USING (resource_key)"
_QUANTITY = "sum(quantity)::BIGINT"
_DOWNLOADS = "sum(if(purpose = 'Digital Usage', quantity, 0))::BIGINT"
_SESSIONS = "WHERE purpose = 'Digital Usage'"


def _build_aggregate_sql(columns: str, *clauses: str) -> str:
    return f"SELECT {columns} FROM {_FACTS} {' '.join(clauses)} GROUP BY ALL"


BOOK_COUNT = _build_aggregate_sql(
    "count(*) FILTER (purpose = 'Book Transaction') AS total_books"
)
DOWNLOADS_BY_TYPE = _build_aggregate_sql(
    f"resource_type, {_QUANTITY} AS total_downloads", _RESOURCE, _SESSIONS
)
MEAN_DURATION_BY_ROOM = _build_aggregate_sql(
    "room_number, avg(duration_minutes) AS avg_duration",
    "JOIN dim_room USING (room_key)",
)
DOWNLOAD_EXTREMES = _build_aggregate_sql(
    "month_name, max(quantity) AS max_usage, min(quantity) AS min_usage",
    _DATE,
    _SESSIONS,
)
USAGE_BY_DEPARTMENT = _build_aggregate_sql(
    f"department_name, {_QUANTITY} AS total_usage", _DEPARTMENT
)
EBOOK_TREND = _build_aggregate_sql(
    f"year, month_name, {_QUANTITY} AS monthly_downloads",
    _DATE,
    _RESOURCE,
    "WHERE resource_type = 'E-Book'",
)
TOP_STUDENTS = f"""
{_build_aggregate_sql(f"student_id, student_type, {_QUANTITY} AS total_usage", _STUDENT)}
ORDER BY total_usage DESC, student_id LIMIT 5
"""
DEPARTMENT_RANKS = f"""
WITH totals AS ({_build_aggregate_sql(f"department_name, {_QUANTITY} AS digital_usage", _DEPARTMENT, _RESOURCE, _SESSIONS)})
SELECT *, (SELECT count(*) + 1 FROM totals WHERE digital_usage > own.digital_usage)::INT AS rank FROM totals own
"""
ROOM_VS_DIGITAL = _build_aggregate_sql(
    f"sum(if(room_key IS NULL, 0, quantity))::BIGINT AS total_room_usage, {_DOWNLOADS} AS total_digital_usage"
)
USAGE_BY_DEPARTMENT_CATEGORY = _build_aggregate_sql(
    f"department_name, resource_category, {_QUANTITY} AS total_usage",
    _DEPARTMENT,
    _RESOURCE,
)
MEAN_USAGE_BY_TYPES = _build_aggregate_sql(
    "student_type, resource_type, avg(quantity) AS avg_usage", _STUDENT, _RESOURCE
)

FACTS_BY_YEAR = _build_aggregate_sql("year, count(*) AS total_usage", _DATE)
FACTS_BY_MONTH = _build_aggregate_sql(
    "year, month_name, count(*) AS total_usage", _DATE
)
FACTS_BY_DAY = _build_aggregate_sql("full_date, count(*) AS total_usage", _DATE)
QUANTITY_BY_MONTH = _build_aggregate_sql(
    f"year, month_name, {_QUANTITY} AS total_quantity", _DATE
)
QUANTITY_BY_YEAR = _build_aggregate_sql(f"year, {_QUANTITY} AS total_quantity", _DATE)
_DIGITAL = f"{_DATE} {_RESOURCE} WHERE resource_category = 'Digital'"
DIGITAL_BY_DAY = _build_aggregate_sql(
    f"full_date, {_QUANTITY} AS digital_usage", _DIGITAL
)
DIGITAL_BY_MONTH_OF_2024 = _build_aggregate_sql(
    f"month_name, {_QUANTITY} AS total_usage", _DIGITAL, "AND year = 2024"
)

USAGE_CUBE = f"""
SELECT grouping(year, department_name, resource_type)::INT AS level, year, department_name, resource_type,
       count(*) AS facts, {_QUANTITY} AS total_quantity, sum(duration_minutes)::BIGINT AS total_minutes,
       count(DISTINCT student_key) AS students
FROM {_FACTS} {_DATE} {_DEPARTMENT} LEFT {_RESOURCE}
GROUP BY CUBE (year, department_name, resource_type) HAVING count(*) > 0
"""


def _build_pivot_sql(row_attr: str, col_attr: str, *joins: str) -> str:
    not_null_filter = f"WHERE {row_attr} IS NOT NULL AND {col_attr} IS NOT NULL"
    return f"""
    WITH sums AS ({_build_aggregate_sql(f"{row_attr}, {col_attr}, {_QUANTITY} AS total", *joins, not_null_filter)}),
         grid AS (SELECT DISTINCT {row_attr}, unnest((SELECT list(DISTINCT {col_attr}) FROM sums)) AS {col_attr} FROM sums)
    SELECT {row_attr}, {col_attr}, coalesce(total, 0) AS total_quantity FROM grid LEFT JOIN sums USING ({row_attr}, {col_attr})
    """


RESOURCE_BY_YEAR = _build_pivot_sql("resource_type", "year", _DATE, _RESOURCE)
DEPARTMENT_BY_RESOURCE = _build_pivot_sql(
    "department_name", "resource_type", _DEPARTMENT, _RESOURCE
)
STUDENT_BY_CATEGORY = _build_pivot_sql(
    "student_type", "resource_category", _STUDENT, _RESOURCE
)
MONTH_BY_DEPARTMENT = _build_pivot_sql(
    "month_name", "department_name", _DATE, _DEPARTMENT
)

PIVOT_SUMMARIES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS view_name, count(DISTINCT down) AS row_count, count(DISTINCT across) AS column_count,
           count(*) FILTER (cell = 0) AS zero_cells, coalesce(sum(cell), 0)::BIGINT AS grand_total,
           max(cell) AS largest_cell
    FROM ({pivot_sql}) AS cells (down, across, cell)
    """
    for name, pivot_sql in {
        "resource_by_year": RESOURCE_BY_YEAR,
        "department_by_resource": DEPARTMENT_BY_RESOURCE,
        "student_by_category": STUDENT_BY_CATEGORY,
        "month_by_department": MONTH_BY_DEPARTMENT,
    }.items()
)

REPORT_METRICS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS report, {first_label}::VARCHAR AS label_1, {second_label}::VARCHAR AS label_2,
           '{measure}' AS measure, {measure}::DOUBLE AS amount
    FROM ({report_sql})
    """
    for name, report_sql, first_label, second_label, *measures in [
        ("total_book_transactions", BOOK_COUNT, "NULL", "NULL", "total_books"),
        (
            "downloads_by_resource_type",
            DOWNLOADS_BY_TYPE,
            "resource_type",
            "NULL",
            "total_downloads",
        ),
        (
            "avg_duration_by_room",
            MEAN_DURATION_BY_ROOM,
            "room_number",
            "NULL",
            "avg_duration",
        ),
        (
            "monthly_download_extremes",
            DOWNLOAD_EXTREMES,
            "month_name",
            "NULL",
            "max_usage",
            "min_usage",
        ),
        (
            "usage_by_department",
            USAGE_BY_DEPARTMENT,
            "department_name",
            "NULL",
            "total_usage",
        ),
        ("ebook_monthly_trend", EBOOK_TREND, "year", "month_name", "monthly_downloads"),
        ("top_students", TOP_STUDENTS, "student_id", "student_type", "total_usage"),
        (
            "rank_departments",
            DEPARTMENT_RANKS,
            "department_name",
            "NULL",
            "digital_usage",
            "rank",
        ),
        (
            "room_vs_digital_usage",
            ROOM_VS_DIGITAL,
            "NULL",
            "NULL",
            "total_room_usage",
            "total_digital_usage",
        ),
        (
            "usage_by_department_category",
            USAGE_BY_DEPARTMENT_CATEGORY,
            "department_name",
            "resource_category",
            "total_usage",
        ),
        (
            "avg_usage_by_student_resource",
            MEAN_USAGE_BY_TYPES,
            "student_type",
            "resource_type",
            "avg_usage",
        ),
    ]
    for measure in measures
)

_OLAP_ROWS = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS view_name, * EXCLUDE ({measure}), {measure} AS total FROM ({view_sql})"
    for name, view_sql, measure in [
        ("drilldown_year", FACTS_BY_YEAR, "total_usage"),
        ("drilldown_month", FACTS_BY_MONTH, "total_usage"),
        ("drilldown_day", FACTS_BY_DAY, "total_usage"),
        ("rollup_month", QUANTITY_BY_MONTH, "total_quantity"),
        ("rollup_year", QUANTITY_BY_YEAR, "total_quantity"),
        ("slice", DIGITAL_BY_DAY, "digital_usage"),
        ("dice", DIGITAL_BY_MONTH_OF_2024, "total_usage"),
    ]
)
OLAP_TOTALS = (
    f"SELECT view_name, year, month_name, full_date, total FROM ({_OLAP_ROWS})"
)

HEADLINE_METRICS = f"""
SELECT count(*) FILTER (purpose = 'Book Transaction') AS total_books, coalesce({_DOWNLOADS}, 0) AS total_digital,
       count(room_key) AS total_room_bookings, coalesce({_QUANTITY}, 0) AS total_usage
FROM {_FACTS}
"""
_DAILY_COLUMNS = f"full_date, {_QUANTITY} AS total_usage, {_DOWNLOADS} AS digital_usage, count(room_key) AS room_bookings"
DAILY_METRICS = _build_aggregate_sql(_DAILY_COLUMNS, _DATE)
DAILY_METRICS_WITH_CHANGE = f"""
SELECT {_DAILY_COLUMNS},
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS change
FROM (SELECT *, load_id = max(load_id) OVER () AS is_new FROM {_FACTS}) {_DATE}
GROUP BY full_date
"""
