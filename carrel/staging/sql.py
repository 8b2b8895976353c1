"""DuckDB reference queries for the staging jobs. Tests compare each job's output with its query's result."""

from carrel.functions.sql import number, trim_whitespace, whole


def _with_headers_sql(table: str) -> str:
    return f"""
    SELECT *, first(line_text) OVER in_file AS header, row_number() OVER in_file = 1 AS is_header,
           NOT is_header AND {trim_whitespace("line_text")} <> '' AS is_data
    FROM {table} WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
    """


_SESSION_LINES = f"""
SELECT file_name, len(string_split(header, ';')) AS width,
       [trim({trim_whitespace("cell")}, '"')
        FOR cell IN string_split(regexp_replace({trim_whitespace("line_text")}, '"+', '"', 'g'), ';')] AS cell_list
FROM ({_with_headers_sql("digital_usage_lines")}) WHERE is_data
"""

SESSION_CELLS = f"""
SELECT file_name, list_reduce(cell_list, lambda a, b: a || ';' || b) AS cells, len(cell_list)::INT AS cell_count,
       CASE sign(cell_count - width) WHEN 0 THEN 'ok' WHEN 1 THEN 'long' ELSE 'short' END AS status
FROM ({_SESSION_LINES})
"""

SESSION_HEADERS = f"""
WITH names AS (
    SELECT file_name, generate_subscripts(cells, 1)::INT AS position, {trim_whitespace("unnest(cells)")} AS name
    FROM (SELECT file_name, string_split(replace(header, '"', ''), ';') AS cells
          FROM ({_with_headers_sql("digital_usage_lines")}) WHERE is_header)
), unique_names AS (
    SELECT file_name, position, row_number() OVER (PARTITION BY file_name, name ORDER BY position) - 1 AS repeats,
           if(repeats = 0, name, name || '_' || repeats) AS column_name, lower(column_name) AS low
    FROM names
), dated AS (
    SELECT *, position IS NOT DISTINCT FROM min(position) FILTER (contains(low, 'date')) OVER own AS is_date
    FROM unique_names WINDOW own AS (PARTITION BY file_name)
), mapped AS (
    SELECT file_name, position, column_name, CASE
        WHEN is_date THEN 'Date'
        WHEN contains(low, 'resourcetype_1')
          OR position = min(position) FILTER (contains(low, 'resource') AND NOT is_date) OVER own THEN 'ResourceType'
        WHEN regexp_matches(low, 'download|count') THEN 'DownloadCount'
        WHEN regexp_matches(low, 'duration|minute') THEN 'Duration_Minutes' END AS standard_name
    FROM dated WINDOW own AS (PARTITION BY file_name)
)
SELECT *, standard_name IS NOT NULL AND position = max(position) OVER (PARTITION BY file_name, standard_name) AS is_used
FROM mapped
"""


def _session_cell_sql(standard_name: str, default: str) -> str:
    return f"if(positions['{standard_name}'] IS NULL, '{default}', cell_list[positions['{standard_name}']])"


STAGED_SESSIONS = f"""
WITH lines AS ({_SESSION_LINES}), layouts AS (
    SELECT file_name, map_from_entries(list((standard_name, position))) AS positions
    FROM ({SESSION_HEADERS}) WHERE is_used GROUP BY file_name
)
SELECT file_name, {_session_cell_sql("Date", "2024-01-01")} AS usage_date,
       {_session_cell_sql("ResourceType", "E-Book")} AS resource_type,
       {whole(number(_session_cell_sql("DownloadCount", "1")))} AS download_count,
       {whole(number(_session_cell_sql("Duration_Minutes", "30")))} AS duration_minutes
FROM lines LEFT JOIN layouts USING (file_name) WHERE len(cell_list) <= width
UNION ALL
SELECT DISTINCT file_name, '2024-01-01', 'E-Book', 0, 0 FROM digital_usage_lines ANTI JOIN lines USING (file_name)
"""


def _split_csv_sql(line_column: str) -> str:
    """Build SQL that splits on unquoted commas, first replacing them with newlines, which no line contains."""
    segments = f"""[if(i % 2 = 1, replace(piece, ',', chr(10)), piece) FOR piece, i IN string_split({line_column}, '"')]"""
    cells = f"""string_split(list_reduce({segments}, lambda a, b: a || '"' || b), chr(10))"""
    return f"""[if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell) FOR cell IN {cells}]"""


def _booking_cell_sql(name: str, default: str = "'NULL'") -> str:
    cell = f"coalesce(cells[list_position(names, '{name}')], '')"
    is_missing = (
        f"{cell} IN ('', 'NULL', 'null', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'None')"
    )
    return f"(CASE WHEN NOT list_contains(names, '{name}') THEN {default} WHEN {is_missing} THEN 'NULL' ELSE {cell} END)"


STAGED_BOOKINGS = f"""
SELECT file_name, {_booking_cell_sql("RoomNumber", "'R-UNKNOWN'")} AS room_number,
       {_booking_cell_sql("BookingDate")} AS booking_date, {_booking_cell_sql("StudentID")} AS student_id,
       coalesce({number(_booking_cell_sql("DurationHours", _booking_cell_sql("Duration", "'1.0'")))}, 0) AS duration_hours,
       {_booking_cell_sql("Purpose", "'Study'")} AS purpose
FROM (SELECT *, {_split_csv_sql("header")} AS names, {_split_csv_sql("line_text")} AS cells
      FROM ({_with_headers_sql("room_booking_lines")}) WHERE is_data)
WHERE len(string_split(line_text, '"')) % 2 = 1 AND len(cells) <= len(names) AND NOT isinf(duration_hours)
"""
