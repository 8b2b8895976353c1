"""Stage the booking exports: comma-separated, optionally quoted, one record per line.

Spark's CSV reader applies one header to all files and cannot distinguish a missing column from a missing value,
so lines are parsed here using built-in expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel import rules
from carrel.functions.numbers import is_infinite, parse_number
from carrel.operators.joins import materialize_if_large
from carrel.schema import DOUBLE, TEXT, define_table
from carrel.sources.text_files import TextFiles
from carrel.staging import exports

STAGED_BOOKINGS = define_table(
    "staged_bookings",
    file_name=TEXT,
    room_number=TEXT,
    booking_date=TEXT,
    student_id=TEXT,
    duration_hours=DOUBLE,
    purpose=TEXT,
)

# Source column names for each field, matched exactly and listed in priority order.
SOURCE_COLUMNS = {
    "room_number": ("RoomNumber",),
    "booking_date": ("BookingDate",),
    "student_id": ("StudentID",),
    "duration_hours": ("DurationHours", "Duration"),
    "purpose": ("Purpose",),
}

# Values treated as missing, whether or not they are quoted.
MISSING_MARKERS = ("", "NULL", "null", "NA", "N/A", "n/a", "NaN", "nan", "None")

UNBALANCED_QUOTES = "unbalanced_quotes"

# Matches a comma and the following cell. Possessive quantifiers prevent a stack overflow on long cells.
_CELL_PATTERN = r',((?:"[^"]*+")*+[^,]*+)'


def _split_csv_line(line_column: str) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), line_column), F.lit(_CELL_PATTERN), 1
    )


def _unquote(cell: Column) -> Column:
    inner = F.substring(cell, 2, F.length(cell) - 2)
    is_quoted = cell.startswith('"') & cell.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)


def _parse_header_layouts(files: TextFiles) -> DataFrame:
    def find_position(field: str) -> Column:
        positions = (
            F.nullif(F.array_position("names", name), F.lit(0))
            for name in SOURCE_COLUMNS[field]
        )
        return F.coalesce(*positions).cast("int").alias(exports.position_column(field))

    headers_df = files.headers.withColumn(
        "names", F.transform(_split_csv_line("header"), _unquote)
    )
    return headers_df.select(
        "file_name",
        "header_no",
        F.size("names").alias("width"),
        *map(find_position, SOURCE_COLUMNS)
    )


def _extract_field(field: str) -> Column:
    cell = F.col(field)
    value = F.when(~cell.isin(*MISSING_MARKERS), cell).otherwise(rules.MISSING_TEXT)
    return exports.unless_absent(
        field, value, rules.BOOKING_COLUMN_DEFAULTS.get(field, rules.MISSING_TEXT)
    )


def stage_bookings(files: TextFiles) -> DataFrame:
    """Parse each data line into a row, using ``NULL`` for missing values. Rejected lines have a ``reason``."""
    quote_count = F.octet_length("line_text") - F.octet_length(
        F.replace("line_text", F.lit('"'))
    )
    reason = (
        F.when(quote_count % 2 == 1, UNBALANCED_QUOTES)
        .when(F.size("cells") > F.col("width"), exports.SURPLUS_CELLS)
        .when(is_infinite(F.col("duration_hours")), rules.BAD_HOURS)
    )
    parsed_df = (
        exports.data_lines(
            files.lines, materialize_if_large(_parse_header_layouts(files))
        )
        .withColumn("cells", _split_csv_line("line_text"))
        .withColumns(
            {field: _unquote(exports.raw_cell(field)) for field in SOURCE_COLUMNS}
        )
        .withColumns({field: _extract_field(field) for field in SOURCE_COLUMNS})
        .withColumn(
            "duration_hours", F.coalesce(parse_number("duration_hours"), F.lit(0.0))
        )
        .withColumn("reason", reason)
    )
    return exports.with_hidden_files(
        exports.staged_or_rejected(parsed_df, rules.ROOM, SOURCE_COLUMNS),
        files,
        rules.ROOM,
    )
