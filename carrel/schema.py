"""Table names and schemas for the source feeds and the star schema."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
LOCAL_TIME = TimestampNTZType()


@dataclass(frozen=True)
class Table:
    """A table name and the schema used to read and write it.

    If ``filed_by`` names a yyyyMMdd column, the table is partitioned by year and sorted by that column on write.
    """

    name: str
    schema: StructType
    filed_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def null(self, column: str) -> Column:
        """Return a null literal with the name and type of ``column``."""
        return (
            F.lit(None).cast(self.schema[column].dataType.simpleString()).alias(column)
        )

    def project(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of ``df`` to match this schema, filling missing columns with nulls."""
        source_types = {field.name: field.dataType for field in df.schema}

        def conform_column(field: StructField) -> Column | str:
            if field.name not in source_types:
                return self.null(field.name)
            return (
                field.name
                if source_types[field.name] == field.dataType
                else F.col(field.name).cast(field.dataType)
            )

        return df.select(*map(conform_column, self.schema))

    def match(self, source_columns: Iterable[str]) -> dict[str, str]:
        """Map this table's columns to matching source columns (e.g. ``StudentID``), ignoring case and underscores."""
        by_normalized_name = {
            _normalize_column_name(column): column for column in source_columns
        }
        return {
            name: by_normalized_name[_normalize_column_name(name)]
            for name in self.columns
            if _normalize_column_name(name) in by_normalized_name
        }

    def adopt(self, df: DataFrame) -> DataFrame:
        """Select the columns of ``df`` found by ``match``, renamed and cast to this table's schema."""
        matched = self.match(df.columns).items()
        return df.select(
            *(
                df[source].cast(self.schema[name].dataType).alias(name)
                for name, source in matched
            )
        )


def _normalize_column_name(column: str) -> str:
    return column.replace("_", "").lower()


def define_table(
    name: str, /, filed_by: str | None = None, **columns: DataType
) -> Table:
    """Define a table with nullable columns in the given order."""
    return Table(
        name,
        StructType([StructField(column, dtype) for column, dtype in columns.items()]),
        filed_by,
    )


LOANS = define_table(
    "book_transactions",
    transaction_id=LONG,
    student_id=TEXT,
    book_isbn=TEXT,
    checkout_date=TEXT,
    return_date=TEXT,
    department=TEXT,
    book_category=TEXT,
    recorded_at=LOCAL_TIME,
)
SESSIONS = define_table(
    "digital_usage",
    usage_date=TEXT,
    user_type=TEXT,
    resource_type=TEXT,
    faculty=TEXT,
    download_count=TEXT,
    duration_minutes=TEXT,
    recorded_at=LOCAL_TIME,
)
BOOKINGS = define_table(
    "room_bookings",
    booking_id=LONG,
    room_number=TEXT,
    booking_date=TEXT,
    time_slot=TEXT,
    student_id=TEXT,
    duration_hours=TEXT,
    purpose=TEXT,
    recorded_at=LOCAL_TIME,
)
SESSION_LINES = define_table(
    "digital_usage_lines", file_name=TEXT, line_no=LONG, line_text=TEXT
)
BOOKING_LINES = define_table(
    "room_booking_lines", file_name=TEXT, line_no=LONG, line_text=TEXT
)

FACTS = define_table(
    "fact_library_usage",
    filed_by="date_key",
    date_key=LONG,
    student_key=LONG,
    department_key=LONG,
    resource_key=LONG,
    room_key=TEXT,
    time_slot_key=INT,
    duration_minutes=LONG,
    quantity=LONG,
    purpose=TEXT,
    load_id=LONG,
)
DATES = define_table(
    "dim_date",
    date_key=LONG,
    full_date=DATE,
    day_of_week=TEXT,
    day_of_month=INT,
    day_of_year=INT,
    week_of_year=INT,
    month=INT,
    month_name=TEXT,
    quarter=INT,
    year=INT,
    is_weekend=INT,
    is_holiday=INT,
)
STUDENTS = define_table(
    "dim_student",
    student_key=LONG,
    student_id=TEXT,
    student_type=TEXT,
    enrollment_date=DATE,
    is_active=INT,
)
DEPARTMENTS = define_table("dim_department", department_id=LONG, department_name=TEXT)
RESOURCES = define_table(
    "dim_resource",
    resource_key=LONG,
    resource_id=TEXT,
    resource_name=TEXT,
    resource_type=TEXT,
    resource_category=TEXT,
    author=TEXT,
    publisher=TEXT,
    publication_year=INT,
)
ROOMS = define_table(
    "dim_room",
    room_key=TEXT,
    room_number=TEXT,
    room_description=TEXT,
    capacity=INT,
    is_active=INT,
)
TIME_SLOTS = define_table(
    "dim_time_slot",
    time_slot_key=INT,
    slot_name=TEXT,
    day_part=TEXT,
    start_hour=INT,
    end_hour=INT,
)

QUARANTINED_ROWS = define_table(
    "quarantined_rows",
    load_id=LONG,
    feed=TEXT,
    source_id=LONG,
    recorded_at=LOCAL_TIME,
    date_key=LONG,
    reason=TEXT,
    raw_record=TEXT,
)
QUARANTINED_LINES = define_table(
    "quarantined_lines",
    feed=TEXT,
    file_name=TEXT,
    line_no=LONG,
    line_text=TEXT,
    reason=TEXT,
)
LOAD_AUDIT = define_table(
    "load_audit", load_id=LONG, subject=TEXT, metric=TEXT, row_count=LONG
)

FACT_TYPE_FLAGS = ("is_loan", "is_session", "is_booking")
_DAILY_KEYS = ("load_id", "date_key", "department_key", "resource_key")
DAILY_GRAIN = (*_DAILY_KEYS, *FACT_TYPE_FLAGS)
DAILY_TOTALS = define_table(
    "daily_totals",
    **dict.fromkeys(_DAILY_KEYS, LONG),
    **dict.fromkeys(FACT_TYPE_FLAGS, BOOLEAN),
    **dict.fromkeys(
        ("facts", "quantity", "minutes", "min_quantity", "max_quantity"), LONG
    ),
)

# Business columns of the fact table, excluding load metadata.
FACT_COLUMNS = [column for column in FACTS.columns if column != "load_id"]


@dataclass(frozen=True)
class Dimension:
    """A dimension table with its primary key, foreign key in the fact table, and natural key from the feeds."""

    table: Table
    key: str
    fact_key: str
    natural_key: str


DIMENSIONS = (
    Dimension(DATES, "date_key", "date_key", "full_date"),
    Dimension(DEPARTMENTS, "department_id", "department_key", "department_name"),
    Dimension(RESOURCES, "resource_key", "resource_key", "resource_id"),
    Dimension(STUDENTS, "student_key", "student_key", "student_id"),
    Dimension(ROOMS, "room_key", "room_key", "room_key"),
)
STAR_TABLES = (FACTS, *(dimension.table for dimension in DIMENSIONS))
# The time slot dimension is optional and exists only if a load enabled it.
ALL_DIMENSIONS = (
    Dimension(TIME_SLOTS, "time_slot_key", "time_slot_key", "slot_name"),
    *DIMENSIONS,
)


def get_dimension_for_table(table: Table) -> Dimension:
    return next(dimension for dimension in ALL_DIMENSIONS if dimension.table is table)


def get_dimension_for_attribute(attribute: str) -> Dimension:
    """Return the first dimension that has ``attribute`` as a column other than its primary key."""
    for dimension in ALL_DIMENSIONS:
        if attribute in dimension.table.columns and attribute != dimension.key:
            return dimension
    raise ValueError(f"No dimension has the attribute {attribute!r}")
