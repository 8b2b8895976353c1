"""Data profiling for the feeds' string columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.feeds import Delivery
from carrel.functions.text import is_blank, trimmed
from carrel.operators.frames import union_all
from carrel.schema import LONG, TEXT, define_table
from carrel.sources.literals import create_literal_df

# Sentinel strings for missing values, matched after trimming and upper-casing.
MISSING_MARKERS = ("NULL", "UNKNOWN", "NAN")

_VALUE_COUNTS = define_table(
    "value_counts", feed=TEXT, column_name=TEXT, value=TEXT, count=LONG
)


def _get_string_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def _count_values(df: DataFrame) -> DataFrame:
    return (
        df.unpivot([], _get_string_columns(df), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )


def profile_delivery(delivery: Delivery) -> DataFrame:
    """Compute missing and distinct counts, maximum length and most frequent value for every string column.

    Each feed is scanned once. All metrics are exact and derived from per-value counts.
    """
    value, count = F.col("value"), F.col("count")
    count_conditions = {
        "row_count": F.lit(True),
        "null_count": value.isNull(),
        "blank_count": is_blank(value),
        "marker_count": F.upper(trimmed(value)).isin(*MISSING_MARKERS),
    }
    value_counts = union_all(
        _count_values(df).withColumn("feed", F.lit(feed.name)) for feed, df in delivery
    )
    # Add a zero-count null row per column so that an empty feed's columns still appear in the profile.
    placeholder_rows = (
        {"feed": feed.name, "column_name": name, "count": 0}
        for feed, df in delivery
        for name in _get_string_columns(df)
    )
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rarity"), value))
    )
    return (
        value_counts.unionByName(
            create_literal_df(
                value_counts.sparkSession, _VALUE_COUNTS, placeholder_rows
            )
        )
        .groupBy("feed", "column_name")
        .agg(
            *(
                F.sum(F.when(condition, count).otherwise(0)).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["rarity"]).alias("top_count"),
        )
    )
