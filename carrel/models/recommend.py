"""Recommend titles that are popular in a student's department and that the student has not borrowed.

A title's score for a student is its borrower count in the student's primary department, plus a fraction below 1
that increases with its overall borrower count. Each department therefore has one ranked list, with the library-wide
list as a fallback. For a student who has borrowed k titles, the top n new titles are within the first k + n positions
of a list, so the cost of an exact result scales with the number of loans rather than students times titles.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrel.analytics.circulation import (
    filter_attributable_loans,
    get_student_title_pairs,
)
from carrel.concurrency import run_concurrently
from carrel.models.effects import normalize_category
from carrel.operators.joins import lookup, materialize_if_large
from carrel.operators.numbering import add_row_numbers
from carrel.sources.scratch import materialize

# Normalized department names are lowercase, so none can collide with this name.
_LIBRARY_WIDE = "ALL"
# A shared account may need millions of candidate positions, so they are looked up in chunks of this size.
_PLACES_PER_STRETCH = 1_000


def _get_primary_departments(loans: DataFrame) -> DataFrame:
    loan_counts_df = (
        filter_attributable_loans(loans).groupBy("student_id", "department").count()
    )
    primary_department = F.max(F.struct("count", "department"))["department"]
    return loan_counts_df.groupBy("student_id").agg(
        normalize_category(primary_department).alias("list_name")
    )


def _build_ranked_title_lists(
    borrowed_df: DataFrame, departments_df: DataFrame
) -> DataFrame:
    """Build all title lists, each sorted by descending score, with a consecutive ``position`` across lists."""
    borrower_count = F.count("*")
    overall_scores_df = borrowed_df.groupBy("book_isbn").agg(
        (borrower_count / (borrower_count + 1)).alias("score")
    )
    counts_df = (
        lookup(borrowed_df, departments_df, "student_id", "inner")
        .groupBy("list_name", "book_isbn")
        .count()
    )
    department_scores_df = counts_df.join(overall_scores_df, "book_isbn").withColumn(
        "score", F.col("count") + F.col("score")
    )
    lists_df = department_scores_df.drop("count").unionByName(
        overall_scores_df.withColumn("list_name", F.lit(_LIBRARY_WIDE))
    )
    return materialize(
        add_row_numbers(
            lists_df, ["list_name", F.desc("score"), "book_isbn"], "position"
        ).rows
    )


def _get_candidate_positions(depths_df: DataFrame, lists_df: DataFrame) -> DataFrame:
    """Return the top ``depth`` positions of each student's list, and of the library-wide list if that is too short."""
    list_range = F.struct(F.min("position").alias("first"), F.count("*").alias("size"))
    ranges_df = materialize_if_large(
        lists_df.groupBy("list_name").agg(list_range.alias("own"))
    )
    library_wide_range = (
        ranges_df.where(F.col("list_name") == _LIBRARY_WIDE).select("own").scalar()
    )
    candidate_ranges = F.array_compact(
        F.array("own", F.when(F.col("own.size") < F.col("depth"), F.col("fallback")))
    )
    last_position = F.col("first") + F.least("size", "depth") - 1
    chunks_df = (
        lookup(depths_df, ranges_df, "list_name", "inner")
        .withColumn("fallback", library_wide_range)
        .select("student_id", "depth", F.inline(candidate_ranges))
        .withColumn("last", last_position)
        .select(
            "student_id",
            "last",
            F.explode(F.sequence("first", "last", F.lit(_PLACES_PER_STRETCH))).alias(
                "first"
            ),
        )
        .repartition("student_id", "first")
    )
    positions = F.sequence(
        "first", F.least("last", F.col("first") + _PLACES_PER_STRETCH - 1)
    )
    return chunks_df.select("student_id", F.explode(positions).alias("position"))


def recommend_titles(loans: DataFrame, count: int = 10) -> DataFrame:
    """Return up to ``count`` top-scoring titles that each student in ``loans`` has not yet borrowed."""
    borrowed_df, departments_df = run_concurrently(
        loans.sparkSession,
        lambda: materialize(get_student_title_pairs(loans)),
        lambda: materialize(_get_primary_departments(loans)),
    )
    lists_df = _build_ranked_title_lists(borrowed_df, departments_df)
    depths_df = (
        borrowed_df.groupBy("student_id")
        .agg((F.count("*") + count).alias("depth"))
        .join(departments_df, "student_id")
    )
    rank_window = Window.partitionBy("student_id").orderBy(F.desc("score"), "book_isbn")
    return (
        lookup(
            _get_candidate_positions(depths_df, lists_df),
            lists_df.drop("list_name"),
            "position",
            "inner",
        )
        .groupBy("student_id", "book_isbn")
        .agg(F.max("score").alias("score"))
        .join(borrowed_df, ["student_id", "book_isbn"], "left_anti")
        .select(
            "student_id",
            F.row_number().over(rank_window).alias("place"),
            "book_isbn",
            "score",
        )
        .where(F.col("place") <= count)
    )
