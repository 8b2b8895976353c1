"""Circulation analytics on the loan feed: loan periods, title popularity and co-borrowing."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrel.functions.dates import parse_date
from carrel.functions.members import is_valid_student_id
from carrel.operators.cooccurrence import find_frequent_pairs
from carrel.operators.pagerank import bipartite_pagerank
from carrel.operators.spans import count_boundaries, with_active_count
from carrel.rules import ISO_DATE_FORMAT
from carrel.sources.scratch import materialize


def get_loan_periods(loans: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per loan with its ``start``, ``end`` (null while open) and any ``extra_aggs``.

    A loan can span several input rows. Loans with no parseable start date, or that end before they start, are dropped.
    """
    start, end = (
        parse_date(column, [ISO_DATE_FORMAT])
        for column in ("checkout_date", "return_date")
    )
    periods = loans.groupBy("transaction_id").agg(
        F.min(start).alias("start"), F.max(end).alias("end"), *extra_aggs
    )
    return periods.where(F.col("start") <= F.coalesce("end", "start"))


def filter_attributable_loans(loans: DataFrame) -> DataFrame:
    """Keep loans with a valid student ID and a non-null ISBN."""
    return loans.where(
        is_valid_student_id(F.col("student_id")) & F.col("book_isbn").isNotNull()
    )


def get_student_title_pairs(loans: DataFrame) -> DataFrame:
    """Return the distinct (``student_id``, ``book_isbn``) pairs from attributable loans."""
    return filter_attributable_loans(loans).select("student_id", "book_isbn").distinct()


def count_outstanding_loans_by_day(loans: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count checkouts, returns and end-of-day outstanding loans for each calendar date.

    Loans are aggregated to daily counts before the running total to avoid exploding each loan into one row per day.
    """
    days = calendar.select(F.col("full_date").alias("moment"), "full_date").distinct()
    boundaries = (
        count_boundaries(get_loan_periods(loans), "start", "end")
        .join(days, "moment", "full")
        .fillna(0)
    )
    daily_counts = with_active_count(boundaries).dropna(subset="full_date")
    return daily_counts.select(
        "full_date",
        F.col("starts").alias("checked_out"),
        F.col("ends").alias("returned"),
        F.col("running").alias("outstanding"),
    )


def find_popular_titles(loans: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the titles that appear in at least ``min_share`` of the loan rows, with their row counts.

    A frequent-items sketch yields at most ``2 / min_share`` candidates with no false negatives. A second scan counts
    the candidates and collapses all other titles into one group, so the long tail is never shuffled.
    """
    titles = loans.select("book_isbn").where(F.col("book_isbn").isNotNull())
    # A single task merges the per-partition sketches, so their number should scale with cluster size, not data size.
    num_partitions = int(loans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent_items = (
        titles.coalesce(num_partitions)
        .freqItems(["book_isbn"], min_share / 2)
        .toDF("isbns")
    )
    candidates = frequent_items.select(F.explode("isbns").alias("candidate"))
    joined = titles.join(
        F.broadcast(candidates), F.col("book_isbn") == F.col("candidate"), "left"
    )
    counts = (
        joined.groupBy("candidate")
        .count()
        .withColumn("total", F.sum("count").over(Window.partitionBy()))
    )
    popular = counts.where(
        F.col("candidate").isNotNull() & (F.col("count") / F.col("total") >= min_share)
    )
    return popular.select(
        F.col("candidate").alias("book_isbn"), F.col("count").alias("loans")
    )


def find_co_borrowed_titles(
    loans: DataFrame, min_students: int = 5, min_share: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Find title pairs co-borrowed by at least ``min_students`` students and at least ``min_share`` of all borrowers.

    ``confidence`` is the fraction of the first title's borrowers who also borrowed the second. ``lift`` is the
    ratio of observed co-occurrence to that expected if the titles were independent.
    """
    student_titles = materialize(get_student_title_pairs(loans))
    num_students = student_titles.select("student_id").distinct().count()
    pairs = find_frequent_pairs(
        student_titles,
        min_shared=max(min_students, math.ceil(num_students * min_share)),
    )
    confidence = F.col("shared") / F.col("baskets_a")
    return pairs.select(
        F.col("item_a").alias("isbn_a"),
        F.col("item_b").alias("isbn_b"),
        F.col("shared").alias("students"),
        confidence.alias("confidence"),
        (
            F.col("shared")
            * float(num_students)
            / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
        ).alias("lift"),
    )


def compute_title_pagerank(
    loans: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each title's borrower count and PageRank in the bipartite student-title graph."""
    return bipartite_pagerank(get_student_title_pairs(loans), iterations, damping).toDF(
        "book_isbn", "borrowers", "score"
    )
