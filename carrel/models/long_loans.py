"""Predict at checkout whether a loan will exceed ``LONG_LOAN_DAYS``."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.analytics.circulation import get_loan_periods
from carrel.models.effects import LOGIT, normalize_category, fit_effects
from carrel.sources.scratch import materialize

LONG_LOAN_DAYS = 28

# Book category determines the loan period, vacations extend it, and some borrowers habitually keep books longer.
_FEATURES = ("book_category", "month", "student_id")
_SHRINKAGE_LOANS = 3.0


def score_long_loans(loans_df: DataFrame, cutoff: date) -> DataFrame:
    """Predict the long-loan ``probability`` for each loan that starts on or after ``cutoff``.

    The model is trained on completed loans that started before the cutoff. ``is_long`` is the actual outcome, null
    while the loan is open; it is not used in the prediction.
    """
    # The model only needs to distinguish values, so hash the strings to avoid a sort-based aggregation.
    string_features = {
        "student_id": F.col("student_id"),
        "book_category": normalize_category("book_category"),
    }
    feature_aggs = (
        F.min(F.when(F.isnotnull(name), F.xxhash64(column))).alias(name)
        for name, column in string_features.items()
    )
    examples_df = materialize(
        get_loan_periods(loans_df, *feature_aggs).select(
            "transaction_id",
            "start",
            *string_features,
            F.month("start").alias("month"),
            (F.datediff("end", "start") > LONG_LOAN_DAYS).alias("is_long"),
        )
    )
    is_past = F.col("start") < cutoff
    completed_df = examples_df.where(is_past & F.col("is_long").isNotNull())
    training_df = completed_df.withColumns(
        {"outcome": F.col("is_long").cast("int"), "cases": F.lit(1)}
    )
    model = fit_effects(
        training_df, _FEATURES, LOGIT, prior=0.5, shrinkage=_SHRINKAGE_LOANS
    )
    scored_df = model.predict(examples_df.where(~is_past))
    return scored_df.select(
        "transaction_id", "is_long", F.col("prediction").alias("probability")
    )
