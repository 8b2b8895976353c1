"""Estimate missing session durations, which the load stores as 0 minutes."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.functions.dates import is_before
from carrel.functions.text import matches_fully
from carrel.models.effects import IDENTITY, normalize_category, fit_effects
from carrel.rules import SESSION_COLUMN_DEFAULTS
from carrel.sources.scratch import materialize

SESSION_FEATURES = ("user_type", "resource_type", "download_count")
_SHRINKAGE_SESSIONS = 2.0


def estimate_session_minutes(sessions: DataFrame, training_cutoff: date) -> DataFrame:
    """Return the session count, missing-duration count and estimated duration per ``SESSION_FEATURES`` group.

    The model is trained on sessions with a known duration recorded before ``training_cutoff``. It fits log
    minutes, so estimates are close to the median and robust to a few very long sessions.
    Sessions are scanned once; the model is fitted on the per-group aggregates.
    """
    raw_duration = F.col("duration_minutes")
    log_minutes = F.log(
        F.nullif(
            F.when(
                matches_fully(raw_duration, "[0-9]{1,4}"), raw_duration.try_cast("int")
            ),
            F.lit(0),
        )
    )
    training_target = F.when(
        is_before("recorded_at", training_cutoff), F.col("log_minutes")
    )
    features = {
        f"{feature}_category": normalize_category(feature)
        for feature in SESSION_FEATURES
    }
    group_stats = materialize(
        sessions.withColumn("log_minutes", log_minutes)
        .groupBy(*SESSION_FEATURES)
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(F.col("log_minutes").isNull()).alias("untimed"),
            F.count(training_target).alias("cases"),
            F.sum(training_target).alias("outcome"),
        )
        .withColumns(features)
    )
    prior = math.log(float(SESSION_COLUMN_DEFAULTS["duration_minutes"]))
    model = fit_effects(
        group_stats.where(F.col("cases") > 0),
        list(features),
        IDENTITY,
        prior,
        _SHRINKAGE_SESSIONS,
    )
    predictions = model.predict(group_stats)
    return predictions.select(
        *SESSION_FEATURES,
        "sessions",
        "untimed",
        F.exp("prediction").alias("estimated_minutes"),
    )
