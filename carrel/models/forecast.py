"""Forecast each department's daily usage from library-wide weekly and academic-term seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.analytics.trends import DAYS_IN_52_WEEKS
from carrel.functions.dates import to_date_key
from carrel.models.effects import LOG, fit_effects
from carrel.rules import FALLBACK_DATE
from carrel.schema import DATES
from carrel.sources.scratch import materialize
from carrel.warehouse import Warehouse

_SEASONAL_FEATURES = ("years_back", "weekday", "week", "is_holiday")
_SHRINKAGE_DAYS = 1.0


def _years_back(start: date) -> Column:
    """Return 0 for the forecast period and the 52 weeks before ``start``, 1 for the previous 52 weeks, and so on."""
    return F.greatest(
        F.floor((F.datediff(F.lit(start), "full_date") - 1) / DAYS_IN_52_WEEKS),
        F.lit(0),
    )


def _estimate_library_seasonality(
    history_df: DataFrame, calendar_df: DataFrame, start: date, end: date
) -> DataFrame:
    """Estimate a ``weight`` for each day up to ``end``: its expected usage relative to the last 52 weeks' total."""
    first_day_df = history_df.agg(F.min("full_date").alias("first_day"))
    days_df = materialize(
        first_day_df.select(
            F.explode(F.sequence("first_day", F.lit(end))).alias("full_date")
        )
        .join(
            history_df.groupBy("full_date").agg(F.sum("actual").alias("outcome")),
            "full_date",
            "left",
        )
        .join(
            calendar_df.groupBy("full_date").agg(
                F.max("is_holiday").alias("is_holiday")
            ),
            "full_date",
            "left",
        )
        .fillna(0)
        .withColumn("years_back", _years_back(start))
        .withColumns(
            {
                "weekday": F.weekday("full_date"),
                "week": F.weekofyear("full_date"),
                "cases": F.lit(1),
            }
        )
    )
    is_past = F.col("full_date") < start
    model = fit_effects(
        days_df.where(is_past),
        _SEASONAL_FEATURES,
        LOG,
        prior=1.0,
        shrinkage=_SHRINKAGE_DAYS,
    )
    predictions_df = materialize(model.predict(days_df))
    last_year_total = (
        predictions_df.where(is_past & (F.col("years_back") == 0))
        .agg(F.sum("prediction"))
        .scalar()
    )
    return predictions_df.select(
        "full_date", (F.col("prediction") / last_year_total).alias("weight")
    )


def forecast_usage(warehouse: Warehouse, start: date, end: date) -> DataFrame:
    """Return the ``forecast`` fact count for each department and day from ``start`` to ``end``.

    A department's level is its fact count over the last 52 weeks, distributed across days by library-wide weekday,
    week-of-year and holiday effects. Training uses only facts before ``start``, excluding those on the fallback
    date. ``actual`` is the day's fact count in the warehouse, so past periods can be backtested.
    """
    daily_df = materialize(
        warehouse.usage("department_name", "full_date")
        .where(
            (F.col("date_key") != to_date_key(FALLBACK_DATE))
            & (F.col("full_date") <= end)
        )
        .groupBy("department_name", "full_date")
        .agg(F.sum("facts").alias("actual"))
    )
    history_df = daily_df.where(F.col("full_date") < start)
    level = F.sum(F.when(_years_back(start) == 0, F.col("actual")).otherwise(0))
    return (
        history_df.groupBy("department_name")
        .agg(level.alias("level"))
        .withColumn("full_date", F.explode(F.sequence(F.lit(start), F.lit(end))))
        .join(
            _estimate_library_seasonality(
                history_df, warehouse.dimension(DATES), start, end
            ),
            "full_date",
        )
        .join(daily_df, ["department_name", "full_date"], "left")
        .select(
            "department_name",
            "full_date",
            "actual",
            (F.col("level") * F.col("weight")).alias("forecast"),
        )
        .fillna(0, "actual")
    )
