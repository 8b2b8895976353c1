"""Categorical regression with coefficients stored as DataFrames, to support high-cardinality features like student id.

A prediction is an intercept plus one effect per feature, on the scale of a link function. Effects are fitted
sequentially, each with a single aggregation of the residuals left by the preceding features.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.functions.text import trimmed
from carrel.operators.joins import JoinKey, lookup
from carrel.sources.scratch import materialize


class LinkFunction(NamedTuple):
    """A link function and its inverse, defining the scale on which effects are additive."""

    to_scale: Callable[[Column], Column]
    from_scale: Callable[[Column], Column]


IDENTITY = LinkFunction(lambda mean: mean, lambda linear_predictor: linear_predictor)
LOG = LinkFunction(F.log, F.exp)
LOGIT = LinkFunction(
    lambda prob: F.log(prob / (1 - prob)), lambda log_odds: 1 / (1 + F.exp(-log_odds))
)


def normalize_category(text: Column | str) -> Column:
    """Trim and lowercase a categorical feature. Missing values form their own category, the empty string."""
    return F.coalesce(F.lower(trimmed(text)), F.lit(""))


@dataclass
class EffectsModel:
    """An additive model. ``effects`` maps each feature to a DataFrame of its values and their ``effect``."""

    link: LinkFunction
    base_level: float
    effects: dict[str, DataFrame] = field(default_factory=dict)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Null or unseen feature values contribute no effect."""
        scored_df = df.withColumn("level", F.lit(self.base_level))
        for feature, effects_df in self.effects.items():
            linear_predictor = F.col("level") + F.coalesce("effect", F.lit(0.0))
            scored_df = (
                lookup(scored_df, effects_df, JoinKey(df, feature))
                .withColumn("level", linear_predictor)
                .drop("effect")
            )
        return scored_df.withColumn(
            "prediction", self.link.from_scale(F.col("level"))
        ).drop("level")


def fit_effects(
    df: DataFrame,
    features: Sequence[str],
    link: LinkFunction,
    prior: float,
    shrinkage: float,
) -> EffectsModel:
    """Fit a model to aggregated rows, where ``cases`` is the observation count and ``outcome`` the sum of outcomes.

    ``prior`` is the prediction when there is no data. Each feature value is smoothed with ``shrinkage``
    pseudo-observations at the expected outcome, which prevents rare values from getting large effects.
    """
    mean = (F.coalesce(F.sum("outcome"), F.lit(0)) + prior) / (
        F.coalesce(F.sum("cases"), F.lit(0)) + 1
    )
    model = EffectsModel(link, df.agg(link.to_scale(mean)).first()[0])
    expected = F.sum(F.col("prediction") * F.col("cases")) / F.sum("cases")
    observed = (F.sum("outcome") + shrinkage * expected) / (F.sum("cases") + shrinkage)
    effect = (link.to_scale(observed) - link.to_scale(expected)).alias("effect")
    for feature in features:
        model.effects[feature] = materialize(
            model.predict(df).groupBy(feature).agg(effect)
        )
    return model
