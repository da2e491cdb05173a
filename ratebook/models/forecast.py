"""Forecast rates from historical deliveries.

The log rate is modeled as a sum of effects, ordered from general to specific. Each effect is the
shrunken mean of the residuals from the preceding ones, so fitting takes one aggregation per
effect and unseen values contribute zero.
"""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    ln,
    trim,
    upper,
    xxhash64,
)

from ratebook.frames import row_count
from ratebook.functions.dates import time_literal
from ratebook.functions.names import feed_folder
from ratebook.models.price_levels import GROUP, log_rate_observations
from ratebook.operators.offers import ITEM_KEY, PERCENTAGE_TYPE
from ratebook.scratch import materialize

RATE_KEY = ("feed_folder", *ITEM_KEY, GROUP)


@dataclass(frozen=True)
class Factor:
    """An effect's grouping keys, shrinkage (a pseudo-count of zero residuals) and residual clipping threshold."""

    keys: tuple[str, ...]
    shrinkage: float
    largest_residual: float = float("inf")

    @property
    def feature(self) -> Column:
        """A hash of the key columns, used as a cheap, non-null join key."""
        return xxhash64(*self.keys)


# Percentages and amounts are fitted separately. The code effect is fitted twice because the first,
# unclipped estimate is biased by placeholder rates and by the mix of providers billing the code.
FACTORS = (
    Factor(("is_percentage", "billing_class"), shrinkage=5),
    Factor(("is_percentage", "clean_code"), shrinkage=0.05),
    Factor(
        ("is_percentage", "feed_folder", "billing_class"),
        shrinkage=2,
        largest_residual=1.5,
    ),
    Factor(("is_percentage", GROUP), shrinkage=1, largest_residual=1),
    Factor(("is_percentage", "clean_code"), shrinkage=1, largest_residual=0.7),
    Factor(RATE_KEY, shrinkage=0.1, largest_residual=0.7),
)


@dataclass(frozen=True)
class RateModel:
    """An additive log-rate model with an intercept and one effects table per factor."""

    intercept: float
    effects: tuple[tuple[Factor, DataFrame], ...] = ()

    @classmethod
    def fit(
        cls, levels: DataFrame, factors: tuple[Factor, ...] = FACTORS
    ) -> "RateModel":
        """Fit the model to `log_levels` output. Rate keys are weighted equally, regardless of delivery count."""
        model = cls(levels.agg(avg("log_level")).first()[0] or 0.0)
        for factor in factors:
            residual = col("log_level") - col("expected_log")
            clipped_residual = greatest(
                least(residual, lit(factor.largest_residual)),
                lit(-factor.largest_residual),
            )
            effect = (F.sum(clipped_residual) / (row_count() + factor.shrinkage)).alias(
                "effect"
            )
            effects_table = materialize(
                model.expect(levels)
                .groupBy(factor.feature.alias("feature"))
                .agg(effect)
            )
            model = replace(model, effects=(*model.effects, (factor, effects_table)))
        return model

    def expect(self, rates: DataFrame) -> DataFrame:
        """Add the predicted log rate as `expected_log`. Requires the RATE_KEY columns."""
        rates = rates.withColumns(
            {
                "is_percentage": col("negotiated_type").eqNullSafe(PERCENTAGE_TYPE),
                "clean_code": upper(trim("billing_code")),
                "expected_log": lit(self.intercept),
            }
        )
        for factor, effects_table in self.effects:
            rates = rates.join(effects_table, factor.feature == col("feature"), "left")
            rates = rates.withColumn(
                "expected_log", col("expected_log") + coalesce("effect", lit(0.0))
            )
            rates = rates.drop("feature", "effect")
        return rates


def log_levels(raw_rates: DataFrame) -> DataFrame:
    """Return the mean log rate (`log_level`) and number of `observations` per rate key."""
    grouped = log_rate_observations(
        raw_rates.withColumn("feed_folder", feed_folder())
    ).groupBy(*RATE_KEY)
    return grouped.agg(
        avg("log_rate").alias("log_level"), row_count().alias("observations")
    )


def forecast_rates(raw_rates: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on deliveries before `cutoff` and predict the rest. The result is empty without training data.

    Returns RATE_KEY with actual_rate, predicted_rate and baseline_rate. The baseline is the geometric
    mean of the code's historical rates, or of all historical rates for an unseen code.
    """
    is_before_cutoff = col("delivered_at") < time_literal(cutoff)
    train_levels = materialize(log_levels(raw_rates.filter(is_before_cutoff)))
    weighted_mean = F.sum(col("log_level") * col("observations")) / F.sum(
        "observations"
    )
    global_mean = train_levels.agg(weighted_mean).first()[0]
    code_levels = materialize(
        train_levels.groupBy("billing_code").agg(weighted_mean.alias("code_level"))
    )
    test_levels = log_levels(
        raw_rates.filter(~is_before_cutoff & lit(global_mean is not None))
    )
    return (
        RateModel.fit(train_levels)
        .expect(test_levels)
        .join(code_levels, "billing_code", "left")
        .select(
            *RATE_KEY,
            exp("log_level").alias("actual_rate"),
            exp("expected_log").alias("predicted_rate"),
            exp(coalesce("code_level", lit(global_mean))).alias("baseline_rate"),
        )
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the rate count and the mean absolute log error of the model and the baseline."""

    def mean_abs_log_error(prediction_col: str) -> Column:
        return avg(F.abs(ln(col(prediction_col) / col("actual_rate"))))

    return forecast.agg(
        row_count().alias("rates"),
        mean_abs_log_error("predicted_rate").alias("model_error"),
        mean_abs_log_error("baseline_rate").alias("baseline_error"),
    )
