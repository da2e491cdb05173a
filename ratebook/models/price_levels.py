"""Estimate provider group price levels, adjusted for the mix of items billed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    ln,
    monotonically_increasing_id,
    to_json,
)

from ratebook.frames import row_count
from ratebook.operators.offers import (
    ITEM_KEY,
    filter_comparable_rates,
    explode_provider_references,
)
from ratebook.scratch import materialize

GROUP = "provider_group_id"


def log_rate_observations(raw_rates: DataFrame) -> DataFrame:
    """Return one row per comparable price and referenced group, with `log_rate` and a collision-free `item` key."""
    item_key = to_json(array(*ITEM_KEY))
    return explode_provider_references(
        filter_comparable_rates(raw_rates).withColumns(
            {"log_rate": ln("rate"), "item": item_key}
        )
    )


def adjusted_group_price_levels(
    raw_rates: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Return `observations` and `price_level` per provider group, where 1 is the market level.

    Fits log rate = item effect + group effect by alternating means, with group effects initialized
    to 0. Observations are pre-aggregated by item and group, so iterations read only those aggregates.
    """
    if num_iterations < 1:
        raise ValueError("at least one sweep is needed")
    grouped = log_rate_observations(raw_rates).groupBy("item", GROUP)
    totals = materialize(
        grouped.agg(F.sum("log_rate").alias("logs"), row_count().alias("n"))
    )
    item_keys = _with_surrogate_key(totals, "item", "item_no")
    group_keys = _with_surrogate_key(totals, GROUP, "group_no")
    totals = materialize(
        totals.join(item_keys, "item").join(group_keys, GROUP).drop("item", GROUP)
    )
    group_effects = None
    for _ in range(num_iterations):
        item_effects = _estimate_effects(totals, "item_no", given=group_effects)
        group_effects = _estimate_effects(totals, "group_no", given=item_effects)
    return group_effects.join(group_keys, "group_no").select(
        GROUP, "observations", exp("effect").alias("price_level")
    )


def _with_surrogate_key(
    totals: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Map each distinct string key to a numeric surrogate, making the repeated joins several times cheaper."""
    return materialize(
        totals.select(natural_key)
        .distinct()
        .withColumn(surrogate_key, monotonically_increasing_id())
    )


def _estimate_effects(
    totals: DataFrame, factor: str, given: DataFrame | None
) -> DataFrame:
    """Return the mean residual per value of `factor` after subtracting the other factor's effects (`given`)."""
    residual_sum = col("logs")
    if given is not None:
        totals = totals.join(given.drop("observations"), given.columns[0])
        residual_sum -= col("n") * col("effect")
    effect = (F.sum(residual_sum) / F.sum("n")).alias("effect")
    return materialize(
        totals.groupBy(factor).agg(effect, F.sum("n").alias("observations"))
    )
