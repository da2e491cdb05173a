"""Shared filters and transformations that prepare raw rates and providers for price analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, explode

from ratebook.frames import with_column_evaluated_once
from ratebook.functions.amounts import to_rate
from ratebook.functions.names import is_npi

# Rates are compared within a market key. Rates with the same item key price the same item.
MARKET_KEY = ("billing_code", "billing_class")
ITEM_KEY = (*MARKET_KEY, "negotiated_type")

# Rates of this type are percentages of billed charges, not monetary amounts.
PERCENTAGE_TYPE = "percentage"


def filter_valid_rates(raw_rates: DataFrame) -> DataFrame:
    """Keep rows with a valid amount and add it as the decimal column `rate`."""
    return with_column_evaluated_once(
        raw_rates, "rate", to_rate(col("negotiated_rate"))
    ).filter(col("rate").isNotNull())


def filter_comparable_rates(raw_rates: DataFrame) -> DataFrame:
    """Keep rows with a billing code and a positive `rate`, for use in ratios and logarithms."""
    return filter_valid_rates(raw_rates.filter(col("billing_code").isNotNull())).filter(
        col("rate") > 0
    )


def explode_provider_references(rates: DataFrame) -> DataFrame:
    """Explode `provider_references` into one row per non-null `provider_group_id`."""
    exploded = rates.withColumn("provider_group_id", explode("provider_references"))
    return exploded.filter(col("provider_group_id").isNotNull()).drop(
        "provider_references"
    )


def explode_valid_npis(raw_providers: DataFrame) -> DataFrame:
    """Explode `npi` into one row per well-formed NPI, preserving the other provider columns."""
    return raw_providers.withColumn("npi", explode("npi")).filter(is_npi(col("npi")))


def get_group_members(raw_providers: DataFrame) -> DataFrame:
    """Return the distinct pairs of provider_group_id and well-formed npi across all deliveries."""
    with_group_id = raw_providers.filter(col("provider_group_id").isNotNull())
    return (
        explode_valid_npis(with_group_id).select("provider_group_id", "npi").distinct()
    )


def compute_group_fan_out(raw_providers: DataFrame) -> DataFrame:
    """Compute `fan_out` per provider_group_id: the number of flattened rows produced by each of its prices.

    Weighting by `fan_out` gives the flat table's counts and means without materializing it.
    """
    with_npis = raw_providers.filter(array_size("npi") > 0)
    return with_npis.groupBy("provider_group_id").agg(
        F.sum(array_size("npi")).alias("fan_out")
    )
