"""Lookup queries. Codes and ids match as exact strings, and filters on stored columns are pushed down to Parquet."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, size, transform


def filter_by_code(rates: DataFrame, billing_code: str) -> DataFrame:
    """Filter any rate or price table by billing code."""
    return rates.filter(col("billing_code") == billing_code)


def filter_by_group_and_code(
    rates: DataFrame, group_id: str, billing_code: str
) -> DataFrame:
    """Filter rates by provider group and billing code."""
    return filter_by_code(rates, billing_code).filter(
        col("provider_group_id") == group_id
    )


def filter_by_code_and_npi(prices: DataFrame, billing_code: str, npi: str) -> DataFrame:
    """Filter prices by billing code and NPI. The input must already be exploded by NPI."""
    return filter_by_code(prices, billing_code).filter(col("npi") == npi)


def filter_chunks_by_npi(chunks: DataFrame, npi: str) -> DataFrame:
    """Prune each chunk to the inline groups and rate records containing `npi`, to avoid flattening the rest."""

    def filter_provider_groups(record: Column) -> Column:
        groups = F.filter(
            record["provider_groups"], lambda group: array_contains(group["npi"], npi)
        )
        return record.withField("provider_groups", groups)

    records = transform("negotiated_rates", filter_provider_groups)
    return chunks.withColumn(
        "negotiated_rates",
        F.filter(records, lambda record: size(record["provider_groups"]) > 0),
    )


def compare_provider_prices(
    rates: DataFrame, providers: DataFrame, billing_code: str, npis: Sequence[str]
) -> DataFrame:
    """Return the given providers' prices for a billing code, with all rate and provider columns."""
    selected_providers = providers.filter(col("npi").isin(list(npis)))
    joined = filter_by_code(rates, billing_code).join(
        selected_providers, "provider_group_id"
    )
    return joined.select(*rates.columns, "npi", "tin_type", "tin_value")


def compare_service_prices(
    expanded_rates: DataFrame,
    providers: DataFrame,
    billing_code: str,
    npis: Sequence[str],
    service_code: str | None = None,
) -> DataFrame:
    """Apply `compare_provider_prices` to the expanded rate table, optionally filtering by place of service."""
    if service_code is not None:
        expanded_rates = expanded_rates.filter(col("service_code") == service_code)
    return compare_provider_prices(expanded_rates, providers, billing_code, npis)
