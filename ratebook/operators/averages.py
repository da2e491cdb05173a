"""Average rates at different grains: price, provider group, place of service or NPI."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    posexplode_outer,
    try_divide,
    when,
)

from ratebook.frames import row_count, with_column_evaluated_once
from ratebook.functions.amounts import mean_from_total, mean_rate
from ratebook.functions.json_text import service_codes
from ratebook.operators.flatten import explode_rates_by_group
from ratebook.operators.lookups import filter_by_code
from ratebook.operators.offers import compute_group_fan_out, filter_valid_rates
from ratebook.operators.price_views import (
    extract_chunk_rates,
    join_headers,
    rate_chunks,
)


def avg_rate_by_group(rates: DataFrame, code: str) -> DataFrame:
    """Return a code's mean rate per provider group, cheapest first, from the rate or expanded table."""
    by_group = filter_by_code(rates, code).groupBy("provider_group_id")
    return _order_by_avg_rate(
        by_group.agg(mean_rate(col("negotiated_rate")).alias("avg_rate"))
    )


def avg_rate_by_payer(rates: DataFrame, code: str) -> DataFrame:
    """Return a code's mean rate per payer from the rate table."""
    by_payer = filter_by_code(rates, code).groupBy("reporting_entity_name")
    return by_payer.agg(mean_rate(col("negotiated_rate")).alias("avg_rate"))


def payer_code_averages(rates: DataFrame) -> DataFrame:
    """Aggregate the rate table to count, min, max and mean per payer and code. Supports streaming DataFrames."""
    rate = col("negotiated_rate")
    return rates.groupBy("reporting_entity_name", "billing_code").agg(
        count(rate).alias("rate_count"),
        F.min(rate).alias("min_rate"),
        F.max(rate).alias("max_rate"),
        mean_rate(rate).alias("avg_rate"),
    )


def group_prices(rates: DataFrame, providers: DataFrame, code: str) -> DataFrame:
    """Return a code's row count and mean rate per payer and group, with the group's distinct NPI count, cheapest first."""
    grouped = filter_by_code(rates, code).groupBy(
        "reporting_entity_name", "provider_group_id"
    )
    prices = grouped.agg(
        row_count().alias("rate_rows"),
        mean_rate(col("negotiated_rate")).alias("avg_rate"),
    )
    npi_counts = providers.groupBy("provider_group_id").agg(
        count_distinct("npi").alias("npis")
    )
    prices_with_npis = prices.join(npi_counts, "provider_group_id", "left").fillna(
        0, "npis"
    )
    return _order_by_avg_rate(prices_with_npis.select(*prices.columns, "npis"))


def avg_rate_for_code(
    raw_rates: DataFrame, raw_providers: DataFrame, code: str
) -> DataFrame:
    """Return one row with a code's mean rate at the flat table's grain, counting each price once per NPI."""
    return _flat_totals(raw_rates, raw_providers, code).agg(
        _npi_weighted_mean().alias("avg_rate")
    )


def avg_rate_by_group_and_item(
    raw_rates: DataFrame, raw_providers: DataFrame, code: str
) -> DataFrame:
    """Return a code's flat-table mean rate per provider group, name and description, cheapest first."""
    text_cols = ("name", "description")
    totals = _flat_totals(raw_rates, raw_providers, code, *text_cols)
    # All prices in a group have the same fan-out, so the weights cancel.
    mean = mean_from_total(col("rate_sum"), col("rate_count"))
    return _order_by_avg_rate(
        totals.select(mean.alias("avg_rate"), "provider_group_id", *text_cols)
    )


def avg_rate_by_file(
    chunks: DataFrame, file_headers: DataFrame, code: str
) -> DataFrame:
    """Return a code's mean rate per ingested document."""
    chunk_rates = extract_chunk_rates(
        rate_chunks(chunks).filter(col("p_billing_code") == code), "p_data_fl"
    )
    totals_by_base_name = chunk_rates.groupBy("p_data_fl").agg(
        F.sum("negotiated_rate").alias("rate_sum"),
        count("negotiated_rate").alias("rate_count"),
    )
    by_file = join_headers(totals_by_base_name, file_headers).groupBy("data_file")
    return by_file.agg(
        try_divide(F.sum("rate_sum"), F.sum("rate_count")).alias("avg_rate")
    )


def avg_rate_by_grain(raw_rates: DataFrame, raw_providers: DataFrame) -> DataFrame:
    """Compute each code's mean rate at all four grains in one scan, using weights instead of a table per grain."""
    prices = with_column_evaluated_once(
        filter_valid_rates(raw_rates),
        "services",
        array_size(service_codes("service_code")),
    )
    references = prices.select(
        "*", posexplode_outer("provider_references").alias("place", "provider_group_id")
    )
    has_group = col("place").isNotNull()
    weights = {
        "price": when(coalesce("place", lit(0)) == 0, 1),
        "rate": when(has_group, 1),
        "service": when(has_group, col("services")),
    }
    totals = references.groupBy("billing_code", "provider_group_id").agg(
        *(
            F.sum(col("rate") * weight).alias(f"{grain}_sum")
            for grain, weight in weights.items()
        ),
        *(F.sum(weight).alias(f"{grain}_count") for grain, weight in weights.items()),
    )
    by_code = totals.join(
        compute_group_fan_out(raw_providers), "provider_group_id", "left"
    ).groupBy("billing_code")
    return by_code.agg(
        mean_from_total(F.sum("price_sum"), F.sum("price_count")).alias("avg_by_price"),
        mean_from_total(F.sum("rate_sum"), F.sum("rate_count")).alias("avg_by_group"),
        mean_from_total(F.sum("service_sum"), F.sum("service_count")).alias(
            "avg_by_service"
        ),
        _npi_weighted_mean().alias("avg_by_npi"),
    )


def _flat_totals(
    raw_rates: DataFrame, raw_providers: DataFrame, code: str, *keys: str
) -> DataFrame:
    grouped = filter_by_code(explode_rates_by_group(raw_rates), code).groupBy(
        "provider_group_id", *keys
    )
    totals = grouped.agg(
        F.sum("negotiated_rate").alias("rate_sum"),
        count("negotiated_rate").alias("rate_count"),
    )
    return totals.join(compute_group_fan_out(raw_providers), "provider_group_id")


def _npi_weighted_mean() -> Column:
    return mean_from_total(
        F.sum(col("rate_sum") * col("fan_out")),
        F.sum(col("rate_count") * col("fan_out")),
    )


def _order_by_avg_rate(averages: DataFrame) -> DataFrame:
    return averages.orderBy(asc_nulls_last("avg_rate"))
