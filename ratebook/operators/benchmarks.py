"""Market-wide price statistics for every billing code."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    grouping,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    row_number,
    substring_index,
    try_divide,
    when,
)

from ratebook.frames import (
    join_null_safe,
    row_count,
    union_by_name,
    total,
    with_column_evaluated_once,
)
from ratebook.functions.amounts import RATE_TYPE, mean_from_total, mean_rate
from ratebook.functions.dates import iso_date
from ratebook.functions.json_text import json_field, service_codes
from ratebook.operators.offers import (
    ITEM_KEY,
    MARKET_KEY,
    filter_comparable_rates,
    explode_provider_references,
    filter_valid_rates,
)
from ratebook.operators.price_views import (
    extract_chunk_rates,
    join_headers,
    rate_chunks,
)
from ratebook.operators.quantiles import exact_quantiles
from ratebook.scratch import materialize

# Sentinel expiration date that payers use for open-ended rates.
OPEN_ENDED_DATE = "9999-12-31"

# Place-of-service codes for office and hospital outpatient settings.
OFFICE, HOSPITAL_OUTPATIENT = "11", "22"


def code_price_benchmarks(raw_rates: DataFrame) -> DataFrame:
    """Compute the exact range, quartiles and mean per code and class, counting each price once per provider group."""
    group_count = array_size("provider_references")
    quartiles = {"p25": 0.25, "median": 0.5, "p75": 0.75}
    return exact_quantiles(
        filter_valid_rates(raw_rates.filter(group_count > 0)),
        MARKET_KEY,
        "rate",
        quartiles,
        weight=group_count,
    ).select(
        *MARKET_KEY,
        col("value_count").alias("rate_count"),
        col("value_min").alias("min_rate"),
        *(col(name).cast("double") for name in quartiles),
        col("value_max").alias("max_rate"),
        mean_from_total(col("value_sum"), col("value_count")).alias("avg_rate"),
    )


def approx_rate_percentiles(raw_rates: DataFrame, sketch_size: int = 1000) -> DataFrame:
    """Estimate p10, p50 and p90 per code, by payer and overall, counting each price once per provider group.

    Builds a KLL sketch per code and payer in one pass, then merges them by code. At the default size,
    results are exact up to `sketch_size` rates and usually within 0.3% rank error beyond that.
    """
    code_col = "billing_code"
    payer_col = "reporting_entity_name"
    rates_in_cents = with_column_evaluated_once(
        filter_valid_rates(raw_rates), "cents", (col("rate") * 100).cast("long")
    )
    rates_in_cents = rates_in_cents.select(
        code_col, payer_col, "cents", explode("provider_references")
    )
    sketches = rates_in_cents.groupBy(code_col, payer_col).agg(
        kll_sketch_agg_bigint("cents", sketch_size).alias("sketch")
    )
    merged = sketches.groupingSets(
        [[code_col, payer_col], [code_col]], code_col, payer_col
    ).agg(
        (grouping(payer_col) == 1).alias("all_payers"),
        kll_merge_agg_bigint("sketch", sketch_size).alias("sketch"),
    )
    percentiles = (
        (kll_sketch_get_quantile_bigint("sketch", lit(quantile)) / 100)
        .cast(RATE_TYPE)
        .alias(name)
        for name, quantile in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9))
    )
    return merged.select(
        code_col,
        "all_payers",
        payer_col,
        kll_sketch_get_n_bigint("sketch").alias("rate_count"),
        *percentiles,
    )


def cheapest_groups_per_code(raw_rates: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` provider groups with the lowest mean rate for each code and class.

    Spark applies the rank limit before the window's shuffle, so popular codes do not cause partition skew.
    """
    grouped = explode_provider_references(filter_comparable_rates(raw_rates)).groupBy(
        *MARKET_KEY, "provider_group_id"
    )
    totals = grouped.agg(
        F.sum("rate").alias("rate_sum"), row_count().alias("rate_count")
    )
    exact_mean = col("rate_sum") / col("rate_count")
    rank = row_number().over(
        Window.partitionBy(*MARKET_KEY).orderBy(exact_mean, "provider_group_id")
    )
    return (
        totals.withColumn("price_rank", rank)
        .filter(col("price_rank") <= top_n)
        .select(
            *MARKET_KEY,
            col("price_rank").cast("long"),
            "provider_group_id",
            mean_from_total(col("rate_sum"), col("rate_count")).alias("avg_rate"),
            "rate_count",
        )
    )


def site_of_service_gap(
    raw_rates: DataFrame,
    base_place: str = OFFICE,
    other_place: str = HOSPITAL_OUTPATIENT,
) -> DataFrame:
    """Compare the same provider groups' rates at two places of service, per code and class.

    Only groups with rates at both places are included, and they are weighted equally to control
    for provider mix.
    """
    prices = with_column_evaluated_once(
        filter_comparable_rates(raw_rates), "places", service_codes("service_code")
    )
    rate_cols = {
        f"avg_rate_{place}": when(array_contains("places", place), col("rate"))
        for place in (base_place, other_place)
    }
    base_col, other_col = rate_cols
    group_rates = explode_provider_references(
        prices.withColumns(rate_cols).dropna("all", subset=list(rate_cols))
    )
    group_means = group_rates.groupBy(*MARKET_KEY, "provider_group_id").agg(
        *(mean_rate(col(c)).alias(c) for c in rate_cols)
    )
    by_market = group_means.dropna(subset=list(rate_cols)).groupBy(*MARKET_KEY)
    market_means = by_market.agg(
        row_count().alias("group_count"),
        *(avg(column).alias(column) for column in rate_cols),
    )
    return market_means.withColumn("gap_ratio", col(other_col) / col(base_col))


def rate_outliers(
    raw_rates: DataFrame, factor: int = 10, min_sample_size: int = 5
) -> DataFrame:
    """Return prices more than `factor` times above or below the exact median of their item's positive rates.

    Most outliers are placeholders or misplaced decimal points. Zero and negative rates are flagged 'low'.
    Items with fewer than `min_sample_size` positive rates are skipped because their median is unreliable.
    """
    item_stats = exact_quantiles(
        filter_comparable_rates(raw_rates), ITEM_KEY, "rate", {"median": 0.5}
    )
    medians = materialize(
        item_stats.filter(col("value_count") >= min_sample_size).select(
            *ITEM_KEY, "median"
        )
    )
    prices = filter_valid_rates(raw_rates.filter(col("billing_code").isNotNull()))
    rate, median = col("rate"), col("median")
    flagged_prices = join_null_safe(prices, medians, ITEM_KEY).select(
        "feed_file",
        *ITEM_KEY,
        rate.alias("negotiated_rate"),
        median.cast("double").alias("median_rate"),
        when(rate > median * factor, "high")
        .when(rate * factor < median, "low")
        .alias("direction"),
    )
    return flagged_prices.filter(col("direction").isNotNull())


def contract_expiry_calendar(raw_rates: DataFrame) -> DataFrame:
    """Count rates, codes and provider groups by payer and expiration month.

    `expiry` is the month as yyyy-MM, 'open_ended', or 'unknown' if the date is missing or invalid.
    """
    expiry = (
        when(col("expiration_date") == OPEN_ENDED_DATE, "open_ended")
        .when(iso_date("expiration_date").isNull(), "unknown")
        .otherwise(substring_index("expiration_date", "-", 2))
    )
    rates = with_column_evaluated_once(raw_rates, "expiry", expiry).withColumn(
        "provider_group_id", explode("provider_references")
    )
    return rates.groupBy("reporting_entity_name", "expiry").agg(
        row_count().alias("rate_count"),
        count_distinct("billing_code").alias("code_count"),
        count_distinct("provider_group_id").alias("group_count"),
    )


def compare_document_and_feed_prices(
    chunks: DataFrame, file_headers: DataFrame, raw_rates: DataFrame
) -> DataFrame:
    """Compare the count and mean of document prices and feed prices per payer and code."""
    keys = ("reporting_entity_name", "billing_code")
    totals_by_base_name = (
        extract_chunk_rates(rate_chunks(chunks), "p_data_fl", "p_billing_code")
        .filter(col("negotiated_rate").isNotNull())
        .groupBy("p_data_fl", col("p_billing_code").alias("billing_code"))
        .agg(
            row_count().alias("document_prices"),
            F.sum("negotiated_rate").alias("document_sum"),
        )
    )
    headers_with_payer = file_headers.withColumn(
        "reporting_entity_name", json_field("header", "reporting_entity_name")
    )
    document_totals = join_headers(
        totals_by_base_name, headers_with_payer, "reporting_entity_name"
    )
    feed_rates = filter_valid_rates(raw_rates).select(*keys, "rate")

    document_price_count = total("document_prices")
    feed_price_count = count("rate")
    combined_sum = coalesce(F.sum("document_sum"), lit(0.0)) + coalesce(
        F.sum("rate").cast("double"), lit(0.0)
    )
    return (
        union_by_name(document_totals, feed_rates)
        .groupBy(*keys)
        .agg(
            document_price_count.alias("document_prices"),
            try_divide(F.sum("document_sum"), document_price_count).alias(
                "document_avg"
            ),
            feed_price_count.alias("feed_prices"),
            mean_rate(col("rate")).alias("feed_avg"),
            (combined_sum / (document_price_count + feed_price_count)).alias(
                "combined_avg"
            ),
        )
    )
