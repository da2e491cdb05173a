"""Ad hoc price analysis: cluster the stored tables once, then run price lookups that benefit from data skipping."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ratebook.concurrency import run_concurrently
from ratebook.frames import row_count
from ratebook.functions.amounts import mean_rate
from ratebook.operators.lookups import compare_service_prices, filter_by_code
from ratebook.plans.analytics_tables import (
    PROVIDERS,
    RATES,
    build_providers,
    build_rates,
    build_rates_expanded,
)
from ratebook.plans.table_changes import cluster_table
from ratebook.sources.warehouse import Warehouse


def build_clustered_tables(
    warehouse: Warehouse, raw_rates: DataFrame, raw_providers: DataFrame
) -> None:
    """Write `rates` and `rates_expanded` clustered by billing code, and `providers` clustered by NPI."""
    spark = warehouse.spark
    run_concurrently(
        spark,
        partial(build_rates, warehouse, raw_rates),
        partial(build_providers, warehouse, raw_providers),
    )
    run_concurrently(
        spark,
        partial(cluster_table, warehouse, RATES, "billing_code"),
        partial(cluster_table, warehouse, PROVIDERS, "npi"),
    )
    build_rates_expanded(warehouse, rates_are_clustered=True)


def summarize_prices_by_provider(
    warehouse: Warehouse,
    table: str,
    code: str,
    npis: Sequence[str],
    service_code: str | None = None,
) -> DataFrame:
    """Summarize a billing code's rates for each given NPI. The expanded table also supports a `service_code` filter."""
    matched_rates = compare_service_prices(
        warehouse.read(table), warehouse.read(PROVIDERS), code, npis, service_code
    )
    return _summarize_rates(matched_rates, table, "npi", "npi")


def summarize_prices_by_group(warehouse: Warehouse, table: str, code: str) -> DataFrame:
    """Summarize a billing code's rates in a stored table by provider group."""
    return _summarize_rates(
        filter_by_code(warehouse.read(table), code), table, "group", "provider_group_id"
    )


def summarize_prices_by_payer(warehouse: Warehouse, table: str, code: str) -> DataFrame:
    """Summarize a billing code's rates in a stored table by payer."""
    return _summarize_rates(
        filter_by_code(warehouse.read(table), code),
        table,
        "payer",
        "reporting_entity_name",
    )


def _summarize_rates(
    rates: DataFrame, table: str, lookup_type: str, subject_col: str
) -> DataFrame:
    """Compute the row count and min, max and mean rate per subject, using the same column names for every lookup type."""
    rate = col("negotiated_rate")
    source_cols = lit(table).alias("source_table"), lit(lookup_type).alias("lookup")
    return rates.groupBy(
        *source_cols, "billing_code", col(subject_col).alias("subject")
    ).agg(
        row_count().alias("row_count"),
        F.min(rate).alias("min_rate"),
        F.max(rate).alias("max_rate"),
        mean_rate(rate).alias("avg_rate"),
    )
