"""Full rebuilds of the analytics tables."""

from functools import partial

from pyspark.sql import DataFrame

from ratebook.concurrency import run_concurrently
from ratebook.functions.json_text import service_codes
from ratebook.operators import flatten
from ratebook.operators.price_views import negotiated_prices
from ratebook.operators.quality import find_invalid_values
from ratebook.plans.table_changes import read_clustered, update_rows
from ratebook.schemas import STRING_ARRAY
from ratebook.sources.warehouse import Warehouse

RATES = "rates"
PROVIDERS = "providers"
FLATTENED_RATES = "flattened_rates"
RATES_EXPANDED = "rates_expanded"
DERIVED_TABLES = (RATES, PROVIDERS, FLATTENED_RATES, RATES_EXPANDED)

RATES_WITH_SERVICE_LISTS = "rates_with_service_lists"
DOCUMENT_PRICES = "document_prices"
DOCUMENT_NPI_PRICES = "document_npi_prices"

# Tracks the deliveries known to have been applied to all four derived tables.
APPLIED_DELIVERIES = "applied_deliveries"


def build_rates(warehouse: Warehouse, raw_rates: DataFrame) -> DataFrame:
    """Write the typed rate table. Rates and dates that fail conversion become null and go to `unconverted_values`."""
    failures = find_invalid_values(raw_rates, ("negotiated_rate", "expiration_date"))
    return _rebuild_table(
        warehouse,
        RATES,
        flatten.explode_rates_by_group(raw_rates),
        unconverted_values=failures,
    )


def build_providers(warehouse: Warehouse, raw_providers: DataFrame) -> DataFrame:
    """Write the provider table, with one row per NPI in a group."""
    return _rebuild_table(
        warehouse, PROVIDERS, flatten.explode_providers_by_npi(raw_providers)
    )


def build_flattened_rates(
    warehouse: Warehouse, raw_rates: DataFrame, raw_providers: DataFrame
) -> DataFrame:
    """Write the flat rate table, with one row per price, group and NPI."""
    return _rebuild_table(
        warehouse, FLATTENED_RATES, flatten.flattened_rates(raw_rates, raw_providers)
    )


def parse_service_codes(warehouse: Warehouse) -> DataFrame:
    """Clone the rate table and add the parsed service codes to the clone as `service_code_array`."""
    warehouse.clone(RATES, RATES_WITH_SERVICE_LISTS)
    warehouse.add_column(RATES_WITH_SERVICE_LISTS, "service_code_array", STRING_ARRAY)
    return update_rows(
        warehouse,
        RATES_WITH_SERVICE_LISTS,
        {"service_code_array": service_codes("service_code")},
    )


def build_rates_expanded(
    warehouse: Warehouse, rates_are_clustered: bool = False
) -> DataFrame:
    """Write the rate table with one row per place of service, clustered by billing code.

    Rows are clustered before they are exploded, so the larger table is never shuffled.
    Set `rates_are_clustered` to skip the shuffle when the rates are already clustered by billing code.
    Service codes that are not valid JSON are listed in `unparsed_service_codes`.
    """
    rates = (
        warehouse.read_by_file(RATES)
        if rates_are_clustered
        else read_clustered(warehouse, RATES, "billing_code")
    )
    expanded = flatten.explode_rates_by_service_code(rates)
    failures = find_invalid_values(
        warehouse.read(RATES), ("service_code",), per="reporting_entity_name"
    )
    return _rebuild_table(
        warehouse, RATES_EXPANDED, expanded, unparsed_service_codes=failures
    )


def build_price_table(
    warehouse: Warehouse, chunks: DataFrame, file_headers: DataFrame
) -> DataFrame:
    """Write one row per document price, with provider groups still nested."""
    return warehouse.replace(
        DOCUMENT_PRICES, flatten.to_price_table(negotiated_prices(chunks, file_headers))
    )


def build_npi_price_table(warehouse: Warehouse, prices: DataFrame) -> DataFrame:
    """Write document prices, from the price view or the price table, with one row per inline provider."""
    return warehouse.replace(DOCUMENT_NPI_PRICES, flatten.explode_prices_by_npi(prices))


def _rebuild_table(
    warehouse: Warehouse, table: str, df: DataFrame, **reports: DataFrame
) -> DataFrame:
    """Overwrite a derived table and its reports. Reset the refresh state so the next refresh adds no duplicates."""
    if warehouse.exists(APPLIED_DELIVERIES):
        warehouse.create(APPLIED_DELIVERIES, warehouse.read(APPLIED_DELIVERIES).schema)
    writes = (
        partial(warehouse.replace, name, output_df)
        for name, output_df in {table: df, **reports}.items()
    )
    return run_concurrently(warehouse.spark, *writes)[0]
