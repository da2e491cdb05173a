"""Flatten raw rows with array columns into the relational tables that analysts query.

Rows with a null or empty array are dropped. Nothing is cleaned or deduplicated: duplicates and null
elements are preserved because every average over these tables is an unweighted mean over rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode

from ratebook.frames import with_column_evaluated_once
from ratebook.functions.amounts import to_rate
from ratebook.functions.dates import iso_date
from ratebook.functions.json_text import service_codes
from ratebook.operators.fan_out import join_member_lists
from ratebook.schemas import RATE_TEXT_COLUMNS

# Columns selected from raw rates for the flat rate table, and from the price view for the price table.
FLAT_RATE_COLUMNS = (
    "name",
    "description",
    "billing_class",
    "billing_code",
    "billing_code_type",
    "negotiated_rate",
)
PRICE_COLUMNS = (
    "data_file",
    "negotiation_arrangement",
    "billing_code",
    "billing_code_type_version_and_version",
    "name",
    "description",
    "provider_groups",
    "billing_class",
    "expiration_date",
    "negotiated_rate",
    "negotiated_type",
)

_PREVIEW_PRICES = (1_000, 100_000)


def explode_rates_by_group(raw_rates: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the rate table: one row per price and provider group, with a decimal rate and a parsed date."""
    typed_rates = raw_rates.withColumns(
        {
            "negotiated_rate": to_rate(col("negotiated_rate")),
            "expiration_date": iso_date("expiration_date"),
        }
    )
    return typed_rates.select(
        *RATE_TEXT_COLUMNS,
        explode("provider_references").alias("provider_group_id"),
        *extra_columns,
    )


def explode_providers_by_npi(raw_providers: DataFrame) -> DataFrame:
    """Build the provider table: one row per NPI in each delivered group."""
    return raw_providers.select(
        explode("npi").alias("npi"), "provider_group_id", "tin_type", "tin_value"
    )


def explode_rates_by_service_code(rates: DataFrame) -> DataFrame:
    """Build the expanded rate table: one row per place of service, with the full array in `service_code_array`."""
    if "service_code_array" not in rates.columns:
        rates = with_column_evaluated_once(
            rates, "service_code_array", service_codes("service_code")
        )
    columns = [
        "service_code_array" if column == "service_code" else column
        for column in RATE_TEXT_COLUMNS
    ]
    return rates.select(
        *columns,
        "provider_group_id",
        explode("service_code_array").alias("service_code"),
    )


def flattened_rates(raw_rates: DataFrame, raw_providers: DataFrame) -> DataFrame:
    """Build the flat rate table: one row per price, provider group and NPI, with the rate as delivered.

    Skewed groups are spread across tasks, whether they have many prices or many NPIs.
    """
    flattened = join_member_lists(
        _explode_prices_by_group(raw_rates), raw_providers, "provider_group_id", "npi"
    )
    return flattened.select(*FLAT_RATE_COLUMNS, "provider_group_id", "npi")


def preview_flattened_rates(
    raw_rates: DataFrame, raw_providers: DataFrame, num_rows: int
) -> DataFrame:
    """Return `num_rows` arbitrary rows of the flat rate table, or all rows if there are fewer.

    A small sample of prices almost always yields enough rows and avoids a full scan. Otherwise,
    retry with a larger sample and finally fall back to the full table.
    """
    spark = raw_rates.sparkSession
    prices = _explode_prices_by_group(raw_rates)
    for sample_size in _PREVIEW_PRICES:
        sample = spark.createDataFrame(
            prices.limit(sample_size).toArrow(), prices.schema
        )
        joined = broadcast(sample).join(raw_providers, "provider_group_id")
        preview = joined.select(*prices.columns, explode("npi").alias("npi")).limit(
            num_rows
        )
        if (arrow_table := preview.toArrow()).num_rows == num_rows:
            return spark.createDataFrame(arrow_table, preview.schema)
    return flattened_rates(raw_rates, raw_providers).limit(num_rows)


def to_price_table(prices: DataFrame) -> DataFrame:
    """Select the stored columns of the document price view: no positions or service codes, groups still nested."""
    return prices.select(*PRICE_COLUMNS)


def explode_prices_by_npi(prices: DataFrame, keep_groups: bool = False) -> DataFrame:
    """Return one row per document price, inline provider group and NPI."""
    columns = [
        column for column in PRICE_COLUMNS if keep_groups or column != "provider_groups"
    ]
    groups = prices.select(*columns, explode("provider_groups").alias("provider_group"))
    return groups.select(
        *columns,
        explode("provider_group.npi").alias("npi"),
        col("provider_group.tin.type").alias("tin_type"),
        col("provider_group.tin.value").alias("tin_value"),
    )


def _explode_prices_by_group(raw_rates: DataFrame) -> DataFrame:
    return raw_rates.select(
        *FLAT_RATE_COLUMNS, explode("provider_references").alias("provider_group_id")
    )
