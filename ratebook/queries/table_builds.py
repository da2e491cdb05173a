"""Build the analytics tables and return their stored contents."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.functions.lists import length_of
from ratebook.operators import referenced_prices
from ratebook.operators.document_rows import group_counts
from ratebook.operators.flatten import explode_rates_by_group
from ratebook.operators.price_views import negotiated_prices
from ratebook.plans import analytics_tables
from ratebook.queries.sql_terms import (
    TYPED_RATE_COLUMNS,
    parse_json_sql,
    elements,
    statement,
    json_string_array_sql,
)
from ratebook.sources.tables import read_chunks, read_table
from ratebook.sources.warehouse import Warehouse


def build_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Build the typed rate table, with one row per price and provider group."""
    return analytics_tables.build_rates(
        Warehouse.temporary(spark), read_table(spark, folder, "raw_rates")
    )


BUILD_RATES_SQL = statement(
    f"""
    SELECT {TYPED_RATE_COLUMNS}, service_code, expires AS expiration_date, provider_group_id FROM by_group"""
)


def build_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the provider table, with one row per NPI in a provider group."""
    return analytics_tables.build_providers(
        Warehouse.temporary(spark), read_table(spark, folder, "raw_providers")
    )


BUILD_PROVIDERS_SQL = statement(
    "SELECT npi, provider_group_id, tin_type, tin_value FROM by_npi"
)


def build_flattened_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Build the flattened rate table, with one row per price, provider group and NPI."""
    rates = read_table(spark, folder, "raw_rates")
    providers = read_table(spark, folder, "raw_providers")
    return analytics_tables.build_flattened_rates(
        Warehouse.temporary(spark), rates, providers
    )


BUILD_FLATTENED_RATES_SQL = statement("SELECT * EXCLUDE (rate) FROM flat_rows")


def build_rates_expanded(spark: SparkSession, folder: str) -> DataFrame:
    """Build the rate table exploded by place of service and clustered by billing code.

    The returned DataFrame replaces the service code array with its length.
    """
    expanded_rates = analytics_tables.build_rates_expanded(
        warehouse_with_rates(spark, folder)
    )
    return expanded_rates.withColumn(
        "service_code_count", length_of("service_code_array")
    ).drop("service_code_array")


BUILD_RATES_EXPANDED_SQL = statement(f"""
    SELECT {TYPED_RATE_COLUMNS}, expires AS expiration_date, provider_group_id, place AS service_code,
           len(service_list) AS service_code_count
    FROM by_service""")


def build_price_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the document price table, returning group and NPI counts in place of the nested provider groups."""
    headers = read_table(spark, folder, "file_headers")
    prices = analytics_tables.build_price_table(
        Warehouse.temporary(spark), read_chunks(spark, folder), headers
    )
    column_index = prices.columns.index("provider_groups")
    return prices.select(
        *prices.columns[:column_index],
        *group_counts(),
        *prices.columns[column_index + 1 :],
    )


_SEGMENT_COLUMNS = "data_file, negotiation_arrangement, billing_code, billing_code_type_version_and_version, name, description"
_PRICE_COLUMNS = "billing_class, expiration_date, negotiated_rate, negotiated_type"

BUILD_PRICE_TABLE_SQL = statement(f"""
    SELECT {_SEGMENT_COLUMNS}, coalesce(len(record.provider_groups), 0) AS group_count,
           coalesce(list_sum([len(listed.npi) FOR listed IN record.provider_groups]), 0)::BIGINT AS npi_count, {_PRICE_COLUMNS}
    FROM staged_prices""")


def build_npi_price_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the flattened document price table, with one row per price and inline provider."""
    prices = negotiated_prices(
        read_chunks(spark, folder), read_table(spark, folder, "file_headers")
    )
    return analytics_tables.build_npi_price_table(Warehouse.temporary(spark), prices)


BUILD_NPI_PRICE_TABLE_SQL = statement(f"""
    SELECT {_SEGMENT_COLUMNS}, {_PRICE_COLUMNS}, unnest(listed.npi) AS npi, listed.tin.type AS tin_type, listed.tin.value AS tin_value
    FROM (SELECT *, unnest(record.provider_groups) AS listed FROM staged_prices)""")


def resolve_referenced_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Build a per-provider price table from inline providers and each file's resolved provider references."""
    resolved_prices = referenced_prices.resolve_referenced_prices(
        read_chunks(spark, folder),
        read_table(spark, folder, "file_headers"),
        read_table(spark, folder, "provider_refs"),
    )
    return Warehouse.temporary(spark).replace("resolved_prices", resolved_prices)


RESOLVE_REFERENCED_PRICES_SQL = statement(
    """
    SELECT data_file, seq_no AS segment_idx, billing_code, billing_class, negotiated_type, negotiated_rate,
           npi, tin_type, tin_value, provider_source
    FROM staged_prices JOIN audience USING (record_id)""",
    defined=f"""
    SELECT data_file, segment_id, unnest({json_string_array_sql("listed -> 'npi'")}) AS npi,
           listed ->> '$.tin.type' AS tin_type, listed ->> '$.tin.value' AS tin_value
    FROM (SELECT *, unnest({elements("parsed -> 'provider_groups'")}) AS listed
          FROM (SELECT *, {parse_json_sql("provider_reference")} AS parsed FROM provider_refs))""",
    mentions="""
    SELECT record_id, unnest(listed.npi) AS npi, listed.tin.type AS tin_type, listed.tin.value AS tin_value,
           'inline' AS source
    FROM (SELECT record_id, unnest(record.provider_groups) AS listed FROM staged_records)
    UNION ALL
    SELECT record_id, npi, tin_type, tin_value, 'reference'
    FROM (SELECT record_id, data_file, unnest(record.provider_references) AS segment_id FROM staged_records)
    JOIN defined USING (data_file, segment_id)""",
    audience="SELECT * EXCLUDE (source), min(source) AS provider_source FROM mentions WHERE npi NOTNULL GROUP BY ALL",
)


def warehouse_with_rates(spark: SparkSession, folder: str) -> Warehouse:
    """Create a temporary warehouse containing the typed rate table for downstream jobs."""
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(
        analytics_tables.RATES,
        explode_rates_by_group(read_table(spark, folder, "raw_rates")),
    )
    return warehouse
