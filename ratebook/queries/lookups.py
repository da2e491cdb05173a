"""Look up and compare prices by billing code, provider group and NPI."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ratebook.frames import union_by_name
from ratebook.operators import flatten, lookups
from ratebook.operators.price_views import negotiated_prices
from ratebook.plans import price_lookups
from ratebook.plans.analytics_tables import RATES, RATES_EXPANDED
from ratebook.queries.sql_terms import TYPED_RATE_COLUMNS, statement
from ratebook.queries.table_builds import BUILD_NPI_PRICE_TABLE_SQL
from ratebook.sources.tables import read_chunks, read_table
from ratebook.sources.warehouse import Warehouse


def compare_provider_prices(
    spark: SparkSession,
    folder: str,
    code: str = "35601",
    npis: Sequence[str] = ("9000000001", "9000000002"),
) -> DataFrame:
    """Return the prices for a billing code and the given NPIs, with all rate and provider columns."""
    return lookups.compare_provider_prices(
        _read_rates(spark, folder), _read_providers(spark, folder), code, npis
    )


COMPARE_PROVIDER_PRICES_SQL = statement(f"""
    SELECT {TYPED_RATE_COLUMNS}, service_code, expires AS expiration_date, provider_group_id, npi, tin_type, tin_value
    FROM by_group JOIN by_npi USING (provider_group_id)
    WHERE billing_code = '35601' AND npi IN ('9000000001', '9000000002')""")

# Each comparison is (billing code, NPIs, place of service). None matches every place of service.
SERVICE_COMPARISONS = (
    ("35601", ("9000000001", "9000000002"), None),
    ("4004F", ("9000000003", "9000000004"), "22"),
)


def compare_service_prices(
    spark: SparkSession, folder: str, comparisons: Sequence = SERVICE_COMPARISONS
) -> DataFrame:
    """Return provider prices by place of service, unioned across the given comparisons."""
    expanded_rates = flatten.explode_rates_by_service_code(
        _read_rates(spark, folder)
    ).drop("service_code_array")
    providers = _read_providers(spark, folder)
    return union_by_name(
        *(
            lookups.compare_service_prices(expanded_rates, providers, *comparison)
            for comparison in comparisons
        )
    )


COMPARE_SERVICE_PRICES_SQL = statement(
    f"""
    SELECT {TYPED_RATE_COLUMNS}, expires AS expiration_date, provider_group_id, place AS service_code,
           npi, tin_type, tin_value
    FROM by_service JOIN by_npi USING (provider_group_id)
    WHERE billing_code = '35601' AND npi IN ('9000000001', '9000000002')
       OR billing_code = '4004F' AND npi IN ('9000000003', '9000000004') AND place = '22'"""
)


def clustered_price_lookups(
    spark: SparkSession,
    folder: str,
    code: str = "35606",
    comparisons: Sequence = SERVICE_COMPARISONS,
) -> DataFrame:
    """Build clustered analytics tables and query only those to compare prices by provider, group and payer."""
    warehouse = Warehouse.temporary(spark)
    price_lookups.build_clustered_tables(warehouse, *_read_raw_tables(spark, folder))
    return union_by_name(
        *(
            price_lookups.summarize_prices_by_provider(
                warehouse, RATES, *comparison[:2]
            )
            for comparison in comparisons
        ),
        *(
            price_lookups.summarize_prices_by_provider(
                warehouse, RATES_EXPANDED, *comparison
            )
            for comparison in comparisons
        ),
        *(
            price_lookups.summarize_prices_by_group(warehouse, table, code)
            for table in (RATES, RATES_EXPANDED)
        ),
        price_lookups.summarize_prices_by_payer(warehouse, RATES, code),
    )


CLUSTERED_PRICE_LOOKUPS_SQL = statement(
    """
    SELECT source_table, lookup, billing_code, subject, count(*) AS row_count, min(rate) AS min_rate,
           max(rate) AS max_rate, avg(rate) AS avg_rate
    FROM matches GROUP BY ALL""",
    sources="""
    SELECT 'rates' AS source_table, billing_code, provider_group_id, reporting_entity_name, rate, true AS in_place
    FROM by_group
    UNION ALL SELECT 'rates_expanded', billing_code, provider_group_id, reporting_entity_name, rate, place = '22'
              FROM by_service""",
    matches="""
    SELECT source_table, 'npi' AS lookup, billing_code, npi AS subject, rate
    FROM sources JOIN by_npi USING (provider_group_id)
    WHERE billing_code = '35601' AND npi IN ('9000000001', '9000000002')
       OR billing_code = '4004F' AND npi IN ('9000000003', '9000000004') AND in_place
    UNION ALL SELECT source_table, 'group', billing_code, provider_group_id, rate
              FROM sources WHERE billing_code = '35606'
    UNION ALL SELECT source_table, 'payer', billing_code, reporting_entity_name, rate
              FROM sources WHERE billing_code = '35606' AND source_table = 'rates' """,
)


def prices_for_code_and_npi(
    spark: SparkSession, folder: str, code: str = "36905", npi: str = "9000000005"
) -> DataFrame:
    """Return the prices for a billing code and NPI from the ingested documents."""
    chunks = lookups.filter_chunks_by_npi(read_chunks(spark, folder, code), npi)
    prices = negotiated_prices(chunks, read_table(spark, folder, "file_headers"))
    return lookups.filter_by_code_and_npi(
        flatten.explode_prices_by_npi(prices), code, npi
    )


PRICES_FOR_CODE_AND_NPI_SQL = f"""
    SELECT * FROM ({BUILD_NPI_PRICE_TABLE_SQL}) WHERE billing_code = '36905' AND npi = '9000000005'"""


def rates_for_group_and_code(
    spark: SparkSession, folder: str, group_id: str = "305.770", code: str = "L6584"
) -> DataFrame:
    """Return the flattened rates for a provider group and billing code."""
    return lookups.filter_by_group_and_code(
        flatten.flattened_rates(*_read_raw_tables(spark, folder)), group_id, code
    )


RATES_FOR_GROUP_AND_CODE_SQL = statement(
    """
    SELECT * EXCLUDE (rate) FROM flat_rows WHERE provider_group_id = '305.770' AND billing_code = 'L6584'"""
)


def rates_for_code(spark: SparkSession, folder: str, code: str = "L6584") -> DataFrame:
    """Return the flattened rates for a billing code across all providers."""
    return lookups.filter_by_code(
        flatten.flattened_rates(*_read_raw_tables(spark, folder)), code
    )


RATES_FOR_CODE_SQL = statement(
    "SELECT * EXCLUDE (rate) FROM flat_rows WHERE billing_code = 'L6584'"
)


def preview_flattened_rates(
    spark: SparkSession, folder: str, limit: int = 100
) -> DataFrame:
    """Return up to `limit` arbitrary rows of the flattened rate table."""
    return flatten.preview_flattened_rates(*_read_raw_tables(spark, folder), limit)


def _read_raw_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "raw_rates"), read_table(
        spark, folder, "raw_providers"
    )


def _read_rates(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.explode_rates_by_group(read_table(spark, folder, "raw_rates"))


def _read_providers(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.explode_providers_by_npi(read_table(spark, folder, "raw_providers"))
