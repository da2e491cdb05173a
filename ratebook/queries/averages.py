"""Average rates for one billing code, and for all codes at every grain."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators import averages
from ratebook.operators.flatten import (
    explode_rates_by_group,
    explode_rates_by_service_code,
)
from ratebook.queries.sql_terms import statement
from ratebook.sources.tables import read_chunks, read_table


def avg_rate_by_group(
    spark: SparkSession, folder: str, code: str = "35606"
) -> DataFrame:
    """Return each provider group's average rate for a billing code, cheapest first."""
    return averages.avg_rate_by_group(
        explode_rates_by_group(read_table(spark, folder, "raw_rates")), code
    )


AVG_RATE_BY_GROUP_SQL = statement("""
    SELECT provider_group_id, avg(rate) AS avg_rate FROM by_group
    WHERE billing_code = '35606' GROUP BY ALL ORDER BY avg_rate NULLS LAST""")


def avg_rate_by_payer(
    spark: SparkSession, folder: str, code: str = "35606"
) -> DataFrame:
    """Return each payer's average rate for a billing code, counting each price once per provider group."""
    return averages.avg_rate_by_payer(
        explode_rates_by_group(read_table(spark, folder, "raw_rates")), code
    )


AVG_RATE_BY_PAYER_SQL = statement(
    """
    SELECT reporting_entity_name, avg(rate) AS avg_rate FROM by_group WHERE billing_code = '35606' GROUP BY ALL"""
)


def avg_rate_by_group_expanded(
    spark: SparkSession, folder: str, code: str = "35606"
) -> DataFrame:
    """Return each provider group's average rate for a billing code, counting each price once per place of service."""
    expanded = explode_rates_by_service_code(
        explode_rates_by_group(read_table(spark, folder, "raw_rates"))
    )
    return averages.avg_rate_by_group(expanded, code)


AVG_RATE_BY_GROUP_EXPANDED_SQL = statement("""
    SELECT provider_group_id, avg(rate) AS avg_rate FROM by_service
    WHERE billing_code = '35606' GROUP BY ALL ORDER BY avg_rate NULLS LAST""")


def avg_rate_for_code(
    spark: SparkSession, folder: str, code: str = "L6584"
) -> DataFrame:
    """Return the overall average rate for a billing code, counting each price once per provider."""
    rates = read_table(spark, folder, "raw_rates")
    providers = read_table(spark, folder, "raw_providers")
    return averages.avg_rate_for_code(rates, providers, code)


AVG_RATE_FOR_CODE_SQL = statement(
    "SELECT avg(rate) AS avg_rate FROM flat_rows WHERE billing_code = 'L6584'"
)


def avg_rate_by_group_and_item(
    spark: SparkSession, folder: str, code: str = "L6584"
) -> DataFrame:
    """Return a code's average rate per provider group with known members, item name and description, cheapest first."""
    rates = read_table(spark, folder, "raw_rates")
    providers = read_table(spark, folder, "raw_providers")
    return averages.avg_rate_by_group_and_item(rates, providers, code)


AVG_RATE_BY_GROUP_AND_ITEM_SQL = statement("""
    SELECT avg(rate) AS avg_rate, provider_group_id, name, description FROM flat_rows
    WHERE billing_code = 'L6584' GROUP BY ALL ORDER BY avg_rate NULLS LAST""")


def avg_rate_by_file(
    spark: SparkSession, folder: str, code: str = "36905"
) -> DataFrame:
    """Return the average rate for a billing code in each ingested document."""
    return averages.avg_rate_by_file(
        read_chunks(spark, folder, code),
        read_table(spark, folder, "file_headers"),
        code,
    )


AVG_RATE_BY_FILE_SQL = statement(
    """
    SELECT data_file, avg(negotiated_rate) AS avg_rate FROM staged_prices WHERE billing_code = '36905' GROUP BY ALL"""
)


def avg_rate_by_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each code's average rate when weighted by price, provider group, place of service or provider."""
    rates = read_table(spark, folder, "raw_rates")
    return averages.avg_rate_by_grain(rates, read_table(spark, folder, "raw_providers"))


AVG_RATE_BY_GRAIN_SQL = statement(
    """
    SELECT billing_code, avg(rate) FILTER (grain = 1) AS avg_by_price, avg(rate) FILTER (grain = 2) AS avg_by_group,
           avg(rate) FILTER (grain = 3) AS avg_by_service, avg(rate) FILTER (grain = 4) AS avg_by_npi
    FROM grains WHERE rate IS NOT NULL GROUP BY ALL""",
    grains="""
    SELECT 1 AS grain, billing_code, rate FROM landed UNION ALL SELECT 2, billing_code, rate FROM by_group
    UNION ALL SELECT 3, billing_code, rate FROM by_service UNION ALL SELECT 4, billing_code, rate FROM flat_rows""",
)
