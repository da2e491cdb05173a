"""Price statistics over all billing codes, payers and providers."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators import benchmarks, provider_prices
from ratebook.queries.sql_terms import parse_json_sql, statement
from ratebook.sources.tables import read_chunks, read_table

# Fixed-point mean in integer units of 1e-14, so that equal fractions compare as equal.
_EXACT_MEAN_SQL = "(sum(rate) * 100)::HUGEINT * 1000000000000 // count(*)"


def code_price_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact range, quartiles and mean of the rates for each billing code and class."""
    return benchmarks.code_price_benchmarks(read_table(spark, folder, "raw_rates"))


CODE_PRICE_BENCHMARKS_SQL = statement("""
    SELECT billing_code, billing_class, count(*) AS rate_count, min(rate) AS min_rate,
           quantile_cont(rate::DOUBLE, 0.25) AS p25, quantile_cont(rate::DOUBLE, 0.5) AS median,
           quantile_cont(rate::DOUBLE, 0.75) AS p75, max(rate) AS max_rate, avg(rate) AS avg_rate
    FROM by_group WHERE rate IS NOT NULL GROUP BY ALL""")


def approx_rate_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate p10, p50 and p90 rates for each billing code, per payer and across all payers."""
    return benchmarks.approx_rate_percentiles(read_table(spark, folder, "raw_rates"))


def cheapest_groups_per_code(
    spark: SparkSession, folder: str, top: int = 5
) -> DataFrame:
    """Return the `top` cheapest provider groups for each billing code and class."""
    return benchmarks.cheapest_groups_per_code(
        read_table(spark, folder, "raw_rates"), top
    )


CHEAPEST_GROUPS_PER_CODE_SQL = statement(
    f"""
    SELECT billing_code, billing_class,
           row_number() OVER (PARTITION BY billing_code, billing_class
                              ORDER BY {_EXACT_MEAN_SQL}, provider_group_id) AS price_rank,
           provider_group_id, avg(rate) AS avg_rate, count(*) AS rate_count
    FROM observed GROUP BY billing_code, billing_class, provider_group_id QUALIFY price_rank <= 5"""
)


def site_of_service_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare office (11) and hospital outpatient (22) rates for the same provider groups."""
    return benchmarks.site_of_service_gap(read_table(spark, folder, "raw_rates"))


SITE_OF_SERVICE_GAP_SQL = statement(
    """
    SELECT billing_code, billing_class, count(*) AS group_count, avg(office) AS avg_rate_11,
           avg(hospital) AS avg_rate_22, avg_rate_22 / avg_rate_11 AS gap_ratio
    FROM means WHERE office IS NOT NULL AND hospital IS NOT NULL GROUP BY 1, 2""",
    means="""
    SELECT billing_code, billing_class, provider_group_id,
           avg(rate) FILTER (list_contains(service_list, '11')) AS office,
           avg(rate) FILTER (list_contains(service_list, '22')) AS hospital
    FROM observed JOIN service_texts USING (service_code) GROUP BY ALL""",
)


def rate_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely placeholder or mistyped prices: those more than a factor of 10 from their item's median."""
    return benchmarks.rate_outliers(read_table(spark, folder, "raw_rates"))


RATE_OUTLIERS_SQL = statement(
    """
    SELECT feed_file, billing_code, billing_class, negotiated_type, rate AS negotiated_rate,
           middle::DOUBLE AS median_rate, if(rate > middle, 'high', 'low') AS direction
    FROM compared WHERE peers >= 5 AND (rate > 10 * middle OR 10 * rate < middle)""",
    compared="""
    SELECT *, median(rate::DECIMAL(18, 3)) FILTER (rate > 0) OVER item AS middle,
           count(*) FILTER (rate > 0) OVER item AS peers
    FROM landed WHERE billing_code IS NOT NULL
    WINDOW item AS (PARTITION BY billing_code, billing_class, negotiated_type)""",
)


def contract_expiry_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Count each payer's rates, billing codes and provider groups by expiry month."""
    return benchmarks.contract_expiry_calendar(read_table(spark, folder, "raw_rates"))


CONTRACT_EXPIRY_CALENDAR_SQL = statement("""
    SELECT reporting_entity_name,
           if(expires = DATE '9999-12-31', 'open_ended', coalesce(strftime(expires, '%Y-%m'), 'unknown')) AS expiry,
           count(*) AS rate_count, count(DISTINCT billing_code) AS code_count,
           count(DISTINCT provider_group_id) AS group_count
    FROM by_group GROUP BY ALL""")


def price_summary_both_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare document prices and feed prices for each payer and billing code."""
    headers = read_table(spark, folder, "file_headers")
    rates = read_table(spark, folder, "raw_rates")
    return benchmarks.compare_document_and_feed_prices(
        read_chunks(spark, folder), headers, rates
    )


PRICE_SUMMARY_BOTH_ROUTES_SQL = statement(
    """
    SELECT reporting_entity_name, billing_code, count(*) FILTER (is_document) AS document_prices,
           avg(amount) FILTER (is_document) AS document_avg, count(*) FILTER (NOT is_document) AS feed_prices,
           avg(amount) FILTER (NOT is_document) AS feed_avg, avg(amount) AS combined_avg
    FROM amounts WHERE amount IS NOT NULL GROUP BY ALL""",
    amounts=f"""
    SELECT reporting_entity_name, billing_code, rate::DOUBLE AS amount, false AS is_document FROM landed
    UNION ALL SELECT {parse_json_sql("header")} ->> 'reporting_entity_name', billing_code, negotiated_rate, true
              FROM staged_prices""",
)


def payer_gaps_by_npi(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payers with the lowest and highest average rate for each provider and billing code."""
    rates = read_table(spark, folder, "raw_rates")
    return provider_prices.payer_gaps_by_npi(
        rates, read_table(spark, folder, "raw_providers")
    )


PAYER_GAPS_BY_NPI_SQL = statement(
    """
    SELECT npi, billing_code, billing_class, count(*) AS payer_count,
           first(payer ORDER BY exact, payer) AS low_payer, min(mean) AS low_rate,
           first(payer ORDER BY exact DESC, payer) AS high_payer, max(mean) AS high_rate,
           high_rate / low_rate AS gap_ratio
    FROM means GROUP BY 1, 2, 3 HAVING payer_count > 1""",
    means=f"""
    SELECT npi, billing_code, billing_class, reporting_entity_name AS payer, avg(rate) AS mean, {_EXACT_MEAN_SQL} AS exact
    FROM reached WHERE billing_code IS NOT NULL AND payer <> '' AND rate > 0 GROUP BY ALL""",
)


def tin_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each TIN's price index relative to the market median, across all its billing codes."""
    rates = read_table(spark, folder, "raw_rates")
    return provider_prices.tin_price_index(
        rates, read_table(spark, folder, "raw_providers")
    )


TIN_PRICE_INDEX_SQL = statement(
    """
    SELECT tin_value, count(*) AS price_count, count(DISTINCT billing_code) AS code_count,
           exp(avg(ln(ratio))) AS price_index
    FROM ratios JOIN owners USING (row_id) GROUP BY ALL""",
    ratios="""
    SELECT row_id, billing_code,
           rate::DOUBLE / median(rate::DOUBLE) OVER (PARTITION BY billing_code, billing_class) AS ratio
    FROM landed WHERE billing_code IS NOT NULL AND rate > 0""",
    owners="""
    SELECT DISTINCT row_id, tin_value
    FROM by_group JOIN raw_providers USING (provider_group_id) WHERE tin_value <> ''""",
)


def approx_npi_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate distinct count of providers with a price, per payer and billing code."""
    rates = read_table(spark, folder, "raw_rates")
    return provider_prices.approx_npi_reach(
        rates, read_table(spark, folder, "raw_providers")
    )
