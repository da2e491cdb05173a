"""Data quality reports on feeds and raw rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ratebook.frames import union_by_name
from ratebook.operators import labels, quality, reconciliation
from ratebook.queries.sql_terms import is_number_sql, statement
from ratebook.schemas import RATE_TEXT_COLUMNS
from ratebook.sources.tables import read_table


def null_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Report null counts and percentages for `flattened_rates.billing_code_type` and `raw_rates.service_code`."""
    rates = read_table(spark, folder, "raw_rates")
    providers = read_table(spark, folder, "raw_providers")
    metrics_by_table = {
        "flattened_rates": quality.flat_null_metrics(
            rates, providers, ["billing_code_type"]
        ),
        "raw_rates": quality.null_metrics(rates, ["service_code"]),
    }
    return union_by_name(
        *(
            df.select(lit(table).alias("table_name"), "*")
            for table, df in metrics_by_table.items()
        )
    )


NULL_METRICS_SQL = statement(
    "SELECT *, 100 * null_count::DOUBLE / nullif(row_count, 0) AS null_percent FROM counts",
    counts="""
    SELECT 'flattened_rates' AS table_name, 'billing_code_type' AS column_name, count(*) AS row_count,
           count(*) - count(billing_code_type) AS null_count FROM flat_rows
    UNION ALL SELECT 'raw_rates', 'service_code', count(*), count(*) - count(service_code) FROM raw_rates""",
)


def unlabelled_rate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single row counting the raw rates with blank, null and fully populated payer labels."""
    entity_type = col(labels.ENTITY_TYPE_COLUMN)
    entity_name = col(labels.ENTITY_NAME_COLUMN)
    return quality.count_where(
        read_table(spark, folder, "raw_rates"),
        blank_types=entity_type == "",
        blank_names=entity_name == "",
        null_labels=entity_type.isNull() | entity_name.isNull(),
        labelled=(entity_type != "") & (entity_name != ""),
    )


UNLABELLED_RATE_COUNTS_SQL = """
    SELECT count(*) AS row_count,
           count(*) FILTER (kind = '') AS blank_types, count(*) FILTER (payer = '') AS blank_names,
           count(*) FILTER (kind ISNULL OR payer ISNULL) AS null_labels,
           count(*) FILTER (kind <> '' AND payer <> '') AS labelled
    FROM (SELECT reporting_entity_type AS kind, reporting_entity_name AS payer FROM raw_rates)"""


def rejected_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the CSV feed records that a load would reject, without loading any data."""
    return quality.rejected_feed_records(read_table(spark, folder, "feed_records"))


REJECTED_FEED_RECORDS_SQL = statement("""
    SELECT feed_file, record_no, reason, len(fields) AS field_count, record_text
    FROM csv_records WHERE reason NOTNULL""")


def invalid_rate_values(spark: SparkSession, folder: str) -> DataFrame:
    """Report the rates, dates and service codes that fail type conversion, per feed file."""
    return quality.find_invalid_values(read_table(spark, folder, "raw_rates"))


INVALID_RATE_VALUES_SQL = statement(
    "SELECT *, count(*) AS row_count FROM failures WHERE bad_value IS NOT NULL GROUP BY ALL",
    failures=f"""
    SELECT feed_file, 'negotiated_rate' AS column_name, negotiated_rate AS bad_value,
           if({is_number_sql("negotiated_rate")}, 'too_large', 'not_a_number') AS reason FROM landed WHERE rate IS NULL
    UNION ALL SELECT feed_file, 'expiration_date', expiration_date, 'not_a_date' FROM landed WHERE expires IS NULL
    UNION ALL SELECT feed_file, 'service_code', service_code, 'bad_json'
              FROM landed JOIN service_texts USING (service_code)
              WHERE trim(service_code, ' ') <> ''
                AND coalesce(json_type(parsed), '') NOT IN ('ARRAY', 'VARCHAR', 'NULL')""",
)


def feed_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls, empty strings and distinct values in each string column of the raw rates, per payer folder."""
    return quality.feed_column_profile(read_table(spark, folder, "raw_rates"))


FEED_COLUMN_PROFILE_SQL = statement(
    f"""
    SELECT feed_folder, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
           count(*) FILTER (cell = '') AS empty_count, 100 * null_count::DOUBLE / row_count AS null_percent,
           count(DISTINCT cell) AS distinct_count
    FROM landed UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({", ".join(RATE_TEXT_COLUMNS)})) GROUP BY 1, 2"""
)


def unmatched_provider_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the provider groups dropped by the rate-to-provider join, with the number of rates affected."""
    rates = read_table(spark, folder, "raw_rates")
    providers = read_table(spark, folder, "raw_providers")
    return reconciliation.unmatched_provider_groups(rates, providers)


UNMATCHED_PROVIDER_GROUPS_SQL = statement(
    """
    SELECT provider_group_id,
           CASE WHEN provider_rows = 0 THEN 'no_provider_row' WHEN rate_references = 0 THEN 'no_rates'
                WHEN npis = 0 THEN 'no_npis' END AS problem, rate_references, provider_rows, npis
    FROM counts WHERE problem IS NOT NULL AND provider_group_id IS NOT NULL""",
    counts="""
    SELECT provider_group_id, coalesce(used, 0) AS rate_references, coalesce(sent, 0) AS provider_rows,
           coalesce(listed, 0) AS npis
    FROM (SELECT provider_group_id, count(*) AS used FROM by_group GROUP BY ALL)
    FULL JOIN (SELECT provider_group_id, count(*) AS sent FROM raw_providers GROUP BY ALL) USING (provider_group_id)
    LEFT JOIN (SELECT provider_group_id, count(DISTINCT npi) AS listed FROM by_npi GROUP BY ALL)
        USING (provider_group_id)""",
)


def conflicting_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Find conflicting rates for the same provider group and billing attributes within a feed file."""
    return quality.conflicting_rates(read_table(spark, folder, "raw_rates"))


CONFLICTING_RATES_SQL = statement(
    """
    SELECT feed_file, billing_code, billing_class, negotiated_type, service_code, provider_group_id,
           count(DISTINCT rate) AS distinct_rates, count(*) AS row_count, min(rate) AS min_rate, max(rate) AS max_rate
    FROM by_group WHERE provider_group_id IS NOT NULL AND rate IS NOT NULL GROUP BY ALL HAVING distinct_rates > 1"""
)
