"""Cluster, update, mask and refresh stored tables, and report on the result."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_json

from ratebook.frames import row_count, union_by_name
from ratebook.functions.dates import time_literal
from ratebook.functions.json_text import classify_service_code
from ratebook.operators.flatten import (
    explode_rates_by_group,
    explode_rates_by_service_code,
)
from ratebook.operators.reconciliation import compare_row_counts
from ratebook.plans import analytics_tables, feed_load, masking, refresh
from ratebook.plans.analytics_tables import (
    DERIVED_TABLES,
    FLATTENED_RATES,
    PROVIDERS,
    RATES,
    RATES_EXPANDED,
)
from ratebook.plans.table_changes import cluster_table, file_number
from ratebook.queries.sql_terms import statement
from ratebook.queries.table_builds import warehouse_with_rates
from ratebook.sources.tables import read_table
from ratebook.sources.warehouse import Warehouse


def cluster_rates_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the rate table by billing code and return each code's row count, rate sum and file range."""
    return _summarize_files_per_code(
        cluster_table(warehouse_with_rates(spark, folder), RATES, "billing_code")
    )


def cluster_expanded_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the expanded rates by billing code and return each code's row count, rate sum and file range.

    The table is first written in delivery order, matching its layout after incremental refreshes.
    """
    warehouse = Warehouse.temporary(spark)
    rates = explode_rates_by_group(read_table(spark, folder, "raw_rates"))
    warehouse.replace(RATES_EXPANDED, explode_rates_by_service_code(rates))
    return _summarize_files_per_code(
        cluster_table(warehouse, RATES_EXPANDED, "billing_code")
    )


def _summarize_files_per_code(clustered_rates: DataFrame) -> DataFrame:
    return (
        clustered_rates.withColumn("file_no", file_number())
        .groupBy("billing_code")
        .agg(
            row_count().alias("row_count"),
            F.sum("negotiated_rate").cast("decimal(38,2)").alias("rate_sum"),
            F.min("file_no").alias("first_file"),
            F.max("file_no").alias("last_file"),
        )
    )


def cluster_providers_by_npi(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the provider table by NPI and return each row with its file number."""
    warehouse = Warehouse.temporary(spark)
    analytics_tables.build_providers(
        warehouse, read_table(spark, folder, "raw_providers")
    )
    return cluster_table(warehouse, PROVIDERS, "npi").withColumn(
        "file_no", file_number()
    )


def masked_rates_copy(
    spark: SparkSession,
    folder: str,
    roles: tuple[str | None, ...] = ("ANALYST_ROLE", "PUBLIC", None),
) -> DataFrame:
    """Clone the flattened rates, mask `description`, and count rows by role, code and visible description."""
    warehouse = Warehouse.temporary(spark)
    masked_table = "masked_rates"
    rates = read_table(spark, folder, "raw_rates")
    providers = read_table(spark, folder, "raw_providers")
    analytics_tables.build_flattened_rates(warehouse, rates, providers)
    warehouse.clone(FLATTENED_RATES, masked_table)
    masking.bind_mask(warehouse, masked_table, "description", masking.Mask())

    def count_rows_for_role(role: str | None) -> DataFrame:
        reader_role = lit(role).cast("string").alias("reader_role")
        grouped_rates = masking.read_as_role(warehouse, masked_table, role).groupBy(
            reader_role, "billing_code", "description"
        )
        return grouped_rates.agg(row_count().alias("row_count"))

    return union_by_name(*map(count_rows_for_role, roles))


MASKED_RATES_COPY_SQL = statement(
    """
    SELECT reader_role, billing_code, if(reader_role = 'ANALYST_ROLE', description, '**MASKED**') AS description,
           count(*) AS row_count
    FROM (SELECT *, unnest(['ANALYST_ROLE', 'PUBLIC', NULL]) AS reader_role FROM flat_rows) GROUP BY 1, 2, 3"""
)


def label_blank_payers(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill blank payer labels in a stored copy of the raw rates and return row counts per label."""
    warehouse = Warehouse.temporary(spark)
    warehouse.replace("raw_rates", read_table(spark, folder, "raw_rates"))
    return feed_load.label_blank_payers(warehouse, read_table(spark, folder, "payers"))


LABEL_BLANK_PAYERS_SQL = statement(
    """
    SELECT new_type AS reporting_entity_type, new_name AS reporting_entity_name, count(*) AS row_count,
           count(*) FILTER (new_type <> old_type) AS types_filled,
           count(*) FILTER (new_name <> old_name) AS names_filled
    FROM relabelled GROUP BY ALL""",
    relabelled="""
    SELECT landed.reporting_entity_type AS old_type, landed.reporting_entity_name AS old_name,
           if(old_type = '', 'HEALTH_INSURANCE_PAYER', old_type) AS new_type,
           if(old_name = '', coalesce(payers.reporting_entity_name, ''), old_name) AS new_name
    FROM landed LEFT JOIN payers USING (feed_folder)""",
)


def parse_service_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Parse service codes in a copy of the rate table and report each raw value's array, outcome and row count."""
    parsed_rates = analytics_tables.parse_service_codes(
        warehouse_with_rates(spark, folder)
    )
    return (
        parsed_rates.groupBy("service_code", "service_code_array")
        .agg(
            classify_service_code("service_code").alias("outcome"),
            row_count().alias("row_count"),
        )
        .withColumn("service_code_array", to_json("service_code_array"))
    )


PARSE_SERVICE_CODES_SQL = statement("""
    SELECT by_group.service_code, if(service_list NOTNULL, to_json(service_list)::VARCHAR, NULL) AS service_code_array,
           CASE WHEN coalesce(trim(by_group.service_code, ' '), '') = '' OR json_type(parsed) = 'NULL' THEN 'missing'
                WHEN json_type(parsed) = 'ARRAY' THEN 'array' WHEN json_type(parsed) = 'VARCHAR' THEN 'scalar'
                ELSE 'invalid' END AS outcome,
           count(*) AS row_count
    FROM by_group LEFT JOIN service_texts USING (service_code) GROUP BY ALL""")


def refresh_derived_tables(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2025, 6, 1)
) -> DataFrame:
    """Build the four derived tables from deliveries before `cutoff`, then incrementally load the rest.

    Return row counts per table and provider group, before and after the refresh.
    """
    warehouse = Warehouse.temporary(spark)
    rates = read_table(spark, folder, "raw_rates")
    providers = read_table(spark, folder, "raw_providers")
    is_before_cutoff = col("delivered_at") < time_literal(cutoff)
    refresh.refresh_derived_tables(
        warehouse, rates.filter(is_before_cutoff), providers.filter(is_before_cutoff)
    )
    tables_before = {table: warehouse.read(table) for table in DERIVED_TABLES}
    refresh.refresh_derived_tables(warehouse, rates, providers)
    return compare_row_counts(
        tables_before,
        {table: warehouse.read(table) for table in DERIVED_TABLES},
        "provider_group_id",
    )


REFRESH_DERIVED_TABLES_SQL = statement(
    """
    SELECT table_name, provider_group_id, count(*) FILTER (delivered_at < TIMESTAMP '2025-06-01') AS rows_before,
           count(*) AS rows_after
    FROM derived GROUP BY ALL""",
    derived="""
    SELECT 'rates' AS table_name, provider_group_id, delivered_at FROM by_group
    UNION ALL SELECT 'providers', provider_group_id, delivered_at FROM by_npi
    UNION ALL SELECT 'rates_expanded', provider_group_id, delivered_at FROM by_service
    UNION ALL SELECT 'flattened_rates', provider_group_id, greatest(by_group.delivered_at, by_npi.delivered_at)
              FROM by_group JOIN by_npi USING (provider_group_id)""",
)
