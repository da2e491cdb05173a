"""Read previously ingested Parquet chunks as a partitioned dataset and through the three price views."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, to_json

from ratebook.frames import row_count
from ratebook.functions.dates import time_literal
from ratebook.operators import price_views
from ratebook.operators.document_rows import element_count
from ratebook.queries.sql_terms import statement
from ratebook.schemas import CHUNK_KEYS
from ratebook.scratch import materialize, create_scratch_folder
from ratebook.sources.chunk_tree import TreeTable, append_to_tree, read_tree
from ratebook.sources.tables import read_chunks, read_table
from ratebook.sources.warehouse import Warehouse

_CHUNK_COLUMNS = """data_file, base_name AS data_fl_basename, seq_no AS segment_idx, negotiation_arrangement, billing_code,
    billing_code_type_version_and_version, name, description, chunk_no, chunk_size"""


def read_staged_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Write the chunks partitioned by source file and segment type, then read them back as one table."""
    root = create_scratch_folder(spark, "chunks")
    append_to_tree(read_chunks(spark, folder), root)
    columns = (*CHUNK_KEYS.names, "seq_no", "chunk_no", "name", "description")
    return read_tree(spark, root).select(
        *columns, element_count().alias("element_count")
    )


READ_STAGED_CHUNKS_SQL = statement("""
    SELECT base_name AS p_data_fl, billing_code AS p_billing_code,
           billing_code_type_version_and_version AS p_billing_code_type_and_version,
           negotiation_arrangement AS p_negotiation_arrangement, segment_type AS p_segment_type,
           seq_no, chunk_no, name, description,
           coalesce(len(negotiated_rates), 0) + coalesce(len(bundled_codes), 0) + coalesce(len(covered_services), 0)
               AS element_count
    FROM keyed_chunks""")


def refresh_staged_table(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2025, 4, 1)
) -> DataFrame:
    """Count a catalog table's chunks per file before and after appending those ingested at or after `cutoff`."""
    chunks = read_chunks(spark, folder)
    headers = read_table(spark, folder, "file_headers")
    initial_files = (
        headers.filter(col("inserted_at") < time_literal(cutoff))
        .select("data_file_basename")
        .toDF("p_data_fl")
    )
    root = create_scratch_folder(spark, "chunks")
    partition_columns = ("p_segment_type",)

    append_to_tree(
        chunks.join(initial_files, "p_data_fl", "left_semi"), root, partition_columns
    )
    table = TreeTable(
        spark,
        Warehouse.temporary(spark).sql_name("staged_chunks"),
        root,
        partition_columns,
    )
    counts_before = materialize(
        table.read().groupBy("p_data_fl").agg(row_count().alias("chunks_before"))
    )

    append_to_tree(
        chunks.join(initial_files, "p_data_fl", "left_anti"), root, partition_columns
    )
    table.refresh()
    counts_after = (
        table.read().groupBy("p_data_fl").agg(row_count().alias("chunks_after"))
    )
    return counts_before.join(counts_after, "p_data_fl", "right").fillna(0)


REFRESH_STAGED_TABLE_SQL = statement("""
    SELECT base_name AS p_data_fl,
           count(*) FILTER (base_name IN (
               SELECT data_file_basename FROM file_headers WHERE inserted_at < TIMESTAMP '2025-04-01'))
               AS chunks_before,
           count(*) AS chunks_after
    FROM keyed_chunks GROUP BY 1""")


def rate_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged rate chunks with their source file and billing attributes."""
    return price_views.rate_segments(*_read_staged_tables(spark, folder)).drop(
        "negotiated_rates", "segment_chunk_raw"
    )


RATE_SEGMENTS_SQL = statement(f"SELECT {_CHUNK_COLUMNS} FROM headed_chunks")


def rate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per rate record, with its index in the chunk and its price and provider group counts."""
    arrays_to_count = {
        "price_count": "negotiated_prices",
        "group_count": "provider_groups",
    }
    records = price_views.rate_records(*_read_staged_tables(spark, folder))
    records_with_counts = records.withColumns(
        {
            alias: array_size(column).cast("long")
            for alias, column in arrays_to_count.items()
        }
    )
    return records_with_counts.drop("segment_chunk_raw", *arrays_to_count.values())


RATE_RECORDS_SQL = statement(f"""
    SELECT {_CHUNK_COLUMNS}, negotiated_rates_record_index, len(record.negotiated_prices) AS price_count,
           len(record.provider_groups) AS group_count
    FROM staged_records""")


def negotiated_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per negotiated price, with its array indexes and JSON-encoded service codes."""
    prices = price_views.negotiated_prices(*_read_staged_tables(spark, folder))
    return prices.withColumn("service_code", to_json("service_code")).drop(
        "segment_chunk_raw", "provider_groups"
    )


NEGOTIATED_PRICES_SQL = statement(f"""
    SELECT {_CHUNK_COLUMNS}, negotiated_rates_record_index, negotiated_prices_record_index, billing_class, expiration_date,
           negotiated_rate, negotiated_type,
           if(price.service_code NOTNULL, to_json(price.service_code)::VARCHAR, NULL) AS service_code
    FROM staged_prices""")


def _read_staged_tables(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_chunks(spark, folder), read_table(spark, folder, "file_headers")
