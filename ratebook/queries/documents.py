"""Parse and validate the pending rate documents in the `rate_files` table."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators import document_rows
from ratebook.operators.document_rules import validate_documents
from ratebook.queries.sql_terms import elements, json_length_sql, statement
from ratebook.sources.documents import CHUNK_SIZE, Documents, read_document_bodies
from ratebook.sources.tables import read_table
from ratebook.sources.warehouse import Warehouse


def extract_file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Write each document's top-level attributes and base names, and return the standard attributes."""
    headers = document_rows.file_headers(_read_documents_without_chunks(spark, folder))
    return document_rows.describe_file_headers(
        Warehouse.temporary(spark).replace("file_headers", headers)
    )


EXTRACT_FILE_HEADERS_SQL = statement(r"""
    SELECT data_file, base_name AS data_file_basename,
           regexp_replace(base_name, '[^\pL\pN]', '_', 'g') AS cleansed_data_file_basename,
           coalesce(array_to_string(list_sort([
               key FOR key IN json_keys(document) IF json_type(document -> key) IN ('VARCHAR', 'BOOLEAN')]), ','), '')
               AS header_keys,
           document ->> 'reporting_entity_name' AS reporting_entity_name,
           document ->> 'reporting_entity_type' AS reporting_entity_type,
           document ->> 'last_updated_on' AS last_updated_on, document ->> 'version' AS version
    FROM readable""")


def extract_segment_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Write each segment's ID, attributes and child counts, and return them with its name and description."""
    headers = document_rows.segment_headers(
        _read_documents_without_chunks(spark, folder)
    )
    return document_rows.describe_segment_headers(
        Warehouse.temporary(spark).replace("segment_headers", headers)
    )


EXTRACT_SEGMENT_HEADERS_SQL = statement(f"""
    SELECT data_file, segment_idx,
           concat(segment ->> 'negotiation_arrangement', '::', segment ->> 'billing_code_type', '::',
                  segment ->> 'billing_code', '::', segment ->> 'billing_code_type_version', '::', segment_idx)
               AS segment_id,
           segment ->> 'name' AS name, segment ->> 'description' AS description,
           {json_length_sql("segment -> 'negotiated_rates'")} AS negotiated_rates_count,
           {json_length_sql("segment -> 'bundled_codes'")} AS bundled_codes_count,
           {json_length_sql("segment -> 'covered_services'")} AS covered_services_count
    FROM document_segments""")


def extract_provider_references(spark: SparkSession, folder: str) -> DataFrame:
    """Write each document's top-level provider references, and return them with their group and NPI counts."""
    references = document_rows.provider_references(
        _read_documents_without_chunks(spark, folder)
    )
    return document_rows.describe_provider_references(
        Warehouse.temporary(spark).replace("provider_refs", references)
    )


EXTRACT_PROVIDER_REFERENCES_SQL = statement(
    f"""
    SELECT data_file, seq_no, entry ->> 'provider_group_id' AS segment_id,
           {json_length_sql("entry -> 'provider_groups'")} AS group_count,
           coalesce(list_sum([{json_length_sql("one -> 'npi'")} FOR one IN {elements("entry -> 'provider_groups'")}]),
                    0)::BIGINT AS npi_count,
           entry ->> 'location' AS location
    FROM entries""",
    entries=f"""
    SELECT data_file, unnest(listed) AS entry, generate_subscripts(listed, 1) - 1 AS seq_no
    FROM (SELECT data_file, {elements("document -> 'provider_references'")} AS listed FROM readable)""",
)


def chunk_segments(
    spark: SparkSession,
    folder: str,
    from_idx: int = 0,
    to_idx: int | None = None,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Write the segments' arrays as numbered Parquet chunks, and return each chunk with its size and price count."""
    chunks = document_rows.chunk_segments(
        _read_documents(spark, folder, chunk_size), from_idx, to_idx
    )
    return document_rows.describe_chunks(
        Warehouse.temporary(spark).replace("chunks", chunks)
    )


CHUNK_SEGMENTS_SQL = statement(
    f"""
    SELECT data_file, segment_idx, segment_type, place // 1000 AS chunk_no, billing_code,
           billing_code_type_and_version, negotiation_arrangement, count(*) AS chunk_size,
           sum({json_length_sql("entry -> 'negotiated_prices'")})::BIGINT AS price_count
    FROM (SELECT * EXCLUDE (listed), unnest(listed) AS entry, generate_subscripts(listed, 1) - 1 AS place FROM arrays)
    GROUP BY ALL""",
    arrays=f"""
    SELECT data_file, segment_idx, segment_type, segment ->> 'billing_code' AS billing_code,
           concat(segment ->> 'billing_code_type', '_', segment ->> 'billing_code_type_version')
               AS billing_code_type_and_version,
           segment ->> 'negotiation_arrangement' AS negotiation_arrangement,
           {elements("segment -> segment_type")} AS listed
    FROM (SELECT *, unnest(['negotiated_rates', 'bundled_codes', 'covered_services']) AS segment_type
          FROM document_segments)""",
)


def plan_segment_ranges(
    spark: SparkSession,
    folder: str,
    segments_per_range: int = document_rows.SEGMENTS_PER_RANGE,
) -> DataFrame:
    """Split each document into consecutive segment ranges and write them to `task_ranges`."""
    ranges = document_rows.segment_ranges(
        _read_documents_without_chunks(spark, folder), segments_per_range
    )
    return Warehouse.temporary(spark).replace("task_ranges", ranges).drop("text_size")


UNNAMED_SEGMENT_RANGES_SQL = statement(f"""
    SELECT data_file, segment_idx // 500 * 500 AS from_idx, max(segment_idx) AS to_idx,
           count(*) AS segments_record_count,
           sum({json_length_sql("segment -> 'negotiated_rates'")})::BIGINT AS rate_records
    FROM document_segments GROUP BY ALL""")


def validate_document_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Return every violation of the disclosure schema, with its document and JSON path."""
    return validate_documents(_read_documents(spark, folder))


def _read_documents(
    spark: SparkSession, folder: str, chunk_size: int = CHUNK_SIZE
) -> Documents:
    return read_document_bodies(read_table(spark, folder, "rate_files"), chunk_size)


def _read_documents_without_chunks(spark: SparkSession, folder: str) -> Documents:
    return read_document_bodies(
        read_table(spark, folder, "rate_files"), with_chunks=False
    )
