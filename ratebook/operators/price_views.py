"""The three views over staged chunks: rate segments, rate records and prices.

Each is defined once, as SQL over named relations, and serves both as a catalog view and as a
DataFrame function. Chunks must include their five path-derived columns (see `sources.chunk_tree`).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from ratebook.functions.dates import iso_date_sql
from ratebook.schemas import CHUNK_SCHEMA
from ratebook.sources.catalog import apply_view_query

RATES_SEGMENT_TYPE = "negotiated_rates"


def rate_segments_sql(chunks: str, file_headers: str) -> str:
    """Return SQL that joins rate chunks to file headers on base name, dropping chunks without a header."""
    return f"""
        WITH rate_chunks AS (
            SELECT p_data_fl AS data_fl_basename,
                   seq_no AS segment_idx,
                   p_negotiation_arrangement AS negotiation_arrangement,
                   p_billing_code AS billing_code,
                   p_billing_code_type_and_version AS billing_code_type_version_and_version,
                   name, description, chunk_no,
                   bigint(array_size(negotiated_rates.provider_references)) AS chunk_size,
                   negotiated_rates,
                   struct({", ".join(CHUNK_SCHEMA.names)}) AS segment_chunk_raw
            FROM {chunks}
            WHERE p_segment_type = '{RATES_SEGMENT_TYPE}')
        SELECT header.data_file, rate_chunks.*
        FROM rate_chunks JOIN {file_headers} header ON header.data_file_basename = data_fl_basename
    """


def rate_records_sql(segments: str) -> str:
    """Return SQL that explodes segments to one row per rate record, with its index in the chunk."""
    return f"""
        SELECT * EXCEPT (negotiated_rates, place, record),
               bigint(place) AS negotiated_rates_record_index,
               record.negotiated_prices, record.provider_groups
        FROM {segments}
        LATERAL VIEW posexplode(negotiated_rates) AS place, record
    """


def negotiated_prices_sql(records: str) -> str:
    """Return SQL that explodes records to one typed row per price, with its index in the record."""
    return f"""
        SELECT * EXCEPT (negotiated_prices, place, price),
               bigint(place) AS negotiated_prices_record_index,
               price.billing_class,
               {iso_date_sql("price.expiration_date")} AS expiration_date,
               price.negotiated_rate, price.negotiated_type, price.service_code
        FROM {records}
        LATERAL VIEW posexplode(negotiated_prices) AS place, price
    """


def rate_segments(chunks: DataFrame, file_headers: DataFrame) -> DataFrame:
    """Return the rate chunks with their source file and billing attributes."""
    return apply_view_query(rate_segments_sql, chunks, file_headers)


def rate_records(chunks: DataFrame, file_headers: DataFrame) -> DataFrame:
    """Return the rate records, with their prices and inline provider groups still nested."""
    return apply_view_query(rate_records_sql, rate_segments(chunks, file_headers))


def negotiated_prices(chunks: DataFrame, file_headers: DataFrame) -> DataFrame:
    """Return the prices, with their record's inline provider groups still nested."""
    return explode_segment_prices(rate_segments(chunks, file_headers))


def explode_segment_prices(segments: DataFrame) -> DataFrame:
    """Explode the `negotiated_rates` column of any DataFrame to one row per price, keeping the other columns."""
    return apply_view_query(
        negotiated_prices_sql, apply_view_query(rate_records_sql, segments)
    )


def rate_chunks(chunks: DataFrame) -> DataFrame:
    """Filter to the chunks that contain rate records."""
    return chunks.filter(col("p_segment_type") == RATES_SEGMENT_TYPE)


def extract_chunk_rates(chunks: DataFrame, *keys: str) -> DataFrame:
    """Return `keys` and negotiated_rate for every price, without reading provider groups (most of the data)."""
    records = chunks.select(
        *keys, explode("negotiated_rates.negotiated_prices").alias("prices")
    )
    return records.select(
        *keys, explode("prices.negotiated_rate").alias("negotiated_rate")
    )


def join_headers(
    df: DataFrame, file_headers: DataFrame, header_col: str = "data_file"
) -> DataFrame:
    """Inner join file headers on base name (`p_data_fl`) to add `header_col`, giving one row per matching header."""
    headers = file_headers.select(
        col("data_file_basename").alias("p_data_fl"), header_col
    )
    return df.drop(header_col).join(headers, "p_data_fl")
