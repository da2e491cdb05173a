"""Reconciliation checks between tables that should be consistent with each other."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    posexplode_outer,
    when,
)

from ratebook.frames import union_by_name, total
from ratebook.functions.lists import rate_record_count
from ratebook.functions.names import base_name
from ratebook.operators.monitoring import arrangement_headers
from ratebook.operators.price_views import rate_chunks


def compare_row_counts(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Return table_name, `key`, rows_before and rows_after for two snapshots of the same tables."""
    snapshots = [
        df.select(lit(table).alias("table_name"), key, lit(is_after).alias("is_after"))
        for is_after, tables in ((False, before), (True, after))
        for table, df in tables.items()
    ]
    is_after = col("is_after")
    counts = (
        count_if(~is_after).alias("rows_before"),
        count_if(is_after).alias("rows_after"),
    )
    return union_by_name(*snapshots).groupBy("table_name", key).agg(*counts)


def reconcile_segment_counts(
    segment_headers: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Compare the rate record count declared in each segment's header with the staged count.

    `status` is 'ok', 'short' (a step failed), 'excess' (a step ran twice or a stale version remains),
    'unknown' if the header has no count, or 'no_header'.
    """
    declared = (
        arrangement_headers(segment_headers)
        .filter(col("segment_idx").rlike(r"^[0-9]{1,18}\z"))
        .select(
            base_name().alias("base_name"),
            col("segment_idx").cast("long"),
            "negotiated_rates_count",
            lit(1).alias("header"),
        )
    )
    staged = (
        rate_chunks(chunks)
        .filter(col("seq_no").isNotNull())
        .select(
            col("p_data_fl").alias("base_name"),
            col("seq_no").alias("segment_idx"),
            rate_record_count().alias("records"),
        )
    )
    expected = F.max("negotiated_rates_count")
    actual = total("records")
    status = (
        when(count("header") == 0, "no_header")
        .when(expected.isNull(), "unknown")
        .when(actual < expected, "short")
        .when(actual == expected, "ok")
        .otherwise("excess")
    )
    segments = union_by_name(declared, staged).groupBy("base_name", "segment_idx")
    return segments.agg(
        expected.alias("expected_records"),
        actual.alias("staged_records"),
        status.alias("status"),
    )


def staged_header_mismatches(chunks: DataFrame, file_headers: DataFrame) -> DataFrame:
    """Find base names with mismatched chunks and headers, which make the views drop or duplicate prices.

    `problem` is the first match among 'no_header', 'shared_base_name', 'repeated_header' and 'no_chunks'.
    """
    staged = chunks.select(col("p_data_fl").alias("base_name"), lit(1).alias("chunk"))
    headers = file_headers.select(
        col("data_file_basename").alias("base_name"), "data_file"
    )
    counts = (
        union_by_name(staged, headers.filter(col("base_name").isNotNull()))
        .groupBy("base_name")
        .agg(
            count("chunk").alias("chunk_rows"),
            count("data_file").alias("header_rows"),
            count_distinct("data_file").alias("files"),
        )
    )
    problem = (
        when(col("header_rows") == 0, "no_header")
        .when(col("files") > 1, "shared_base_name")
        .when(col("header_rows") > 1, "repeated_header")
        .when(col("chunk_rows") == 0, "no_chunks")
    )
    report = counts.select(
        "base_name", problem.alias("problem"), "chunk_rows", "header_rows", "files"
    )
    return report.filter(col("problem").isNotNull())


def unmatched_provider_groups(
    raw_rates: DataFrame, raw_providers: DataFrame
) -> DataFrame:
    """Find provider groups dropped by the rate-to-provider join, with the number of rates affected.

    `problem` is the first match among 'no_provider_row', 'no_rates' and 'no_npis'.
    """
    references = raw_rates.select(
        explode("provider_references").alias("provider_group_id"), lit(1).alias("rate")
    )
    members = raw_providers.select(
        "provider_group_id", posexplode_outer("npi").alias("place", "npi")
    )
    counts = (
        union_by_name(
            references, members.withColumn("opens_row", coalesce("place", lit(0)) == 0)
        )
        .filter(col("provider_group_id").isNotNull())
        .groupBy("provider_group_id")
        .agg(
            count("rate").alias("rate_references"),
            count_if("opens_row").alias("provider_rows"),
            count_distinct("npi").alias("npis"),
        )
    )
    problem = (
        when(col("provider_rows") == 0, "no_provider_row")
        .when(col("rate_references") == 0, "no_rates")
        .when(col("npis") == 0, "no_npis")
    )
    report = counts.select(
        "provider_group_id",
        problem.alias("problem"),
        "rate_references",
        "provider_rows",
        "npis",
    )
    return report.filter(col("problem").isNotNull())
