"""Exactly-once streaming ingestion of CSV records and rate documents."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit
from pyspark.sql.streaming import StreamingQuery

from ratebook.concurrency import run_concurrently
from ratebook.frames import row_count, union_by_name, total
from ratebook.operators.document_rows import typed_chunks
from ratebook.operators.flatten import to_price_table, explode_rates_by_group
from ratebook.operators.price_views import RATES_SEGMENT_TYPE, explode_segment_prices
from ratebook.scratch import materialize
from ratebook.sources import feeds
from ratebook.sources.documents import read_document_bodies
from ratebook.sources.warehouse import Warehouse
from ratebook.streaming.sink import append_batch, start_job

STREAMED_RATES = "streamed_rates"
STREAMED_REJECTS = "streamed_rates_rejects"
STREAMED_RECORD_COUNTS = "streamed_record_counts"
STREAMED_PRICES = "streamed_prices"
UNREADABLE_DOCUMENTS = "unreadable_documents"


def start_feed_load(
    warehouse: Warehouse, feed_records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append incoming rate records to a typed rate table and write invalid records to a rejects table."""

    def write_batch(batch_df: DataFrame, label: str) -> None:
        parsed_df = materialize(feeds.parse_records(batch_df, feeds.RATES))
        append = partial(append_batch, warehouse, label=label)
        run_concurrently(
            warehouse.spark,
            partial(
                append,
                STREAMED_RATES,
                explode_rates_by_group(
                    feeds.filter_valid_records(parsed_df), "feed_file"
                ),
            ),
            partial(append, STREAMED_REJECTS, feeds.rejected(parsed_df, feeds.RATES)),
            partial(
                append,
                STREAMED_RECORD_COUNTS,
                parsed_df.groupBy("feed_file").agg(row_count().alias("records")),
            ),
        )

    return start_job(
        warehouse, "feed_load", feeds.RATES.own(feed_records), write_batch, every
    )


def feed_load_summary(warehouse: Warehouse) -> DataFrame:
    """Return the record, reject and rate row counts and the sum of rates for each streamed feed file."""
    union_df = union_by_name(
        warehouse.read(STREAMED_RECORD_COUNTS),
        warehouse.read(STREAMED_REJECTS).select("feed_file", lit(1).alias("rejected")),
        warehouse.read(STREAMED_RATES).select(
            "feed_file", lit(1).alias("rate_rows"), "negotiated_rate"
        ),
    )
    counts = (
        total(column).alias(column) for column in ("records", "rejected", "rate_rows")
    )
    return union_df.groupBy("feed_file").agg(
        *counts, F.sum("negotiated_rate").cast("decimal(38,2)").alias("rate_sum")
    )


def start_document_load(
    warehouse: Warehouse, rate_files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append prices from uploaded documents to a price table and record any unreadable documents."""

    def write_batch(batch_df: DataFrame, label: str) -> None:
        documents = read_document_bodies(batch_df)
        chunks = typed_chunks(
            documents.chunks.filter(col("segment_type") == RATES_SEGMENT_TYPE)
        )
        segments = chunks.withColumnRenamed(
            "billing_code_type_and_version", "billing_code_type_version_and_version"
        )
        unreadable_df = documents.files.select("data_file", "error").dropna()
        run_concurrently(
            warehouse.spark,
            partial(
                append_batch,
                warehouse,
                STREAMED_PRICES,
                to_price_table(explode_segment_prices(segments)),
                label,
            ),
            partial(
                append_batch, warehouse, UNREADABLE_DOCUMENTS, unreadable_df, label
            ),
        )

    return start_job(warehouse, "document_load", rate_files, write_batch, every)


def document_load_summary(warehouse: Warehouse) -> DataFrame:
    """Return the price count and the min, mean and max rate for each streamed document and billing code."""
    return (
        warehouse.read(STREAMED_PRICES)
        .groupBy("data_file", "billing_code")
        .agg(
            row_count().alias("price_count"),
            F.min("negotiated_rate").alias("min_rate"),
            avg("negotiated_rate").alias("avg_rate"),
            F.max("negotiated_rate").alias("max_rate"),
        )
    )
