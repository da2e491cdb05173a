"""Reports on a document ingest. All counts come from the stored tables, not from the source documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, isnotnull, isnull, lit, when

from ratebook.frames import union_by_name, total
from ratebook.functions.lists import rate_record_count, summed_lengths
from ratebook.functions.names import base_name
from ratebook.operators.document_rows import SEGMENTS_PER_RANGE, range_start
from ratebook.operators.monitoring import DONE, join_range_runs
from ratebook.plans.ingest.store import (
    CHUNKS,
    FILE_HEADERS,
    PROVIDER_REFS,
    SEGMENT_HEADERS,
    TASK_LOG,
    TASK_RANGES,
)
from ratebook.sources.stage import list_files
from ratebook.sources.warehouse import Warehouse


def list_stage_files(
    spark: SparkSession, stage: str, file_headers: DataFrame, input_folder: str = "data"
) -> DataFrame:
    """List a stage's files with their size, modification time and whether they were ingested from `input_folder`."""
    ingested_paths = file_headers.select(
        concat(lit(f"{input_folder}/" if input_folder else ""), "data_file").alias(
            "known"
        )
    ).distinct()
    files = list_files(spark, stage).join(
        ingested_paths, col("relative_path") == col("known"), "left"
    )
    return files.select(
        "relative_path",
        "size_bytes",
        "modified_at",
        isnotnull("known").alias("ingested_before"),
    )


def summarize_ingest(warehouse: Warehouse, statuses: DataFrame) -> DataFrame:
    """Return each file's ingest status with counts of stored segments, ranges, references, rate records and chunks."""
    stored_counts = _sum_counts_per_file(
        _read_with_count_column(warehouse, SEGMENT_HEADERS, "segments"),
        _read_with_count_column(warehouse, TASK_RANGES, "ranges"),
        _read_with_count_column(warehouse, PROVIDER_REFS, "provider_references"),
        warehouse.read(CHUNKS).select(
            "data_file",
            rate_record_count().alias("rate_records"),
            lit(1).alias("chunks"),
        ),
    )
    return statuses.join(stored_counts, "data_file", "left").fillna(0)


def summarize_reingest(
    warehouse: Warehouse, previous_headers: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Return the outcome (replaced, failed or untouched) and current counts for each file in `previous_headers`."""
    stored_counts = _sum_counts_per_file(
        _read_with_count_column(warehouse, FILE_HEADERS, "header_rows"),
        _read_with_count_column(warehouse, SEGMENT_HEADERS, "segment_rows"),
        _read_with_count_column(warehouse, PROVIDER_REFS, "reference_rows"),
    )
    record_counts = (
        warehouse.read(CHUNKS)
        .groupBy("p_data_fl")
        .agg(F.sum(rate_record_count()).alias("rate_records"))
    )
    outcome = (
        when(isnull("status"), "untouched")
        .when(col("status") == "success", "replaced")
        .otherwise("failed")
    )
    return (
        previous_headers.select("data_file")
        .distinct()
        .join(statuses, "data_file", "left")
        .join(stored_counts, "data_file", "left")
        .join(record_counts, base_name() == col("p_data_fl"), "left")
        .select(
            "data_file",
            outcome.alias("outcome"),
            *stored_counts.columns[1:],
            "rate_records",
        )
        .fillna(0)
    )


def summarize_ranges(
    warehouse: Warehouse, segments_per_range: int = SEGMENTS_PER_RANGE
) -> DataFrame:
    """Count the stored rate records, prices and successful runs for each planned range."""
    runs = join_range_runs(warehouse.read(TASK_RANGES), warehouse.read(TASK_LOG))
    chunks = warehouse.read(CHUNKS).select(
        "data_file",
        range_start(segments_per_range, "seq_no").alias("from_idx"),
        rate_record_count().alias("rate_records"),
        summed_lengths("negotiated_rates.negotiated_prices").alias("prices"),
    )
    ranges = (
        union_by_name(runs, chunks)
        .groupBy("data_file", "from_idx")
        .agg(
            F.max("to_idx").alias("to_idx"),
            total("rate_records").alias("rate_records"),
            total("prices").alias("prices"),
            count_if(col("run_state") == DONE).alias("finished_runs"),
        )
    )
    return ranges.filter(col("to_idx").isNotNull())


def _read_with_count_column(
    warehouse: Warehouse, table: str, count_column: str
) -> DataFrame:
    return warehouse.read(table).select("data_file", lit(1).alias(count_column))


def _sum_counts_per_file(*dfs: DataFrame) -> DataFrame:
    counts = union_by_name(*dfs)
    return counts.groupBy("data_file").agg(
        *(total(column).alias(column) for column in counts.columns[1:])
    )
