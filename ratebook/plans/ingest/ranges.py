"""Plan segment ranges, and write or delete their chunks."""

import math
import uuid
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, floor, lit, pmod, xxhash64

from ratebook.frames import total
from ratebook.operators.document_rows import (
    as_staged,
    range_start,
    segment_ranges,
    typed_chunks,
)
from ratebook.plans.ingest.log import log_range_steps
from ratebook.plans.ingest.settings import IngestSettings
from ratebook.plans.ingest.store import CHUNKS, TASK_RANGES, conform_to_schema
from ratebook.plans.table_changes import rewrite_loads
from ratebook.scratch import materialize
from ratebook.sources.catalog import LOAD_COLUMN
from ratebook.sources.documents import Documents
from ratebook.sources.warehouse import Warehouse

LOADS_PER_WRITE = 16

_RANGE_JOIN_KEY = ["data_file", "from_idx"]


def plan_ranges(documents: Documents, settings: IngestSettings) -> DataFrame:
    """Return the documents' ranges, each assigned to a write `bucket`. Only files over `load_bytes` span buckets."""
    ranges = materialize(segment_ranges(documents, settings.segments_per_range))
    num_buckets = max(
        1, math.ceil(ranges.agg(total("text_size")).first()[0] / settings.load_bytes)
    )
    preceding_window = (
        Window.partitionBy("data_file")
        .orderBy("from_idx")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offset = floor(
        coalesce(F.sum("text_size").over(preceding_window), lit(0))
        / settings.load_bytes
    )
    return ranges.withColumn(
        "bucket",
        pmod(F.hash("data_file") + bucket_offset, lit(num_buckets)).cast("string"),
    )


def filter_chunks_by_ranges(
    chunks: DataFrame, ranges: DataFrame, settings: IngestSettings
) -> DataFrame:
    """Return the `Documents.chunks` rows that fall within `ranges`, each with its range's bucket."""
    keyed_chunks = chunks.drop("bucket").withColumn(
        "from_idx", range_start(settings.segments_per_range)
    )
    return keyed_chunks.join(ranges.select(*_RANGE_JOIN_KEY, "bucket"), _RANGE_JOIN_KEY)


def store_ranges(
    warehouse: Warehouse, chunks: DataFrame, ranges: DataFrame, settings: IngestSettings
) -> None:
    """Parse and store `chunks` in one logged write per bucket. They must exactly match the planned `ranges`."""
    segment_totals = (
        warehouse.read(TASK_RANGES)
        .groupBy("data_file")
        .agg((F.max("to_idx") + 1).alias("segment_total"))
    )
    ranges = materialize(ranges.join(segment_totals, "data_file"))
    for bucket_ranges, bucket_chunks in _iter_buckets(chunks, ranges, settings):
        with log_range_steps(warehouse, bucket_ranges):
            staged_chunks = conform_to_schema(
                CHUNKS, as_staged(typed_chunks(bucket_chunks))
            ).withColumn(LOAD_COLUMN, _new_load_label())
            warehouse.append_loads(
                CHUNKS,
                staged_chunks.sortWithinPartitions(
                    LOAD_COLUMN, "p_segment_type", "p_billing_code"
                ),
            )


def discard_ranges(
    warehouse: Warehouse, ranges: DataFrame, settings: IngestSettings
) -> None:
    """Delete any stored chunks for the given ranges."""

    def join_ranges(how: str, stored_chunks: DataFrame) -> DataFrame:
        keyed_chunks = stored_chunks.withColumn(
            "from_idx", range_start(settings.segments_per_range, "seq_no")
        )
        return keyed_chunks.join(ranges, _RANGE_JOIN_KEY, how).select(
            stored_chunks.columns
        )

    rewrite_loads(
        warehouse,
        CHUNKS,
        partial(join_ranges, "left_semi"),
        partial(join_ranges, "left_anti"),
    )


def _new_load_label() -> Column:
    """Build a label that hash-partitions a write by base name, so replacing a document rewrites only a small part."""
    return concat(
        lit(f"load_{uuid.uuid4().hex}_"), pmod(xxhash64("p_data_fl"), LOADS_PER_WRITE)
    )


def _iter_buckets(
    chunks: DataFrame, ranges: DataFrame, settings: IngestSettings
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield each bucket's ranges and chunks. Multiple buckets are partitioned on disk to avoid repeated full scans."""
    buckets = sorted(row.bucket for row in ranges.select("bucket").distinct().collect())
    if len(buckets) == 1:
        yield ranges, chunks
        return
    chunks = materialize(
        filter_chunks_by_ranges(chunks, ranges, settings).hint("rebalance", "bucket"),
        ("bucket",),
    )
    for bucket in buckets:
        yield ranges.filter(col("bucket") == bucket), chunks.filter(
            col("bucket") == bucket
        )
