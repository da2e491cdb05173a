"""Resume an interrupted ingest."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratebook.concurrency import run_concurrently
from ratebook.operators.monitoring import RANGE_KEY, find_unfinished_ranges
from ratebook.plans.ingest.log import fail_abandoned_steps, get_logged_file_configs
from ratebook.plans.ingest.ranges import (
    filter_chunks_by_ranges,
    discard_ranges,
    store_ranges,
)
from ratebook.plans.ingest.run import ingest_documents
from ratebook.plans.ingest.settings import IngestSettings
from ratebook.plans.ingest.store import TASK_LOG, TASK_RANGES, create_missing_tables
from ratebook.scratch import materialize
from ratebook.sources.documents import read_documents
from ratebook.sources.warehouse import Warehouse


def resume_ingest(warehouse: Warehouse) -> DataFrame:
    """Resume an interrupted ingest using only the stored task log and range plan.

    Finished ranges are not reprocessed. Returns the ranges that remain unfinished because their
    source file is unknown, missing or modified; those files must be reingested.
    """
    create_missing_tables(warehouse)
    plan = warehouse.read(TASK_RANGES)
    log = warehouse.read(TASK_LOG)
    file_configs, unfinished_ranges, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(get_logged_file_configs(log)),
        lambda: materialize(
            plan.join(find_unfinished_ranges(plan, log), list(RANGE_KEY), "left_semi")
        ),
        lambda: fail_abandoned_steps(warehouse, get_logged_file_configs(log)),
    )
    unplanned_files = file_configs.filter(~col("planned"))
    pending_files = unplanned_files.unionByName(
        file_configs.filter("planned").join(unfinished_ranges, "data_file", "left_semi")
    )
    for is_planned, logged_settings in (
        pending_files.select("planned", "settings").distinct().collect()
    ):
        settings = IngestSettings(*logged_settings)
        batch = pending_files.filter(
            (col("planned") == is_planned) & (col("settings") == settings.as_column())
        )
        if is_planned:
            _reprocess_ranges(
                warehouse, batch.select("source.*"), unfinished_ranges, settings
            )
        else:
            ingest_documents(warehouse, batch.select("source.*"), settings)
    return find_unfinished_ranges(warehouse.read(TASK_RANGES), warehouse.read(TASK_LOG))


def _reprocess_ranges(
    warehouse: Warehouse,
    files: DataFrame,
    unfinished_ranges: DataFrame,
    settings: IngestSettings,
) -> None:
    """Delete any chunks written for the files' unfinished ranges, then reprocess those ranges."""
    documents, _ = run_concurrently(
        warehouse.spark,
        partial(read_documents, files, settings.chunk_size),
        partial(
            discard_ranges,
            warehouse,
            unfinished_ranges.join(files, "data_file", "left_semi"),
            settings,
        ),
    )
    ranges = unfinished_ranges.join(documents.readable, "data_file", "left_semi")
    store_ranges(
        warehouse,
        filter_chunks_by_ranges(documents.chunks, ranges, settings),
        ranges,
        settings,
    )
