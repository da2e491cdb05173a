"""Streaming aggregations. No watermark is set, so late data is always included.

Low-cardinality aggregations use Spark's state store and are rewritten in full after each micro-batch.
Those whose key count grows with the data keep their state in warehouse tables instead, so the cost
of a batch depends on its own size rather than on the accumulated state.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ratebook.operators import monitoring
from ratebook.operators.averages import payer_code_averages
from ratebook.operators.flatten import explode_rates_by_group
from ratebook.operators.provider_prices import (
    combine_price_ranges,
    npi_price_ranges,
    build_npi_membership,
)
from ratebook.operators.quality import daily_null_counts
from ratebook.plans.table_changes import merge_into
from ratebook.scratch import materialize
from ratebook.sources.warehouse import Warehouse
from ratebook.streaming.sink import append_batch, start_job

PAYER_CODE_AVERAGES = "payer_code_averages"
NULL_MONITOR = "null_monitor"
NPI_PRICE_RANGES = "npi_price_ranges"
STEP_RUNS = "step_runs"
INGEST_PROGRESS = "ingest_progress"

_PROGRESS_BUCKETS = 16


def start_payer_code_averages(
    warehouse: Warehouse, raw_rates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `payer_code_averages`: the count, range and mean of rates per payer and billing code."""
    averages_df = payer_code_averages(explode_rates_by_group(raw_rates))
    return _start_complete_mode_summary(
        warehouse, PAYER_CODE_AVERAGES, averages_df, every
    )


def start_null_monitor(
    warehouse: Warehouse, raw_rates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `null_monitor`: counts of null code types and service codes per payer folder and delivery day."""
    return _start_complete_mode_summary(
        warehouse, NULL_MONITOR, daily_null_counts(raw_rates), every
    )


def start_npi_price_ranges(
    warehouse: Warehouse,
    raw_rates: DataFrame,
    raw_providers: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain price ranges per provider and code for `read_npi_price_ranges`. The provider data is static."""
    providers_df = build_npi_membership(raw_providers)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        append_batch(
            warehouse,
            NPI_PRICE_RANGES,
            npi_price_ranges(batch_df, providers_df),
            label,
            combine_price_ranges,
        )

    # Spark cannot prune columns through foreachBatch, so select the required columns up front.
    rates_df = raw_rates.select(
        "billing_code", "negotiated_rate", "provider_references", "delivered_at"
    )
    return start_job(warehouse, NPI_PRICE_RANGES, rates_df, write_batch, every)


def read_npi_price_ranges(warehouse: Warehouse) -> DataFrame:
    """Return the price ranges as of the latest batch, with one row per provider and code."""
    return combine_price_ranges(warehouse.read(NPI_PRICE_RANGES))


def start_ingest_progress(
    warehouse: Warehouse, task_log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `ingest_progress`: running, failed and done steps per file, recomputed only for each batch's files."""

    def write_batch(batch_df: DataFrame, label: str) -> None:
        new_runs_df = append_batch(
            warehouse,
            STEP_RUNS,
            monitoring.step_runs(batch_df),
            label,
            monitoring.merge_runs,
        )
        affected_files_df = new_runs_df.select("data_file")
        runs_df = warehouse.read(STEP_RUNS).join(
            affected_files_df, "data_file", "left_semi"
        )

        def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return updates_df.union(
                existing_df.join(affected_files_df, "data_file", "left_anti")
            )

        progress_df = materialize(
            monitoring.ingest_progress(monitoring.merge_runs(runs_df))
        )
        merge_into(
            warehouse,
            INGEST_PROGRESS,
            progress_df,
            upsert,
            "data_file",
            _PROGRESS_BUCKETS,
        )

    return start_job(warehouse, INGEST_PROGRESS, task_log, write_batch, every)


def _start_complete_mode_summary(
    warehouse: Warehouse, table: str, summary_df: DataFrame, every: str | None
) -> StreamingQuery:
    return start_job(
        warehouse,
        table,
        summary_df,
        lambda df, _: warehouse.replace(table, df),
        every,
        "complete",
    )
