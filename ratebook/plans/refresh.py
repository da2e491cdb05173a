"""Incrementally refresh the four derived tables from the landing tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ratebook.concurrency import run_concurrently
from ratebook.frames import union_by_name, with_column_evaluated_once
from ratebook.functions.json_text import service_codes
from ratebook.operators import flatten
from ratebook.plans.analytics_tables import (
    APPLIED_DELIVERIES,
    FLATTENED_RATES,
    PROVIDERS,
    RATES,
    RATES_EXPANDED,
)
from ratebook.schemas import DELIVERY_METADATA
from ratebook.scratch import materialize, short_lived_scratch
from ratebook.sources.warehouse import Warehouse


@short_lived_scratch()
def refresh_derived_tables(
    warehouse: Warehouse, raw_rates: DataFrame, raw_providers: DataFrame
) -> int:
    """Refresh the derived tables and return the number of newly applied deliveries.

    Deliveries are tracked by feed file and timestamp, so late-arriving ones are not missed. The first
    call does a full build. Later calls append only the rows produced by new deliveries, under a load
    label that changes once those deliveries are recorded as applied. This makes retries idempotent:
    the next call overwrites any loads left by an interrupted one.
    """
    deliveries = union_by_name(
        _select_deliveries(raw_rates, RATES),
        _select_deliveries(raw_providers, PROVIDERS),
    ).distinct()
    if (
        warehouse.exists(APPLIED_DELIVERIES)
        and not (applied := warehouse.read(APPLIED_DELIVERIES)).isEmpty()
    ):
        pending = materialize(deliveries.join(applied, deliveries.columns, "left_anti"))
        if pending.isEmpty():
            return 0
        rows_by_table = _build_incremental_rows(raw_rates, raw_providers, pending)
        write = partial(
            warehouse.append, label=f"refresh_{warehouse.version(APPLIED_DELIVERIES)}"
        )
    else:
        pending, rows_by_table, write = (
            deliveries,
            _build_derived_tables(raw_rates, raw_providers),
            warehouse.replace,
        )
    run_concurrently(
        warehouse.spark,
        *(partial(write, table, df) for table, df in rows_by_table.items()),
    )
    return warehouse.append(APPLIED_DELIVERIES, pending).count()


def _select_deliveries(raw_df: DataFrame, kind: str) -> DataFrame:
    return raw_df.select(lit(kind).alias("kind"), *DELIVERY_METADATA.names)


def _build_derived_tables(
    raw_rates: DataFrame, raw_providers: DataFrame
) -> dict[str, DataFrame]:
    """Build each derived table's rows. Service codes are parsed once per price, before exploding by provider group."""
    parsed = with_column_evaluated_once(
        raw_rates, "service_code_array", service_codes("service_code")
    )
    return {
        FLATTENED_RATES: flatten.flattened_rates(raw_rates, raw_providers),
        RATES_EXPANDED: flatten.explode_rates_by_service_code(
            flatten.explode_rates_by_group(parsed, "service_code_array")
        ),
        RATES: flatten.explode_rates_by_group(raw_rates),
        PROVIDERS: flatten.explode_providers_by_npi(raw_providers),
    }


def _build_incremental_rows(
    raw_rates: DataFrame, raw_providers: DataFrame, pending: DataFrame
) -> dict[str, DataFrame]:
    """Build the rows `pending` adds to each table, joining new rates to all providers and old rates to new providers."""

    def join_pending(raw_df: DataFrame, kind: str, how: str) -> DataFrame:
        return raw_df.join(
            pending.filter(col("kind") == kind), DELIVERY_METADATA.names, how
        )

    new_rates = materialize(join_pending(raw_rates, RATES, "left_semi"))
    old_rates = join_pending(raw_rates, RATES, "left_anti")
    new_providers = materialize(join_pending(raw_providers, PROVIDERS, "left_semi"))
    flattened = union_by_name(
        flatten.flattened_rates(new_rates, raw_providers),
        flatten.flattened_rates(old_rates, new_providers),
    )
    return _build_derived_tables(new_rates, new_providers) | {
        FLATTENED_RATES: flattened
    }
