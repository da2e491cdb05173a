"""Load CSV feeds from a stage into the landing tables, each file exactly once.

The stage layout is `<payer folder>/<rates or providers>/.../<name>.csv`. Each landing table has two companion
tables: `<table>_rejects` for rejected records and `<table>_files` to track the files already loaded.
"""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from ratebook.concurrency import run_concurrently
from ratebook.frames import row_count, union_by_name, total
from ratebook.functions.names import feed_folder
from ratebook.operators import labels
from ratebook.plans.analytics_tables import build_providers, build_rates
from ratebook.plans.table_changes import Transform, rewrite_loads
from ratebook.schemas import STRING, struct
from ratebook.scratch import materialize, short_lived_scratch
from ratebook.sources import feeds
from ratebook.sources.csv_records import LF, read_records
from ratebook.sources.feeds import Feed
from ratebook.sources.warehouse import Warehouse

FILES_PER_LOAD = 20_000

_log = logging.getLogger(__name__)


def rejects_table_name(feed: Feed) -> str:
    """Return the name of the table that stores a feed's rejected records."""
    return f"{feed.landing_table}_rejects"


def files_table_name(feed: Feed) -> str:
    """Return the name of the table that tracks a feed's loaded files."""
    return f"{feed.landing_table}_files"


def load_feeds(
    warehouse: Warehouse,
    stage: str,
    kinds: Iterable[Feed] = feeds.FEEDS,
    label_rates: Transform | None = None,
    files_per_load: int = FILES_PER_LOAD,
    line_end: str = LF,
) -> DataFrame:
    """Append the stage's new files to the landing tables, applying `label_rates` to rate records.

    Returns target_table, feed_file and action for every staged file: 'loaded', or 'skipped' if it
    was already loaded. Each file is loaded atomically. To recover from a failure, retry the call.
    """
    if files_per_load < 1:
        raise ValueError("files_per_load must be at least 1")
    files = materialize(feeds.list_feed_files(warehouse.spark, stage))

    def load_feed(feed: Feed) -> DataFrame:
        label_transform = label_rates if feed is feeds.RATES else None
        already_loaded = _get_loaded_files(warehouse, feed)
        while (
            _load_file_batch(
                warehouse,
                feed,
                feed.own(files),
                label_transform,
                files_per_load,
                line_end,
            )
            == files_per_load
        ):
            _log.info(
                "loaded %d files into %s, looking for more",
                files_per_load,
                feed.landing_table,
            )
        skipped_files = already_loaded.withColumn("action", lit("skipped"))
        actions = (
            feed.own(files)
            .join(skipped_files, "feed_file", "left")
            .fillna("loaded", "action")
        )
        return actions.select(
            lit(feed.landing_table).alias("target_table"), "feed_file", "action"
        )

    return union_by_name(
        *run_concurrently(
            warehouse.spark, *(partial(load_feed, feed) for feed in kinds)
        )
    )


def run_feed_pipeline(
    warehouse: Warehouse, stage: str, payers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Load the feeds, label each rate by its payer folder, and rebuild the rate and provider tables."""
    load_feeds(
        warehouse, stage, label_rates=partial(labels.overwrite_labels, payers=payers)
    )
    raw_rates, raw_providers = (
        warehouse.read(feed.landing_table) for feed in feeds.FEEDS
    )
    return build_rates(warehouse, raw_rates), build_providers(warehouse, raw_providers)


def summarize_load(warehouse: Warehouse, actions: DataFrame) -> DataFrame:
    """Return each file's load action, row count and reject count. Files that were not redelivered are marked 'kept'."""
    dfs = [actions]
    for feed in feeds.FEEDS:
        target_table = lit(feed.landing_table).alias("target_table")
        for table, count_column in (
            (feed.landing_table, "rows_after"),
            (rejects_table_name(feed), "rejected"),
        ):
            if warehouse.exists(table):
                dfs.append(
                    warehouse.read(table)
                    .groupBy(target_table, "feed_file")
                    .agg(row_count().alias(count_column))
                )
    action = coalesce(F.max("action"), lit("kept"))
    rejected_count = when(action == "loaded", total("rejected")).otherwise(0)
    by_file = union_by_name(*dfs).groupBy("target_table", "feed_file")
    return by_file.agg(
        action.alias("action"),
        total("rows_after").alias("rows_after"),
        rejected_count.alias("rejected"),
    )


def count_payer_rows(warehouse: Warehouse, payer_name: str) -> int:
    """Count the rows in the rates landing table that exactly match `payer_name`."""
    return (
        warehouse.read(feeds.RATES.landing_table)
        .filter(col(labels.ENTITY_NAME_COLUMN) == payer_name)
        .count()
    )


def load_and_reconcile(
    warehouse: Warehouse, stage: str, payers: DataFrame, line_end: str = LF
) -> DataFrame:
    """Append a stage's rate files to the existing landing table and reconcile record counts per payer folder.

    `delivered` is the source record count and must equal `skipped` (already loaded) + `rejected` + `loaded`,
    where the last two are counted in the stored tables. named_before and named_after count rows with the payer's
    name across all folders. unlabelled_after counts the folder's rows whose payer type is still blank.
    """
    feed = feeds.RATES
    folder = feed_folder().alias("feed_folder")
    counts_before = labels.count_labels(warehouse.read(feed.landing_table))
    fill_labels = partial(labels.fill_blank_labels, payers=payers)
    actions = load_feeds(warehouse, stage, [feed], fill_labels, line_end=line_end)
    counts_after = materialize(labels.count_labels(warehouse.read(feed.landing_table)))

    records = read_records(
        feed.own(feeds.list_feed_files(warehouse.spark, stage)), line_end
    )
    counts_per_file = union_by_name(
        records.groupBy("feed_file").agg(row_count().alias("delivered")),
        warehouse.read(rejects_table_name(feed))
        .groupBy("feed_file")
        .agg(row_count().alias("rejected")),
        counts_after.select("feed_file", col("row_count").alias("loaded")),
    )
    is_new = col("action") == "loaded"
    status_counts = actions.join(counts_per_file, "feed_file", "left").select(
        folder,
        "delivered",
        when(~is_new, col("delivered")).alias("skipped"),
        *(when(is_new, col(status)).alias(status) for status in ("rejected", "loaded")),
    )
    sum_exprs = [total(column).alias(column) for column in status_counts.columns[1:]]
    folder_totals = (
        union_by_name(status_counts, payers)
        .groupBy("feed_folder")
        .agg(
            F.max(labels.ENTITY_NAME_COLUMN).alias(labels.ENTITY_NAME_COLUMN),
            *sum_exprs,
        )
    )
    blank_counts = (
        counts_after.filter(col(labels.ENTITY_TYPE_COLUMN) == "")
        .groupBy(folder)
        .agg(total("row_count").alias("unlabelled_after"))
    )
    return (
        folder_totals.join(
            counts_before.groupBy(labels.ENTITY_NAME_COLUMN).agg(
                total("row_count").alias("named_before")
            ),
            labels.ENTITY_NAME_COLUMN,
            "left",
        )
        .join(
            counts_after.groupBy(labels.ENTITY_NAME_COLUMN).agg(
                total("row_count").alias("named_after")
            ),
            labels.ENTITY_NAME_COLUMN,
            "left",
        )
        .join(blank_counts, "feed_folder", "left")
        .select(
            *folder_totals.columns, "named_before", "named_after", "unlabelled_after"
        )
        .fillna(0)
    )


def label_blank_payers(warehouse: Warehouse, payers: DataFrame) -> DataFrame:
    """Backfill blank payer types and names in the rates landing table. Loads without blanks are not rewritten.

    Returns each resulting type and name with its row_count, types_filled and names_filled.
    """
    table = feeds.RATES.landing_table
    counts_before = materialize(labels.count_labels(warehouse.read(table)))
    blank_count, total_count = counts_before.agg(
        total(when(labels.has_blank_label(), col("row_count"))), total("row_count")
    ).first()
    _log.info(
        "%s has %d rows with a blank label and %d without",
        table,
        blank_count,
        total_count - blank_count,
    )
    fill_labels = partial(labels.fill_blank_labels, payers=payers)
    rewrite_loads(
        warehouse, table, lambda df: df.filter(labels.has_blank_label()), fill_labels
    )

    def count_if_filled(label: str) -> Column:
        return when(col(label) != col(f"old_{label}"), col("row_count"))

    label_columns = (labels.ENTITY_TYPE_COLUMN, labels.ENTITY_NAME_COLUMN)
    filled_counts = fill_labels(
        counts_before.withColumns(
            {f"old_{label}": col(label) for label in label_columns}
        )
    ).select(
        *label_columns,
        count_if_filled(labels.ENTITY_TYPE_COLUMN).alias("types_filled"),
        count_if_filled(labels.ENTITY_NAME_COLUMN).alias("names_filled"),
    )
    counts_after = (
        warehouse.read(table)
        .groupBy(*label_columns)
        .agg(row_count().alias("row_count"))
    )
    sum_exprs = (
        total(column).alias(column)
        for column in ("row_count", "types_filled", "names_filled")
    )
    return (
        union_by_name(counts_after, filled_counts)
        .groupBy(*label_columns)
        .agg(*sum_exprs)
    )


def _get_loaded_files(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return the file tracking table, initializing it from the landing table if that was populated externally."""
    if warehouse.exists(files_table_name(feed)):
        return warehouse.read(files_table_name(feed))
    if warehouse.exists(feed.landing_table):
        return warehouse.replace(
            files_table_name(feed),
            warehouse.read(feed.landing_table).select("feed_file").distinct(),
        )
    return warehouse.create(files_table_name(feed), struct(feed_file=STRING))


@short_lived_scratch()
def _load_file_batch(
    warehouse: Warehouse,
    feed: Feed,
    delivered: DataFrame,
    label: Transform | None,
    most: int,
    line_end: str,
) -> int:
    """Load up to `most` new files and return the number loaded.

    Retries are idempotent: the load label only changes when the file tracking table is updated, which
    happens last. A retry therefore overwrites an interrupted attempt's rows instead of duplicating them.
    """
    new_files = delivered.join(
        warehouse.read(files_table_name(feed)), "feed_file", "left_anti"
    )
    batch = materialize(new_files.orderBy("feed_file").limit(most))
    file_count = batch.count()
    if (
        not file_count
        and warehouse.exists(feed.landing_table)
        and warehouse.exists(rejects_table_name(feed))
    ):
        return 0
    append = partial(
        warehouse.append, label=f"files_{warehouse.version(files_table_name(feed))}"
    )
    parsed_records = materialize(feeds.read_feed_files(batch, feed, line_end))
    valid_records = feeds.filter_valid_records(parsed_records)
    run_concurrently(
        warehouse.spark,
        partial(
            append, feed.landing_table, label(valid_records) if label else valid_records
        ),
        partial(
            append,
            rejects_table_name(feed),
            feeds.rejected(parsed_records, feed).hint("rebalance"),
        ),
    )
    warehouse.append(files_table_name(feed), batch.select("feed_file"))
    return file_count
