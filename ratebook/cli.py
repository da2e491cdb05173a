"""Command-line interface with one subcommand per job. The exit status is 1 if a job did not process all its input."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

import ratebook.queries
from ratebook.operators.history import to_rate_offers
from ratebook.operators.labels import fill_blank_labels
from ratebook.plans import (
    chunk_compaction,
    current_rates,
    document_feeds,
    feed_load,
    masking,
    refresh,
)
from ratebook.plans.ingest.reports import summarize_ingest
from ratebook.plans.ingest.resume import resume_ingest
from ratebook.plans.ingest.run import (
    REJECTED_DOCUMENTS,
    ingest_documents,
    rebuild_price_tables,
)
from ratebook.plans.ingest.settings import DEFAULT_SETTINGS, IngestSettings
from ratebook.plans.ingest.store import STORE_TABLES, create_views
from ratebook.plans.table_changes import cluster_table
from ratebook.schemas import INPUT_TABLES
from ratebook.session import build_session
from ratebook.sources import feeds
from ratebook.sources.csv_records import CRLF, LF
from ratebook.sources.documents import list_documents, read_documents
from ratebook.sources.warehouse import Warehouse
from ratebook.streaming import loads, summaries
from ratebook.streaming.sink import read_input_stream

# Maps each streaming job to its input table and start function.
STREAMS = {
    "feeds": ("feed_records", loads.start_feed_load),
    "documents": ("rate_files", loads.start_document_load),
    "payer-averages": ("raw_rates", summaries.start_payer_code_averages),
    "npi-ranges": ("raw_rates", summaries.start_npi_price_ranges),
    "null-monitor": ("raw_rates", summaries.start_null_monitor),
    "ingest-progress": ("task_log", summaries.start_ingest_progress),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find the public functions in `ratebook.queries` that return a DataFrame, keyed by name."""
    module_names = (
        f"ratebook.queries.{module.name}"
        for module in pkgutil.iter_modules(ratebook.queries.__path__)
    )
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def _ingest(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Ingest the JSON documents in a staging directory, replacing earlier versions."""
    settings = IngestSettings(options.segments_per_range, options.chunk_size)
    statuses = ingest_documents(
        warehouse, list_documents(warehouse.spark, options.stage), settings
    )
    _write_or_show(
        summarize_ingest(warehouse, statuses).orderBy("status", "data_file"), options
    )
    return int(not statuses.filter(col("status") == "error").isEmpty())


def _resume(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Resume an interrupted ingest and list the ranges that could not be completed."""
    incomplete_ranges = resume_ingest(warehouse)
    _write_or_show(incomplete_ranges, options)
    return int(not incomplete_ranges.isEmpty())


def _build_prices(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rebuild the two price tables from the ingested documents."""
    rebuild_price_tables(warehouse)


def _load_feeds(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Append new CSV files from a staging directory to the landing tables."""
    fill_labels = None
    if options.payers:
        payers = warehouse.spark.read.schema(INPUT_TABLES["payers"]).csv(options.payers)
        fill_labels = partial(fill_blank_labels, payers=payers)
    actions = feed_load.load_feeds(
        warehouse,
        options.stage,
        label_rates=fill_labels,
        line_end=CRLF if options.crlf else LF,
    )
    _write_or_show(actions.groupBy("target_table", "action").count(), options)


def _count_payer(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Count the rows in the rates landing table for a payer name."""
    print(feed_load.count_payer_rows(warehouse, options.name))


def _to_feeds(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Convert the JSON documents in a staging directory to CSV feeds and list any unreadable documents."""
    documents = read_documents(list_documents(warehouse.spark, options.stage))
    rejected = warehouse.replace(
        REJECTED_DOCUMENTS,
        document_feeds.write_document_feeds(documents, options.folder),
    )
    _write_or_show(rejected, options)
    return int(not rejected.isEmpty())


def _compact_tree(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Compact a tree of small chunk files, whose directories are named by bare key values, into one table."""
    chunk_compaction.compact_chunk_tree(warehouse, options.root)


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Refresh the four derived tables with new deliveries from the landing tables."""
    landing_tables = (warehouse.read(feed.landing_table) for feed in feeds.FEEDS)
    print(
        f"{refresh.refresh_derived_tables(warehouse, *landing_tables)} deliveries added"
    )


def _merge_current(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Merge rates from the landing table into the current rates table."""
    raw_rates = warehouse.read(feeds.RATES.landing_table)
    recent_rates = raw_rates.filter(
        col("delivered_at") >= lit(options.since).cast("timestamp_ntz")
    )
    current_rates.merge_offers(warehouse, to_rate_offers(recent_rates))


def _cluster(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rewrite a table clustered by the given columns to speed up selective reads."""
    cluster_table(warehouse, options.table, *options.columns)


def _clone(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Create an independent copy of a table."""
    warehouse.clone(options.table, options.copy)


def _mask(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Mask a column for all but the allowed roles."""
    masking.bind_mask(
        warehouse, options.table, options.column, masking.Mask(tuple(options.allow))
    )


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run Spark SQL over the warehouse's tables and views, with masking policies applied."""
    session = warehouse.spark.newSession()
    warehouse = Warehouse(session, warehouse.root, warehouse.namespace)
    warehouse.publish()
    if set(STORE_TABLES) <= set(warehouse.tables()):
        create_views(warehouse)
    masking.create_masked_views(warehouse)
    session.sql(f"SET VAR {masking.ROLE_VARIABLE} = :role", {"role": options.role})
    session.catalog.setCurrentDatabase(warehouse.namespace)
    _write_or_show(session.sql(options.statement), options)


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a streaming job over the Parquet files that arrive in a directory."""
    table, start_query = STREAMS[options.job]
    if start_query is summaries.start_npi_price_ranges:
        start_query = partial(
            start_query, raw_providers=warehouse.read(feeds.PROVIDERS.landing_table)
        )
    start_query(
        warehouse,
        read_input_stream(warehouse.spark, options.inbox, table),
        every=options.every,
    ).awaitTermination()


def _superseded(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """List the directories no longer referenced by any table, in the order they should be deleted."""
    for table in warehouse.tables():
        for directory in warehouse.superseded(table):
            print(directory)


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with so many cores",
    )
    common.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder",
    )
    common.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print otherwise"
    )
    parser = argparse.ArgumentParser(prog="ratebook", description=ratebook.__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def add_job(
        name: str, handler: Callable[[Warehouse, argparse.Namespace], int | None]
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=[common]
        )
        command.add_argument("warehouse", help="the folder of the stored tables")
        command.add_argument(
            "--namespace", default="analytics", help="their namespace in the catalog"
        )
        command.set_defaults(run=handler)
        return command

    ingest = add_job("ingest", _ingest)
    ingest.add_argument("stage", help="a folder of .json and .json.gz files")
    ingest.add_argument(
        "--segments-per-range", type=int, default=DEFAULT_SETTINGS.segments_per_range
    )
    ingest.add_argument("--chunk-size", type=int, default=DEFAULT_SETTINGS.chunk_size)
    add_job("resume", _resume)
    add_job("build-prices", _build_prices)
    load = add_job("load-feeds", _load_feeds)
    load.add_argument(
        "stage", help="a folder with <payer>/rates and <payer>/providers below it"
    )
    load.add_argument(
        "--payers",
        metavar="CSV",
        help="lines of folder,name with which to fill in blank labels",
    )
    load.add_argument(
        "--crlf", action="store_true", help="records end with CRLF instead of LF"
    )
    add_job("count-payer", _count_payer).add_argument("name")
    convert = add_job("to-feeds", _to_feeds)
    convert.add_argument("stage", help="a folder of .json and .json.gz files")
    convert.add_argument(
        "folder",
        help="the payer folder, in a stage of feeds, to write rates and providers into",
    )
    add_job("compact-tree", _compact_tree).add_argument("root")
    add_job("refresh", _refresh)
    add_job("merge-current", _merge_current).add_argument(
        "--since", default="0001-01-01", help="earliest delivery"
    )
    cluster = add_job("cluster", _cluster)
    cluster.add_argument("table")
    cluster.add_argument("columns", nargs="+")
    clone = add_job("clone", _clone)
    clone.add_argument("table")
    clone.add_argument("copy")
    mask = add_job("mask", _mask)
    mask.add_argument("table")
    mask.add_argument("column")
    mask.add_argument(
        "--allow", nargs="*", default=masking.Mask().allowed_roles, metavar="ROLE"
    )
    sql = add_job("sql", _sql)
    sql.add_argument("statement")
    sql.add_argument("--role", help="the reader's role; without one every mask applies")
    stream = add_job("stream", _stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("inbox")
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; by default stop when caught up",
    )
    add_job("superseded", _superseded)

    query = commands.add_parser(
        "query",
        help="Run a ready-made query over a folder of tables.",
        parents=[common],
    )
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="see list-queries",
    )
    query.add_argument("tables", help="the folder that holds <table>.parquet")
    commands.add_parser("list-queries", help="Say what each ready-made query returns.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list-queries":
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ratebook").setLevel(logging.INFO)
    spark = spark or build_session(options.local)
    if options.command == "query":
        _write_or_show(discover_queries()[options.name](spark, options.tables), options)
        return 0
    return (
        options.run(Warehouse(spark, options.warehouse, options.namespace), options)
        or 0
    )
