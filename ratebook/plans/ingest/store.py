"""Tables and views used by document ingestion."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ratebook.concurrency import run_concurrently
from ratebook.frames import row_count, union_by_name
from ratebook.functions.dates import UTC_NOW_SQL, current_time_literal
from ratebook.operators import monitoring, price_views
from ratebook.plans.table_changes import delete_matching
from ratebook.schemas import CHUNK_KEYS, INPUT_TABLES, STRING
from ratebook.sources import catalog
from ratebook.sources.chunk_tree import with_path_keys
from ratebook.sources.warehouse import Warehouse

CHUNKS = "staged_chunks"
FILE_HEADERS = "file_headers"
SEGMENT_HEADERS = "segment_headers"
PROVIDER_REFS = "provider_refs"
TASK_RANGES = "task_ranges"
TASK_LOG = "task_log"
STORE_TABLES = (
    CHUNKS,
    FILE_HEADERS,
    SEGMENT_HEADERS,
    PROVIDER_REFS,
    TASK_RANGES,
    TASK_LOG,
)

_COLUMN_DEFAULTS = {"inserted_at": UTC_NOW_SQL, "start_time": UTC_NOW_SQL}


def get_table_schema(table: str) -> StructType:
    """Return the schema of one of the six ingest tables.

    The five chunk keys are stored as columns because a billing code may contain a slash. Imported chunks
    record their source in `file_path`, and newly ingested chunks record it in `data_file`.
    """
    if table == CHUNKS:
        return StructType([*INPUT_TABLES[CHUNKS], *CHUNK_KEYS]).add("data_file", STRING)
    return catalog.with_defaults(INPUT_TABLES[table], _COLUMN_DEFAULTS)


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Conform `df` to a table's schema, filling missing columns with their default (the current time or null)."""
    schema = get_table_schema(table)
    missing_columns = {
        field.name: (
            current_time_literal()
            if field.name in _COLUMN_DEFAULTS
            else lit(None).cast(field.dataType)
        )
        for field in schema
        if field.name not in df.columns
    }
    return df.withColumns(missing_columns).to(schema)


def create_store(warehouse: Warehouse, tables: Iterable[str] = STORE_TABLES) -> None:
    """Create empty tables with their schemas, replacing any that exist."""
    run_concurrently(
        warehouse.spark,
        *(partial(warehouse.create, table, get_table_schema(table)) for table in tables)
    )


def create_missing_tables(warehouse: Warehouse) -> None:
    """Create any ingest tables that do not exist yet."""
    create_store(
        warehouse, [table for table in STORE_TABLES if not warehouse.exists(table)]
    )


def import_tables(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite the given tables with data from a previous store."""
    conformed_dfs = {
        table: conform_to_schema(table, with_path_keys(df) if table == CHUNKS else df)
        for table, df in tables.items()
    }
    run_concurrently(
        warehouse.spark,
        *(partial(warehouse.replace, table, conformed_dfs[table]) for table in tables)
    )


def create_views(warehouse: Warehouse, now: datetime | None = None) -> list[str]:
    """Create or replace the seven views and return their names. `now` sets a fixed end time for unfinished steps."""
    sql_name = warehouse.sql_name
    views = {
        "rate_segments": price_views.rate_segments_sql(
            sql_name(CHUNKS), sql_name(FILE_HEADERS)
        ),
        "rate_records": price_views.rate_records_sql(sql_name("rate_segments")),
        "negotiated_prices": price_views.negotiated_prices_sql(
            sql_name("rate_records")
        ),
        "arrangement_headers": monitoring.arrangement_headers_sql(
            sql_name(SEGMENT_HEADERS)
        ),
        "running_steps": monitoring.running_steps_sql(
            sql_name(TASK_LOG), sql_name(TASK_RANGES)
        ),
        "ingest_elapsed": monitoring.ingest_elapsed_sql(sql_name(TASK_LOG), now),
        "segment_counts": monitoring.segment_counts_sql(sql_name(TASK_LOG)),
    }
    for view, query in views.items():
        catalog.create_view(warehouse.spark, sql_name(view), query)
    return list(views)


def count_object_rows(
    warehouse: Warehouse, tables: Iterable[str], views: Iterable[str]
) -> DataFrame:
    """Return object_name, object_kind and row_count for each table and view, read through the catalog."""
    object_kinds = dict.fromkeys(tables, "table") | dict.fromkeys(views, "view")
    counts = (
        warehouse.spark.table(warehouse.sql_name(name)).select(
            lit(name).alias("object_name"),
            lit(kind).alias("object_kind"),
            row_count().alias("row_count"),
        )
        for name, kind in object_kinds.items()
    )
    return union_by_name(*counts)


def purge_files(warehouse: Warehouse, files: DataFrame, tables: Iterable[str]) -> None:
    """Delete all rows from the given control tables whose data_file exactly matches one of `files`."""
    file_names = files.select("data_file")
    run_concurrently(
        warehouse.spark,
        *(partial(delete_matching, warehouse, table, file_names) for table in tables)
    )
