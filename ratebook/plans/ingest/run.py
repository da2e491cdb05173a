"""Entry points for document ingestion."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, min_by, struct, when

from ratebook.concurrency import run_concurrently
from ratebook.functions.names import base_name
from ratebook.operators import document_rows
from ratebook.plans.analytics_tables import build_npi_price_table, build_price_table
from ratebook.plans.ingest import store
from ratebook.plans.ingest.log import log_plan_steps
from ratebook.plans.ingest.ranges import plan_ranges, store_ranges
from ratebook.plans.ingest.settings import DEFAULT_SETTINGS, IngestSettings
from ratebook.plans.table_changes import delete_matching
from ratebook.scratch import materialize
from ratebook.sources.documents import DOCUMENT_FILE_SCHEMA, Documents, read_documents
from ratebook.sources.warehouse import Warehouse

REJECTED_DOCUMENTS = "refused_documents"


def ingest_documents(
    warehouse: Warehouse, files: DataFrame, settings: IngestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Ingest `files` (see `list_documents`) into the warehouse, replacing any existing data for them.

    Returns data_file, status ('success' or 'error') and message for each file. Invalid files are logged
    and skipped without affecting the others. All written data is readable on return.
    """
    files = materialize(files.select(DOCUMENT_FILE_SCHEMA.names))
    documents = read_documents(files, settings.chunk_size)
    files = materialize(
        files.join(
            _find_rejected_documents(warehouse, documents, settings), "data_file"
        )
    )
    valid_documents = documents.without(files.filter(col("error").isNotNull()))

    store.purge_files(warehouse, files, [store.TASK_LOG])
    with log_plan_steps(warehouse, files, settings):
        replace_rows = partial(_replace_rows, warehouse, files)
        ranges, *_ = run_concurrently(
            warehouse.spark,
            lambda: replace_rows(
                store.TASK_RANGES, plan_ranges(valid_documents, settings)
            ),
            lambda: replace_rows(
                store.SEGMENT_HEADERS, document_rows.segment_headers(valid_documents)
            ),
            lambda: replace_rows(
                store.PROVIDER_REFS, document_rows.provider_references(valid_documents)
            ),
            lambda: _replace_headers(
                warehouse, files, document_rows.file_headers(valid_documents)
            ),
        )
    store_ranges(warehouse, valid_documents.chunks, ranges, settings)
    store.create_missing_tables(warehouse)

    status = when(col("error").isNull(), "success").otherwise("error")
    return files.select(
        "data_file",
        status.alias("status"),
        coalesce("error", lit("ingested")).alias("message"),
    )


def reingest_documents(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Ingest new versions of the `files` that already have a stored header, and skip the rest.

    The base name collision check is disabled because these names were already accepted.
    """
    existing_files = files.join(
        warehouse.read(store.FILE_HEADERS), "data_file", "left_semi"
    )
    return ingest_documents(
        warehouse, existing_files, IngestSettings(share_base_names=True)
    )


def run_document_pipeline(
    warehouse: Warehouse, files: DataFrame, settings: IngestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Ingest the documents, record the rejected files, and rebuild both price tables."""
    statuses = ingest_documents(warehouse, files, settings)
    warehouse.replace(REJECTED_DOCUMENTS, statuses.filter(col("status") == "error"))
    return rebuild_price_tables(warehouse)


def rebuild_price_tables(warehouse: Warehouse) -> DataFrame:
    """Rebuild the nested and per-NPI price tables from all ingested documents, and return the per-NPI table."""
    prices = build_price_table(
        warehouse, warehouse.read(store.CHUNKS), warehouse.read(store.FILE_HEADERS)
    )
    return build_npi_price_table(warehouse, prices)


def _find_rejected_documents(
    warehouse: Warehouse, documents: Documents, settings: IngestSettings
) -> DataFrame:
    """Return each data_file and its error, if any. Base name collisions favor a stored file, then the lowest name."""
    files = documents.files.select("data_file", "error", base_name().alias("base_name"))
    if settings.share_base_names:
        return files.drop("base_name")
    candidates = files.filter(col("error").isNull()).select(
        "base_name", "data_file", lit(True).alias("is_new")
    )
    if warehouse.exists(store.FILE_HEADERS):
        other_headers = warehouse.read(store.FILE_HEADERS).join(
            files, "data_file", "left_anti"
        )
        candidates = candidates.union(
            other_headers.select(base_name(), "data_file", lit(False))
        )
    name_owners = candidates.groupBy("base_name").agg(
        min_by("data_file", struct("is_new", "data_file")).alias("owner")
    )
    collision_error = when(
        col("owner") != col("data_file"),
        concat(lit("its base name belongs to "), "owner"),
    )
    return files.join(name_owners, "base_name", "left").select(
        "data_file", coalesce("error", collision_error).alias("error")
    )


def _replace_rows(
    warehouse: Warehouse, files: DataFrame, table: str, rows: DataFrame
) -> DataFrame:
    store.purge_files(warehouse, files, [table])
    return warehouse.append(table, store.conform_to_schema(table, rows))


def _replace_headers(
    warehouse: Warehouse, files: DataFrame, new_headers: DataFrame
) -> None:
    """Delete the files' old chunks, then replace their headers atomically.

    The old headers are replaced last because they identify the files' chunks and mark the files as ingested.
    """
    headers = store.conform_to_schema(store.FILE_HEADERS, new_headers)
    affected_headers = headers
    if warehouse.exists(store.FILE_HEADERS):
        stored_headers = warehouse.read(store.FILE_HEADERS)
        affected_headers = headers.unionByName(
            stored_headers.join(files, "data_file", "left_semi")
        )
        headers = headers.unionByName(
            stored_headers.join(files, "data_file", "left_anti")
        )
    delete_matching(
        warehouse, store.CHUNKS, affected_headers.select(base_name().alias("p_data_fl"))
    )
    warehouse.replace(store.FILE_HEADERS, headers)
