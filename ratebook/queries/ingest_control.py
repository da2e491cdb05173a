"""Set up, monitor, reconcile and purge the document ingestion control tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators import monitoring, reconciliation
from ratebook.plans.ingest import store
from ratebook.plans.ingest.store import (
    FILE_HEADERS,
    SEGMENT_HEADERS,
    STORE_TABLES,
    TASK_LOG,
    TASK_RANGES,
)
from ratebook.queries.sql_terms import base_name, minutes_between_sql, statement
from ratebook.queries.staged import (
    NEGOTIATED_PRICES_SQL,
    RATE_RECORDS_SQL,
    RATE_SEGMENTS_SQL,
)
from ratebook.sources.tables import read_chunks, read_table
from ratebook.sources.warehouse import Warehouse

# Default as-of time for computing the elapsed time of steps that are still running.
REPORT_TIME = datetime(2025, 7, 1)


def arrangement_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the segment headers with their IDs split into arrangement, code, code type, version and index."""
    return monitoring.arrangement_headers(read_table(spark, folder, SEGMENT_HEADERS))


ARRANGEMENT_HEADERS_SQL = """
    SELECT id[1] AS negotiation_arrangement, id[3] AS billing_code, id[2] AS billing_code_type,
           id[4] AS billing_code_type_version, id[5] AS segment_idx, id[6] AS additional_attr, * EXCLUDE (id)
    FROM (SELECT *, list_resize(string_split(segment_id, '::'), 6, '') AS id FROM segment_headers)"""


def running_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ingestion steps that are still running, with their assigned segment ranges."""
    return monitoring.running_steps(
        read_table(spark, folder, TASK_LOG), read_table(spark, folder, TASK_RANGES)
    )


RUNNING_STEPS_SQL = """
    SELECT task_name, start_time, bucket, assigned_task_name, from_idx, to_idx, segments_record_count
    FROM task_log JOIN task_ranges USING (data_file)
    WHERE end_time IS NULL AND strpos(lower(task_name), lower(assigned_task_name)) > 0"""


def ingest_elapsed(
    spark: SparkSession, folder: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return each file's elapsed ingestion time, using `now` as the end time of running steps."""
    return monitoring.ingest_elapsed(read_table(spark, folder, TASK_LOG), now)


INGEST_ELAPSED_SQL = f"""
    SELECT data_file, began AS start_time, ended AS end_time, {minutes_between_sql("began", "ended")} AS elapsed_minutes
    FROM (SELECT data_file, min(start_time) AS began, max(coalesce(end_time, TIMESTAMP '2025-07-01')) AS ended
          FROM task_log GROUP BY ALL)"""


def segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the steps that reached EOF, with their record range, segment count, elapsed minutes and parsing error."""
    return monitoring.segment_counts(read_table(spark, folder, TASK_LOG))


_status_integer_sql = (
    "TRY_CAST(regexp_extract(status ->> '{}', '^[+-]?[0-9]+$') AS BIGINT)".format
)

SEGMENT_COUNTS_SQL = statement(
    f"""
    SELECT DISTINCT data_file, task_name, {_status_integer_sql("start_rec_num")} AS start_rec_num,
           {_status_integer_sql("end_rec_num")} AS end_rec_num, {_status_integer_sql("last_seg_no")} AS total_no_of_segments,
           {minutes_between_sql("start_time", "end_time")} AS elapsed, status ->> 'Parsing_error' AS parsing_error,
           status ->> 'EOF_Reached' AS eof_reached
    FROM logged WHERE eof_reached IN ('True', 'true') ORDER BY start_rec_num NULLS LAST"""
)


def unfinished_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Find the segment ranges with no successful run, which must be reprocessed on restart."""
    return monitoring.find_unfinished_ranges(
        read_table(spark, folder, TASK_RANGES), read_table(spark, folder, TASK_LOG)
    )


UNFINISHED_RANGES_SQL = statement(
    """
    SELECT task_ranges.data_file, assigned_task_name, from_idx, to_idx,
           CASE WHEN count(start_time) = 0 THEN 'not_started' WHEN count(end_time) < count(*) THEN 'running'
                ELSE 'failed' END AS state,
           count(DISTINCT start_time) AS attempts, max(start_time) AS last_start
    FROM task_ranges LEFT JOIN logged
        ON logged.data_file = task_ranges.data_file AND ends_with(lower(task_name), lower(assigned_task_name))
    GROUP BY ALL HAVING count(*) FILTER (end_time NOTNULL AND (status ->> 'Parsing_error') ISNULL) = 0"""
)


def reconcile_segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Check each segment for completeness by comparing its header's count with its staged rate records."""
    headers = read_table(spark, folder, SEGMENT_HEADERS)
    return reconciliation.reconcile_segment_counts(headers, read_chunks(spark, folder))


RECONCILE_SEGMENT_COUNTS_SQL = statement(
    """
    SELECT base_name, segment_idx, expected AS expected_records, coalesce(stored, 0) AS staged_records,
           CASE WHEN announced.base_name IS NULL THEN 'no_header' WHEN expected IS NULL THEN 'unknown'
                ELSE ['short', 'ok', 'excess'][sign(staged_records - expected) + 2] END AS status
    FROM announced FULL JOIN present USING (base_name, segment_idx)""",
    announced=f"""
    SELECT {base_name("data_file")} AS base_name, TRY_CAST(split_part(segment_id, '::', 5) AS BIGINT) AS segment_idx,
           max(negotiated_rates_count) AS expected
    FROM segment_headers WHERE regexp_full_match(split_part(segment_id, '::', 5), '[0-9]{{1,18}}') GROUP BY ALL""",
    present="""
    SELECT base_name, seq_no AS segment_idx, sum(len(negotiated_rates))::BIGINT AS stored
    FROM keyed_chunks WHERE segment_type = 'negotiated_rates' AND seq_no IS NOT NULL GROUP BY ALL""",
)


def staged_header_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find files whose prices the views drop or duplicate due to missing or duplicate headers or base name collisions."""
    return reconciliation.staged_header_mismatches(
        read_chunks(spark, folder), read_table(spark, folder, FILE_HEADERS)
    )


STAGED_HEADER_MISMATCHES_SQL = statement("""
    SELECT base_name, CASE WHEN headers IS NULL THEN 'no_header' WHEN names > 1 THEN 'shared_base_name'
                           WHEN headers > 1 THEN 'repeated_header' WHEN chunks IS NULL THEN 'no_chunks' END AS problem,
           coalesce(chunks, 0) AS chunk_rows, coalesce(headers, 0) AS header_rows, coalesce(names, 0) AS files
    FROM (SELECT base_name, count(*) AS chunks FROM keyed_chunks GROUP BY ALL)
    FULL JOIN (SELECT data_file_basename AS base_name, count(*) AS headers, count(DISTINCT data_file) AS names
               FROM file_headers WHERE base_name IS NOT NULL GROUP BY ALL) USING (base_name)
    WHERE problem IS NOT NULL""")


def setup_catalog_and_views(
    spark: SparkSession, folder: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Create the six ingestion tables and seven views, load the tables, and return each object's row count."""
    warehouse = Warehouse.temporary(spark)
    store.create_store(warehouse)
    views = store.create_views(warehouse, now)
    store.import_tables(
        warehouse, {table: read_table(spark, folder, table) for table in STORE_TABLES}
    )
    return store.count_object_rows(warehouse, STORE_TABLES, views)


_VIEW_DEFINITIONS = {
    "rate_segments": RATE_SEGMENTS_SQL,
    "rate_records": RATE_RECORDS_SQL,
    "negotiated_prices": NEGOTIATED_PRICES_SQL,
    "arrangement_headers": ARRANGEMENT_HEADERS_SQL,
    "running_steps": RUNNING_STEPS_SQL,
    "ingest_elapsed": INGEST_ELAPSED_SQL,
    "segment_counts": SEGMENT_COUNTS_SQL,
}
_row_count_sql = "SELECT '{}' AS object_name, '{}' AS object_kind, count(*) AS row_count FROM {}".format

SETUP_CATALOG_AND_VIEWS_SQL = "\nUNION ALL ".join(
    [_row_count_sql(table, "table", table) for table in STORE_TABLES]
    + [
        _row_count_sql(view, "view", f"({view_sql})")
        for view, view_sql in _VIEW_DEFINITIONS.items()
    ]
)

_PURGED_TABLES = (TASK_LOG, TASK_RANGES, FILE_HEADERS, SEGMENT_HEADERS)


def purge_file_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the pending documents' rows from four control tables, and return per-file row counts before and after."""
    warehouse = Warehouse.temporary(spark)
    store.import_tables(
        warehouse, {table: read_table(spark, folder, table) for table in _PURGED_TABLES}
    )
    before = {table: warehouse.read(table) for table in _PURGED_TABLES}
    store.purge_files(
        warehouse, read_table(spark, folder, "rate_files"), _PURGED_TABLES
    )
    return reconciliation.compare_row_counts(
        before, {table: warehouse.read(table) for table in before}, "data_file"
    )


PURGE_FILE_ROWS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, data_file, count(*) AS rows_before,
               count(*) FILTER (data_file NOT IN (SELECT data_file FROM rate_files)) AS rows_after
        FROM {table} GROUP BY data_file""" for table in _PURGED_TABLES
)
