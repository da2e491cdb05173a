"""Monitor ingestion progress using the control tables.

The `_sql` functions define catalog views over named relations. Their counterparts without the
suffix apply the same queries to DataFrames.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    length,
    lower,
    max_by,
    right,
    when,
)

from ratebook.frames import row_count
from ratebook.functions.dates import UTC_NOW_SQL, minutes_between_sql, time_sql
from ratebook.functions.json_text import json_field, parse_json_sql
from ratebook.schemas import INPUT_TABLES, STRING, struct
from ratebook.sources.catalog import apply_view_query

RANGE_KEY = ("data_file", "assigned_task_name", "from_idx", "to_idx")

# The fields of a '::'-delimited segment id, in order.
SEGMENT_ID_FIELDS = (
    "negotiation_arrangement",
    "billing_code_type",
    "billing_code",
    "billing_code_type_version",
    "segment_idx",
    "additional_attr",
)

# The keys of a step's JSON status.
STATUS_KEYS = (
    "start_rec_num",
    "end_rec_num",
    "last_seg_no",
    "Parsing_error",
    "EOF_Reached",
)

# Step run states. If a run is logged with multiple states, the highest takes precedence.
RUNNING, FAILED, DONE = range(3)


def arrangement_headers_sql(segment_headers: str) -> str:
    """Build SQL that prepends the parsed id fields to segment headers, with the billing code before its type."""
    fields = [
        f"split_part(segment_id, '::', {position}) AS {name}"
        for position, name in enumerate(SEGMENT_ID_FIELDS, 1)
    ]
    arrangement, code_type, code, *rest = fields
    columns = [
        arrangement,
        code,
        code_type,
        *rest,
        *INPUT_TABLES["segment_headers"].names,
    ]
    return f"SELECT {', '.join(columns)} FROM {segment_headers}"


def running_steps_sql(task_log: str, task_ranges: str) -> str:
    """Build SQL that joins running steps to their file's ranges where the step name contains the range name.

    Matching is case-insensitive. Comparing every step with every range would be quadratic for a large
    file. Instead, step names are exploded into substrings for an equi-join, using the few distinct
    lengths of the file's range names.
    """
    return f"""
        WITH ranges AS (SELECT *, lower(assigned_task_name) AS folded FROM {task_ranges}),
        widths AS (SELECT DISTINCT data_file, length(folded) AS width FROM ranges),
        steps AS (SELECT *, lower(task_name) AS whole FROM {task_log} WHERE end_time IS NULL),
        windows AS (
            SELECT data_file, task_name, start_time, explode(array_distinct(transform(
                       sequence(1, length(whole) - width + 1), place -> substr(whole, place, width)))) AS folded
            FROM steps JOIN widths USING (data_file)
            WHERE width <= length(whole))
        SELECT task_name, start_time, bucket, assigned_task_name, from_idx, to_idx, segments_record_count
        FROM windows JOIN ranges USING (data_file, folded)
    """


def ingest_elapsed_sql(task_log: str, now: datetime | None = None) -> str:
    """Build SQL for each file's earliest start, latest end and elapsed minutes.

    Running steps use `now` as their end time, which defaults to the query time.
    """
    first_start = "min(start_time)"
    last_end = f"max(coalesce(end_time, {time_sql(now) if now else UTC_NOW_SQL}))"
    return f"""
        SELECT data_file, {first_start} AS start_time, {last_end} AS end_time,
               {minutes_between_sql(first_start, last_end)} AS elapsed_minutes
        FROM {task_log}
        GROUP BY data_file
    """


def segment_counts_sql(task_log: str) -> str:
    """Build SQL for the distinct steps that reached EOF, ordered by starting record number."""
    status = parse_json_sql(
        "task_ret_status", struct(**dict.fromkeys(STATUS_KEYS, STRING))
    )

    def parse_integer_sql(key: str) -> str:
        return rf"CASE WHEN {key} RLIKE r'^[+-]?[0-9]+\z' THEN try_cast({key} AS BIGINT) END"

    return f"""
        WITH statuses AS (SELECT *, inline(array({status})) FROM {task_log})
        SELECT DISTINCT data_file, task_name,
               {parse_integer_sql("start_rec_num")} AS start_rec_num,
               {parse_integer_sql("end_rec_num")} AS end_rec_num,
               {parse_integer_sql("last_seg_no")} AS total_no_of_segments,
               {minutes_between_sql("start_time", "end_time")} AS elapsed,
               Parsing_error AS parsing_error, EOF_Reached AS eof_reached
        FROM statuses
        WHERE EOF_Reached IN ('True', 'true')
        ORDER BY 3 NULLS LAST
    """


def arrangement_headers(segment_headers: DataFrame) -> DataFrame:
    """Return segment headers with their ids split into fields."""
    return apply_view_query(arrangement_headers_sql, segment_headers)


def running_steps(task_log: DataFrame, task_ranges: DataFrame) -> DataFrame:
    """Return running steps with their assigned segment ranges."""
    return apply_view_query(running_steps_sql, task_log, task_ranges)


def ingest_elapsed(task_log: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return the elapsed ingestion time for each file."""
    return apply_view_query(partial(ingest_elapsed_sql, now=now), task_log)


def segment_counts(task_log: DataFrame) -> DataFrame:
    """Return the steps that reached EOF, with record range, segment count, elapsed minutes and parsing error."""
    return apply_view_query(segment_counts_sql, task_log)


def run_state() -> Column:
    """Derive a log row's state: RUNNING if it has no end time, FAILED if it has an error, otherwise DONE."""
    has_error = json_field("task_ret_status", "Parsing_error").isNotNull()
    return (
        when(col("end_time").isNull(), RUNNING).when(has_error, FAILED).otherwise(DONE)
    )


def join_range_runs(task_ranges: DataFrame, task_log: DataFrame) -> DataFrame:
    """Left join each distinct range to the start_time and `run_state` of its log rows.

    A log row matches a range in the same file if its task name ends with the range name, ignoring case.
    Extracting a suffix for each of the few distinct range name lengths makes this an equi-join.
    """
    ranges = (
        task_ranges.select(*RANGE_KEY)
        .distinct()
        .withColumn("folded", lower("assigned_task_name"))
    )
    name_lengths = task_ranges.select(
        "data_file", length(lower("assigned_task_name")).alias("width")
    ).distinct()
    runs = task_log.withColumn("run_state", run_state()).join(name_lengths, "data_file")
    suffixes = runs.filter(col("width") <= length(lower("task_name"))).select(
        "data_file",
        right(lower("task_name"), "width").alias("folded"),
        "start_time",
        "run_state",
    )
    return ranges.join(suffixes, ["data_file", "folded"], "left").drop("folded")


def find_unfinished_ranges(task_ranges: DataFrame, task_log: DataFrame) -> DataFrame:
    """Return the ranges to reprocess on restart because no run succeeded, with state, attempts and last start.

    `state` is 'not_started' if there are no runs, 'running' if any run is in progress, otherwise 'failed'.
    """
    range_stats = (
        join_range_runs(task_ranges, task_log)
        .groupBy(*RANGE_KEY)
        .agg(
            count_if(col("run_state") == DONE).alias("done"),
            count_if(col("run_state") == RUNNING).alias("running"),
            count_distinct("start_time").alias("attempts"),
            F.max("start_time").alias("last_start"),
        )
    )
    state = (
        when(col("attempts") == 0, "not_started")
        .when(col("running") > 0, "running")
        .otherwise("failed")
    )
    return range_stats.filter(col("done") == 0).select(
        *RANGE_KEY, state.alias("state"), "attempts", "last_start"
    )


def step_runs(task_log: DataFrame) -> DataFrame:
    """Deduplicate the task log to one row per step run, with its `run_state` and latest end time."""
    return merge_runs(task_log.withColumn("run_state", run_state()))


def merge_runs(runs: DataFrame) -> DataFrame:
    """Merge rows of `step_runs` that describe the same run."""
    grouped_runs = runs.groupBy("data_file", "task_name", "start_time")
    return grouped_runs.agg(
        F.max("run_state").alias("run_state"), F.max("end_time").alias("end_time")
    )


def ingest_progress(runs: DataFrame) -> DataFrame:
    """Count running, failed, done and retried steps per file from the output of `step_runs`.

    A step takes the state of its latest run and counts as retried if it has multiple runs.
    """
    steps = runs.groupBy("data_file", "task_name").agg(
        max_by("run_state", "start_time").alias("state"),
        row_count().alias("runs"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
    )
    return steps.groupBy("data_file").agg(
        count_if(col("state") == RUNNING).alias("steps_running"),
        count_if(col("state") == FAILED).alias("steps_failed"),
        count_if(col("state") == DONE).alias("steps_done"),
        count_if(col("runs") > 1).alias("steps_retried"),
        F.min("first_start").alias("first_start"),
        F.max("last_end").alias("last_end"),
    )
