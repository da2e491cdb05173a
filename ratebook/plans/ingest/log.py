"""Log ingest steps and read back the state needed to resume an ingest."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    isnotnull,
    lit,
    to_json,
    upper,
    when,
)

from ratebook.functions.dates import current_time_literal
from ratebook.functions.json_text import parse_json
from ratebook.plans.ingest.settings import SETTINGS_SCHEMA, IngestSettings
from ratebook.plans.ingest.store import TASK_LOG, conform_to_schema
from ratebook.plans.table_changes import rewrite_loads
from ratebook.schemas import STRING, struct
from ratebook.sources.documents import DOCUMENT_FILE_SCHEMA
from ratebook.sources.warehouse import Warehouse

STEP_PREFIX = "INGEST."
PLAN_STEP = f"{STEP_PREFIX}PLAN"


class StepLogger:
    """Context manager that logs one step per row: as running on entry, and as finished if the block succeeds.

    Rows must have data_file and task_name. The status contains `on_start`, plus `on_end` on completion.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        steps: DataFrame,
        on_start: list[Column],
        on_end: list[Column],
    ):
        self._warehouse = warehouse
        self._label = f"steps_{uuid.uuid4().hex}"
        self._steps = steps.drop("inserted_at").withColumn(
            "start_time", current_time_literal()
        )
        self._on_start, self._on_end = on_start, on_end

    def __enter__(self) -> None:
        self._write(self._steps, self._on_start)

    def __exit__(self, exc_type: type[BaseException] | None, *_) -> None:
        if exc_type is None:
            self._write(
                self._steps.withColumn("end_time", current_time_literal()),
                self._on_start + self._on_end,
            )

    def _write(self, steps: DataFrame, status_fields: list[Column]) -> None:
        status_json = to_json(
            F.struct(*status_fields),
            {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
        )
        self._warehouse.append(
            TASK_LOG,
            conform_to_schema(
                TASK_LOG, steps.withColumn("task_ret_status", status_json)
            ),
            self._label,
        )


def log_plan_steps(
    warehouse: Warehouse, files: DataFrame, settings: IngestSettings
) -> StepLogger:
    """Return a plan step logger that records the config needed to reread each file. `files` must include `error`."""
    config_fields = [
        F.struct(*DOCUMENT_FILE_SCHEMA.names).alias("source"),
        settings.as_column().alias("settings"),
    ]
    result_fields = [col("error").alias("Parsing_error")]
    return StepLogger(
        warehouse,
        files.withColumn("task_name", lit(PLAN_STEP)),
        config_fields,
        result_fields,
    )


def log_range_steps(warehouse: Warehouse, ranges: DataFrame) -> StepLogger:
    """Return a step logger for planned ranges. Each range must include its file's `segment_total`."""
    steps = ranges.withColumn(
        "task_name", concat(lit(STEP_PREFIX), upper("assigned_task_name"))
    )
    bounds = [
        col("from_idx").alias("start_rec_num"),
        col("to_idx").alias("end_rec_num"),
    ]
    segment_total = col("segment_total")
    result_fields = [
        segment_total.alias("last_seg_no"),
        (col("to_idx") + 1 == segment_total).alias("EOF_Reached"),
    ]
    return StepLogger(warehouse, steps, bounds, result_fields)


def get_logged_file_configs(task_log: DataFrame) -> DataFrame:
    """Return data_file, `source`, `settings` and `planned` (whether the step finished) for each logged plan step."""
    schemas = {"source": DOCUMENT_FILE_SCHEMA, "settings": SETTINGS_SCHEMA}
    string_schemas = {
        name: struct(**dict.fromkeys(schema.names, STRING))
        for name, schema in schemas.items()
    }
    config = parse_json("task_ret_status", struct(**string_schemas)).try_cast(
        struct(**schemas)
    )
    plan_steps = task_log.filter(col("task_name") == PLAN_STEP)
    return plan_steps.select(
        "data_file", inline(array(config)), isnotnull("end_time").alias("planned")
    ).dropna()


def fail_abandoned_steps(warehouse: Warehouse, files: DataFrame) -> None:
    """Mark the unfinished range steps of the given files as failed, so that they no longer show as running."""
    is_unfinished = col("end_time").isNull() & (col("task_name") != PLAN_STEP)
    target_files = files.select("data_file", lit(True).alias("chosen"))
    failure_status = to_json(
        F.struct(lit("the ingest stopped during this step").alias("Parsing_error"))
    )

    def mark_failed(log: DataFrame) -> DataFrame:
        updates = {
            "end_time": current_time_literal(),
            "task_ret_status": failure_status,
        }
        update_exprs = {
            name: when(is_unfinished & col("chosen"), value).otherwise(col(name))
            for name, value in updates.items()
        }
        return (
            log.join(target_files, "data_file", "left")
            .withColumns(update_exprs)
            .select(log.columns)
        )

    rewrite_loads(
        warehouse,
        TASK_LOG,
        lambda log: log.filter(is_unfinished).join(
            target_files, "data_file", "left_semi"
        ),
        mark_failed,
    )
