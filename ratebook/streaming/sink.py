"""Shared streaming utilities: a typed file source and a warehouse sink.

After a failure, Spark replays the last micro-batch with the same batch ID. Each job either writes the batch
under a label derived from that ID or overwrites the whole table, so replays are idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratebook.plans.table_changes import Transform, compact_small_loads
from ratebook.schemas import INPUT_TABLES
from ratebook.scratch import short_lived_scratch
from ratebook.sources.folders import literal_path
from ratebook.sources.warehouse import Warehouse

# Number of loads that triggers compaction of a table receiving one load per micro-batch.
MOST_LOADS = 32


def read_input_stream(
    spark: SparkSession, inbox: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive under `inbox`, using the input table's declared schema."""
    reader = spark.readStream.schema(INPUT_TABLES[table])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(literal_path(inbox))


def start_job(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `write_batch(batch_df, label)` for each micro-batch.

    `every` is a trigger interval such as '1 minute'. Without it, the query processes all available data and stops.
    The checkpoint is stored alongside the tables so that they stay in sync.
    """

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            write_batch(rows, f"{name}_{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


def append_batch(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    label: str,
    combine: Transform | None = None,
) -> DataFrame:
    """Append a micro-batch, first compacting earlier loads if needed. Pass `combine` to merge partial aggregates.

    Compaction never includes the current batch, which must stay replaceable until Spark has committed it.
    """
    loads = warehouse.loads(table)
    if len(loads) >= MOST_LOADS and label not in loads:
        if combine:
            warehouse.replace(table, combine(warehouse.read(table)))
        else:
            compact_small_loads(warehouse, table)
    return warehouse.append(table, rows, label)
