"""Update, delete from and cluster stored tables. Parquet files are immutable, so each operation rewrites them."""

import math
from collections.abc import Callable, Mapping
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, pmod, shiftleft, split_part, when

from ratebook.concurrency import run_concurrently
from ratebook.functions.sizes import estimate_memory_bytes
from ratebook.sources.catalog import LOAD_COLUMN
from ratebook.sources.folders import Folder
from ratebook.sources.warehouse import NO_ROWS, Warehouse, load_label

Transform = Callable[[DataFrame], DataFrame]

CLUSTERED_FILE_BYTES = 64 << 20
# Each file is sorted by a single task, and rows that take a few bytes on disk take hundreds in memory.
CLUSTERED_FILE_ROWS = 1_000_000
CLUSTERED_FILE_DECODED_BYTES = 128 << 20
FEWEST_CLUSTERED_FILES = 8

_REWRITES_AT_ONCE = 16


def update_rows(
    warehouse: Warehouse,
    table: str,
    assignments: Mapping[str, Column],
    where: Column | None = None,
) -> DataFrame:
    """Atomically update columns on all rows, or only on those matching `where`.

    As in SQL, the condition and all assignments are evaluated against the original row, and columns keep their types.
    """
    df = warehouse.read(table)
    update_exprs = {}
    for column, value in assignments.items():
        value = value.cast(df.schema[column].dataType)
        update_exprs[column] = (
            value if where is None else when(where, value).otherwise(col(column))
        )
    return warehouse.replace(table, df.withColumns(update_exprs))


def rewrite_loads(
    warehouse: Warehouse, table: str, filter_affected: Transform, transform: Transform
) -> None:
    """Apply `transform` only to the loads that contain rows returned by `filter_affected`.

    Each load is replaced atomically. Failures are recovered by retrying the call, so `transform`
    must be idempotent. Does nothing if the table does not exist.
    """
    if not warehouse.exists(table):
        return
    affected_df = filter_affected(
        warehouse.read(table).withColumn("load_label", load_label())
    )
    labels = [
        label for (label,) in affected_df.select("load_label").distinct().collect()
    ]

    def rewrite_load(label: str) -> None:
        warehouse.append(table, transform(warehouse.read(table, label)), label)

    for batch in batched(labels, _REWRITES_AT_ONCE):
        run_concurrently(
            warehouse.spark, *(partial(rewrite_load, label) for label in batch)
        )


def merge_into(
    warehouse: Warehouse,
    table: str,
    source_df: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    key: str,
    num_buckets: int,
) -> DataFrame:
    """Atomically replace stored rows with `merge(target_df, source_df)` and return the table.

    The table is stored as one load per hash bucket of `key`, and only the buckets affected by `source_df` are
    read and rewritten. A table with any other layout is fully rewritten into these buckets once.
    """
    prefix = f"of_{num_buckets}_bucket_"
    bucket_label = concat(lit(prefix), pmod(F.hash(key), num_buckets))
    loads = warehouse.loads(table)
    is_bucketed = NO_ROWS in loads and all(
        name.startswith(prefix) for name in loads.keys() - {NO_ROWS}
    )
    if is_bucketed:
        affected_labels = (
            name
            for (name,) in source_df.select(bucket_label).distinct().collect()
            if name in loads
        )
        target_df = warehouse.read(table, NO_ROWS, *affected_labels)
    else:
        target_df = warehouse.read(table) if loads else source_df.limit(0)
    warehouse.append_loads(
        table,
        merge(target_df, source_df).withColumn(LOAD_COLUMN, bucket_label),
        replace=not is_bucketed,
    )
    return warehouse.read(table)


def compact_small_loads(warehouse: Warehouse, table: str) -> None:
    """Compact the newer half of a table's loads, adding older ones while each is no larger than the running total.

    This limits write amplification: a large load is rewritten only once as much newer data has accumulated.
    """
    load_sizes = [
        Folder(warehouse.spark, path).size_bytes()
        for path in reversed(warehouse.loads(table).values())
    ]
    num_to_merge = len(load_sizes) // 2 + 1
    while num_to_merge < len(load_sizes) and load_sizes[num_to_merge] <= sum(
        load_sizes[:num_to_merge]
    ):
        num_to_merge += 1
    warehouse.merge_newest(table, num_to_merge)


def delete_where(warehouse: Warehouse, table: str, condition: Column) -> None:
    """Delete the rows where `condition` is true. Rows where it evaluates to null are kept."""
    rewrite_loads(
        warehouse,
        table,
        lambda df: df.filter(condition),
        lambda df: df.filter(~condition.eqNullSafe(True)),
    )


def delete_matching(warehouse: Warehouse, table: str, keys: DataFrame) -> None:
    """Delete the rows that match a row in `keys`, using all columns of `keys` as the join key."""
    rewrite_loads(
        warehouse,
        table,
        lambda df: df.join(keys, keys.columns, "left_semi"),
        lambda df: df.join(keys, keys.columns, "left_anti"),
    )


def read_clustered(
    warehouse: Warehouse, table: str, *keys: str, files: int | None = None
) -> DataFrame:
    """Read a table into `files` range partitions sorted by `keys`. The default count is derived from the table size.

    Ties on `keys` are broken by row position in the stored files. This lets a hot key span
    partitions even if its rows are identical, and keeps partitioning deterministic across task retries.
    """
    df = warehouse.read(table)
    if not files:
        num_rows = df.count()
        required_files = max(
            warehouse.size_bytes(table) / CLUSTERED_FILE_BYTES,
            num_rows / CLUSTERED_FILE_ROWS,
            estimate_memory_bytes(df, num_rows) / CLUSTERED_FILE_DECODED_BYTES,
        )
        files = max(FEWEST_CLUSTERED_FILES, math.ceil(required_files))
    tiebreaker = shiftleft(F.hash("_metadata.file_name").cast("long"), 31) + col(
        "_metadata.row_index"
    )
    partitioned_df = df.withColumn("place", tiebreaker).repartitionByRange(
        files, *keys, "place"
    )
    return partitioned_df.select(df.columns).sortWithinPartitions(*keys)


def cluster_table(
    warehouse: Warehouse, table: str, *keys: str, files: int | None = None
) -> DataFrame:
    """Overwrite a table with its rows sorted by `keys`, so lookups can skip most files using Parquet statistics."""
    return warehouse.replace(
        table, read_clustered(warehouse, table, *keys, files=files)
    )


def file_number() -> Column:
    """Return the zero-based index, in key order, of each row's source file in a clustered table."""
    return split_part("_metadata.file_name", lit("-"), lit(2)).cast("long")
