"""Named Parquet tables with atomic writes, so a failed job cannot corrupt them.

Every write goes to a new folder, `<root>/<table>/<number>-<label>`, and is committed only once Spark
writes its `_SUCCESS` marker. A table consists of the latest folder (a "load") for each label.
A write that replaces earlier loads appends the first replaced sequence number to its folder name. As a result,
writes are atomic, rewriting a label is idempotent, and previously read DataFrames stay valid.

Superseded folders are never deleted here; `superseded` lists them for a retention job.
"""

import math
import re
import threading
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract
from pyspark.sql.types import DataType, StructType

from ratebook.functions.names import path_segment
from ratebook.scratch import PARQUET_SIZE_CHECK_OPTIONS, create_scratch_folder
from ratebook.session import copy_session
from ratebook.sources import catalog
from ratebook.sources.folders import Folder, literal_path
from ratebook.sources.stage import copy_scanned_files

# Labels for a load that replaces all earlier loads, and for an empty load that only records the schema.
BASE, NO_ROWS = "base", "no_rows"
# A table's masks are stored in a companion table with this suffix, so that they can be cloned with it.
MASKS_SUFFIX = "__masks"

# Used in place of a label when a folder contains multiple loads, one per subfolder.
_MULTI_LOAD_MARKER = "several"
_NAME_PATTERN = re.compile(r"[A-Za-z0-9_]+")
_LOAD_FOLDER_GLOB = "[0-9]*-*"
_WRITE_OPTIONS = PARQUET_SIZE_CHECK_OPTIONS | {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"
}


def load_label() -> Column:
    """Return a column with the load label of each row read from a warehouse table."""
    return regexp_extract(path_segment("_metadata.file_path", -2), "[-=]([^-]+)", 1)


class Warehouse:
    """The tables stored under `root`, also queryable from SQL as `<namespace>.<table>`.

    Each table supports one writing `Warehouse` at a time and any number of readers.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str = "analytics"):
        self.spark = spark
        self.root = Folder(spark, root).uri
        if literal_path(self.root) != self.root:
            raise ValueError(
                f"Spark's catalog would take {self.root} for a glob pattern"
            )
        self.namespace = _validate_name(namespace)
        self._schemas: dict[str, StructType] = {}
        self._last_numbers: dict[str, int] = {}
        self._published: dict[str, tuple[StructType, dict[str, str]]] = {}
        self._locks: dict[str, threading.Lock] = {}
        catalog.create_namespace(spark, namespace, self.root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse with a unique namespace in the shared scratch folder."""
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            f"analytics_{uuid.uuid4().hex[:12]}",
        )

    def sql_name(self, name: str) -> str:
        """Return the qualified name of a table or view."""
        return f"`{self.namespace}`.`{_validate_name(name)}`"

    def backing_name(self, table: str) -> str:
        """Return the qualified name of the backing table, which exposes each row's load and accepts SQL inserts."""
        return self.sql_name(f"{table}__loads")

    def tables(self) -> list[str]:
        """Return the names of all stored tables."""
        markers = Folder(self.spark, self.root).matches(
            f"*/{_LOAD_FOLDER_GLOB}/_SUCCESS"
        )
        return sorted({marker.partition("/")[0] for marker in markers})

    def loads(self, table: str) -> dict[str, str]:
        """Return the current load paths by label, oldest first, or an empty dict if the table does not exist."""
        folder = self._folder(table)
        current = {}
        cutoff = math.inf
        for name in reversed(folder.matches(_LOAD_FOLDER_GLOB)):
            number, label, *replaces_from = name.split("-")
            is_current = int(number) < cutoff and label not in current
            # Replaced loads stay replaced, even if the write that replaced them is later superseded.
            new_cutoff = min([cutoff, *map(int, replaces_from)])
            if (is_current or new_cutoff < cutoff) and folder.holds(f"{name}/_SUCCESS"):
                current = (
                    _list_load_paths(folder, name) if is_current else {}
                ) | current
                cutoff = new_cutoff
        return dict(sorted(current.items(), key=lambda load: load[1]))

    def superseded(self, table: str) -> list[str]:
        """Return the folders of replaced or failed writes, oldest first. Delete them in this order."""
        folder = self._folder(table)
        current_paths = set(self.loads(table).values())
        stale_paths = []
        for name in folder.matches(_LOAD_FOLDER_GLOB):
            load_paths = set(_list_load_paths(folder, name).values())
            if load_paths & current_paths:
                stale_paths += sorted(load_paths - current_paths)
            elif f"{folder.uri}/{name}" < max(current_paths, default=""):
                stale_paths.append(f"{folder.uri}/{name}")
        return stale_paths

    def exists(self, table: str) -> bool:
        """Return whether the table has a committed write."""
        return bool(self.loads(table))

    def version(self, table: str) -> int:
        """Return the table version, which increases with every committed write and is 0 before the first."""
        return max(map(self._number_of, self.loads(table).values()), default=0)

    def size_bytes(self, table: str) -> int:
        """Return the table's current size on disk."""
        return sum(
            Folder(self.spark, path).size_bytes() for path in self.loads(table).values()
        )

    def read(self, table: str, *labels: str) -> DataFrame:
        """Read a snapshot of the table, or of the given loads only. Later writes do not affect the result."""
        loads = self.loads(table)
        if not loads:
            raise LookupError(f"no table {table!r} in {self.root}")
        return self._scan(
            self._schema(loads), [loads[label] for label in labels or loads]
        )

    def read_by_file(self, table: str) -> DataFrame:
        """Read the table with at most one file per task, so that derived data preserves the table's clustering.

        Spark only offers this setting per session, so the returned DataFrame belongs to a copy of the session.
        """
        session = copy_session(self.spark)
        session.conf.unset("spark.sql.files.maxPartitionNum")
        session.conf.set(
            "spark.sql.files.openCostInBytes",
            session.conf.get("spark.sql.files.maxPartitionBytes"),
        )
        return session.read.schema(self.read(table).schema).parquet(
            *map(literal_path, self.loads(table).values())
        )

    def create(self, table: str, schema: StructType) -> DataFrame:
        """Create an empty table, replacing any table of that name."""
        return self.replace(table, self._no_rows(schema))

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Create or replace the table and return the stored rows. `df` may read from the table being replaced."""
        return self._write(table, df, self._next_path(table, BASE, replaces_from=0))

    def append(self, table: str, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append `df` as one load, creating the table if needed, and return the stored rows.

        An existing load with the same `label` is replaced, which makes retries idempotent.
        """
        df = self._conformed(table, df)
        return self._write(
            table, df, self._next_path(table, label or f"load_{uuid.uuid4().hex}")
        )

    def append_loads(self, table: str, df: DataFrame, replace: bool = False) -> None:
        """Atomically append multiple loads, or replace the table with them. `load_id` holds each row's label."""
        schema = self._scan(df.drop(catalog.LOAD_COLUMN).schema, []).schema
        is_full_load = replace or not self.exists(table)
        path = self._next_path(
            table, _MULTI_LOAD_MARKER, replaces_from=0 if is_full_load else None
        )
        if is_full_load:
            # Write an empty load so that the schema is recorded even if there are no rows.
            self._no_rows(schema).write.parquet(
                f"{path}/{catalog.LOAD_COLUMN}={NO_ROWS}"
            )
        else:
            schema = self._conformed(table, self._scan(schema, [])).schema
        labelled_df = df.to(StructType(list(schema)).add(catalog.LOAD_COLUMN, "string"))
        labelled_df.write.mode("append").options(**_WRITE_OPTIONS).partitionBy(
            catalog.LOAD_COLUMN
        ).parquet(path)
        self._schemas[path] = schema
        self._publish(table)

    def merge_newest(self, table: str, count: int) -> None:
        """Atomically compact at least the latest `count` loads into one."""
        numbers = {
            label: self._number_of(path) for label, path in self.loads(table).items()
        }
        folder, start, merged_labels, seen_labels = (
            self._folder(table),
            sorted(numbers.values())[-count],
            set(),
            set(),
        )
        # Extend the range to cover earlier writes of the merged labels, or they would become current again.
        for name in reversed(folder.matches(_LOAD_FOLDER_GLOB)):
            seen_labels |= (folder_labels := set(_list_load_paths(folder, name)))
            if _parse_sequence_number(name) >= start or merged_labels & folder_labels:
                start, merged_labels = min(start, _parse_sequence_number(name)), set(
                    seen_labels
                )
        labels = [label for label, number in numbers.items() if number >= start]
        self._write(
            table,
            self.read(table, *labels),
            self._next_path(table, f"merged_{start}", replaces_from=start),
        )

    def add_column(self, table: str, column: str, data_type: DataType) -> None:
        """Add a column that is null for existing rows, without rewriting them."""
        schema = self.read(table).schema
        if column in schema.names:
            raise ValueError(f"{table} has a column {column!r} already")
        empty_df = self._no_rows(StructType(list(schema)).add(column, data_type))
        self._write(
            table, empty_df, self._next_path(table, f"add_{_validate_name(column)}")
        )

    def clone(self, source: str, target: str) -> DataFrame:
        """Create or replace `target` as a deep clone of `source`, including its masks."""
        source_df = self.read(source)
        if self.exists(source + MASKS_SUFFIX):
            self.replace(target + MASKS_SUFFIX, self.read(source + MASKS_SUFFIX))
        if any(
            self._schema({label: path}) != source_df.schema
            for label, path in self.loads(source).items()
        ):
            return self.replace(target, source_df)
        path = self._next_path(target, BASE, replaces_from=0)
        copy_scanned_files(source_df, path)
        return self._write(target, self._no_rows(source_df.schema), path, mode="append")

    def publish(self) -> None:
        """Register all stored tables in the catalog, if it is not persistent or a crash has left it stale."""
        for table in self.tables():
            self._published.pop(table, None)
            self._publish(table)

    def _folder(self, table: str) -> Folder:
        return Folder(self.spark, f"{self.root}/{_validate_name(table)}")

    def _lock(self, table: str) -> threading.Lock:
        return self._locks.setdefault(table, threading.Lock())

    def _number_of(self, path: str) -> int:
        return _parse_sequence_number(path[len(self.root) :].split("/")[2])

    def _next_path(
        self, table: str, label: str, replaces_from: int | None = None
    ) -> str:
        folder = self._folder(table)
        suffix = _validate_name(label) + (
            "" if replaces_from is None else f"-{replaces_from}"
        )
        with self._lock(table):
            last_number = self._last_numbers.get(table, 0)
            self._last_numbers[table] = number = 1 + max(
                [
                    last_number,
                    *map(_parse_sequence_number, folder.matches(_LOAD_FOLDER_GLOB)),
                ]
            )
            if number > last_number + 1:
                # Another writer has modified the table, so invalidate the cached catalog state.
                self._published.pop(table, None)
        return f"{folder.uri}/{number:010d}-{suffix}"

    def _conformed(self, table: str, df: DataFrame) -> DataFrame:
        if not (loads := self.loads(table)):
            return df
        schema = self._schema(loads)
        if sorted(df.columns) != sorted(schema.names):
            raise ValueError(
                f"{table} has the columns {schema.names}, not {df.columns}"
            )
        return df.to(schema)

    def _write(
        self, table: str, df: DataFrame, path: str, mode: str = "errorifexists"
    ) -> DataFrame:
        df.write.mode(mode).options(**_WRITE_OPTIONS).parquet(path)
        stored_df = self._scan(df.schema, [path])
        self._schemas[path] = stored_df.schema
        self._publish(table)
        return stored_df

    def _publish(self, table: str) -> None:
        """Update the catalog with the changes made since this instance last published the table."""
        with self._lock(table):
            loads = self.loads(table)
            backing_table = self.backing_name(table)
            schema, (published_schema, published_loads) = self._schema(
                loads
            ), self._published.get(table, (None, {}))
            if schema == published_schema and published_loads.keys() <= loads.keys():
                added = {
                    label: path
                    for label, path in loads.items()
                    if label not in published_loads
                }
                rewritten = {
                    label: loads[label]
                    for label, path in published_loads.items()
                    if loads[label] != path
                }
                catalog.update_load_partitions(
                    self.spark, backing_table, added, rewritten
                )
            else:
                catalog.register_table_loads(
                    self.spark, self.sql_name(table), backing_table, schema, loads
                )
            self._published[table] = schema, loads

    def _schema(self, loads: dict[str, str]) -> StructType:
        """Return the schema of the latest load, which defines the table schema."""
        latest_path = max(loads.values())
        write_path = latest_path.partition(f"/{catalog.LOAD_COLUMN}=")[0]
        if write_path not in self._schemas:
            self._schemas[write_path] = self.spark.read.parquet(
                literal_path(latest_path)
            ).schema
        return self._schemas[write_path]

    def _scan(self, schema: StructType, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(literal_path, paths))

    def _no_rows(self, schema: StructType) -> DataFrame:
        columns = [
            lit(None).cast(f.dataType).alias(f.name, metadata=f.metadata)
            for f in schema
        ]
        return self.spark.range(0).select(*columns)


def _list_load_paths(table_folder: Folder, folder_name: str) -> dict[str, str]:
    if (label := folder_name.split("-")[1]) != _MULTI_LOAD_MARKER:
        return {label: f"{table_folder.uri}/{folder_name}"}
    subfolders = table_folder.matches(f"{folder_name}/{catalog.LOAD_COLUMN}=*")
    return {
        path.rpartition("=")[2]: f"{table_folder.uri}/{path}" for path in subfolders
    }


def _validate_name(name: str) -> str:
    if not _NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} may hold only ASCII letters, digits and '_'")
    return name


def _parse_sequence_number(folder_name: str) -> int:
    return int(folder_name.partition("-")[0])
