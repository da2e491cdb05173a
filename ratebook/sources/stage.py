"""List, open and copy files directly from Spark tasks, for example in a stage (a landing folder for deliveries)."""

import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timedelta
from functools import partial
from itertools import batched
from pathlib import PurePosixPath
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratebook.concurrency import repartition_round_robin, default_task_count
from ratebook.schemas import LONG, STRING, TIMESTAMP_NTZ, struct
from ratebook.sources.folders import Folder

# Metadata and temporary files from Spark, Hadoop and the OS. Anything else is data, even if its name looks hidden.
_BOOKKEEPING = re.compile(
    r"(?:^|/)(?:_SUCCESS|_temporary|_(?:spark_|common_)?metadata|\.spark-staging-[^/]*|\.[^/]*\.crc|\.DS_Store)(?:/|\Z)"
    r"|\._COPYING_\Z"
)
# The listing is repartitioned at each level down to this depth, which covers <payer>/<kind>/<month>.
_SHARED_LEVELS = 3
_URI = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9]*):(?://(?P<host>[^/]*))?)?(?P<path>.*)", re.DOTALL
)
_ENTRY = struct(relative_path=STRING, size_bytes=LONG, modified_at=TIMESTAMP_NTZ)
_BATCH_ROWS = 10_000
_BATCH_CHARACTERS = 4 << 20


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI, whose path is not percent-encoded."""
    scheme, host, path = _URI.fullmatch(uri).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    filesystem, root_path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host or ''}/"
    )
    return filesystem, root_path.rstrip("/") + path


def validate_task_uri(uri: str) -> str:
    """Return `uri`, or raise before any job starts if tasks would be unable to open it."""
    try:
        filesystem, path = resolve_filesystem(uri)
        filesystem.get_file_info(path)
    except (OSError, pa.ArrowException) as error:
        raise OSError(
            f"PyArrow cannot reach {uri}. Tasks open these files themselves and do not see the session's Hadoop "
            "settings, so give them the store's client library and credentials, or mount the store."
        ) from error
    return uri


def get_modification_time(info: fs.FileInfo) -> datetime:
    """Return the file's modification time in UTC."""
    return datetime(1970, 1, 1) + timedelta(microseconds=info.mtime_ns // 1000)


def flat_map_in_arrow(
    df: DataFrame, func: Callable[..., Iterable[dict]], schema: StructType
) -> DataFrame:
    """Call `func(**row)` for each file-level row and stream the results in size-limited Arrow batches."""
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_chars = [], 0
        for batch in batches:
            for input_row in _iter_rows(batch):
                for row in func(**input_row):
                    buffer.append(row)
                    buffered_chars += sum(
                        len(value) for value in row.values() if type(value) is str
                    )
                    if (
                        len(buffer) >= _BATCH_ROWS
                        or buffered_chars >= _BATCH_CHARACTERS
                    ):
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffered_chars = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def list_files(spark: SparkSession, stage: str) -> DataFrame:
    """List all files under `stage` as relative_path, size_bytes, modified_at and path, without opening them.

    Folders are listed breadth-first, with each level distributed across tasks. Unlike Spark's file sources,
    this includes empty and hidden files. Metadata files such as `_SUCCESS` are excluded.
    """
    root = validate_task_uri(Folder(spark, stage).uri)
    listing_df = (
        spark.range(1, numPartitions=1)
        .select(lit("").alias("relative_path"))
        .to(_ENTRY)
    )
    for level in range(_SHARED_LEVELS + 1):
        partitioned_df = (
            listing_df.repartition(default_task_count(spark), "relative_path")
            if level
            else listing_df
        )
        listing_df = partitioned_df.mapInArrow(
            partial(_expand_folders, root, level == _SHARED_LEVELS), _ENTRY
        )
    return listing_df.withColumn("path", concat(lit(f"{root}/"), "relative_path"))


def copy_scanned_files(df: DataFrame, folder: str) -> None:
    """Copy a DataFrame's input files into a folder in parallel, without decoding them."""
    paths = pa.array(map(unquote, df.inputFiles()), pa.string())
    sources_df = df.sparkSession.createDataFrame(
        pa.table({"source": paths, "number": np.arange(len(paths))})
    )
    partitioned_df = repartition_round_robin(sources_df, col("number"))
    flat_map_in_arrow(
        partitioned_df,
        partial(_copy_file, validate_task_uri(folder)),
        struct(copy=STRING),
    ).count()


def _copy_file(folder: str, source: str, number: int) -> Iterator[dict]:
    """Copy to a hidden temporary file and then rename it, so a failed task never exposes a partial copy."""
    (filesystem, target), source_path = resolve_filesystem(folder), PurePosixPath(
        source
    )
    temp_path = f"{target}/.{uuid.uuid4().hex}"
    final_path = f"{target}/{source_path.stem}-{number}{source_path.suffix}"
    filesystem.create_dir(target)
    filesystem.copy_file(resolve_filesystem(source)[1], temp_path)
    filesystem.move(temp_path, final_path)
    yield {"copy": final_path}


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield rows as dicts, converting a few megabytes at a time because one row may hold a whole document."""
    rows_per_slice = max(batch.num_rows * _BATCH_CHARACTERS // max(batch.nbytes, 1), 1)
    for start in range(0, batch.num_rows, rows_per_slice):
        yield from batch.slice(start, rows_per_slice).to_pylist()


def _expand_folders(
    root: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry (identified by a null size) with its contents."""
    (filesystem, root_path), schema = resolve_filesystem(root), to_arrow_schema(_ENTRY)
    for batch in batches:
        yield batch.filter(batch["size_bytes"].is_valid()).cast(schema)
        for folder in (
            batch["relative_path"].filter(batch["size_bytes"].is_null()).to_pylist()
        ):
            file_infos = _list_folder(
                filesystem, f"{root_path}/{folder}".rstrip("/"), recursive
            )
            entries = (
                _to_listing_entry(info, root_path)
                for info in file_infos
                if info.is_file or not recursive
            )
            data_entries = (
                entry
                for entry in entries
                if not _BOOKKEEPING.search(entry["relative_path"])
            )
            for page in batched(data_entries, _BATCH_ROWS):
                yield pa.RecordBatch.from_pylist(page, schema)


def _list_folder(
    files: fs.FileSystem, folder: str, recursive: bool
) -> Iterator[fs.FileInfo]:
    """Yield a folder's entries. Arrow cannot paginate listings, so local or mounted folders use `os.scandir`."""
    if not isinstance(files, fs.LocalFileSystem):
        yield from files.get_file_info(fs.FileSelector(folder, recursive=recursive))
        return
    with os.scandir(folder) as entries:
        for paths in batched((entry.path for entry in entries), _BATCH_ROWS):
            for info in files.get_file_info(paths):
                if info.type != fs.FileType.NotFound:
                    yield info
                if recursive and info.type == fs.FileType.Directory:
                    yield from _list_folder(files, info.path, recursive)


def _to_listing_entry(info: fs.FileInfo, root_path: str) -> dict:
    metadata = (
        {"size_bytes": info.size, "modified_at": get_modification_time(info)}
        if info.is_file
        else {}
    )
    return {"relative_path": info.path[len(root_path) + 1 :], **metadata}
