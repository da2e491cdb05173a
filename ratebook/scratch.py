"""Scratch storage for intermediate results that must survive executor loss.

All data is written under the shared directory set by `spark.checkpoint.dir`.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ratebook.sources.folders import TemporaryFolder, literal_path

# By default Parquet may write 10,000 rows between size checks. That is too infrequent when a row can be
# a multi-megabyte chunk: a single unsplittable row group could exhaust a task's memory.
PARQUET_SIZE_CHECK_OPTIONS = {
    "parquet.page.size.row.check.min": "10",
    "parquet.page.size.row.check.max": "100",
}

# Small row groups allow a single task's output to be read back in parallel.
_ROW_GROUP_OPTIONS = PARQUET_SIZE_CHECK_OPTIONS | {"parquet.block.size": str(4 << 20)}

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "made_in_block", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratebook-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that is deleted on application exit, and return its URI."""
    folder = TemporaryFolder(spark, get_checkpoint_root(spark), purpose)
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder.uri


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete scratch folders created in this context on exit, so long-running jobs do not accumulate them."""
    tracked_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def materialize(df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write `df` to scratch Parquet and read it back, truncating its lineage.

    This also helps when joining an aggregate back to its source rows. Spark then knows its actual
    size and broadcasts it only if it is small. Otherwise it can apply skew join optimization,
    which is not possible directly above an aggregation.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'rows')}/data"
    df.write.options(**_ROW_GROUP_OPTIONS).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(literal_path(path))
