"""Checkpoint the steps of long-running jobs to the shared checkpoint folder and clean up their intermediate files."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from ratebook.scratch import (
    PARQUET_SIZE_CHECK_OPTIONS,
    create_scratch_folder,
    short_lived_scratch,
)
from ratebook.sources.folders import literal_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROW_GROUP_OPTIONS = PARQUET_SIZE_CHECK_OPTIONS | {"parquet.block.size": str(8 << 20)}


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Materialise `df` as scratch Parquet files, which survive executor loss, and read it back."""
    return _write_checkpoint(df, create_scratch_folder(df.sparkSession, "step"))


def settled(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame job to checkpoint its result and then delete its intermediate checkpoints."""

    @wraps(job)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        folder = create_scratch_folder(df.sparkSession, "result")
        with short_lived_scratch():
            return _write_checkpoint(job(df, *args, **kwargs), folder)

    return wrapper


def _write_checkpoint(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` to Parquet with shuffle file cleanup enabled, and read it back.

    The upstream shuffle files are never read again, but Spark would otherwise keep them until garbage collection.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.options(**_ROW_GROUP_OPTIONS).parquet(f"{folder}/data")
    finally:
        if previous_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(literal_path(f"{folder}/data"))
