"""Readers for input tables, each stored as a Parquet file or folder named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratebook.schemas import INPUT_TABLES
from ratebook.sources.chunk_tree import with_path_keys
from ratebook.sources.folders import literal_path


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[table]).parquet(
        literal_path(f"{folder}/{table}.parquet")
    )


def read_chunks(
    spark: SparkSession, folder: str, billing_code: str | None = None
) -> DataFrame:
    """Read `staged_chunks` with its five path-derived key columns, optionally filtered to one billing code."""
    chunks_df = with_path_keys(read_table(spark, folder, "staged_chunks"))
    if billing_code is None:
        return chunks_df
    # A filter on a derived key cannot be pushed down to Parquet, but the looser filter on the path can.
    return chunks_df.filter(
        col("file_path").contains(f"/{billing_code}")
        & (col("p_billing_code") == billing_code)
    )
