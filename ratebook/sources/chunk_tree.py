"""Read and write directory trees of Parquet chunks whose paths encode the chunk keys."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from ratebook.functions.names import relative_path, path_segment
from ratebook.schemas import CHUNK_SCHEMA, CHUNK_KEYS, KEYED_CHUNK_SCHEMA
from ratebook.sources import catalog
from ratebook.sources.folders import Folder, literal_path

# Partitioning by document or billing code would create millions of small files. By default, document names are hashed
# into a fixed number of buckets, and rows are sorted by name and code so Parquet statistics enable data skipping.
FILE_BUCKETS = 64
FILE_BUCKET = f"file_bucket_of_{FILE_BUCKETS}"
PARTITION_KEYS = (FILE_BUCKET, "p_segment_type")

# Matches directory names that Spark's file listing treats as hidden.
_HIDDEN_PATH_PATTERN = re.compile(
    r"(?:^|/)(?:\.|_(?!(?:common_)?metadata)[^/=]*(?:/|\Z))"
)


def with_path_keys(chunks: DataFrame) -> DataFrame:
    """Add five key columns from `file_path`: `<top>/<base name>/<code>/<type_version>/<arrangement>/<type>/...`."""
    return chunks.withColumns(
        {
            key: path_segment("file_path", position)
            for position, key in enumerate(CHUNK_KEYS.names, start=2)
        }
    )


def read_positional_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read a tree whose directory names are bare key values. Filters on a key prune whole files.

    Spark ignores directories starting with '_' or '.', so leaf directories under such keys are passed explicitly.
    """
    folder = Folder(spark, root)
    leaf_dirs = folder.matches("/".join("*" * len(CHUNK_KEYS)))
    hidden_paths = (
        literal_path(f"{folder.uri}/{leaf}")
        for leaf in leaf_dirs
        if _HIDDEN_PATH_PATTERN.search(leaf)
    )
    chunks = (
        spark.read.schema(CHUNK_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(folder.literal, *hidden_paths)
    )
    return with_path_keys(
        chunks.withColumn(
            "file_path", relative_path("_metadata.file_path", folder.depth - 1)
        )
    )


def append_to_tree(
    chunks: DataFrame, root: str, partition_keys: tuple[str, ...] = PARTITION_KEYS
) -> None:
    """Append keyed chunks to a Hive-partitioned (`key=value`) tree, leaving existing files unchanged.

    Rebalancing writes one file per small partition while splitting large partitions across tasks.
    """
    bucket_columns = (
        [_file_bucket("p_data_fl").alias(FILE_BUCKET)]
        if FILE_BUCKET in partition_keys
        else []
    )
    (
        chunks.select(*KEYED_CHUNK_SCHEMA.names, *bucket_columns)
        .hint("rebalance", *partition_keys)
        .sortWithinPartitions(*partition_keys, "p_data_fl", "p_billing_code")
        .write.mode("append")
        .partitionBy(*partition_keys)
        .parquet(root)
    )


def read_tree(
    spark: SparkSession, root: str, base_names: Sequence[str] | None = None
) -> DataFrame:
    """Read a Hive-partitioned (`key=value`) tree, optionally limited to the documents in `base_names`.

    Partition pruning applies to `base_names`, equality filters on `p_data_fl` and any filter on a partition key.
    """
    return _select_keyed_chunks(
        spark.read.schema(KEYED_CHUNK_SCHEMA).parquet(Folder(spark, root).literal),
        base_names,
    )


class TreeTable:
    """A catalog table over a chunk tree. New files become visible after `refresh`."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        root: str,
        partition_keys: tuple[str, ...] = PARTITION_KEYS,
    ):
        self._spark, self.name = spark, name
        schema = StructType(list(KEYED_CHUNK_SCHEMA))
        if FILE_BUCKET in partition_keys:
            schema.add(FILE_BUCKET, "integer")
        catalog.define_table(
            spark, name, schema, Folder(spark, root).uri, partition_keys
        )
        self.refresh()

    def refresh(self) -> None:
        """Register new partitions in the catalog and invalidate cached file listings."""
        self._spark.catalog.recoverPartitions(self.name)
        self._spark.catalog.refreshTable(self.name)

    def read(self, base_names: Sequence[str] | None = None) -> DataFrame:
        """Return the table's keyed chunks, optionally limited to the documents in `base_names`."""
        return _select_keyed_chunks(self._spark.table(self.name), base_names)


def _file_bucket(base_name: Column | str) -> Column:
    return pmod(F.hash(base_name), lit(FILE_BUCKETS))


def _select_keyed_chunks(
    chunks: DataFrame, base_names: Sequence[str] | None
) -> DataFrame:
    if FILE_BUCKET in chunks.columns:
        # This predicate is always true, but lets Spark infer a partition filter from an equality filter on the name.
        chunks = chunks.filter(col(FILE_BUCKET) == _file_bucket("p_data_fl"))
        if base_names is not None:
            chunks = chunks.filter(
                col(FILE_BUCKET).isin([_file_bucket(lit(name)) for name in base_names])
            )
    keyed_chunks = _restore_empty_keys(chunks)
    return (
        keyed_chunks
        if base_names is None
        else keyed_chunks.filter(col("p_data_fl").isin(list(base_names)))
    )


def _restore_empty_keys(chunks: DataFrame) -> DataFrame:
    """Restore empty partition values, which Spark reads as null. Other keys are left as is for filter pushdown."""
    partition_keys = chunks.columns[chunks.columns.index(CHUNK_SCHEMA.names[-1]) + 1 :]
    return chunks.fillna("", partition_keys).select(KEYED_CHUNK_SCHEMA.names)
