"""Helpers for document tables: any DataFrame with an integer `doc_id` and a `text` column.

Operators compute their results on a narrow projection and join them back with `join_by_row_key`. A document's
original columns are packed into one struct, so that their names cannot collide with intermediate columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, pmod, struct, when, xxhash64

from ratebook.frames import join_null_safe
from ratebook.sources.folders import literal_path

# The join key includes a text hash so that results are not joined to a different text with the same doc_id.
ROW_KEY = ["doc_id", "text_key"]


def read_table(spark: SparkSession, directory: str, table: str) -> DataFrame:
    """Read `<directory>/<table>.parquet`."""
    return spark.read.parquet(literal_path(f"{directory}/{table}.parquet"))


def bounded_sample(df: DataFrame, max_rows: int, row_hash: Column) -> DataFrame:
    """Deterministically sample `max_rows` rows by `row_hash`, or return all rows if there are fewer.

    The rows are downsampled first. Otherwise every partition would send its top `max_rows` rows to a single task.
    """
    modulus = max(df.count() // (2 * max_rows + 100), 1)
    return df.filter(pmod(row_hash, modulus) == 0).orderBy(row_hash).limit(max_rows)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the `ROW_KEY` columns and the text of each document."""
    return docs.select(*_row_key_columns(), "text")


def join_by_row_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Pack each document into the struct `row` and join on `ROW_KEY` to `results`, which must have one row per key."""
    return join_null_safe(
        docs.select(*_row_key_columns(), struct("*").alias("row")),
        results,
        ROW_KEY,
        how,
    )


def unpack_with_text(packed: DataFrame, text: Column) -> DataFrame:
    """Unpack the documents from `join_by_row_key` and replace their text.

    If there is an `n_chars` column, it is recomputed for rows whose text changed.
    """
    doc_schema = packed.schema["row"].dataType
    row = col("row").withField("text", col("new_text"))
    if "n_chars" in doc_schema.names:
        n_chars = length("new_text").cast(doc_schema["n_chars"].dataType)
        is_unchanged = col("new_text").eqNullSafe(col("row.text"))
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(n_chars)
        )
    return (
        packed.select("row", text.alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )


def _row_key_columns() -> tuple[Column, Column]:
    return col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias(
        "text_key"
    )
