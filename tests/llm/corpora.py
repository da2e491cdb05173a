"""Small test corpora and helpers. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import sort_rows

# Names that collide with the operators' intermediate columns.
CLASHING_NAMES = (
    "row",
    "text_key",
    "spans",
    "score",
    "dropped",
    "kept",
    "kept_text",
    "toxic",
    "new_text",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\n\n",
    "one",
    "ÉCOLE École école İstanbul ß ǅ",
    "no\u00a0break\u2003em\u3000wide \u0085 next\u2028line  \u00a0 x",
    "nul\0byte and 😀 emoji 中文没有空格 \u202eright to left",
    "it's  they're\n\n  indented\tand trailing   ",
    "x" * 5000,
]


def words(seed: int, count: int, vocabulary: int = 100_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def prose(seed: int, count: int, vocabulary: int = 100_000) -> str:
    return " ".join(words(seed, count, vocabulary))


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).coalesce(num_partitions)


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return list(zip(*(table[column].to_pylist() for column in columns)))


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query on the corpus tables in `data_dir` and return rows in `collect_sorted_rows` order."""
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark", "conversations"):
        connection.read_parquet(
            str(Path(data_dir, f"{table_name}.parquet"))
        ).create_view(table_name)
    return sort_rows(connection.sql(sql).fetchall())
