"""Remove boilerplate by deduplicating lines across documents, using only built-in Spark functions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    countDistinct,
    isnull,
    length,
    lit,
    lower,
    map_from_arrays,
    map_from_entries,
    map_values,
    map_zip_with,
    octet_length,
    posexplode,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from ratebook.llm.corpus import (
    ROW_KEY,
    join_by_row_key,
    select_keyed_texts,
    unpack_with_text,
)
from ratebook.llm.steps import checkpoint_to_parquet, settled

_WHITE_SPACE = " \t\n\v\f\r"


def dedup_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Remove lines duplicated across documents, preserving all columns. See `line_report` for the rules."""
    return unpack_with_text(
        _with_kept_text(docs, min_chars, min_docs), col("kept_text")
    )


def line_report(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Return doc_id, n_lines, n_dropped and kept_text for every row of `docs`.

    Text is split on line feeds. A line's deduplication key is the line trimmed of ASCII whitespace, with A-Z
    lowercased. If a key has at least `min_chars` code points and occurs in at least `min_docs` documents,
    its lines are dropped from all of them except the one with the largest doc_id.

    Null or empty text counts as one empty line and is left unchanged. Rows with the same doc_id count as one
    document and are all returned. Rows with a null doc_id do not count towards `min_docs`, but their duplicate
    lines are still dropped.
    """
    return _with_kept_text(docs, min_chars, min_docs).select(
        "doc_id",
        size(_split_lines("row.text")).cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
        "kept_text",
    )


def _with_kept_text(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    lines = _split_lines("row.text")
    indexed_lines = transform(
        lines,
        lambda line, position: struct(position.alias("place"), line.alias("line")),
    )
    masked_lines = map_zip_with(
        map_from_entries(indexed_lines),
        map_from_arrays("dropped", "dropped"),
        lambda _, line, dropped: when(dropped.isNull(), line),
    )
    kept_text = when(isnull("dropped"), col("row.text")).otherwise(
        array_join(map_values(masked_lines), "\n")
    )
    return join_by_row_key(
        docs, _find_dropped_positions(docs, min_chars, min_docs)
    ).withColumn("kept_text", kept_text)


@settled
def _find_dropped_positions(
    docs: DataFrame, min_chars: int, min_docs: int
) -> DataFrame:
    """Return the positions of the lines to drop for each affected document. Shuffles hashes, not text.

    Very common lines do not cause skew problems: rows are aggregated per (hash, document) first, and
    both sides of the join are checkpointed, so adaptive query execution can split a hot key.
    """
    lines = checkpoint_to_parquet(_hash_lines(docs, min_chars))
    doc_counts = lines.groupBy("high", "low").agg(
        countDistinct("doc_id").alias("docs"), F.max("doc_id").alias("keeper")
    )
    duplicate_hashes = checkpoint_to_parquet(
        doc_counts.filter(col("docs") >= min_docs).drop("docs")
    )
    dropped_lines = lines.join(duplicate_hashes, ["high", "low"]).filter(
        ~col("doc_id").eqNullSafe(col("keeper"))
    )
    return dropped_lines.groupBy(ROW_KEY).agg(collect_set("place").alias("dropped"))


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the position and 128-bit key hash (high, low) of each line with at least `min_chars` after trimming."""
    lines = select_keyed_texts(docs).select(
        *ROW_KEY, posexplode(_split_lines("text")).alias("place", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(_WHITE_SPACE))).filter(
        length("line") >= min_chars
    )
    # `lower` is much faster than `translate` and gives the same result for pure ASCII.
    is_ascii = length("line") == octet_length("line")
    key = when(is_ascii, lower("line")).otherwise(
        translate("line", ascii_uppercase, ascii_lowercase)
    )
    return trimmed.withColumn("key", key).select(
        *ROW_KEY,
        "place",
        xxhash64("key").alias("high"),
        xxhash64(lit(1), "key").alias("low")
    )


def _split_lines(text_column: str) -> Column:
    return split(coalesce(text_column, lit("")), "\n")
