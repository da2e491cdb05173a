"""Predefined corpus queries over a folder of input tables. Long outputs are reported as SHA-256 digests.

A `<NAME>_SQL` constant below a query is an independent reference implementation in DuckDB SQL.
"""

import os
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, lit, sha2, size

from ratebook.llm.corpus import read_table
from ratebook.llm.decontamination import find_contamination
from ratebook.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    build_training_pages,
)
from ratebook.llm.line_dedup import line_report
from ratebook.llm.near_dedup import near_duplicate_groups
from ratebook.llm.neighbours import build_index, nearest_neighbours
from ratebook.llm.sentence_pieces import encode_pieces
from ratebook.llm.substring_dedup import substring_report
from ratebook.llm.token_files import read_token_files, write_token_files
from ratebook.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from ratebook.scratch import create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 0
NEIGHBOURS = 5
QUERY_EVERY = 50

_LOWERED_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_PLAIN_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_SPACED_WORD = r"[^\x20\x09-\x0D]+"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark overlap: the number of matching words and a digest of the matching item ids."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = f"""
    WITH items AS (SELECT item_id::VARCHAR AS item, {_PLAIN_WORDS_SQL} AS words, least(len(words), 10) AS width
                   FROM benchmark WHERE width > 0),
    texts AS (SELECT doc_id, {_PLAIN_WORDS_SQL} AS words FROM documents),
    wanted AS (SELECT item, unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
               FROM items),
    present AS (SELECT doc_id, unnest([range(i, i + width) FOR i IN range(1, len(words) - width + 2)]) AS places,
                       unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
                FROM texts, (SELECT DISTINCT width FROM items)),
    hits AS (SELECT doc_id, list_unique(flatten(list(places))) AS hit, list_sort(list(DISTINCT item)) AS ids
             FROM present JOIN wanted USING (run) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(hit, 0)::BIGINT AS n_hit, coalesce(len(ids), 0) AS n_items,
           sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, hit IS NOT NULL AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id)"""


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as compressed token files and read back each document's location, length and checksum."""
    output_dir = create_scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, folder, "documents"),
        output_dir,
        tokenizer_file(BYTE_TOKENIZER),
        END_ID,
    )
    return read_token_files(spark, output_dir, with_ids=False)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of 50, excluding self-matches."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        build_index(vectors),
        vectors.filter(col("vec_id") % QUERY_EVERY == 0),
        NEIGHBOURS,
    )


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's boilerplate line count and a digest of the remaining text."""
    return _with_digest(line_report(read_table(spark, folder, "documents")))


SHARED_LINES_SQL = rf"""
    WITH lines AS (SELECT doc_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS place
                   FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
    keyed AS (SELECT *, regexp_replace({_LOWERED_SQL}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
              FROM lines),
    judged AS (SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3
                         AND doc_id < max(doc_id) OVER same AS goes
               FROM keyed WINDOW same AS (PARTITION BY key))
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
           sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
    FROM judged GROUP BY doc_id"""


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return near_duplicate_groups(read_table(spark, folder, "documents")).drop(
        "text_key"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document duplicate earlier text, with a digest of the remaining text."""
    return _with_digest(substring_report(read_table(spark, folder, "documents")))


REPEATED_PASSAGES_SQL = f"""
    WITH words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
                          unnest([words[i : i + 19] FOR i IN range(1, len(words) - 18)]) AS run
                   FROM (SELECT doc_id, regexp_extract_all(text, '{_SPACED_WORD}') AS words FROM documents)),
    starts AS (SELECT *, run IS NOT NULL AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeats
               FROM words),
    judged AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes
               FROM starts)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity. A quarter of the labels are held out for model evaluation."""
    docs = read_table(spark, folder, "documents")
    scores = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, folder)))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labels that are not held out."""
    return read_table(spark, folder, "labels").filter(~_is_held_out())


def sentence_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_pieces(
        read_table(spark, folder, "documents"), tokenizer_file(PIECE_MODEL)
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, dropping menus, adverts, comments and markup."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, fit_extractor(build_training_pages(pages)))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _with_digest(report: DataFrame) -> DataFrame:
    return report.withColumn(
        "kept_sha256", sha2(coalesce("kept_text", lit("")), 256)
    ).drop("kept_text")
