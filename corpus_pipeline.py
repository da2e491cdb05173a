"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes the session, the output of the previous stage, and the directory of input tables.
All but the last preserve any extra columns, regardless of their names. Duplicate rows of a document are kept or
dropped together, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from ratebook.llm.corpus import read_table
from ratebook.llm.decontamination import drop_contaminated
from ratebook.llm.line_dedup import dedup_lines
from ratebook.llm.near_dedup import drop_near_duplicates
from ratebook.llm.queries import PIECE_MODEL, tokenizer_file, training_labels
from ratebook.llm.sentence_pieces import encode_pieces
from ratebook.llm.steps import checkpoint_to_parquet
from ratebook.llm.toxicity import drop_toxic, fit_toxicity


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on `labels` and drop the documents it flags.

    Null text is treated as empty. If there are no labels, all documents are kept.
    """
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document. Every row is kept, even if its text becomes empty."""
    return dedup_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id in each cluster of near duplicates. Documents without words are always kept."""
    return drop_near_duplicates(docs)


def remove_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with `benchmark`. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of SentencePiece ids per document, verified by decoding. Null and empty texts have no ids."""
    return encode_pieces(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated_documents),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, writing each result as Parquet to the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
