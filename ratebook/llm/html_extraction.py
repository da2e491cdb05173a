"""Extract the main text of web pages with a graphical model over their DOM trees.

Each node has a binary label for whether it is, or contains, main content. The label depends on the node's
features and its parent's label, so a short line in an article is kept while a long one in a sidebar is dropped.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, make_valid_utf8, size, struct, xxhash64

from ratebook.llm.corpus import bounded_sample
from ratebook.llm.page_features import PageBatch
from ratebook.llm.page_layouts import labelled_page
from ratebook.llm.steps import checkpoint_to_parquet
from ratebook.llm.tasks import (
    to_list_array,
    map_partitions,
    map_slices,
    ragged_indices,
    broadcast_by_value,
)
from ratebook.llm.tree_field import Forest, TreeField

LAYOUT_PAGES = 900
MARKED_PAGES = 200
MAX_TRAINING_PAGES = 2_000
MAX_TRAINING_NODES = 500

_FEATURE_TASKS = 8


def extract_main_text(
    pages: DataFrame,
    model: TreeField,
    keep_columns: tuple[str, ...] = ("page_id", "url"),
) -> DataFrame:
    """Extract the main text from each page's full `html`, returning `keep_columns`, text and n_chars.

    The text consists of the blocks with a content probability above 0.5, in page order, one per line. It is
    empty if the page is null, empty or has no content. Rows are processed independently.
    """
    broadcast_model = broadcast_by_value(pages.sparkSession, model)

    def extract_batch(batch: pa.RecordBatch) -> list:
        parsed = PageBatch(batch["html"].to_pylist())
        marginals, _ = broadcast_model.value.infer(parsed.forest, parsed.features())
        return [batch["kept"], parsed.joined(marginals > 0.5)]

    rows = pages.select(
        struct(*keep_columns).alias("kept"), make_valid_utf8("html").alias("html")
    )
    texts = map_slices(
        rows,
        extract_batch,
        f"{rows.select('kept').schema.toDDL()}, text string",
        "html",
    )
    return texts.select("kept.*", "text", length("text").cast("long").alias("n_chars"))


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> TreeField:
    """Train the extractor on at most `max_pages` rows (html, main_text), where main_text has one block per line.

    Pages with more than `MAX_TRAINING_NODES` nodes are skipped to bound the size of the training sample.
    """
    schema = (
        "draw long, parents array<long>, labels array<boolean>, features array<boolean>"
    )
    pages = checkpoint_to_parquet(
        labelled_pages.select(
            xxhash64("html").alias("draw"), *_valid_utf8_columns("html", "main_text")
        )
    )
    sampled_pages = bounded_sample(pages, max_pages, col("draw")).repartition(
        _FEATURE_TASKS
    )
    trees = map_slices(sampled_pages, _build_labelled_trees, schema, "html").filter(
        size("labels") <= MAX_TRAINING_NODES
    )
    sample = trees.toArrow().sort_by("draw")
    if not sample.num_rows:
        raise ValueError("there is no labelled page to learn from")
    parents, labels, features = (
        sample[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        for name in sample.column_names[1:]
    )
    _, positions = ragged_indices(
        sample["parents"].combine_chunks().value_lengths().to_numpy()
    )
    forest = Forest(
        np.where(parents < 0, -1, parents + np.arange(len(positions)) - positions)
    )
    return TreeField.fit(
        forest,
        features.reshape(len(labels), -1).astype(np.float32),
        labels.astype(np.int64),
    )


def build_training_pages(
    pages: DataFrame, sample_size: int = MARKED_PAGES, n_synthetic: int = LAYOUT_PAGES
) -> DataFrame:
    """Build a labelled training set from an unlabelled crawl.

    Samples up to `sample_size` pages, keeps those whose markup identifies the article, and adds `n_synthetic`
    generated pages.
    """
    sample = bounded_sample(
        pages.select(*_valid_utf8_columns("html")), sample_size, xxhash64("html")
    ).distinct()
    weakly_labelled = map_slices(
        sample, _label_by_markup, "html string, main_text string", "html"
    )
    return weakly_labelled.filter(col("main_text") != "").union(
        generate_layout_pages(pages.sparkSession, range(n_synthetic))
    )


def generate_layout_pages(spark: SparkSession, seeds: range) -> DataFrame:
    """Generate one synthetic page (html, main_text) per seed."""

    def generate_pages(batches):
        return (
            list(zip(*map(labelled_page, batch["id"].to_pylist()))) for batch in batches
        )

    return map_partitions(
        spark.range(seeds.start, seeds.stop, seeds.step),
        generate_pages,
        "html string, main_text string",
    )


def _valid_utf8_columns(*names: str) -> list:
    return [make_valid_utf8(name).alias(name) for name in names]


def _label_by_markup(pages: pa.RecordBatch) -> list:
    parsed = PageBatch(pages["html"].to_pylist())
    return [pages["html"], parsed.joined(parsed.marked_content())]


def _build_labelled_trees(pages: pa.RecordBatch) -> list:
    parsed = PageBatch(pages["html"].to_pylist())
    forest = parsed.forest
    features = parsed.features()
    node_counts = np.bincount(parsed.owners)
    main_blocks = [
        set((text or "").split("\n")) for text in pages["main_text"].to_pylist()
    ]
    is_main = np.array(
        [
            node.text in main_blocks[page_index]
            for node, page_index in zip(parsed.nodes, parsed.owners)
        ]
    )
    parents = np.maximum(forest.parents - forest.roots[parsed.owners], -1)
    labels = forest.gather(is_main & parsed.is_text) > 0
    return [
        pages["draw"],
        to_list_array(parents, node_counts),
        to_list_array(labels, node_counts),
        to_list_array(features.ravel(), node_counts * features.shape[1]),
    ]
