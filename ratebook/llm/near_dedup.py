"""Group near-duplicate documents with MinHash.

Documents with identical shingle sets are deduplicated first. The rest are hashed into LSH buckets, and each is
compared with a single hub document, so a bucket needs at most one comparison per member. This produces
star-shaped components. Similar documents that share a bucket but were not assigned to the same hub are then
linked by the exact search in `set_bridges`.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    explode,
    first,
    greatest,
    isnotnull,
    least,
    mode,
    size,
    struct,
    when,
)

from ratebook.frames import row_count
from ratebook.llm.corpus import ROW_KEY, join_by_row_key, select_keyed_texts
from ratebook.llm.minhash import MinHash
from ratebook.llm.set_bridges import find_bridges
from ratebook.llm.steps import checkpoint_to_parquet, settled
from ratebook.llm.tasks import to_list_array, map_slices, counts_to_offsets
from ratebook.operators.graphs import connected_components


@settled
def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return doc_id, text_key, n_shingles, component_id and kept for every row of `docs`.

    Text is tokenised on ASCII whitespace, with A-Z lowercased. Each document is represented by its distinct
    shingles, or by its whole text if that is shorter than one shingle. Two documents are linked if their full
    shingle sets meet the similarity threshold of `minhash`. component_id is the smallest doc_id in the
    connected component, and that document is kept.

    Null or blank text is never linked. A row with a null doc_id is kept and has no component. Duplicate rows
    count as one document, and each gets that document's result. Different texts should not share an id;
    if they do, only one of them is compared with other documents.
    """
    schema = "doc_id long, text_key long, n_shingles long, digest binary, buckets array<long>"
    sketches = checkpoint_to_parquet(
        map_slices(
            select_keyed_texts(docs), partial(_compute_signatures, minhash), schema
        )
    )
    valid_sketches = sketches.filter((col("n_shingles") > 0) & isnotnull("doc_id"))
    by_digest = valid_sketches.groupBy("digest", "n_shingles")
    originals = checkpoint_to_parquet(
        by_digest.agg(
            F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets")
        )
    )

    members = _bucket_members(originals)
    shingle_sets = _build_shingle_sets(docs, members, minhash)
    stars = checkpoint_to_parquet(
        _build_star_components(members, shingle_sets, minhash.percent)
    )
    bridges = find_bridges(
        shingle_sets.join(_find_docs_in_mixed_buckets(members, stars), "doc_id"),
        minhash.percent,
    )
    digest_components = checkpoint_to_parquet(
        _with_component(originals, _components(stars, bridges)).select(
            "digest", "component"
        )
    )

    component_id = when(isnotnull("doc_id"), coalesce("component", "doc_id"))
    return sketches.join(digest_components, "digest", "left").select(
        *ROW_KEY,
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one document, unchanged, from each group found by `near_duplicate_groups`."""
    duplicate_keys = (
        near_duplicate_groups(docs, minhash).filter(~col("kept")).select(ROW_KEY)
    )
    return join_by_row_key(docs, duplicate_keys, "left_anti").select("row.*")


def _compute_signatures(minhash: MinHash, docs: pa.RecordBatch) -> list:
    shingles, counts = minhash.shingle_sets(docs["text"])
    digests = [
        xxhash.xxh3_128_digest(shingle_set)
        for shingle_set in np.split(shingles, counts_to_offsets(counts)[1:-1])
    ]
    buckets = minhash.buckets(minhash.signatures(shingles, counts))
    return [
        docs["doc_id"],
        docs["text_key"],
        counts,
        digests,
        to_list_array(buckets.ravel(), [minhash.bands] * len(counts)),
    ]


@settled
def _bucket_members(originals: DataFrame) -> DataFrame:
    """Return the members of every bucket with more than one document, each with the bucket's hub.

    The hub is the member with the most collisions across all its buckets. Among edited copies, this is the one
    closest to the original; among documents that share a passage, it is the one with the least other content.
    """
    members = originals.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets = checkpoint_to_parquet(
        members.groupBy("bucket")
        .agg((row_count() - 1).alias("company"))
        .filter(col("company") > 0)
    )
    n_collisions = F.sum("company").over(Window.partitionBy("doc_id"))
    members = checkpoint_to_parquet(
        members.join(shared_buckets, "bucket").withColumn("company", n_collisions)
    )
    hubs = checkpoint_to_parquet(
        members.groupBy("bucket").agg(
            F.max(struct("company", "doc_id", "n_shingles")).alias("hub")
        )
    )
    return members.drop("company").join(hubs, "bucket")


@settled
def _build_shingle_sets(
    docs: DataFrame, wanted: DataFrame, minhash: MinHash
) -> DataFrame:
    def compute_shingles(batch: pa.RecordBatch) -> list:
        shingles, counts = minhash.shingle_sets(batch["text"])
        return [batch["doc_id"], to_list_array(shingles.view(np.int64), counts)]

    texts = select_keyed_texts(docs).join(
        wanted.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    deduplicated_texts = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    return map_slices(
        deduplicated_texts, compute_shingles, "doc_id long, shingles array<long>"
    )


def _build_star_components(
    members: DataFrame, shingle_sets: DataFrame, threshold_percent: int
) -> DataFrame:
    """Map each doc_id to its most frequent hub (as component) if their exact Jaccard similarity meets the threshold."""
    size_columns = ("n_shingles", "hub.n_shingles")
    size_filter = 100 * least(*size_columns) >= threshold_percent * greatest(
        *size_columns
    )
    candidates = members.filter((col("doc_id") != col("hub.doc_id")) & size_filter)
    edges = candidates.groupBy("doc_id").agg(
        mode("hub.doc_id", deterministic=True).alias("component")
    )

    pairs = edges.join(shingle_sets, "doc_id").join(
        shingle_sets.toDF("component", "of_hub"), "component"
    )
    intersection_size = size(array_intersect("shingles", "of_hub")).cast("long")
    total_size = size("shingles").cast("long") + size("of_hub")
    return pairs.filter(
        (100 + threshold_percent) * intersection_size >= threshold_percent * total_size
    ).select("doc_id", "component")


def _components(stars: DataFrame, bridges: DataFrame) -> DataFrame:
    """Return doc_id and component (the smallest doc_id in its connected component) for every linked document.

    Connected components runs on hubs only. Two hubs are linked by a bridge, or when one is in the other's star.
    """
    hubs = checkpoint_to_parquet(
        stars.select(col("component").alias("doc_id"))
        .union(_edge_endpoints(bridges))
        .distinct()
    )
    hub_edges = checkpoint_to_parquet(
        stars.join(hubs, "doc_id", "left_semi").toDF("source", "target").union(bridges)
    )
    hub_labels = checkpoint_to_parquet(connected_components(hub_edges)).toDF(
        "component", "label"
    )
    linked_docs = stars.union(hubs.select("doc_id", "doc_id")).join(
        hub_labels, "component", "left"
    )
    doc_labels = checkpoint_to_parquet(
        linked_docs.select(
            "doc_id", coalesce("label", "component").alias("label")
        ).distinct()
    )
    min_doc_ids = checkpoint_to_parquet(
        doc_labels.groupBy("label").agg(F.min("doc_id").alias("component"))
    )
    return doc_labels.join(min_doc_ids, "label").select("doc_id", "component")


def _edge_endpoints(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array("source", "target")))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "doc_id", "left").withColumn(
        "component", coalesce("component", "doc_id")
    )


@settled
def _find_docs_in_mixed_buckets(members: DataFrame, stars: DataFrame) -> DataFrame:
    """Find documents in buckets that span multiple star components.

    A document's neighbourhood is the doc_id of the highest-ranked hub across its mixed buckets.
    """
    assigned_members = checkpoint_to_parquet(_with_component(members, stars))
    buckets = assigned_members.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("is_mixed")
    )
    mixed_buckets = checkpoint_to_parquet(buckets.filter("is_mixed"))
    by_doc = assigned_members.join(mixed_buckets, "bucket", "left_semi").groupBy(
        "doc_id", "component"
    )
    return by_doc.agg(F.max("hub")["doc_id"].alias("neighbourhood"))
