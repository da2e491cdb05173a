"""Approximate nearest neighbour search by cosine similarity, using learned partitions (cells).

Each vector is assigned to its most probable cell. A query probes its most probable cells and is compared
exactly with every vector in them. The number of probes is tuned by measuring recall against brute-force search.

Vector tables have `vec_id` and `embedding` columns. A row is ignored if its id is null, or if its vector is
null, is zero, has a null or non-finite component, or does not match the index dimension.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    col,
    dense_rank,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from ratebook.concurrency import default_task_count
from ratebook.llm.corpus import bounded_sample
from ratebook.llm.partition_router import Router, partition_graph
from ratebook.llm.steps import checkpoint_to_parquet
from ratebook.llm.tasks import (
    to_list_array,
    map_partitions,
    ragged_indices,
    broadcast_by_value,
)

SAMPLE_SIZE = 16_000
AUDIT_QUERIES = 400
# Approximate limit on both the number of queries and the number of vectors that a task compares.
BLOCK_ROWS = 8_000

_GRAPH_DEGREE = 10
_SAMPLES_PER_CELL = 32
_QUERY_BATCH_SIZE = 256
_COMPONENTS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class VectorIndex:
    """A router and a DataFrame of all valid vectors (vec_id, embedding, cell)."""

    router: Router
    rows: DataFrame


def build_index(vectors: DataFrame, sample_size: int = SAMPLE_SIZE) -> VectorIndex:
    """Learn cells from at most `sample_size` distinct vectors, then index every vector of the most common dimension."""
    spark = vectors.sparkSession
    dimension_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(size("embedding").alias("dimension"))
        .count()
    )
    dimension, n_vectors = dimension_counts.orderBy(
        desc("count"), "dimension"
    ).first() or (1, 0)
    valid_vectors = _filter_valid_vectors(vectors, dimension)
    router = Router(np.zeros((dimension + 1, 1)))
    if n_vectors:
        sample_table = bounded_sample(
            valid_vectors, sample_size, xxhash64("vec_id")
        ).toArrow()
        sample = np.unique(
            _units(_to_scaled_matrix(sample_table)).astype(np.float32), axis=0
        )
        graph = _build_neighbour_graph(valid_vectors, sample)
        cells = partition_graph(
            sample,
            graph,
            max(min(isqrt(n_vectors), len(sample) // _SAMPLES_PER_CELL), 1),
        )
        router = Router.fit(sample, graph, cells)
    routed_vectors = _with_cells(
        valid_vectors, broadcast_by_value(spark, router), probes=1
    )
    return VectorIndex(
        router,
        checkpoint_to_parquet(
            routed_vectors.select("vec_id", "embedding", col("cells")[0].alias("cell"))
        ),
    )


def recall_by_probes(
    index: VectorIndex, queries: DataFrame, k: int, max_queries: int = AUDIT_QUERIES
) -> np.ndarray:
    """Return recall@k for 1, 2, ... probes, measured against brute-force search on at most `max_queries` queries."""
    sampled_queries = bounded_sample(
        _filter_valid_vectors(queries, index.router.dimension),
        max_queries,
        xxhash64(lit(1), "vec_id"),
    )
    query_table = sampled_queries.toArrow().sort_by("vec_id")
    hits_by_rank = np.zeros(index.router.cells)
    if query_table.num_rows:
        search = partial(
            _search_batches, broadcast_by_value(queries.sparkSession, query_table), k
        )
        ground_truth = _select_top_k(
            map_partitions(
                index.rows, search, "query_id long, vec_id long, score double, cell int"
            ),
            k,
        )
        ground_truth = ground_truth.select("query_id", "cell").toArrow()
        cell_ranks = np.argsort(
            index.router.ranking(_units(_to_scaled_matrix(query_table))), axis=1
        )
        query_indices = np.searchsorted(query_table["vec_id"], ground_truth["query_id"])
        hits_by_rank = np.bincount(
            cell_ranks[query_indices, ground_truth["cell"].to_numpy()],
            minlength=index.router.cells,
        )
    return (
        np.cumsum(hits_by_rank) / hits_by_rank.sum()
        if hits_by_rank.any()
        else np.ones(len(hits_by_rank))
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.96,
    probes: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return query_id, rank, vec_id and score for each query's approximate `k` nearest vectors, excluding its own id.

    If `probes` is not set, it is chosen so that the measured recall reaches `target_recall`. A query always probes
    enough cells to cover `k` other vectors, if that many exist. The score is the cosine similarity in double
    precision, with ties broken by the smaller id. Duplicate rows count once. The result is empty if there are
    no queries or no vectors.
    """
    probes = (
        probes
        or int(np.searchsorted(recall_by_probes(index, queries, k), target_recall)) + 1
    )
    cell_sizes = _cell_sizes(index.rows, index.router)
    router = broadcast_by_value(queries.sparkSession, index.router)
    routed_queries = checkpoint_to_parquet(
        _with_cells(
            _filter_valid_vectors(queries, index.router.dimension),
            router,
            probes,
            cell_sizes,
            k + 1,
        )
    )
    query_cells = routed_queries.withColumn("cell", explode("cells")).drop("cells")

    # Salt large cells: split their vectors by `block` and their queries by `lane`, then replicate to cover every pair.
    n_blocks, n_lanes = (
        _lookup_by_cell(-(-counts // block_rows))
        for counts in (cell_sizes, _cell_sizes(query_cells, index.router))
    )
    salted_queries = query_cells.withColumn("lane", _hash_bucket(n_lanes)).withColumn(
        "block", _explode_buckets(n_blocks)
    )
    salted_vectors = index.rows.withColumn("block", _hash_bucket(n_blocks)).withColumn(
        "lane", _explode_buckets(n_lanes)
    )

    def search_group(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        return pa.table(
            _find_nearest_in_batch(query_table, vector_table, k)[:3],
            ["query_id", "vec_id", "score"],
        )

    cogrouped = salted_queries.groupBy("cell", "block", "lane").cogroup(
        salted_vectors.groupBy("cell", "block", "lane")
    )
    candidates = cogrouped.applyInArrow(
        search_group, "query_id long, vec_id long, score double"
    )
    return _select_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(
    vectors: DataFrame, dimension: int | None = None
) -> DataFrame:
    vector = col("embedding")
    # Spark sorts NaN above infinity, so checking the largest magnitude catches both.
    max_magnitude = greatest(array_max(vector), -array_min(vector))
    has_no_null = array_contains(vector, float("inf")).isNotNull()
    matches_dimension = size(vector) == dimension if dimension else lit(True)
    is_valid = (
        isnotnull("vec_id")
        & has_no_null
        & (max_magnitude > 0)
        & (max_magnitude < float("inf"))
        & matches_dimension
    )
    return vectors.filter(is_valid).select(col("vec_id").cast("long"), "embedding")


def _to_scaled_matrix(vectors: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the vectors to a float64 matrix, scaling each by a power of two so that squaring cannot overflow."""
    values = pa.chunked_array(vectors["embedding"]).combine_chunks().flatten()
    matrix = values.to_numpy().astype(np.float64).reshape(vectors.num_rows, -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _units(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _build_neighbour_graph(vectors: DataFrame, sample: np.ndarray) -> np.ndarray:
    """Build the sample's k-nearest-neighbour graph on the executors, excluding self-matches."""
    spark = vectors.sparkSession
    degree = min(_GRAPH_DEGREE, len(sample) - 1)
    broadcast_sample = broadcast_by_value(spark, sample)

    def find_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            distances = (
                -broadcast_sample.value[start : start + _QUERY_BATCH_SIZE]
                @ broadcast_sample.value.T
            )
            np.fill_diagonal(distances[:, start:], np.inf)
            yield [start], [
                np.argpartition(distances, degree, axis=1)[:, :degree].ravel()
            ]

    starts = spark.range(
        0,
        len(sample),
        _QUERY_BATCH_SIZE,
        min(default_task_count(spark), len(sample) // _QUERY_BATCH_SIZE + 1),
    )
    batch_results = (
        map_partitions(starts, find_neighbours, "start long, neighbours array<long>")
        .toArrow()
        .sort_by("start")
    )
    return (
        batch_results["neighbours"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), degree)
    )


def _with_cells(
    vectors: DataFrame,
    router: Broadcast,
    probes: int,
    cell_sizes: np.ndarray | None = None,
    min_rows: int = 0,
) -> DataFrame:
    """Add a `cells` column with the `probes` most probable cells, extended until they cover `min_rows` vectors."""

    @arrow_udf("array<int>")
    def route(embedding: pa.Array) -> pa.Array:
        unit_vectors = _units(_to_scaled_matrix(pa.table({"embedding": embedding})))
        if cell_sizes is None:
            return to_list_array(
                router.value.odds(unit_vectors).argmax(axis=1).astype(np.int32),
                np.ones(len(unit_vectors), int),
            )
        ranking = router.value.ranking(unit_vectors).astype(np.int32)
        probe_mask = (
            np.cumsum(cell_sizes[ranking], axis=1) - cell_sizes[ranking] < min_rows
        )
        probe_mask[:, :probes] = True
        return to_list_array(ranking[probe_mask], probe_mask.sum(axis=1))

    return vectors.withColumn("cells", route("embedding"))


def _cell_sizes(df: DataFrame, router: Router) -> np.ndarray:
    counts = dict(df.groupBy("cell").count().collect())
    return np.array([counts.get(cell, 0) for cell in range(router.cells)])


def _lookup_by_cell(values: np.ndarray) -> Column:
    return lit(values.astype(np.int32))[col("cell")]


def _hash_bucket(n_buckets: Column) -> Column:
    return pmod(F.hash("vec_id"), n_buckets)


def _explode_buckets(n_buckets: Column) -> Column:
    return explode(when(n_buckets > 0, sequence(lit(0), n_buckets - 1)))


def _search_batches(
    queries: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    return (
        _find_nearest_in_batch(queries.value, batch, k)
        for batch in batches
        if batch.num_rows
    )


def _find_nearest_in_batch(
    queries: pa.Table, vectors: pa.Table | pa.RecordBatch, k: int
) -> list[np.ndarray]:
    """Return the query ids, vector ids, scores and cells of each query's top `k` matches.

    A matrix product selects the candidates. Its rounding error depends on row position, so each candidate
    pair is rescored individually to give identical vectors identical scores.
    """
    vector_ids, unique_indices = np.unique(
        vectors["vec_id"].to_numpy(), return_index=True
    )
    vector_matrix = _to_scaled_matrix(vectors)[unique_indices]
    query_matrix = _to_scaled_matrix(queries)
    query_ids = queries["vec_id"].to_numpy()
    unit_vectors = _units(vector_matrix)
    batch_results = []
    kth = -min(k, len(vector_ids))
    for start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
        approx_scores = (
            _units(query_matrix[start : start + _QUERY_BATCH_SIZE]) @ unit_vectors.T
        )
        approx_scores[
            query_ids[start : start + _QUERY_BATCH_SIZE, None] == vector_ids
        ] = -np.inf
        query_indices, vector_indices = np.nonzero(
            approx_scores
            > np.partition(approx_scores, kth, axis=1)[:, kth, None] - 1e-9
        )
        chunks = np.array_split(
            np.arange(len(query_indices)),
            len(query_indices) * vector_matrix.shape[1] // _COMPONENTS_PER_BATCH + 1,
        )
        scores = np.concatenate(
            [
                _cosine_similarities(
                    query_matrix[start + query_indices[chunk]],
                    vector_matrix[vector_indices[chunk]],
                )
                for chunk in chunks
            ]
        )
        top_k = np.lexsort((vector_indices, -scores, query_indices))[
            ragged_indices(np.bincount(query_indices))[1] < k
        ]
        batch_results.append(
            (start + query_indices[top_k], vector_indices[top_k], scores[top_k])
        )
    query_indices, vector_indices, scores = map(np.concatenate, zip(*batch_results))
    return [
        query_ids[query_indices],
        vector_ids[vector_indices],
        scores,
        vectors["cell"].to_numpy()[unique_indices[vector_indices]],
    ]


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1) / (
        np.sqrt((left * left).sum(axis=1)) * np.sqrt((right * right).sum(axis=1))
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k).distinct()
