"""Tests comparing nearest-neighbour search with a brute-force reference."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from ratebook.llm.neighbours import build_index, nearest_neighbours, recall_by_probes
from ratebook.llm.partition_router import partition_graph
from tests.llm import brute_force


def make_vectors_df(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).withColumn("cell", lit("theirs"))


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 16))[
        rng.integers(40, size=count)
    ] + 0.4 * rng.normal(size=(count, 16))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_graph_partitions_are_balanced_with_low_edge_cut():
    vectors = make_clustered_vectors(2000)
    knn_graph = np.argsort(-vectors @ vectors.T, axis=1)[:, 1:11]
    cells = partition_graph(vectors, knn_graph, 13)
    assert (
        0.9 * 2000 / 13 <= np.bincount(cells).min()
        and np.bincount(cells).max() <= 1.1 * 2000 / 13
    )
    assert np.mean(cells[knn_graph] == cells[:, None]) > 0.85


def test_few_probes_reach_high_recall_on_clustered_vectors(spark):
    rows = list(enumerate(make_clustered_vectors(4000).tolist()))
    vectors_df = make_vectors_df(spark, rows)
    index = build_index(vectors_df, sample_size=2000)
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    assert (
        index.rows.count() == 4000
        and recall_by_probes(index, queries_df, 5)[index.router.cells // 6] > 0.96
    )
    actual = {
        (row.query_id, row.vec_id)
        for row in nearest_neighbours(index, queries_df, 5).collect()
    }
    expected = {
        (query_id, neighbour_id)
        for query_id, _, neighbour_id, _ in brute_force.find_nearest_neighbours(
            rows, every=5
        )
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.93 * len(
        expected
    )


def test_probing_all_cells_in_blocks_is_exact_with_ties_and_edge_cases(spark):
    vectors = make_clustered_vectors(300).tolist()
    valid_rows = list(enumerate(vectors[:200] + [vectors[0]] * 100))
    large_norm_row = (1001, [value * 2.0**600 for value in vectors[10]])
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [None, *vectors[0][1:]],
        [np.nan] * 16,
        [-np.inf, *vectors[0][1:]],
        [1.0],
    ]
    vectors_df = make_vectors_df(
        spark,
        [
            *valid_rows,
            *valid_rows[:20],
            large_norm_row,
            (None, vectors[0]),
            *zip(range(2000, 3000, 10), invalid_vectors),
        ],
    )
    actual = sorted(
        nearest_neighbours(
            build_index(vectors_df), vectors_df.filter("vec_id % 10 = 0"), 5, 1, 99, 12
        ).collect()
    )
    expected = brute_force.find_nearest_neighbours(
        [*valid_rows, (1001, vectors[10])], every=10
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_other_rows_when_fewer_than_k_exist(spark, count):
    vectors_df = make_vectors_df(
        spark, [(vec_id, [1.0, float(vec_id)]) for vec_id in range(count)]
    )
    neighbours_df = nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id = 0"), 5
    )
    assert sorted(row[:3] for row in neighbours_df.collect()) == [
        (0, vec_id, vec_id) for vec_id in range(1, count)
    ]
