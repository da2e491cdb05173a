"""Tests for near-duplicate grouping and removal."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ratebook.llm.minhash import MinHash
from ratebook.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from ratebook.llm.set_bridges import find_bridges
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_clashing_columns,
    words,
)


def replace_random_words(seed: int, base_words: list[str], num_edits: int) -> str:
    edit_positions = set(random.Random(seed).sample(range(len(base_words)), num_edits))
    return " ".join(
        f"edit{seed}" if position in edit_positions else word
        for position, word in enumerate(base_words)
    )


@pytest.mark.parametrize("size", [8, 40, 2000])
def test_minhash_estimates_jaccard_similarity_even_with_mostly_empty_bins(size):
    minhash = MinHash(shingle_words=1)
    match_rates = []
    for seed in range(150):
        union = words(seed, size, vocabulary=10**12)
        shingle_sets = minhash.shingle_sets(
            pa.array([" ".join(union[size // 8 :]), " ".join(union[: -size // 8])])
        )
        left, right = minhash.signatures(*shingle_sets)
        assert set(left) <= set(shingle_sets[0][: shingle_sets[1][0]])
        match_rates.append(np.mean(left == right))
    assert np.mean(match_rates) == pytest.approx(0.75, abs=0.01)


def test_groups_match_brute_force(spark):
    chain_words = words(1, 400)
    threshold_words = words(2, 104)
    base_words = words(3, 120)
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:79]).upper(),
        " ".join(threshold_words[26:]),
    ]
    texts += [
        replace_random_words(seed, base_words, 2 + seed % 3) for seed in range(150)
    ]
    texts += [
        f"{prose(4, 64)} {prose(seed, 4 + seed % 40)}" for seed in range(1000, 1120)
    ]
    texts += [prose(5, 30)] * 200 + [
        "two words",
        "Two\nWORDS",
        "two words more",
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [prose(6, 50_000), prose(6, 45_000)]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts, -50), (None, prose(5, 30)), (-50, texts[0])]
    groups_df = near_duplicate_groups(documents(spark, rows)).drop("text_key")
    assert collect_sorted_rows(groups_df) == sort_rows(
        brute_force.find_near_duplicates(rows)
    )


def find_connected_components(edges) -> set[frozenset]:
    components = set()
    for edge in edges:
        overlapping = {component for component in components if component & set(edge)}
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def test_bridges_connect_same_components_as_all_pairs_comparison(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, doc_id // 2, rng.sample(range(22), rng.randint(8, 16)), doc_id % 7)
        for doc_id in range(240)
    ]
    expected = find_connected_components(
        (left, right)
        for (_, left, left_shingles, _), (_, right, right_shingles, _) in combinations(
            rows, 2
        )
        if left != right
        and 4 * len(set(left_shingles) & set(right_shingles))
        >= 3 * len(set(left_shingles) | set(right_shingles))
    )
    shingles_df = spark.createDataFrame(
        rows, "doc_id long, component long, shingles array<long>, neighbourhood long"
    )
    assert len(expected) > 1 and sum(map(len, expected)) > 20
    assert (
        find_connected_components(
            find_bridges(shingles_df, 75, block_shingles=100).collect()
        )
        == expected
    )


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = [(3, prose(1, 50)), (2, prose(1, 49)), (4, None), (5, None)]
    deduped_df = drop_near_duplicates(with_clashing_columns(documents(spark, rows)))
    assert collect_sorted_rows(deduped_df) == [
        (*row, *CLASHING_NAMES) for row in rows[1:]
    ]


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
