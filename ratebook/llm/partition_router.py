"""Learned partitions of a vector space (Dong, Indyk, Razenshteyn and Wagner, 2020).

The nearest-neighbour graph of a sample is partitioned into balanced cells, and a softmax classifier is trained
to predict which cells contain a vector's neighbours.
"""

from dataclasses import dataclass

import numpy as np

from ratebook.llm.learning import minimise_with_adam
from ratebook.llm.tasks import ragged_indices

_BALANCE_TOLERANCE = 0.1
_REFINEMENT_ROUNDS = 20


@dataclass(frozen=True)
class Router:
    """A linear softmax classifier from unit vectors to cells. The last row of `weights` is the bias."""

    weights: np.ndarray

    @property
    def dimension(self) -> int:
        """The dimension of the input vectors."""
        return len(self.weights) - 1

    @property
    def cells(self) -> int:
        """The number of cells."""
        return self.weights.shape[1]

    @classmethod
    def fit(
        cls, unit_vectors: np.ndarray, neighbours: np.ndarray, cell_ids: np.ndarray
    ) -> "Router":
        """Train on soft labels: the distribution of `cell_ids` over each sample vector and its neighbours."""
        targets = _count_votes(
            np.column_stack([cell_ids, cell_ids[neighbours]]), cell_ids.max() + 1
        ).astype(np.float32)
        targets /= targets.sum(axis=1, keepdims=True)
        inputs = np.column_stack([unit_vectors, np.ones(len(unit_vectors))]).astype(
            np.float32
        )

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            scores = inputs @ weights
            scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            return inputs.T @ (scores / scores.sum(axis=1, keepdims=True) - targets)

        centroids = inputs.T @ targets
        centroids[-1] = 0
        return cls(
            minimise_with_adam(
                compute_gradient,
                10 * centroids / (np.linalg.norm(centroids, axis=0) + 1e-9),
                steps=40,
                rate=0.15,
            )
        )

    def odds(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the per-cell logits for each vector."""
        return unit_vectors @ self.weights[:-1] + self.weights[-1]

    def ranking(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cell ids for each vector, sorted by descending probability."""
        return np.argsort(-self.odds(unit_vectors), axis=1, kind="stable")


def partition_graph(
    unit_vectors: np.ndarray, neighbours: np.ndarray, num_cells: int
) -> np.ndarray:
    """Partition a neighbour graph into `num_cells` cells, balanced to within 10%, with a small edge cut.

    Recursive bisection gives equal-sized initial cells. Nodes then move to the cell that contains most of
    their neighbours, in order of descending gain and subject to the size limits.
    """
    cell_ids = np.zeros(len(unit_vectors), np.int64)
    for cell_id, indices in enumerate(
        _bisect_recursively(unit_vectors, np.arange(len(unit_vectors)), num_cells)
    ):
        cell_ids[indices] = cell_id
    nodes = np.arange(len(unit_vectors))
    rng = np.random.default_rng(0)
    src = np.repeat(nodes, neighbours.shape[1])
    src, dst = np.concatenate([src, neighbours.ravel()]), np.concatenate(
        [neighbours.ravel(), src]
    )
    min_size = np.ceil((1 - _BALANCE_TOLERANCE) * len(unit_vectors) / num_cells)
    max_size = np.floor((1 + _BALANCE_TOLERANCE) * len(unit_vectors) / num_cells)
    for _ in range(_REFINEMENT_ROUNDS):
        edge_counts = np.bincount(
            src * num_cells + cell_ids[dst], minlength=len(unit_vectors) * num_cells
        ).reshape(-1, num_cells)
        best_cells = edge_counts.argmax(axis=1)
        gains = edge_counts[nodes, best_cells] - edge_counts[nodes, cell_ids]
        # Only a random half of the nodes may move per round, or neighbours would keep swapping cells.
        candidates = np.flatnonzero((gains > 0) & (rng.random(len(unit_vectors)) < 0.5))
        candidates = candidates[np.argsort(-gains[candidates], kind="stable")]
        sizes = np.bincount(cell_ids, minlength=num_cells)
        candidates = candidates[
            _cumulative_count(best_cells[candidates])
            < (max_size - sizes)[best_cells[candidates]]
        ]
        candidates = candidates[
            _cumulative_count(cell_ids[candidates])
            < (sizes - min_size)[cell_ids[candidates]]
        ]
        cell_ids[candidates] = best_cells[candidates]
    return cell_ids


def _bisect_recursively(
    unit_vectors: np.ndarray, indices: np.ndarray, num_cells: int
) -> list[np.ndarray]:
    if num_cells == 1:
        return [indices]
    centred = unit_vectors[indices] - unit_vectors[indices].mean(axis=0)
    principal_axis = centred[np.argmax((centred**2).sum(axis=1))]
    for _ in range(8):
        principal_axis = centred.T @ (centred @ principal_axis)
        principal_axis /= np.linalg.norm(principal_axis) or 1
    lower, upper = np.split(
        indices[np.argsort(centred @ principal_axis)],
        [len(indices) * (num_cells // 2) // num_cells],
    )
    return _bisect_recursively(
        unit_vectors, lower, num_cells // 2
    ) + _bisect_recursively(unit_vectors, upper, num_cells - num_cells // 2)


def _cumulative_count(group_ids: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of earlier elements with the same value."""
    ranks = np.empty(len(group_ids), np.int64)
    ranks[np.argsort(group_ids, kind="stable")] = ragged_indices(
        np.bincount(group_ids)
    )[1]
    return ranks


def _count_votes(votes: np.ndarray, num_cells: int) -> np.ndarray:
    flat_indices = np.arange(len(votes))[:, None] * num_cells + votes
    return np.bincount(flat_indices.ravel(), minlength=len(votes) * num_cells).reshape(
        -1, num_cells
    )
