"""A tree-structured conditional random field with binary labels and exact sum-product inference."""

from dataclasses import dataclass

import numpy as np

from ratebook.llm.learning import minimise_with_adam, sigmoid
from ratebook.llm.tasks import run_starts


class Forest:
    """Trees stored as a parent array (-1 for roots), processed together by level. Parents must precede children."""

    def __init__(self, parents: np.ndarray):
        depths = [0] * len(parents)
        for node, parent in enumerate(parents.tolist()):
            if parent >= 0:
                depths[node] = depths[parent] + 1
        order = np.argsort(depths, kind="stable")
        self.parents = parents
        self.roots, *self.levels = np.split(
            order, run_starts(np.array(depths)[order])[1:]
        )

    def gather(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        sums = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def inherit(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        sums = values.astype(float)
        for level in self.levels:
            sums[level] += sums[self.parents[level]]
        return sums


@dataclass(frozen=True)
class TreeField:
    """Tree CRF with log potentials `features @ node_weights` for label 1 and `edge_weights[parent, child]` for edges."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        forest: Forest,
        features: np.ndarray,
        labels: np.ndarray,
        ridge: float = 1.0,
    ) -> "TreeField":
        """Maximise the joint likelihood of the labels. The loss gradient is expected minus observed feature counts."""
        children = np.flatnonzero(forest.parents >= 0)
        observed = np.bincount(
            2 * labels[forest.parents[children]] + labels[children], minlength=4
        )

        def build_model(weights: np.ndarray) -> TreeField:
            return cls(weights[:-4].astype(features.dtype), weights[-4:].reshape(2, 2))

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            marginals, conditionals = build_model(weights).infer(forest, features)
            parent_marginals = marginals[forest.parents[children]]
            conditionals = conditionals[:, children]
            parent_probs = np.array([1 - parent_marginals, parent_marginals])
            expected_positives = (parent_probs * conditionals).sum(axis=1)
            expected = np.column_stack(
                [parent_probs.sum(axis=1) - expected_positives, expected_positives]
            ).ravel()
            node_gradient = (marginals - labels).astype(features.dtype) @ features
            return (
                np.concatenate([node_gradient, expected - observed]) + ridge * weights
            )

        return build_model(
            minimise_with_adam(
                compute_gradient, np.zeros(features.shape[1] + 4), steps=150, rate=0.15
            )
        )

    def infer(
        self, forest: Forest, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's marginal probability of label 1, and its conditionals given parent labels 0 and 1.

        The upward pass sums child messages as log odds. The downward pass marginalises over the parent's label.
        """
        log_odds = (features @ self.node_weights).astype(float)
        weights_to_zero = self.edge_weights[:, :1]
        weights_to_one = self.edge_weights[:, 1:]
        for level in reversed(forest.levels):
            messages = np.logaddexp(weights_to_zero, weights_to_one + log_odds[level])
            np.add.at(log_odds, forest.parents[level], messages[1] - messages[0])
        marginals = sigmoid(log_odds)
        conditionals = sigmoid(log_odds + weights_to_one - weights_to_zero)
        for level in forest.levels:
            parent_marginals = marginals[forest.parents[level]]
            marginals[level] = (1 - parent_marginals) * conditionals[
                0, level
            ] + parent_marginals * conditionals[1, level]
        return marginals, conditionals
