"""Lightweight learners for bounded samples: boosted trees, isotonic calibration and gradient descent."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_BINS = 32


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflowing on extreme values."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Minimise a smooth loss with Adam (Kingma and Ba, 2015), decaying the learning rate linearly towards zero."""
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, steps + 1):
        gradient = gradient_fn(weights)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-12)
        )
        weights = weights - rate * (1 - step / (steps + 1)) * direction
    return weights


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted complete binary trees, stored one per row in heap order.

    A sample goes to the right child if its feature value exceeds the threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 80,
        depth: int = 3,
        rate: float = 0.15,
    ) -> "BoostedTrees":
        """Fit by Newton boosting of the logistic loss on quantile histograms, sampling half the features per tree."""
        n_samples, n_features = samples.shape
        edges = np.array([_bin_edges(column) for column in samples.T])
        binned = np.array([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
        bias = float(np.log((labels.sum() + 0.5) / (n_samples - labels.sum() + 0.5)))
        margins = np.full(n_samples, bias)
        rng = np.random.default_rng(0)
        trees = []
        for _ in range(n_trees):
            probs = sigmoid(margins)
            feature_subset = rng.permutation(n_features)[: (n_features + 1) // 2]
            features, bins, leaves, leaf_indices = _grow_tree(
                binned[feature_subset], labels - probs, probs * (1 - probs), depth
            )
            margins += rate * leaves[leaf_indices]
            trees.append(
                (
                    feature_subset[features],
                    edges[feature_subset[features], bins],
                    rate * leaves,
                )
            )
        return cls(bias, *map(np.array, zip(*trees)))

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each sample."""
        trees = np.arange(len(self.leaves))
        rows = np.arange(len(samples))[:, None]
        n_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(trees)), np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    samples[rows, self.features[trees, nodes]]
                    > self.thresholds[trees, nodes]
                )
            )
        return self.bias + self.leaves[trees, nodes - n_internal_nodes].sum(axis=1)


@dataclass(frozen=True)
class Isotonic:
    """A non-decreasing, piecewise linear mapping from scores to calibrated probabilities."""

    scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Isotonic":
        """Fit with the pool adjacent violators algorithm (PAVA). Tied scores get the same probability."""
        unique_scores, inverse, counts = np.unique(
            scores, return_inverse=True, return_counts=True
        )
        pools = []
        for score, positives, count in zip(
            unique_scores, np.bincount(inverse, labels), counts
        ):
            min_score = score
            while pools and pools[-1][2] * count >= positives * pools[-1][3]:
                min_score, _, previous_positives, previous_count = pools.pop()
                positives, count = (
                    positives + previous_positives,
                    count + previous_count,
                )
            pools.append((min_score, score, positives, count))
        knots = {
            bound: positives / count
            for *bounds, positives, count in pools
            for bound in bounds
        }
        return cls(np.array(list(knots)), np.array(list(knots.values())))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges at midpoints between distinct values. The last is infinite, so splitting on it is a no-op."""
    unique_values = np.unique(values)
    midpoints = np.append((unique_values[:-1] + unique_values[1:]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, _BINS).round().astype(int)]


def _grow_tree(
    binned: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow one tree level by level. Return its split features, split bins, leaf values and each sample's leaf index."""
    rows = np.arange(binned.shape[1])
    nodes = np.zeros(len(rows), np.int64)
    features = []
    bins = []
    for level in range(depth):
        histogram_indices = nodes * _BINS + binned
        residual_sums, hessian_sums = (
            np.stack(
                [
                    np.bincount(row, values, _BINS << level).reshape(-1, _BINS)
                    for row in histogram_indices
                ],
                1,
            ).cumsum(axis=2)
            for values in (residuals, hessians)
        )
        gain = residual_sums**2 / (hessian_sums + 1) + (
            residual_sums[..., -1:] - residual_sums
        ) ** 2 / (hessian_sums[..., -1:] - hessian_sums + 1)
        split_feature, split_bin = np.divmod(
            gain.reshape(1 << level, -1).argmax(axis=1), _BINS
        )
        nodes = 2 * nodes + (binned[split_feature[nodes], rows] > split_bin[nodes])
        features.append(split_feature)
        bins.append(split_bin)
    leaves = np.bincount(nodes, residuals, 1 << depth) / (
        np.bincount(nodes, hessians, 1 << depth) + 1
    )
    return np.concatenate(features), np.concatenate(bins), leaves, nodes
