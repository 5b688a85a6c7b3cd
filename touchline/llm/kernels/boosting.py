"""Histogram-based gradient-boosted trees for binary classification (Friedman, 2001; Ke et al., 2017)."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, stored as flat arrays with one row per tree.

    Node ``i`` has children ``2i + 1`` and ``2i + 2``. A sample goes to the right child if its
    feature value exceeds the threshold. Nodes that do not split have an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each sample, traversing all trees together level by level."""
        num_trees, num_internal_nodes = self.features.shape
        tree_ids = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return sigmoid(
            self.prior + self.leaves[tree_ids, nodes - num_internal_nodes].sum(axis=1)
        )


@dataclass(frozen=True)
class Boosting:
    """Trainer and hyperparameters for Newton boosting on the logistic loss."""

    trees: int = 60
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    ridge: float = 1.0
    min_leaf_weight: float = 0.5

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Fit the ensemble. Requires at least one sample."""
        edges = np.array([self._bin_edges(column) for column in samples.T])
        binned = np.array(
            [
                np.searchsorted(column_edges, column)
                for column_edges, column in zip(edges, samples.T)
            ]
        )
        prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        margins = np.full(len(labels), prior)
        fitted_trees = []
        for _ in range(self.trees):
            probs = sigmoid(margins)
            features, split_bins, leaf_values, leaf_ids = self._grow(
                binned, probs - labels, probs * (1 - probs)
            )
            margins += leaf_values[leaf_ids]
            fitted_trees.append((features, edges[features, split_bins], leaf_values))
        return Forest(prior, *map(np.array, zip(*fitted_trees)))

    def _bin_edges(self, values: np.ndarray) -> np.ndarray:
        """Return the upper edges of quantile bins, placed midway between observed values."""
        unique_values = np.append(np.unique(values).astype(np.float64), np.inf)
        quantiles = np.quantile(
            values, np.arange(1, self.bins + 1) / self.bins, method="inverted_cdf"
        )
        indices = np.searchsorted(unique_values, quantiles)
        return (unique_values[indices] + unique_values[indices + 1]) / 2

    def _grow(
        self, binned: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Grow one tree and return its split features, last left bins, leaf values and each sample's leaf index."""
        sample_ids = np.arange(binned.shape[1])
        nodes = np.zeros(len(sample_ids), np.int64)
        features, split_bins = [], []
        for level in range(self.depth):
            feature, split_bin = self._best_splits(
                binned + nodes * self.bins, 2**level, gradients, hessians
            )
            nodes = 2 * nodes + (binned[feature[nodes], sample_ids] > split_bin[nodes])
            features.append(feature)
            split_bins.append(split_bin)
        grad, hess = (
            np.bincount(nodes, values, 2**self.depth)
            for values in (gradients, hessians)
        )
        leaf_values = -self.learning_rate * grad / (hess + self.ridge)
        return np.concatenate(features), np.concatenate(split_bins), leaf_values, nodes

    def _best_splits(
        self,
        node_bins: np.ndarray,
        num_nodes: int,
        gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        def cumulative_histograms(values: np.ndarray) -> np.ndarray:
            histograms = [
                np.bincount(bins, values, num_nodes * self.bins).reshape(num_nodes, -1)
                for bins in node_bins
            ]
            return np.stack(histograms, axis=1).cumsum(axis=2)

        def score(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
            return grad**2 / (hess + self.ridge)

        left_grad = cumulative_histograms(gradients)
        left_hess = cumulative_histograms(hessians)
        grad = left_grad[..., -1:]
        hess = left_hess[..., -1:]
        gains = (
            score(left_grad, left_hess)
            + score(grad - left_grad, hess - left_hess)
            - score(grad, hess)
        )
        gains[np.minimum(left_hess, hess - left_hess) < self.min_leaf_weight] = 0
        gains = gains.reshape(num_nodes, -1)
        feature, split_bin = np.divmod(gains.argmax(axis=1), self.bins)
        return feature, np.where(gains.max(axis=1) > 0, split_bin, self.bins - 1)


def empty_forest() -> Forest:
    """Return a forest with no trees, which predicts 0.5 for every sample."""
    return Forest(0.0, np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 2)))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
