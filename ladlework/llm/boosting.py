"""Histogram-based gradient boosting for binary classification, with trees stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for ensemble size, tree growth and regularization."""

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 128
    l2: float = 1.0
    min_child_weight: float = 0.5


@dataclass(frozen=True)
class GradientBoostedTrees:
    """An ensemble of complete binary trees, one per row. Node i has children 2i + 1 and 2i + 2.

    A node without a split has an infinite threshold, which routes all samples to its left child.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's positive-class probability, vectorized over samples and trees."""
        num_trees, num_splits = self.features.shape
        tree_ids = np.arange(num_trees)
        node_ids = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return sigmoid(
            self.base + self.leaves[tree_ids, node_ids - num_splits].sum(axis=1)
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> GradientBoostedTrees:
    """Fit boosted trees with Newton steps on logistic loss. With no samples, the model predicts 0.5."""
    edges = np.array([_bin_edges(column, params.bins) for column in samples.T])
    binned = np.array([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    base_log_odds = float(
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    log_odds = np.full(len(labels), base_log_odds)
    trees = []
    for _ in range(params.trees):
        probs = sigmoid(log_odds)
        gradient, hessian = probs - labels, probs * (1 - probs)
        split_features, split_bins, leaf_ids = _grow_tree(
            binned, gradient, hessian, params
        )
        leaf_grad, leaf_hess = (
            np.bincount(leaf_ids, x, 2**params.depth) for x in (gradient, hessian)
        )
        leaf_values = -params.learning_rate * leaf_grad / (leaf_hess + params.l2)
        log_odds += leaf_values[leaf_ids]
        trees.append((split_features, edges[split_features, split_bins], leaf_values))
    return GradientBoostedTrees(*map(np.array, zip(*trees)), base_log_odds)


def _bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges at midpoints between values near each quantile, padded with infinity."""
    values, counts = np.unique(column, return_counts=True)
    quantile = np.cumsum(counts) * num_bins // max(len(column), 1)
    cut_indices = np.flatnonzero(np.diff(quantile[:-1], prepend=0))
    midpoints = (values[cut_indices] + values[cut_indices + 1]) / 2
    return np.concatenate((midpoints, np.full(num_bins - len(cut_indices), np.inf)))


def _grow_tree(
    binned: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree level by level.

    Return each node's split feature and split bin (the highest bin routed left), and each sample's
    leaf index.
    """
    sample_ids = np.arange(len(gradient))
    node_ids = np.zeros(len(gradient), np.intp)
    split_features, split_bins = [], []
    for level in range(params.depth):
        histogram_indices = binned + node_ids * params.bins
        shape = (len(binned), 2**level, params.bins)
        left_grad, left_hess = (
            np.reshape(
                [
                    np.bincount(indices, x, shape[1] * shape[2])
                    for indices in histogram_indices
                ],
                shape,
            )
            .cumsum(axis=2)
            .swapaxes(0, 1)
            for x in (gradient, hessian)
        )
        gains = _split_gains(left_grad, left_hess, params).reshape(2**level, -1)
        best_feature, best_bin = np.divmod(gains.argmax(axis=1), params.bins)
        best_bin[gains.max(axis=1) <= 1e-9] = params.bins - 1
        node_ids = 2 * node_ids + (
            binned[best_feature[node_ids], sample_ids] > best_bin[node_ids]
        )
        split_features.append(best_feature)
        split_bins.append(best_bin)
    return np.concatenate(split_features), np.concatenate(split_bins), node_ids


def _split_gains(
    left_grad: np.ndarray, left_hess: np.ndarray, params: BoostingParams
) -> np.ndarray:
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    gains = (
        left_grad**2 / (left_hess + params.l2)
        + (total_grad - left_grad) ** 2 / (total_hess - left_hess + params.l2)
        - total_grad**2 / (total_hess + params.l2)
    )
    meets_min_weight = (
        np.minimum(left_hess, total_hess - left_hess) >= params.min_child_weight
    )
    return np.where(meets_min_weight, gains, 0.0)
