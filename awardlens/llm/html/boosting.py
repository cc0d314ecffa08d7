"""Histogram-based gradient-boosted trees for binary classification (Friedman, 2001), with Newton steps.

The trees are oblivious: all nodes at a level share the same split. A sample's leaf index is its split
outcomes read as a binary number, so scoring millions of rows takes only a few array comparisons.
"""

from dataclasses import dataclass

import numpy as np

from awardlens.llm.pu_learning import sigmoid

_BINS = 32
_SHRINKAGE = 0.4
_L2_REGULARIZATION = 1.0
# Rows with small gradients (confident, correct predictions) are subsampled and upweighted to compensate.
_SMALL_GRADIENT_THRESHOLD = 0.05
_FEATURE_FRACTION = 0.6


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of oblivious trees, each with a split feature and threshold per level and a value per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each sample (column) in ``feature_matrix``."""
        margins = np.zeros(feature_matrix.shape[1])
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            margins += leaves[_get_leaf_indices(feature_matrix, features, thresholds)]
        return margins


def fit(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    trees: int = 150,
    depth: int = 6,
    seed: int = 0,
) -> BoostedTrees:
    """Fit the ensemble with logistic loss. ``feature_matrix`` has shape ``(n_features, n_samples)``."""
    rng = np.random.default_rng(seed)
    edges = np.array([_compute_bin_edges(values) for values in feature_matrix])
    bins = np.array(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, feature_matrix)
        ],
        np.uint8,
    )
    margins, fitted_trees = np.zeros(len(labels)), []
    for _ in range(trees):
        probabilities = sigmoid(margins)
        gradients = probabilities - labels
        hessians = probabilities * (1 - probabilities)
        sampling_rates = np.minimum(np.abs(gradients) / _SMALL_GRADIENT_THRESHOLD, 1)
        rows = np.flatnonzero(rng.random(len(labels)) < sampling_rates)
        sampled_features = rng.permutation(len(feature_matrix))[
            : max(1, round(_FEATURE_FRACTION * len(feature_matrix)))
        ]
        weighted_stats = (
            gradients[rows] / sampling_rates[rows],
            hessians[rows] / sampling_rates[rows],
        )
        split_features, split_bins = _grow_tree(
            bins[sampled_features].take(rows, axis=1), *weighted_stats, depth
        )
        features = sampled_features[split_features]
        thresholds = edges[sampled_features[split_features], split_bins]
        leaf_indices = _get_leaf_indices(feature_matrix, features, thresholds)
        leaf_values = -np.bincount(leaf_indices, gradients, 2**depth) / (
            np.bincount(leaf_indices, hessians, 2**depth) + _L2_REGULARIZATION
        )
        margins += _SHRINKAGE * leaf_values[leaf_indices]
        fitted_trees.append((features, thresholds, _SHRINKAGE * leaf_values))
    return BoostedTrees(*map(np.array, zip(*fitted_trees)))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    return np.quantile(
        values, np.linspace(0, 1, _BINS - 1, endpoint=False), method="lower"
    )


def _get_leaf_indices(
    feature_matrix: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaf_indices = np.zeros(feature_matrix.shape[1], np.uint16)
    for feature, threshold in zip(features, thresholds):
        leaf_indices += leaf_indices + (feature_matrix[feature] > threshold)
    return leaf_indices


def _grow_tree(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> np.ndarray:
    """Return each level's split (feature, last left-hand bin), chosen to maximize total gain across its nodes."""
    node_indices = np.zeros(len(gradients), np.int64)
    splits = []
    for level in range(depth):
        histogram_indices = node_indices * _BINS + bins
        histograms = [
            [
                np.bincount(indices, values, _BINS << level)
                for indices in histogram_indices
            ]
            for values in (gradients, hessians)
        ]
        left_g, left_h = np.reshape(histograms, (2, len(bins), -1, _BINS)).cumsum(
            axis=3
        )
        right_g = left_g[..., -1:] - left_g
        right_h = left_h[..., -1:] - left_h
        gains = (
            left_g**2 / (left_h + _L2_REGULARIZATION)
            + right_g**2 / (right_h + _L2_REGULARIZATION)
        ).sum(axis=1)[:, :-1]
        feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
        node_indices = 2 * node_indices + (bins[feature] > split_bin)
        splits.append((feature, split_bin))
    return np.transpose(splits)
