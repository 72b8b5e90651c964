"""Gradient-boosted trees for binary classification, stored as three arrays for vectorized batch inference."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Self

import numpy as np

_BINS = 32
_ROWS_PER_TREE = 20_000
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble with one array row per tree.

    Nodes use 1-based heap indexing: node `n` branches to `2n + 1` if its threshold is exceeded, otherwise to `2n`.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log odds of class 1 for each row of features."""
        values = features.ravel()
        row_offsets = np.arange(len(features)) * features.shape[1]
        logits = np.zeros(len(features))
        num_leaves = self.leaf.shape[1]
        for split_features, thresholds, leaf_values in zip(
            self.feature, self.threshold, self.leaf
        ):
            node = np.ones(len(features), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                node = 2 * node + (
                    values.take(row_offsets + split_features.take(node))
                    > thresholds.take(node)
                )
            logits += leaf_values.take(node - num_leaves)
        return logits

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 48,
        depth: int = 5,
        learning_rate: float = 0.35,
    ) -> Self:
        """Fit by Newton boosting on log loss, using histogram-based splits and a new row sample for each tree."""
        bin_edges = np.quantile(
            features, np.arange(_BINS) / _BINS, axis=0, method="lower"
        ).T
        binned = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, features.T)
            ],
            np.uint8,
        )
        split_features, split_bins = np.zeros((2, trees, 1 << depth), np.int64)
        leaf_values = np.zeros((trees, 1 << depth))
        logits = np.zeros(len(features))
        rng = np.random.default_rng(0)
        for tree in range(trees):
            probability = 1 / (1 + np.exp(-logits))
            residual = labels - probability
            hessian = probability * (1 - probability)
            # Importance sampling: rows with large residuals are sampled more often and downweighted to compensate.
            sample_prob = np.minimum(
                1, _ROWS_PER_TREE * np.abs(residual) / np.abs(residual).sum()
            )
            sampled = np.flatnonzero(rng.random(len(features)) < sample_prob)
            grad_stats = (
                residual[sampled] / sample_prob[sampled],
                hessian[sampled] / sample_prob[sampled],
            )
            leaf_values[tree] = learning_rate * _grow_tree(
                binned[:, sampled], grad_stats, split_features[tree], split_bins[tree]
            )
            tree_slice = slice(tree, tree + 1)
            logits += cls(
                split_features[tree_slice],
                bin_edges[split_features[tree_slice], split_bins[tree_slice]],
                leaf_values[tree_slice],
            ).log_odds(features)
        return cls(split_features, bin_edges[split_features, split_bins], leaf_values)


def _grow_tree(
    binned: np.ndarray,
    grad_stats: tuple[np.ndarray, ...],
    split_features: np.ndarray,
    split_bins: np.ndarray,
) -> np.ndarray:
    """Populate the split arrays in place, level by level, and return the Newton step for each leaf."""
    node, width = np.zeros(binned.shape[1], np.int64), 1
    while width < len(split_features):
        bin_indices, shape = node * (_BINS + 1) + binned, (
            2,
            len(binned),
            width,
            _BINS + 1,
        )
        histograms = [
            [np.bincount(indices, stat, width * (_BINS + 1)) for indices in bin_indices]
            for stat in grad_stats
        ]
        left_sums = np.reshape(histograms, shape).cumsum(axis=-1)
        gain = sum(
            residual**2 / (hessian + _L2_PENALTY)
            for residual, hessian in (left_sums, left_sums[..., -1:] - left_sums)
        )
        best_splits = (
            gain[..., :_BINS].transpose(1, 0, 2).reshape(width, -1).argmax(axis=1)
        )
        split_features[width : 2 * width], split_bins[width : 2 * width] = np.divmod(
            best_splits, _BINS
        )
        node = 2 * node + (
            binned[split_features[width + node], np.arange(len(node))]
            > split_bins[width + node]
        )
        width *= 2
    residual, hessian = (np.bincount(node, stat, width) for stat in grad_stats)
    return residual / (hessian + _L2_PENALTY)
