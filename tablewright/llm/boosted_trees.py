"""Histogram-based gradient-boosted trees for binary classification, fitted with Newton steps on the logistic loss."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for ensemble size and regularization."""

    trees: int = 40
    depth: int = 4
    learning_rate: float = 0.3
    bins: int = 64
    l2_penalty: float = 1.0
    min_gain: float = 0.1


@dataclass(frozen=True)
class Tree:
    """A complete binary tree. A level's node ``n`` routes to ``2n + 1`` above its split threshold, else to ``2n``."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def values(self, features: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(features), np.int64)
        for split_features, thresholds in self.levels:
            nodes = _descend(features, nodes, split_features, thresholds)
        return self.leaves[nodes]


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble that predicts log-odds as a base score plus the sum of its trees' outputs."""

    base: float
    trees: list[Tree]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(
            sum(
                (tree.values(features) for tree in self.trees),
                np.full(len(features), self.base),
            )
        )


def fit_trees(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> BoostedTrees:
    """Fit an ensemble to a feature matrix with one row per sample. With no samples, the model always predicts 0.5."""
    base_score = float(
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    if not len(labels):
        return BoostedTrees(base_score, [])
    quantiles = np.linspace(0, 1, params.bins)
    bin_edges = np.array(
        [np.quantile(np.unique(values), quantiles) for values in features.T]
    )
    binned_features = [
        np.searchsorted(edges, values) for edges, values in zip(bin_edges, features.T)
    ]

    trees = []
    log_odds = np.full(len(labels), base_score)
    for _ in range(params.trees):
        predicted = _sigmoid(log_odds)
        derivatives = labels - predicted, predicted * (1 - predicted)
        nodes, levels = np.zeros(len(labels), np.int64), []
        for level in range(params.depth):
            levels.append(
                _find_best_splits(
                    binned_features, bin_edges, nodes, 2**level, derivatives, params
                )
            )
            nodes = _descend(features, nodes, *levels[-1])
        residual_sums, hessian_sums = (
            np.bincount(nodes, values, 2**params.depth) for values in derivatives
        )
        trees.append(
            Tree(
                levels,
                params.learning_rate
                * residual_sums
                / (hessian_sums + params.l2_penalty),
            )
        )
        log_odds += trees[-1].leaves[nodes]
    return BoostedTrees(base_score, trees)


def _find_best_splits(
    binned_features: list[np.ndarray],
    bin_edges: np.ndarray,
    nodes: np.ndarray,
    node_count: int,
    derivatives: tuple[np.ndarray, np.ndarray],
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and threshold. The threshold is inf if no gain exceeds ``min_gain``."""
    histogram_indices = [nodes * params.bins + bins for bins in binned_features]

    def build_cumulative_histogram(values: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(idx, values, node_count * params.bins).reshape(node_count, -1)
            for idx in histogram_indices
        ]
        return np.stack(sums, axis=1).cumsum(axis=2)

    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + params.l2_penalty)

    left = np.array([build_cumulative_histogram(values) for values in derivatives])
    total = left[..., -1:]
    gains = (
        score_leaf(*left) + score_leaf(*(total - left)) - score_leaf(*total)
    ).reshape(node_count, -1)
    split_features, bins = np.divmod(gains.argmax(axis=1), params.bins)
    return split_features, np.where(
        gains.max(axis=1) > params.min_gain, bin_edges[split_features, bins], np.inf
    )


def _descend(
    features: np.ndarray,
    nodes: np.ndarray,
    split_features: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    return 2 * nodes + (
        features[np.arange(len(nodes)), split_features[nodes]] > thresholds[nodes]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
