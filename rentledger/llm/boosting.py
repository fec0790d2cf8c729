"""Gradient-boosted binary classification and isotonic calibration for samples that fit in memory."""

from dataclasses import dataclass
from typing import Self

import numpy as np

_BINS = 64
_RIDGE = 1.0


def split_points(values: np.ndarray, max_splits: int) -> np.ndarray:
    """Return up to ``max_splits`` midpoints between adjacent values, at quantiles of both rows and distinct values."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) <= max_splits:
        return midpoints
    quantiles = np.linspace(0, 1, max_splits // 2)
    idx_by_row = np.searchsorted(
        distinct, np.quantile(values, quantiles, method="lower")
    )
    idx_by_value = np.round(quantiles * (len(midpoints) - 1)).astype(np.int64)
    return midpoints[
        np.unique(
            np.minimum(np.concatenate([idx_by_row, idx_by_value]), len(midpoints) - 1)
        )
    ]


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of equal depth, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        trees: int,
        depth: int,
        learning_rate: float,
    ) -> Self:
        """Minimize logistic loss using Newton boosting with histogram-based splits."""
        bin_edges = np.full((samples.shape[1], _BINS), np.inf)
        for feature, column in enumerate(samples.T):
            thresholds = split_points(column, _BINS - 1)
            bin_edges[feature, : len(thresholds)] = thresholds
        bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T)
            ]
        )

        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        num_splits = 2**depth - 1
        model = cls(
            prior,
            np.zeros((trees, num_splits), np.int64),
            np.zeros((trees, num_splits)),
            np.zeros((trees, num_splits + 1)),
        )
        margins = np.full(len(samples), prior)
        sample_idx = np.arange(len(samples))
        for tree in range(trees):
            probability = 1 / (1 + np.exp(-margins))
            residuals = labels - probability
            hessians = probability * (1 - probability)
            node_ids = np.zeros(len(samples), np.int64)
            for num_nodes in 2 ** np.arange(depth):
                feature, split_bin = _find_best_splits(
                    bins, node_ids, num_nodes, residuals, hessians
                )
                model.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
                model.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = bin_edges[
                    feature, split_bin
                ]
                node_ids = 2 * node_ids + (
                    bins[feature[node_ids], sample_idx] > split_bin[node_ids]
                )
            leaf_values = np.bincount(node_ids, residuals, num_splits + 1) / (
                np.bincount(node_ids, hessians, num_splits + 1) + _RIDGE
            )
            model.leaves[tree] = learning_rate * leaf_values
            margins += model.leaves[tree, node_ids]
        return model

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log-odds of the positive class for each sample."""
        log_odds = np.full(len(samples), self.prior)
        sample_idx = np.arange(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node_ids = np.zeros(len(samples), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                node_ids = (
                    2 * node_ids
                    + 1
                    + (samples[sample_idx, features[node_ids]] > thresholds[node_ids])
                )
            log_odds += leaves[node_ids - len(features)]
        return log_odds


def _find_best_splits(
    bins: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the last bin of its left child. The final bin means no split."""
    gains = np.zeros((num_nodes, len(bins), _BINS))
    for feature, column in enumerate(bins):
        hist_idx = node_ids * _BINS + column
        g, h = (
            np.bincount(hist_idx, w, num_nodes * _BINS)
            .reshape(num_nodes, _BINS)
            .cumsum(axis=1)
            for w in (residuals, hessians)
        )
        gains[:, feature] = g**2 / (h + _RIDGE) + (g[:, -1:] - g) ** 2 / (
            h[:, -1:] - h + _RIDGE
        )
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), _BINS)


@dataclass(frozen=True)
class IsotonicCalibrator:
    """A non-decreasing, piecewise-linear mapping from ``scores`` to ``rates``, constant outside the fitted range."""

    scores: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> Self:
        """Fit an isotonic regression with the pool adjacent violators algorithm. Empty input gives a constant 0."""
        if not len(scores):
            return cls(np.zeros(1), np.zeros(1))
        distinct, inverse = np.unique(scores, return_inverse=True)
        pools = []
        for score, positives, count in np.column_stack(
            [distinct, np.bincount(inverse, labels), np.bincount(inverse)]
        ).tolist():
            min_score = score
            while pools and pools[-1][2] * count >= positives * pools[-1][3]:
                min_score, _, prev_positives, prev_count = pools.pop()
                positives = positives + prev_positives
                count = count + prev_count
            pools.append((min_score, score, positives, count))
        pool_stats = np.array(pools)
        return cls(
            pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)
        )

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.rates)
