"""Gradient-boosted trees over small integer features, with probability calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Features are non-negative integers below this limit, so each value has its own histogram bin.
FEATURE_VALUES = 64


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row, with the children of node n at 2n + 1 and 2n + 2."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        *,
        trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
        ridge: float = 1.0,
    ) -> BoostedTrees:
        """Minimise the logistic loss with Newton steps, growing each tree level by level."""
        num_features = rows.shape[1]
        bins = np.arange(num_features) * FEATURE_VALUES + rows
        margins, fitted_trees = np.zeros(len(rows)), []
        for _ in range(trees):
            predicted = sigmoid(margins)
            grad_stats = (labels - predicted, predicted * (1 - predicted))
            repeated_stats = [np.repeat(stat, num_features) for stat in grad_stats]
            nodes, features, thresholds = np.zeros(len(rows), int), [], []
            for level in range(depth):
                shape = (2**level, num_features, FEATURE_VALUES)
                hist_indices = (
                    bins + (nodes * num_features * FEATURE_VALUES)[:, None]
                ).ravel()
                neg_grad, hess = (
                    np.bincount(hist_indices, stat, np.prod(shape))
                    .reshape(shape)
                    .cumsum(axis=2)
                    for stat in repeated_stats
                )
                gain = neg_grad**2 / (hess + ridge)
                gain += (neg_grad[..., -1:] - neg_grad) ** 2 / (
                    hess[..., -1:] - hess + ridge
                )
                feature, threshold = divmod(
                    gain.reshape(2**level, -1).argmax(axis=1), FEATURE_VALUES
                )
                nodes = 2 * nodes + (
                    rows[np.arange(len(rows)), feature[nodes]] > threshold[nodes]
                )
                features.extend(feature)
                thresholds.extend(threshold)
            neg_grad, hess = (np.bincount(nodes, stat, 2**depth) for stat in grad_stats)
            leaves = learning_rate * neg_grad / (hess + ridge)
            margins += leaves[nodes]
            fitted_trees.append((features, thresholds, leaves))
        return cls(*map(np.array, zip(*fitted_trees)))

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each row, vectorised across all rows and trees."""
        tree_ids = np.arange(len(self.leaves))
        num_splits = self.features.shape[1]
        nodes = np.zeros((len(rows), len(tree_ids)), int)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(rows, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.limits[tree_ids, nodes])
        return self.leaves[tree_ids, nodes - num_splits].sum(axis=1)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a slope and intercept mapping held-out margins to calibrated log-odds (Platt, 1999)."""
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    design = np.stack([margins, np.ones_like(margins)], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        predicted = sigmoid(design @ weights)
        hessian = design.T * (predicted * (1 - predicted)) @ design + 1e-6 * np.eye(2)
        weights += np.linalg.solve(hessian, design.T @ (targets - predicted))
    return float(weights[0]), float(weights[1])


def find_precision_threshold(
    probabilities: np.ndarray,
    labels: np.ndarray,
    min_precision: float,
    min_threshold: float,
) -> float:
    """Return the lowest threshold >= ``min_threshold`` meeting ``min_precision``, or infinity."""
    for threshold in np.linspace(min_threshold, 1, 200, endpoint=False):
        selected = labels[probabilities >= threshold]
        if len(selected) and selected.mean() >= min_precision:
            return float(threshold)
    return float("inf")
