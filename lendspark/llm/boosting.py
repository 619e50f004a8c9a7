"""Gradient-boosted trees for small tabular problems, as plain arrays.

A model is fitted from a bounded sample and then scored inside Arrow tasks, so
it travels with the task as a few short arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of one depth; node k has the children 2k + 1 and 2k + 2."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, rows: np.ndarray) -> np.ndarray:
        total, inner = np.zeros(len(rows)), self.features.shape[1]
        each = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(rows), int)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margin(rows) + self.shift, -30, 30)))

    def calibrated(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fit slope and shift on rows the trees have not seen, so scores are probabilities."""
        x = np.column_stack([self.margin(rows), np.ones(len(rows))])
        aim = np.where(labels == 1, (labels.sum() + 1) / (labels.sum() + 2),
                       1 / ((labels == 0).sum() + 2))
        fit = np.array([1.0, 0.0])

        def loss(fit: np.ndarray) -> float:
            return (np.logaddexp(0, x @ fit) - aim * (x @ fit)).sum() + 5e-4 * ((fit - [1.0, 0.0]) ** 2).sum()

        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
            curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
            step = np.linalg.solve(curve, x.T @ (p - aim) + 1e-3 * (fit - [1.0, 0.0]))
            while loss(fit - step) > loss(fit) and abs(step).max() > 1e-9:
                step = step / 2
            fit = fit - step
        return BoostedTrees(self.features, self.thresholds, self.leaves, float(fit[0]), float(fit[1]))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 3,
              rate: float = 0.3) -> BoostedTrees:
    """Boost trees on the logistic loss with Newton steps and quantile thresholds."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[:-1], method="lower"))
            for column in rows.T]
    binned = np.column_stack([np.searchsorted(c, x, side="left") for c, x in zip(cuts, rows.T, strict=True)])
    inner, margin = 2 ** depth - 1, np.zeros(len(rows))
    features, thresholds = np.zeros((trees, inner), int), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve, node = labels - p, p * (1 - p), np.zeros(len(rows), int)
        for k in range(inner):
            here = node == k
            best = 1e-6
            for f, cut in enumerate(cuts):
                g = np.cumsum(np.bincount(binned[here, f], slope[here], len(cut) + 1))
                h = np.cumsum(np.bincount(binned[here, f], curve[here], len(cut) + 1))
                gain = g ** 2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
                at = int(gain[:-1].argmax())
                if gain[at] > best:
                    best, features[t, k], thresholds[t, k] = gain[at], f, cut[at]
            node[here] = 2 * k + 1 + (rows[here, features[t, k]] > thresholds[t, k])
        for leaf in range(inner + 1):
            here = node == inner + leaf
            leaves[t, leaf] = rate * slope[here].sum() / (curve[here].sum() + 1)
        margin += leaves[t, node - inner]
    return BoostedTrees(features, thresholds, leaves)
