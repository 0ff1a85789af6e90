"""Gradient-boosted trees in numpy: small, deterministic, with monotonic constraints."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Trees flattened into node arrays of shape (trees, nodes).

    Node ``i`` sends a row to ``2i + 1`` when its feature is at most the
    threshold (or NaN) and to ``2i + 2`` otherwise; the last level holds the
    leaf values.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Chance of the positive class for every row, one vectorised step per tree level."""
        total = np.full(len(rows), self.base)
        index = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[index, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, directions: list[int], trees: int = 60, depth: int = 3,
        rate: float = 0.2, bins: int = 32, shrink: float = 5.0) -> BoostedTrees:
    """Fit a classifier of ``labels`` (0 or 1).

    ``directions`` has one entry per feature: 1 when a larger value may only
    raise the score, -1 when it may only lower it, 0 for no constraint.
    Splits that break a constraint are refused, and each side's leaves stay on
    their side of the middle value, so the constraint holds for whole trees.
    """
    rows = np.nan_to_num(np.asarray(rows, dtype=float))
    n, width = rows.shape
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(cuts[f], rows[:, f], side="left") for f in range(width)], axis=1)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    model = BoostedTrees(np.zeros((trees, 2**depth - 1), np.int64), np.full((trees, 2**depth - 1), np.inf),
                         np.zeros((trees, 2**depth)), float(np.log(share / (1 - share))))
    score = np.full(n, model.base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(n, dtype=np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for at in range(2**depth - 1):
            low, high = bounds[at]
            inside = np.flatnonzero(node == at)
            best = (1e-6, 0, np.inf, (low, high), (low, high))
            g_all, h_all = slope[inside].sum(), curve[inside].sum()
            for f in range(width if len(inside) else 0):
                size = len(cuts[f]) + 1
                g = np.cumsum(np.bincount(binned[inside, f], slope[inside], size))[:-1]
                h = np.cumsum(np.bincount(binned[inside, f], curve[inside], size))[:-1]
                left, right = g / (h + shrink), (g_all - g) / (h_all - h + shrink)
                gain = g * left + (g_all - g) * right - g_all**2 / (h_all + shrink)
                gain[directions[f] * (right - left) < 0] = 0
                if len(gain) and gain.max() > best[0]:
                    cut = int(gain.argmax())
                    middle = float(np.clip((left[cut] + right[cut]) / 2, low, high))
                    down, up = ((low, middle), (middle, high)) if directions[f] >= 0 else ((middle, high), (low, middle))
                    free = directions[f] == 0
                    best = (gain[cut], f, cuts[f][cut], (low, high) if free else down, (low, high) if free else up)
            _, f, threshold, bounds[2 * at + 1], bounds[2 * at + 2] = best
            model.feature[tree, at], model.threshold[tree, at] = f, threshold
            node[inside] = 2 * at + 1 + (rows[inside, f] > threshold)
        for leaf in range(2**depth):
            inside = node == leaf + 2**depth - 1
            value = slope[inside].sum() / (curve[inside].sum() + shrink)
            model.leaf[tree, leaf] = rate * np.clip(value, *bounds[leaf + 2**depth - 1])
        score += model.leaf[tree, node - (2**depth - 1)]
    return model
