"""Gradient-boosted trees on small tables, kept as flat arrays.

Every tree is complete: node i has the children 2i+1 and 2i+2, so a tree is
one array of features, one of thresholds and one of leaf values.  Scoring
walks all rows down one level at a time, with no per-row Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    feature: np.ndarray     # (trees, inner nodes)
    threshold: np.ndarray   # (trees, inner nodes); a row goes right if its value is above
    leaf: np.ndarray        # (trees, leaves), in log-odds
    base: float             # log-odds before the first tree

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """The summed leaf values of each row of features."""
        total = np.full(len(rows), self.base)
        index = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[index, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(rows)))


def fit(rows: np.ndarray, label: np.ndarray, weight: np.ndarray | None = None, trees: int = 40, depth: int = 3,
        rate: float = 0.3, bins: int = 32, l2: float = 1.0, monotone: dict[int, int] | None = None) -> Trees:
    """Fit logistic boosted trees.

    `monotone` maps a feature to +1 or -1: the score may then only rise or
    only fall with it.  A split that breaks this is not considered, and the
    leaves below a permitted split stay on their side of its middle value.
    Rows of one label only, or no rows at all, give the constant model.
    """
    monotone = monotone or {}
    weight = np.ones(len(rows)) if weight is None else weight.astype(float)
    inner = 2 ** depth - 1
    share = (weight @ label + 0.5) / (weight.sum() + 1)
    model = Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)),
                  float(np.log(share / (1 - share))))
    if not len(rows) or label.min() == label.max():
        return model
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T, strict=True)], 1)
    score = np.full(len(rows), model.base)
    grown = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, curvature = weight * (label - p), weight * p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        node = np.zeros(len(rows), np.int64)
        for i in range(inner):
            here = np.flatnonzero(node == i)
            best = _best_split(binned[here], gradient[here], curvature[here], cuts, l2, monotone)
            middle = None
            if best:
                feature[i], cut, left, right = best
                threshold[i] = cuts[feature[i]][cut]
                if feature[i] in monotone:
                    middle = np.clip((left + right) / 2, low[i], high[i])
            low[2 * i + 1:2 * i + 3], high[2 * i + 1:2 * i + 3] = low[i], high[i]
            if middle is not None:
                rising = monotone[feature[i]] > 0
                (high if rising else low)[2 * i + 1] = middle
                (low if rising else high)[2 * i + 2] = middle
            node[here] = 2 * i + 1 + (rows[here, feature[i]] > threshold[i])
        node -= inner
        value = np.bincount(node, gradient, inner + 1) / (np.bincount(node, curvature, inner + 1) + l2)
        value = rate * np.clip(value, low[inner:], high[inner:])
        score += value[node]
        grown.append((feature, threshold, value))
    return Trees(*(np.stack(part) for part in zip(*grown, strict=True)), model.base)


def _best_split(binned, gradient, curvature, cuts, l2, monotone):
    """The (feature, cut, left value, right value) that gains most, or None."""
    best, gain = None, 1e-6
    whole = gradient.sum() ** 2 / (curvature.sum() + l2)
    for f, cut in enumerate(cuts):
        if not len(cut):
            continue
        g = np.cumsum(np.bincount(binned[:, f], gradient, len(cut) + 1))
        h = np.cumsum(np.bincount(binned[:, f], curvature, len(cut) + 1))
        left, right = g[:-1] / (h[:-1] + l2), (g[-1] - g[:-1]) / (h[-1] - h[:-1] + l2)
        gains = g[:-1] * left + (g[-1] - g[:-1]) * right - whole
        if f in monotone:
            gains = np.where(monotone[f] * (right - left) >= 0, gains, -1)
        k = int(np.argmax(gains))
        if gains[k] > gain:
            best, gain = (f, k, left[k], right[k]), gains[k]
    return best
