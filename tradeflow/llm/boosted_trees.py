"""Gradient-boosted decision trees for two classes, on binned features in numpy."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Complete binary trees of one depth, kept as arrays: a feature and a limit for each inner node."""

    def __init__(self, trees: int = 40, depth: int = 4, rate: float = 0.3, bins: int = 32):
        self.trees, self.depth, self.rate, self.bins = trees, depth, rate, bins

    def fit(self, x: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        n, width = x.shape
        limits = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, self.bins + 1)[1:-1])) for j in range(width)]
        binned = np.stack([np.searchsorted(limits[j], x[:, j], "left") for j in range(width)], axis=1)
        share = np.clip(y.mean(), 0.01, 0.99)
        self.base = np.log(share / (1 - share))
        score, inner = np.full(n, self.base), 2 ** self.depth - 1
        self.feature = np.zeros((self.trees, inner), np.int64)
        self.limit = np.full((self.trees, inner), np.inf)
        self.leaf = np.zeros((self.trees, inner + 1))
        for t in range(self.trees):
            p = 1 / (1 + np.exp(-score))
            gradient, weight = y - p, p * (1 - p)
            node = np.zeros(n, np.int64)
            for level in range(self.depth):
                first, count = 2 ** level - 1, 2 ** level
                best = np.full(count, 1e-6)
                cut = np.full(count, self.bins, np.int64)
                for j in range(width):
                    key = (node - first) * self.bins + binned[:, j]
                    g = np.bincount(key, gradient, count * self.bins).reshape(count, -1).cumsum(axis=1)
                    h = np.bincount(key, weight, count * self.bins).reshape(count, -1).cumsum(axis=1)
                    rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                    gain = g**2 / (h + 1) + rest_g**2 / (rest_h + 1) - g[:, -1:]**2 / (h[:, -1:] + 1)
                    place = gain[:, :len(limits[j])].argmax(axis=1) if len(limits[j]) else np.zeros(count, np.int64)
                    value = gain[np.arange(count), place]
                    for k in np.flatnonzero(value > best) if len(limits[j]) else ():
                        best[k], cut[k] = value[k], place[k]
                        self.feature[t, first + k], self.limit[t, first + k] = j, limits[j][place[k]]
                right = binned[np.arange(n), self.feature[t, node]] > cut[node - first]
                node = 2 * node + 1 + right
            node -= inner
            self.leaf[t] = self.rate * np.bincount(node, gradient, inner + 1) / (np.bincount(node, weight, inner + 1) + 1)
            score += self.leaf[t, node]
        return self

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        rows, score = np.arange(len(x)), np.full(len(x), self.base)
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            score += leaf[node - len(limit)]
        return score
