"""Additive model with pairwise interactions, learned by cyclic boosting.

Every feature has a lookup table over its bins, and so has each of a few feature pairs.
Training goes round the features in turn and adds a small step: a shallow tree over the
bins, fitted to what the tables so far leave unexplained. Trees that share a feature add
up to one table, so scoring a row is one lookup and addition per table.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int, smooth: float) -> np.ndarray:
    """Step for each of the ordered bins: the leaf values of a tree of the given depth."""
    total_g, total_w = gradient.sum(), weight.sum()
    step = np.full(len(gradient), total_g / (total_w + smooth))
    if depth and len(gradient) > 1:
        left_g, left_w = gradient.cumsum()[:-1], weight.cumsum()[:-1]
        right_g, right_w = total_g - left_g, total_w - left_w
        gain = left_g ** 2 / (left_w + smooth) + right_g ** 2 / (right_w + smooth)
        at = int(gain.argmax()) + 1
        if gain[at - 1] > total_g ** 2 / (total_w + smooth) + 1e-9:
            step[:at] = _tree(gradient[:at], weight[:at], depth - 1, smooth)
            step[at:] = _tree(gradient[at:], weight[at:], depth - 1, smooth)
    return step


class AdditiveModel:
    """Binary classifier; ``fit`` on a matrix of features, ``score`` gives the chance of class 1."""

    def __init__(self, bins: int = 64, pair_bins: int = 8, pairs: int = 4, rounds: int = 120,
                 rate: float = 0.15, depth: int = 2, smooth: float = 4.0):
        self.bins, self.pair_bins, self.n_pairs = bins, pair_bins, pairs
        self.rounds, self.rate, self.depth, self.smooth = rounds, rate, depth, smooth

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        n, width = x.shape
        share = np.clip((y.sum() + 0.5) / (n + 1.0), 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        edges = lambda v, k: np.unique(np.quantile(v, np.linspace(0, 1, k + 1)[1:-1])) if n else np.zeros(0)
        self.edges = [edges(x[:, j], self.bins) for j in range(width)]
        self.pair_edges = [edges(x[:, j], self.pair_bins) for j in range(width)]
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        self.pairs: list[tuple[int, int]] = []
        self.pair_tables: list[np.ndarray] = []
        if not n or y.min() == y.max():
            return self
        fine = self._binned(x, self.edges)
        total = np.full(n, self.base)
        for _ in range(self.rounds):
            for table, b in zip(self.tables, fine):
                g, w = self._sums(total, y, b, len(table))
                step = self.rate * _tree(g, w, self.depth, self.smooth)
                table += step
                total += step[b]
        coarse = self._binned(x, self.pair_edges)
        cells = lambda i, j: coarse[i] * (len(self.pair_edges[j]) + 1) + coarse[j]
        size = lambda i, j: (len(self.pair_edges[i]) + 1) * (len(self.pair_edges[j]) + 1)
        gain = {}
        for i, j in combinations(range(width), 2):
            g, w = self._sums(total, y, cells(i, j), size(i, j))
            gain[i, j] = float((g ** 2 / (w + self.smooth)).sum())
        self.pairs = sorted(gain, key=lambda p: (-gain[p], p))[:self.n_pairs]
        self.pair_tables = [np.zeros(size(i, j)) for i, j in self.pairs]
        for _ in range(self.rounds // 2):
            for (i, j), table in zip(self.pairs, self.pair_tables):
                g, w = self._sums(total, y, cells(i, j), len(table))
                step = self.rate * self._pair_tree(g, w, len(self.pair_edges[i]) + 1)
                table += step
                total += step[cells(i, j)]
        return self

    def _pair_tree(self, g: np.ndarray, w: np.ndarray, rows: int) -> np.ndarray:
        """A split on the first feature, then one on the second feature in each half."""
        g, w = g.reshape(rows, -1), w.reshape(rows, -1)
        halves = _tree(g.sum(1), w.sum(1), 1, self.smooth)
        step = np.empty_like(g)
        for value in np.unique(halves):
            own = halves == value
            step[own] = _tree(g[own].sum(0), w[own].sum(0), 1, self.smooth)
        return step.ravel()

    @staticmethod
    def _sums(total: np.ndarray, y: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(b, y - p, size), np.bincount(b, p * (1 - p), size)

    @staticmethod
    def _binned(x: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(edges)]

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for table, b in zip(self.tables, self._binned(x, self.edges)):
            total += table[b]
        if self.pairs:
            coarse = self._binned(x, self.pair_edges)
            for (i, j), table in zip(self.pairs, self.pair_tables):
                total += table[coarse[i] * (len(self.pair_edges[j]) + 1) + coarse[j]]
        return 1 / (1 + np.exp(-total))
