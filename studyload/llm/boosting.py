"""Gradient-boosted regression trees for two labels, over a modest number of rows."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Shallow trees, each fitted to what the ones before leave unexplained."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 3,
                 rate: float = 0.3, least: int = 5):
        self.depth, self.trees = depth, []
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        self.base = float(np.log(share / (1 - share)))
        total = np.full(len(labels), self.base)
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, 17)[1:-1], method="nearest")) for c in rows.T]
        for _ in range(trees if len(labels) else 0):
            chance = 1 / (1 + np.exp(-total))
            slope, bend = labels - chance, chance * (1 - chance)
            tree = (np.zeros(2 ** depth - 1, dtype=np.int64), np.full(2 ** depth - 1, -np.inf), np.zeros(2 ** depth))
            place = np.zeros(len(labels), dtype=np.int64)
            for node in range(2 ** depth - 1):
                here = np.flatnonzero(place == node)
                tree[0][node], tree[1][node] = self.cut(rows[here], slope[here], bend[here], cuts, least)
                place[here] = 2 * node + 1 + (rows[here, tree[0][node]] > tree[1][node])
            for leaf in range(2 ** depth):
                here = place == leaf + 2 ** depth - 1
                tree[2][leaf] = rate * slope[here].sum() / (bend[here].sum() + 1)
            total += tree[2][place - 2 ** depth + 1]
            self.trees.append(tree)

    @staticmethod
    def cut(rows, slope, bend, cuts, least) -> tuple[int, float]:
        """The feature and value that divide the rows best; everything goes right if nothing does."""
        best, found = 1e-9, (0, -np.inf)
        whole = slope.sum() ** 2 / (bend.sum() + 1)
        for feature, values in enumerate(cuts):
            for value in values:
                left = rows[:, feature] <= value
                if least <= left.sum() <= len(left) - least:
                    a, b = slope[left].sum(), bend[left].sum()
                    gain = a * a / (b + 1) + (slope.sum() - a) ** 2 / (bend.sum() - b + 1) - whole
                    if gain > best:
                        best, found = gain, (feature, float(value))
        return found

    def score(self, rows: np.ndarray) -> np.ndarray:
        total, each = np.full(len(rows), self.base), np.arange(len(rows))
        for features, values, leaves in self.trees:
            place = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                place = 2 * place + 1 + (rows[each, features[place]] > values[place])
            total += leaves[place - len(features)]
        return 1 / (1 + np.exp(-total))
