"""A small array-backed random forest (Breiman, 2001) that can score rows during a scan.

Spark ML's random forest only works on DataFrames. Its predictions would have to be joined back to
the documents, which would shuffle the entire corpus.
"""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class RandomForest:
    """Binary random forest classifier stored as flat node arrays.

    Node ``n`` routes a row to ``children[n, row[features[n]] > thresholds[n]]``. Leaves point to
    themselves.
    """

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    shares: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return the fraction of positive examples in each row's leaf, averaged over all trees."""
        nodes = np.tile(self.roots, (len(rows), 1))
        while True:
            values = np.take_along_axis(rows, self.features[nodes], axis=1)
            next_nodes = self.children[
                nodes, (values > self.thresholds[nodes]).astype(int)
            ]
            if np.array_equal(next_nodes, nodes):
                return self.shares[nodes].mean(axis=1)
            nodes = next_nodes


def fit_random_forest(
    rows: np.ndarray, labels: np.ndarray, trees: int = 40, max_depth: int = 16
) -> RandomForest:
    """Fit each tree on a bootstrap sample, considering a random subset of features at each node."""
    rng, nodes = np.random.default_rng(0), []
    max_features = math.isqrt(rows.shape[1]) + 1

    def build_tree(indices: np.ndarray, depth: int) -> int:
        node = len(nodes)
        positive_rate = labels[indices].mean()
        nodes.append((0, 0.0, (node, node), positive_rate))
        node_rows = rows[indices]
        candidate_features = np.flatnonzero(np.ptp(node_rows, axis=0))
        if depth < max_depth and 0 < positive_rate < 1 and len(candidate_features):
            features = rng.permutation(candidate_features)[:max_features]
            column, threshold = _find_best_split(
                node_rows[:, features], labels[indices]
            )
            above = node_rows[:, features[column]] > threshold
            children = build_tree(indices[~above], depth + 1), build_tree(
                indices[above], depth + 1
            )
            nodes[node] = (features[column], threshold, children, positive_rate)
        return node

    roots = [
        build_tree(rng.integers(len(rows), size=len(rows)), 0) for _ in range(trees)
    ]
    return RandomForest(np.array(roots), *map(np.array, zip(*nodes)))


def _find_best_split(rows: np.ndarray, labels: np.ndarray) -> tuple[int, float]:
    """Return the column and threshold that minimize Gini impurity."""
    order = np.argsort(rows, axis=0)
    values = np.take_along_axis(rows, order, axis=0)
    n_left = np.arange(1, len(rows))[:, None]
    positive_left = np.cumsum(labels[order], axis=0)[:-1]
    purity = positive_left**2 / n_left + (labels.sum() - positive_left) ** 2 / (
        len(rows) - n_left
    )
    purity[values[1:] == values[:-1]] = -1
    split_idx, column = np.unravel_index(purity.argmax(), purity.shape)
    low, high = values[split_idx : split_idx + 2, column]
    return column, min((low + high) / 2, np.nextafter(high, low))
