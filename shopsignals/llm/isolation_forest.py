"""An isolation forest (Liu, Ting and Zhou, ICDM 2008) with vectorised scoring.

Each tree randomly splits a small subsample until its points are isolated. Outliers are isolated
after few splits. A point outside a node's training range would have been isolated at that node
with a known probability had it been in the subsample, so path lengths are computed as expected
values. This lets the forest detect anomalies even in features that were constant in the subsample.
"""

from __future__ import annotations

import numpy as np


class IsolationForest:
    """Complete binary trees stored in (tree, node) arrays; node ``n`` has children 2n and 2n + 1.

    ``tolerance`` is added to every feature range, so much smaller differences rarely cause a split.
    """

    def __init__(
        self,
        points: np.ndarray,
        trees: int,
        tree_sample: int,
        tolerance: float,
        seed: int = 0,
    ) -> None:
        self._sample = min(tree_sample, len(points))
        self._depth = tree_sample.bit_length()
        self._tolerance = tolerance
        shape = (trees, 2 << self._depth)
        self._sizes = np.zeros(shape, np.int32)
        self._attributes = np.zeros(shape, np.int32)
        self._lows, self._splits, self._highs = np.zeros((3, *shape), np.float32)
        rng = np.random.default_rng(seed)
        for tree in range(trees):
            sample_indices = rng.choice(len(points), self._sample, replace=False)
            self._grow(tree, 1, points[sample_indices], rng)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores: near 1 for outliers and up to about 0.5 for inliers.

        All scores are 0.5 if the subsample has fewer than two points.
        """
        if self._sample < 2:
            return np.full(len(points), 0.5)
        lengths = np.mean(
            [self._path_lengths(t, points) for t in range(len(self._sizes))], axis=0
        )
        return 2 ** (-lengths / _average_path_length(np.array(self._sample)))

    def _grow(
        self, tree: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        self._sizes[tree, node] = len(points)
        if len(points) < 2 or node >> self._depth:
            return
        self._attributes[tree, node] = feature = rng.integers(points.shape[1])
        values = points[:, feature]
        self._lows[tree, node], self._highs[tree, node] = low, high = (
            values.min(),
            values.max(),
        )
        self._splits[tree, node] = rng.uniform(low, high + self._tolerance)
        right_mask = values > self._splits[tree, node]
        self._grow(tree, 2 * node, points[~right_mask], rng)
        self._grow(tree, 2 * node + 1, points[right_mask], rng)

    def _path_lengths(self, tree: int, points: np.ndarray) -> np.ndarray:
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        lengths = np.zeros(len(points))
        survival_probs = np.ones(len(points))
        for _ in range(self._depth):
            survival_probs *= self._sizes[tree][nodes] > 1
            lengths += survival_probs
            values = points[rows, self._attributes[tree][nodes]]
            low = self._lows[tree][nodes]
            high = self._highs[tree][nodes]
            distance = np.maximum(np.maximum(low - values, values - high), 0)
            survival_probs *= 1 - distance / (distance + high - low + self._tolerance)
            # Clip to the range: a threshold above it sent all training points to the left child.
            nodes = 2 * nodes + (np.minimum(values, high) > self._splits[tree][nodes])
        return lengths + survival_probs * _average_path_length(self._sizes[tree][nodes])


def _average_path_length(sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of random splits needed to isolate a point, per node size."""
    clipped = sizes.clip(min=3)
    estimate = 2 * (np.log(clipped - 1) + np.euler_gamma) - 2 * (clipped - 1) / clipped
    return np.where(sizes > 2, estimate, sizes == 2)
