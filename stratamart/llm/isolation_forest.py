"""Isolation forest (Liu, Ting and Zhou, 2008): points isolated by few random splits are anomalous."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

POINTS_PER_TREE = 256
_DEPTH = 8
_LEAVES = 2**_DEPTH


@dataclass(frozen=True)
class IsolationForest:
    """Stores one complete binary tree per array row. The root is node 1, and node `n` has children `2n` and `2n + 1`.

    An unsplit node has an infinite threshold, which routes all its points to the left child.
    """

    features: np.ndarray
    thresholds: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    @classmethod
    def fit(cls, points: np.ndarray, trees: int, seed: int = 0) -> IsolationForest:
        rng = np.random.default_rng(seed)
        sample_size = min(len(points), POINTS_PER_TREE)
        shape = (trees, _LEAVES)
        forest = cls(
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            np.zeros(shape),
            max(_average_path_length(sample_size), 1.0),
        )
        for tree_idx in range(trees):
            forest._grow(
                tree_idx,
                1,
                points[rng.choice(len(points), sample_size, replace=False)],
                rng,
            )
        return forest

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1. Inliers score below about 0.5."""
        rows = np.arange(len(points))
        total_path_lengths = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.thresholds, self.path_lengths
        ):
            nodes = np.ones(len(points), np.intp)
            for _ in range(_DEPTH):
                nodes = 2 * nodes + (points[rows, features[nodes]] > thresholds[nodes])
            total_path_lengths += path_lengths[nodes - _LEAVES]
        return 2 ** (-total_path_lengths / len(self.features) / self.usual_length)

    def _grow(
        self, tree_idx: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        depth = node.bit_length() - 1
        splittable_features = np.flatnonzero((points != points[:1]).any(axis=0))
        if depth == _DEPTH or not len(splittable_features):
            self.path_lengths[tree_idx, (node << _DEPTH - depth) - _LEAVES] = (
                depth + _average_path_length(len(points))
            )
            return
        feature = splittable_features[rng.integers(len(splittable_features))]
        values = points[:, feature]
        threshold = rng.uniform(values.min(), values.max())
        self.features[tree_idx, node], self.thresholds[tree_idx, node] = (
            feature,
            threshold,
        )
        self._grow(tree_idx, 2 * node, points[values <= threshold], rng)
        self._grow(tree_idx, 2 * node + 1, points[values > threshold], rng)


def _average_path_length(num_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of `num_points` points."""
    return sum(2 / count for count in range(2, num_points + 1))
