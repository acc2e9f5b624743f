"""Gradient-boosted trees with logistic loss, for low-cardinality features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_THRESHOLDS = 31
_L2_REGULARIZATION = 1.0
_LEARNING_RATE = 0.4


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Stores one complete binary tree per array row. The root is node 1; node `n` has children `2n` and `2n + 1`."""

    features: np.ndarray
    thresholds: np.ndarray
    leaf_values: np.ndarray

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4
    ) -> BoostedTrees:
        """Grow each tree level-wise, choosing splits and leaf values with a Newton step (Friedman, 2001)."""
        splits = [
            (feature, threshold)
            for feature, values in enumerate(samples.T)
            for threshold in _candidate_thresholds(values)
        ]
        # The first candidate is a no-op split that sends every sample left. It is used when no other split has a gain.
        split_features, split_thresholds = (
            np.array(column) for column in zip((0, np.inf), *splits)
        )
        goes_right = (samples[:, split_features] > split_thresholds).astype(np.float32)

        leaves = 2**depth
        rows = np.arange(len(samples))
        margins = np.zeros(len(samples))
        model = cls(
            np.zeros((trees, leaves), np.intp),
            np.zeros((trees, leaves)),
            np.zeros((trees, leaves)),
        )
        for tree in range(trees):
            probabilities = sigmoid(margins)
            grad_hess = np.stack(
                [labels - probabilities, probabilities * (1 - probabilities)]
            ).astype(np.float32)
            nodes = np.ones(len(samples), np.intp)
            for level in (
                np.arange(2**level_index, 2 ** (level_index + 1))
                for level_index in range(depth)
            ):
                node_grad_hess = grad_hess[:, None] * (nodes == level[:, None])
                right = node_grad_hess @ goes_right
                left = node_grad_hess.sum(axis=2, keepdims=True) - right
                best = sum(
                    side[0] ** 2 / (side[1] + _L2_REGULARIZATION)
                    for side in (left, right)
                ).argmax(axis=1)
                model.features[tree, level], model.thresholds[tree, level] = (
                    split_features[best],
                    split_thresholds[best],
                )
                nodes = 2 * nodes + (goes_right[rows, best[nodes - level[0]]] > 0)
            gradients, hessians = (
                np.bincount(nodes - leaves, weights, leaves) for weights in grad_hess
            )
            model.leaf_values[tree] = (
                _LEARNING_RATE * gradients / (hessians + _L2_REGULARIZATION)
            )
            margins += model.leaf_values[tree, nodes - leaves]
        return model

    def chances(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each sample."""
        trees, leaves = self.leaf_values.shape
        rows = np.arange(len(samples))[:, None]
        tree_ids = np.arange(trees)
        nodes = np.ones((len(samples), trees), np.intp)
        for _ in range(leaves.bit_length() - 1):
            nodes = 2 * nodes + (
                samples[rows, self.features[tree_ids, nodes]]
                > self.thresholds[tree_ids, nodes]
            )
        return sigmoid(self.leaf_values[tree_ids, nodes - leaves].sum(axis=1))


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    return midpoints[:: len(midpoints) // _MAX_THRESHOLDS + 1]
