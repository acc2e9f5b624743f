"""A word-level support vector machine with the gap-weighted subsequence kernel (Lodhi et al., 2002).

The kernel measures similarity by shared character subsequences, with a decay factor for each skipped character. This
makes it robust to single-character insertions and deletions. The model is fitted in the span of a few landmark words
(the Nyström method), whose weighted sum reduces to a lookup table of weights per subsequence. The cost of scoring a
word is therefore independent of the number of landmarks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from stratamart.llm.arrays import (
    SparseRows,
    mix64,
    sizes_to_offsets,
    offsets_to_row_indices,
)

ORDERS = (3, 4)
MAX_SKIPPED = 2
DECAY = 0.8
# The margin of a word that shares no features with any landmark, which is true of nearly all words.
BIAS = -1.0

_FEATURE_BITS = 23
_SKIP_BITS = 2
_WORD_BATCH_SIZE = 512
_NEWTON_STEPS = 30


def embed(words: Sequence[str]) -> Iterator[tuple[np.ndarray, SparseRows]]:
    """Embed words as unit vectors of hashed subsequences, yielding batches of (word indices, sparse rows).

    Each word is padded with start and end markers, which count as characters. The kernel is the dot product of two rows.
    """
    multipliers = (
        mix64(np.arange(1, max(ORDERS) + 2, dtype=np.uint64)) | np.uint64(1)
    ).astype(np.uint32)
    gap_weights = DECAY ** np.arange(2**_SKIP_BITS, dtype=np.float32)
    patterns = [
        (0, *rest)
        for order in ORDERS
        for rest in itertools.combinations(range(1, order + MAX_SKIPPED), order - 1)
    ]
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    for length in np.unique(lengths):
        same_length = np.flatnonzero(lengths == length)
        for indices in np.split(
            same_length, range(_WORD_BATCH_SIZE, len(same_length), _WORD_BATCH_SIZE)
        ):
            padded = "".join(
                [f"^{words[index]}$" for index in indices.tolist()]
            ).encode("utf-32-le")
            char_hashes = mix64(
                np.frombuffer(padded, np.uint32)
                .reshape(-1, length)
                .T.astype(np.uint64, order="C")
            )
            hashes_by_rank = char_hashes.astype(np.uint32) * multipliers[1:, None, None]
            entries = []
            for pattern in (pattern for pattern in patterns if pattern[-1] < length):
                hashes = sum(
                    hashes_by_rank[rank, offset : length - pattern[-1] + offset]
                    for rank, offset in enumerate(pattern)
                )
                entries.append(
                    hashes >> 32 - _FEATURE_BITS << _SKIP_BITS
                    | pattern[-1] + 1 - len(pattern)
                )
            entries = np.ascontiguousarray(np.concatenate(entries).T)
            entries.sort(axis=1)

            # Merge repeated subsequences within a word into one feature by summing their weights.
            features = entries >> _SKIP_BITS
            is_first = np.ones(entries.shape, bool)
            np.not_equal(features[:, 1:], features[:, :-1], out=is_first[:, 1:])
            run_starts = np.flatnonzero(is_first)
            values = np.add.reduceat(
                gap_weights.take(entries.ravel() & 2**_SKIP_BITS - 1), run_starts
            )
            yield indices, SparseRows(
                sizes_to_offsets(is_first.sum(axis=1)),
                features.take(run_starts),
                values,
            ).normalised()


def kernel_matrix(words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
    matrix = np.zeros((len(words), len(landmarks)), np.float32)
    word_batches = list(embed(words))
    for landmark_indices, landmark_rows in embed(landmarks):
        # Densify this batch of landmarks over only the features it uses, starting at row 1.
        features, inverse = np.unique(landmark_rows.columns, return_inverse=True)
        feature_to_row = np.zeros(2**_FEATURE_BITS, np.int32)
        dense = np.zeros((len(features) + 1, len(landmark_rows)), np.float32)
        feature_to_row[features] = np.arange(1, len(features) + 1)
        dense[inverse + 1, offsets_to_row_indices(landmark_rows.offsets)] = (
            landmark_rows.values
        )
        for word_indices, rows in word_batches:
            matches = feature_to_row[rows.columns]
            shared = SparseRows(
                sizes_to_offsets(matches > 0)[rows.offsets],
                matches[matches > 0],
                rows.values[matches > 0],
            )
            matrix[np.ix_(word_indices, landmark_indices)] = shared @ dense
    return matrix


@dataclass(frozen=True)
class KernelMachine:
    """Kernel SVM whose margin for a word is `BIAS` plus the sum of `weights[i] * kernel(word, landmarks[i])`."""

    landmarks: Sequence[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        words: Sequence[str],
        labels: np.ndarray,
        costs: np.ndarray,
        landmarks: Sequence[str],
    ) -> KernelMachine:
        """Minimise the squared hinge loss on words labelled 1 or -1, using Newton's method in Nyström space."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            kernel_matrix(landmarks, landmarks).astype(np.float64)
        )
        above_tolerance = eigenvalues > 1e-4
        whitening = eigenvectors[:, above_tolerance] / np.sqrt(
            eigenvalues[above_tolerance]
        )
        features = kernel_matrix(words, landmarks) @ whitening
        is_active = np.ones(len(words), bool)
        for _ in range(_NEWTON_STEPS):
            sqrt_costs = np.sqrt(costs[is_active])
            scaled = features[is_active] * sqrt_costs[:, None]
            targets = (labels[is_active] - BIAS) * sqrt_costs
            coefficients = np.linalg.solve(
                np.eye(features.shape[1]) + scaled.T @ scaled, scaled.T @ targets
            )
            was_active = is_active
            is_active = labels * (features @ coefficients + BIAS) < 1
            if (was_active == is_active).all() or not is_active.any():
                break
        return cls(landmarks, whitening @ coefficients)

    def margins(self, words: Sequence[str]) -> np.ndarray:
        margins = np.empty(len(words), np.float32)
        for indices, rows in embed(words):
            margins[indices] = rows @ self._feature_weights + BIAS
        return margins

    @cached_property
    def _feature_weights(self) -> np.ndarray:
        table = np.zeros(2**_FEATURE_BITS, np.float32)
        for indices, rows in embed(self.landmarks):
            np.add.at(
                table,
                rows.columns,
                rows.values * self.weights[indices].repeat(np.diff(rows.offsets)),
            )
        return table

    def __reduce__(self) -> tuple:
        """Pickle only the landmarks and their weights. Tasks rebuild the much larger feature table locally."""
        return type(self), (self.landmarks, self.weights)
