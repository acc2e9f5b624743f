"""Vectorized tokenization and word hashing for text batches, without creating a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stratamart.llm.arrays import mix64, sizes_to_offsets, concat_ranges
from stratamart.llm.batches import byte_view

SPACE = 0x20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def build_translation_table(separators: str = "", lower_case: bool = False) -> bytes:
    """Build a byte translation table that maps ASCII whitespace and `separators` to spaces, optionally lowercasing."""
    delimiters = (string.whitespace + separators).encode("ascii")
    table = bytes.maketrans(delimiters, b" " * len(delimiters))
    return table.lower() if lower_case else table


@dataclass(frozen=True)
class Words:
    """A tokenized batch. Word `i` is `data[starts[i]:ends[i]]`, and `offsets` delimits the words of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> Words:
        """Tokenize `texts` by applying a table from `build_translation_table` and splitting on spaces."""
        raw_bytes, text_offsets = byte_view(texts)
        data = np.frombuffer(raw_bytes.tobytes().translate(translation_table), np.uint8)
        in_word = np.pad(data != SPACE, 1)
        word_before = in_word[:-1]
        word_after = in_word[1:]
        boundaries = word_before != word_after
        boundaries[text_offsets] = True
        starts = np.flatnonzero(boundaries & word_after)
        return cls(
            data,
            starts,
            np.flatnonzero(boundaries & word_before),
            np.searchsorted(starts, text_offsets),
        )

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte blocks."""
        blocks = np.ndarray(len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=1)
        lengths = self.ends - self.starts
        first_blocks = blocks[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes = mix64(first_blocks) + lengths.view(np.uint64) * _HASH_MULTIPLIER

        long_word_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = long_word_idx.repeat(tail_counts)
        pos = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_blocks = blocks[self.starts[word_idx] + pos] & _LOW_BYTE_MASKS.take(
            lengths[word_idx] - pos, mode="clip"
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(tail_blocks + pos.view(np.uint64) * _HASH_MULTIPLIER),
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each sliding window of `width` words within a text, and per-text window offsets."""
        window_counts = np.maximum(self.counts() - width + 1, 0)
        return concat_ranges(self.offsets[:-1], window_counts), sizes_to_offsets(
            window_counts
        )


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of `width` consecutive words."""
    num_ngrams = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(width):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + num_ngrams]
    return mix64(hashes)
