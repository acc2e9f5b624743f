"""Latent semantic analysis of passages, using TF-IDF and a randomised SVD with matrix products run on the executors.

A passage is a 32-word sliding window with a stride of 16. The index is built for one set of queries and holds only
their discriminative terms, since no other term increases a passage's similarity to a query. Its size is therefore
independent of the corpus, although its statistics are computed over all corpus passages.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stratamart.llm.arrays import (
    SparseRows,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from stratamart.llm.batches import sum_over_texts
from stratamart.llm.words import Words, build_translation_table

PASSAGE_WORDS = 32
_STRIDE = PASSAGE_WORDS // 2
# Number of hash buckets for words. This value is also the term id used to pad short passages.
_NUM_TERM_BUCKETS = 2**19
# Index the top terms that make up this fraction of a query passage's squared norm. The rest are common words.
_INDEXED_SHARE = 0.9
_OVERSAMPLING = 8
_EPSILON = 1e-6


@dataclass(frozen=True)
class Passages:
    """The passages of a batch of texts. Case and ASCII punctuation are ignored."""

    words: np.ndarray
    word_offsets: np.ndarray
    texts: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Passages:
        words = Words.of(
            pc.utf8_lower(texts), build_translation_table(string.punctuation)
        )
        word_counts = words.counts()
        passage_counts = np.where(
            word_counts > 0, np.maximum(-(-word_counts // _STRIDE) - 1, 1), 0
        )
        text_indices = np.arange(len(texts)).repeat(passage_counts)
        starts = words.offsets[text_indices] + _STRIDE * concat_ranges(
            np.zeros_like(passage_counts), passage_counts
        )
        return cls(words.hashes(), words.offsets, text_indices, starts)

    def words_of(self, text_idx: int) -> np.ndarray:
        return self.words[self.word_offsets[text_idx] : self.word_offsets[text_idx + 1]]

    def passage_at(self, position: int) -> int:
        """Return the index of the last passage that contains `words[position]`."""
        return int(np.searchsorted(self.starts, position, "right")) - 1

    def sorted_rows(self, codes: np.ndarray, pad_value: int) -> np.ndarray:
        """Return one padded, sorted row of codes per passage, given a code for each word."""
        padded = np.pad(codes, (0, PASSAGE_WORDS))
        rows = np.lib.stride_tricks.sliding_window_view(padded, PASSAGE_WORDS)[
            self.starts
        ]
        rows[
            np.arange(PASSAGE_WORDS)
            >= (self.word_offsets[self.texts + 1] - self.starts)[:, None]
        ] = pad_value
        rows.sort(axis=1)
        return rows


def to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes & np.uint64(_NUM_TERM_BUCKETS - 1)).astype(np.int32)


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of every term over the whole corpus, treating each passage as a document."""

    def accumulate_counts(acc: np.ndarray, texts: pa.Array) -> None:
        passages = Passages.of(texts)
        rows = passages.sorted_rows(to_term_ids(passages.words), _NUM_TERM_BUCKETS)
        np.add.at(acc, rows[np.diff(rows, prepend=np.int32(-1)) > 0], 1.0)
        acc[-1] += len(rows)

    counts = sum_over_texts(docs, (_NUM_TERM_BUCKETS + 2,), accumulate_counts)
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:_NUM_TERM_BUCKETS]))).astype(
        np.float32
    )


@dataclass(frozen=True)
class TfidfWeighting:
    """TF-IDF with sublinear TF scaling. `columns` maps each term to its column, or one past the last if unindexed."""

    columns: np.ndarray
    weights: np.ndarray

    @classmethod
    def for_queries(cls, queries: Passages, idf: np.ndarray) -> TfidfWeighting:
        rows = queries.sorted_rows(to_term_ids(queries.words), _NUM_TERM_BUCKETS)
        squared_idf = np.append(idf, 0)[rows] ** 2 * (np.diff(rows, prepend=-1) > 0)
        order = np.argsort(-squared_idf, axis=1, kind="stable")
        rows = np.take_along_axis(rows, order, 1)
        squared_idf = np.take_along_axis(squared_idf, order, 1)
        terms = np.unique(
            rows[
                squared_idf.cumsum(axis=1) - squared_idf
                < _INDEXED_SHARE * squared_idf.sum(axis=1, keepdims=True)
            ]
        )
        columns = np.full(_NUM_TERM_BUCKETS, len(terms), np.int32)
        columns[terms] = np.arange(len(terms))
        return cls(columns, idf[terms])

    def vectors(self, passages: Passages) -> SparseRows:
        num_terms = len(self.weights)
        rows = passages.sorted_rows(
            self.columns.take(to_term_ids(passages.words)), num_terms
        )
        flat_indices = np.flatnonzero(rows < num_terms)
        row_indices = flat_indices // PASSAGE_WORDS
        col_indices = rows.take(flat_indices)
        run_bounds = run_offsets(row_indices * num_terms + col_indices)
        row_indices = row_indices[run_bounds[:-1]]
        col_indices = col_indices[run_bounds[:-1]]
        values = (1 + np.log(np.diff(run_bounds), dtype=np.float32)) * self.weights[
            col_indices
        ]
        return SparseRows(
            sizes_to_offsets(np.bincount(row_indices, minlength=len(rows))),
            col_indices,
            values,
        )


def compute_latent_basis(
    docs: DataFrame,
    queries: Passages,
    weighting: TfidfWeighting,
    rank: int,
    passes: int = 1,
) -> np.ndarray:
    """Return, as columns, the top right singular vectors of the normalised TF-IDF rows of corpus and query passages.

    The queries get the same total weight as the corpus; otherwise the basis would not represent them. A random matrix
    is multiplied by the rows' Gram matrix once per corpus pass, and the final product is factored with the Nystrom
    method (Halko, Martinsson and Tropp, 2011), which needs no further pass.
    """
    num_terms = len(weighting.weights)

    def compute_gram_product(passages: Passages, probes: np.ndarray) -> np.ndarray:
        rows = weighting.vectors(passages).normalised()
        return rows.transposed(num_terms) @ (rows @ probes)

    def compute_corpus_product(probes: np.ndarray) -> np.ndarray:
        def accumulate_product(acc: np.ndarray, texts: pa.Array) -> None:
            passages = Passages.of(texts)
            acc[:-1] += compute_gram_product(passages, probes)
            acc[-1] += len(passages.starts)

        total = sum_over_texts(
            docs, (num_terms + 1, probes.shape[1]), accumulate_product
        )
        return total[:-1] / np.maximum(total[-1], 1)

    # Warm-start from random linear combinations of the queries, which saves a pass.
    coefficients = np.random.default_rng(0).standard_normal(
        (len(queries.starts), rank + _OVERSAMPLING), np.float32
    )
    product = (
        weighting.vectors(queries).normalised().transposed(num_terms) @ coefficients
    )
    for _ in range(passes):
        probes = np.ascontiguousarray(np.linalg.qr(product)[0], np.float32)
        product = compute_corpus_product(probes) + compute_gram_product(
            queries, probes
        ) / len(queries.starts)

    eigenvalues, eigenvectors = np.linalg.eigh(probes.T @ product)
    is_significant = eigenvalues > _EPSILON * eigenvalues.max()
    basis = np.linalg.svd(
        product
        @ (eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])),
        full_matrices=False,
    )[0]
    return np.ascontiguousarray(basis[:, :rank], np.float32)
