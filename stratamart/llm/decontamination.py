"""Detect benchmark contamination in a corpus, including paraphrased items.

Every corpus passage is compared with the benchmark passages in a latent semantic space. Each candidate is then verified
on the surrounding words, using their longest common subsequence (LCS) with the item and the presence of its answer.
A short quote barely affects a passage's similarity, so exact quotes are also looked up by n-gram hash.

The benchmark is sent to the executors in blocks of bounded size, a few per corpus pass. If it fits in one pass, no text
is shuffled. Otherwise each earlier pass materializes its results, and the last pass joins them back to the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
)

from stratamart.llm.arrays import SparseRows, concat_ranges, run_offsets
from stratamart.llm.batches import apply_text_udf, sanitized_text
from stratamart.llm.corpus import text_digest
from stratamart.llm.groups import aggregate_by_key, with_preceding_total
from stratamart.llm.latent import (
    PASSAGE_WORDS,
    Passages,
    TfidfWeighting,
    compute_idf,
    compute_latent_basis,
    to_term_ids,
)
from stratamart.llm.words import hash_ngrams
from stratamart.operators.frames import union_all
from stratamart.operators.sizes import limit_output_partitions
from stratamart.storage.scratch import materialize, staging

_LEAKS_SCHEMA = (
    "array<struct<item_id: long, cosine: double, overlap: double, has_answer: boolean>>"
)
_MAX_SCORES_PER_BATCH = 2**20
# Maximum length of a paraphrase, as a multiple of the original item's length.
_STRETCH = 1.5
# If an item has no `answer`, this trailing fraction of its words is used instead.
_CLOSING_SHARE = 0.25


@dataclass(frozen=True)
class LeakSearchConfig:
    """Thresholds and resource limits for leak detection.

    A passage is a candidate if its latent cosine similarity to an item passage is at least `min_closeness` times the
    similarity expected if it contained that passage verbatim, which is the ratio of their norms. A candidate is a leak
    if its LCS with the item covers `min_overlap` of the item's words, if the LCS covers `min_overlap_with_answer` and
    `min_answer_share` of the IDF-weighted answer is present, or if it quotes `quote_words` consecutive words.
    Such a quote is always a candidate, regardless of cosine similarity.

    Each process holds at most `blocks_per_pass` indexes at a time, each covering about `block_bytes` of items.
    """

    rank: int = 128
    min_closeness: float = 0.4
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_answer_share: float = 0.6
    quote_words: int = 13
    min_item_words: int = 5
    block_bytes: int = 2**20
    blocks_per_pass: int = 4


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add a `leaks` array with the `item_id`, `cosine`, `overlap` and `has_answer` of each item found in the text.

    `benchmark` has `item_id`, `text` and optionally `answer`. Items that are null or shorter than `min_item_words` are
    inconclusive and are ignored, and duplicates count once. Null and empty texts have no leaks. Each row is searched
    independently of its id and keeps its other columns; an existing `leaks` column is replaced.
    """
    indexes, pass_results, idf = [], [], None
    for items in _iter_benchmark_blocks(benchmark, config):
        if len(indexes) >= config.blocks_per_pass:
            pass_results.append(_materialize_leaks(docs, indexes))
            indexes = []
        idf = compute_idf(docs) if idf is None else idf
        indexes.append(_LatentItemIndex(docs, items, idf, config))
    if not pass_results:
        return docs.withColumn("leaks", sort_array(_build_leaks_column(indexes)))

    previous_leaks = aggregate_by_key(
        union_all(pass_results),
        "digest",
        flatten(collect_list("leaks")).alias("earlier"),
    )
    keyed_docs = docs.select(
        "text", text_digest().alias("digest"), struct("*").alias("row")
    )
    leaks = sort_array(
        concat(coalesce("earlier", array()), _build_leaks_column(indexes))
    )
    annotated_docs = keyed_docs.join(previous_leaks, "digest", "left").select(
        col("row").withField("leaks", leaks).alias("row")
    )
    return annotated_docs.select("row.*")


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak, preserving all columns."""
    annotated_docs = find_leaks(
        docs.select("text", struct("*").alias("row")), benchmark, config
    )
    return annotated_docs.filter(size("leaks") == 0).select("row.*")


def common_subsequence_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the LCS length using a bit-parallel algorithm that stores a dynamic programming row in one integer."""
    match_masks: dict[int, int] = {}
    for position, word in enumerate(first):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(first)) - 1
    for word in second:
        matched = row & match_masks.get(word, 0)
        row = ((row + matched) | (row - matched)) & full_mask
    return len(first) - row.bit_count()


def _build_leaks_column(indexes: Sequence[_LatentItemIndex]) -> Column:
    return concat(
        array().cast(_LEAKS_SCHEMA),
        *(apply_text_udf(index.leaks, _LEAKS_SCHEMA) for index in indexes),
    )


def _materialize_leaks(
    docs: DataFrame, indexes: Sequence[_LatentItemIndex]
) -> DataFrame:
    """Materialize the non-empty `leaks` per text `digest`, so they can be read without the indexes."""
    leaks_by_digest = docs.select(
        text_digest().alias("digest"), _build_leaks_column(indexes).alias("leaks")
    )
    return materialize(
        leaks_by_digest.filter("size(leaks) > 0")
        .groupBy("digest")
        .agg(F.max("leaks").alias("leaks")),
        "leaks",
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the valid benchmark items in blocks that exceed `block_bytes` by less than one item."""
    answer = (
        coalesce(col("answer").cast("string"), lit(""))
        if "answer" in benchmark.columns
        else lit("")
    )
    items = benchmark.select(
        col("item_id").cast("long"),
        sanitized_text().alias("text"),
        answer.alias("answer"),
    )
    item_bytes = octet_length("text") + octet_length("answer") + 8
    with staging(benchmark.sparkSession, "benchmark") as stage:
        items_with_offsets = limit_output_partitions(
            with_preceding_total(
                items.distinct(), "before", item_bytes, [], items.columns
            )
        )
        items_with_offsets = stage(
            items_with_offsets.withColumn(
                "block", expr(f"before div {config.block_bytes}")
            )
        )
        for row in items_with_offsets.select("block").distinct().collect():
            block = (
                items_with_offsets.filter(col("block") == row.block)
                .toArrow()
                .sort_by("before")
            )
            (block,) = block.combine_chunks().to_batches()
            has_min_words = (
                np.diff(Passages.of(block["text"]).word_offsets)
                >= config.min_item_words
            )
            if has_min_words.any():
                yield block.filter(has_min_words)


def _hash_word_ngrams(
    passages: Passages, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, batch-wide word position and hash of every word n-gram within a text."""
    counts = np.maximum(np.diff(passages.word_offsets) - ngram_size + 1, 0)
    positions = concat_ranges(passages.word_offsets[:-1], counts)
    return (
        np.arange(len(counts)).repeat(counts),
        positions,
        hash_ngrams(passages.words, ngram_size)[positions],
    )


class _NgramIndex:
    """Index of the word n-grams in a block of benchmark items, sorted by hash."""

    def __init__(self, items: Passages, ngram_size: int) -> None:
        item_indices, positions, hashes = _hash_word_ngrams(items, ngram_size)
        order = np.argsort(hashes, kind="stable")
        self.width = ngram_size
        self.owners = item_indices[order]
        self.places = positions[order]
        self.hashes = hashes[order]

    def matches(self, passages: Passages) -> Iterator[tuple[int, int]]:
        """Yield the batch-wide word positions (text, item) of the first n-gram that each text shares with each item."""
        if not len(self.hashes):
            return
        text_indices, positions, hashes = _hash_word_ngrams(passages, self.width)
        entry_starts = np.searchsorted(self.hashes, hashes)
        hits = np.flatnonzero(self.hashes.take(entry_starts, mode="clip") == hashes)
        for start, end in pairwise(run_offsets(text_indices[hits])):
            # Deduplicate the text's n-grams so each index entry is visited at most once, even for repetitive input.
            unique_hits = np.sort(
                hits[start + np.unique(hashes[hits[start:end]], return_index=True)[1]]
            )
            counts = (
                np.searchsorted(self.hashes, hashes[unique_hits], "right")
                - entry_starts[unique_hits]
            )
            entries = concat_ranges(entry_starts[unique_hits], counts)
            first_per_item = np.unique(self.owners[entries], return_index=True)[1]
            yield from zip(
                positions[unique_hits].repeat(counts)[first_per_item].tolist(),
                self.places[entries[first_per_item]].tolist(),
            )


class _LatentItemIndex:
    """Index of a block of benchmark items, in a latent space fitted on both the items and the corpus."""

    def __init__(
        self,
        docs: DataFrame,
        items: pa.RecordBatch,
        idf: np.ndarray,
        config: LeakSearchConfig,
    ) -> None:
        self.search = config
        self.idf = idf
        self.ids = items["item_id"].to_pylist()
        self.items = Passages.of(items["text"])
        self.answers = Passages.of(items["answer"])
        self.weighting = TfidfWeighting.for_queries(self.items, idf)
        self.basis = compute_latent_basis(docs, self.items, self.weighting, config.rank)
        latent = self.weighting.vectors(self.items) @ self.basis
        self.lengths = np.maximum(np.linalg.norm(latent, axis=1), np.float32(1e-6))
        self.directions = np.ascontiguousarray((latent / self.lengths[:, None]).T)
        self.quotes = _NgramIndex(self.items, config.quote_words)

    def leaks(self, texts: pa.Array) -> pa.Array:
        passages = Passages.of(texts)
        vectors = self.weighting.vectors(passages)
        leaks_by_text: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for passage_idx, item_passage_idx, cosine in self._candidates(vectors):
            text_idx = passages.texts[passage_idx]
            item_idx = self.items.texts[item_passage_idx]
            if item_idx not in leaks_by_text[text_idx]:
                text_offset = (
                    passages.starts[passage_idx] - passages.word_offsets[text_idx]
                )
                item_offset = (
                    self.items.starts[item_passage_idx]
                    - self.items.word_offsets[item_idx]
                )
                if evidence := self._evidence(
                    passages.words_of(text_idx), text_offset - item_offset, item_idx
                ):
                    leaks_by_text[text_idx][item_idx] = (
                        self.ids[item_idx],
                        cosine,
                        *evidence,
                    )
        for text_position, item_position in self.quotes.matches(passages):
            passage_idx = passages.passage_at(text_position)
            item_passage_idx = self.items.passage_at(item_position)
            text_idx = passages.texts[passage_idx]
            item_idx = self.items.texts[item_passage_idx]
            if item_idx not in leaks_by_text[text_idx]:
                text_offset = text_position - passages.word_offsets[text_idx]
                item_offset = item_position - self.items.word_offsets[item_idx]
                if evidence := self._evidence(
                    passages.words_of(text_idx), text_offset - item_offset, item_idx
                ):
                    leaks_by_text[text_idx][item_idx] = (
                        self.ids[item_idx],
                        self._cosine(vectors, passage_idx, item_passage_idx),
                        *evidence,
                    )
        fields = {
            "item_id": pa.int64(),
            "cosine": pa.float64(),
            "overlap": pa.float64(),
            "has_answer": pa.bool_(),
        }
        return pa.array(
            [list(leaks.values()) for leaks in leaks_by_text],
            pa.list_(pa.struct(fields)),
        )

    def _candidates(self, vectors: SparseRows) -> Iterator[tuple[int, int, float]]:
        """Yield the passage index, item passage index and latent cosine of each pair that meets the threshold."""
        thresholds = self.search.min_closeness * self.lengths
        batch_size = max(_MAX_SCORES_PER_BATCH // len(thresholds), 1)
        for batch_start in range(0, len(vectors), batch_size):
            latent = vectors[batch_start : batch_start + batch_size] @ self.basis
            # Cosines and thresholds are both scaled by the passage's norm here, which avoids a division.
            projections = latent @ self.directions
            rows, columns = np.divmod(
                np.flatnonzero(projections >= thresholds), len(thresholds)
            )
            cosines = projections[rows, columns] / np.linalg.norm(latent, axis=1)[rows]
            order = np.argsort(-cosines, kind="stable")
            yield from zip(
                (batch_start + rows[order]).tolist(),
                columns[order].tolist(),
                cosines[order].tolist(),
            )

    def _cosine(
        self, vectors: SparseRows, passage_idx: int, item_passage_idx: int
    ) -> float:
        """Return the latent cosine similarity of one pair, or 0 if the passage has no indexed terms."""
        (latent,) = vectors[passage_idx : passage_idx + 1] @ self.basis
        norm = np.linalg.norm(latent)
        return (
            float(latent @ self.directions[:, item_passage_idx] / norm) if norm else 0.0
        )

    def _evidence(
        self, words: np.ndarray, start: int, item_idx: int
    ) -> tuple[float, bool] | None:
        """Return `(overlap, has_answer)` if the item is confirmed near word offset `start`, otherwise None."""
        item_words = self.items.words_of(item_idx)
        answer_words = self.answers.words_of(item_idx)
        config = self.search
        window_size = math.ceil(_STRETCH * len(item_words))
        margin = PASSAGE_WORDS + window_size - len(item_words)
        context = words[
            max(start - margin, 0) : start
            + len(item_words)
            + len(answer_words)
            + margin
        ]
        min_lcs_length = min(
            config.min_overlap_with_answer * len(item_words), config.quote_words
        )
        if (
            common_subsequence_length(item_words.tolist(), context.tolist())
            < min_lcs_length
        ):
            return None

        window_starts = range(
            0,
            max(len(context) - len(item_words), 0) + 1,
            max(window_size - len(item_words), 1),
        )
        windows = (
            context[window_start : window_start + window_size].tolist()
            for window_start in window_starts
        )
        overlap = max(
            common_subsequence_length(item_words.tolist(), window) for window in windows
        ) / len(item_words)
        answer_words = (
            answer_words
            if len(answer_words)
            else item_words[-math.ceil(_CLOSING_SHARE * len(item_words)) :]
        )
        answer_coverage = np.average(
            np.isin(answer_words, context), weights=self.idf[to_term_ids(answer_words)]
        )
        has_answer = bool(answer_coverage >= config.min_answer_share)
        ngram_matches = np.isin(
            hash_ngrams(item_words, config.quote_words),
            hash_ngrams(context, config.quote_words),
        )
        required_overlap = (
            config.min_overlap_with_answer if has_answer else config.min_overlap
        )
        return (
            (overlap, has_answer)
            if overlap >= required_overlap or ngram_matches.any()
            else None
        )
