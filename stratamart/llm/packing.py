"""Pack documents into training sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Chunks of equal length are interchangeable, so the whole corpus is packed at once from its length histogram, which has
at most `capacity` rows. The resulting plan lists each packing pattern and how many sequences use it. Each chunk is
then assigned a position based on its rank among the chunks of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    struct,
    when,
)

from stratamart.llm.arrays import sizes_to_offsets, concat_ranges
from stratamart.llm.batches import (
    array_from_bytes,
    slice_texts_by_bytes,
    sanitized_text,
)
from stratamart.llm.groups import with_preceding_total
from stratamart.llm.tokens import ENCODING_BATCH_BYTES, make_encoder_factory
from stratamart.operators.frames import create_local_df
from stratamart.operators.sizes import limit_output_partitions
from stratamart.schemas import LONG, schema
from stratamart.storage.scratch import materialize

_CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENTS_SCHEMA = schema(
    length=LONG,
    first_rank=LONG,
    end_rank=LONG,
    per_sequence=LONG,
    first_sequence=LONG,
    offset=LONG,
)


def tokenize_and_chunk(
    docs: DataFrame, vocabulary: Path | str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the result into chunks of at most `capacity` tokens.

    The first chunk holds the remainder. Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset),
    `length` and `ids` (little-endian uint32); other columns are ignored. A null or empty text yields only the end
    token. Every row produces its own chunks, even if its id is null or duplicated.
    """
    get_encoder = make_encoder_factory(docs.sparkSession, vocabulary)

    def build_chunks(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        token_ids, offsets = get_encoder().encode(texts)
        token_counts = np.diff(offsets) + 1
        chunk_counts = -(-token_counts // capacity)
        doc_indices = np.arange(len(texts)).repeat(chunk_counts)
        chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        ends = (
            token_counts[doc_indices]
            - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
        )
        starts = np.maximum(ends - capacity, 0)
        token_stream = np.insert(token_ids, offsets[1:], end_id).astype(
            "<u4", copy=False
        )
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "ids": array_from_bytes(
                    token_stream,
                    token_stream.itemsize * sizes_to_offsets(ends - starts),
                    pa.binary(),
                ),
            }
        )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts_by_bytes(batch["text"], ENCODING_BATCH_BYTES):
                yield build_chunks(batch["doc_id"][row_slice], batch["text"][row_slice])

    return docs.select(
        col("doc_id").cast("long"), sanitized_text().alias("text")
    ).mapInArrow(chunk_batches, _CHUNKS_SCHEMA)


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to chunks with `doc_id`, `piece` and a `length` from 1 to `capacity`.

    Sequences are numbered from 0 and filled without gaps. Chunks of equal length are ordered by a hash of `doc_id` and
    `piece`, so the result doesn't depend on partitioning. Duplicate rows each get their own position. Existing
    `sequence_id` and `offset` columns are replaced, and all other columns are preserved.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"), "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    placements = create_local_df(
        chunks.sparkSession,
        list(_iter_placements(plan_sequences(histogram, capacity))),
        _PLACEMENTS_SCHEMA,
    )

    ranked = with_preceding_total(
        chunks, "_rank", lit(1), ["length"], ["doc_id", "piece"]
    )
    rank = ranked["_rank"]
    join_condition = (
        (ranked["length"] == placements["length"])
        & (rank >= placements["first_rank"])
        & (rank < placements["end_rank"])
    )
    relative_rank = rank - placements["first_rank"]
    # The plan is safe to broadcast because its size depends only on the capacity.
    return limit_output_partitions(
        ranked.join(broadcast(placements), join_condition)
    ).select(
        *(ranked[f"`{name}`"] for name in chunks.columns),
        (
            placements["first_sequence"]
            + call_function("div", relative_rank, placements["per_sequence"])
        ).alias("sequence_id"),
        (
            placements["offset"]
            + relative_rank % placements["per_sequence"] * placements["length"]
        ).alias("offset"),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and its chunks' `doc_ids` and `offsets` in order."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return packed_chunks.groupBy("sequence_id").agg(
        aggregate(
            sorted_chunks["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_chunks["doc_id"].alias("doc_ids"),
        sorted_chunks["offset"].alias("offsets"),
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Counter, int]]:
    """Run best-two-fit on a length histogram, returning each pattern (chunk count per length) and its sequence count.

    A pattern is repeated until too few chunks of one of its lengths remain, so there are only a few patterns per
    distinct length.
    """
    remaining_counts = np.zeros(capacity + 1, np.int64)
    remaining_counts[list(histogram)] = list(histogram.values())
    plan = []
    while remaining_counts.any():
        pattern = Counter(_fill_sequence(remaining_counts.copy(), capacity))
        repeats = int(
            min(remaining_counts[length] // count for length, count in pattern.items())
        )
        for length, count in pattern.items():
            remaining_counts[length] -= count * repeats
        plan.append((pattern, repeats))
    return plan


def _fill_sequence(remaining_counts: np.ndarray, capacity: int) -> list[int]:
    """Greedily add the longest chunks that fit, then swap the shortest for a pair if that wastes less space."""
    lengths, free_space = [], capacity
    while len(candidate_lengths := np.flatnonzero(remaining_counts[: free_space + 1])):
        lengths.append(int(candidate_lengths[-1]))
        remaining_counts[lengths[-1]] -= 1
        free_space -= lengths[-1]
    if (
        free_space
        and len(lengths) > 1
        and sum(pair := _find_best_fit_pair(remaining_counts, free_space + lengths[-1]))
        > lengths[-1]
    ):
        lengths[-1:] = pair
    return lengths


def _find_best_fit_pair(remaining_counts: np.ndarray, free_space: int) -> list[int]:
    """Return the two chunk lengths that best fill `free_space`, if any fit. On ties, leave shorter chunks unused."""
    lengths = np.flatnonzero(remaining_counts[: free_space + 1])
    shorter = lengths[2 * lengths <= free_space]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
    pairs = np.column_stack([longer, shorter])[
        (longer > shorter) | (remaining_counts[shorter] > 1)
    ]
    return max(pairs.tolist(), key=lambda pair: (sum(pair), pair[1]), default=[])


def _iter_placements(plan: list[tuple[Counter, int]]) -> Iterator[dict[str, int]]:
    """Yield the chunk rank range, first sequence id and starting offset for each length in each pattern."""
    placed_counts, next_sequence_id = Counter(), 0
    for pattern, repeats in plan:
        offset = 0
        for length, count in pattern.items():
            rank_range = {
                "first_rank": placed_counts[length],
                "end_rank": placed_counts[length] + count * repeats,
            }
            yield {
                "length": length,
                **rank_range,
                "per_sequence": count,
                "first_sequence": next_sequence_id,
                "offset": offset,
            }
            placed_counts[length] += count * repeats
            offset += count * length
        next_sequence_id += repeats
