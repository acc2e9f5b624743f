"""Exact substring deduplication using suffix arrays over small buckets of the corpus.

A window is a substring of `min_bytes` bytes. Its core is its minimizer: the substring of about half that length with
the smallest hash, so identical windows have identical cores. Consecutive windows that share a core form a piece, which
consists of the core and its left and right context.

1. Drop pieces with a unique core hash, since they contain no duplicate windows. Fetch bytes only for the rest.
2. Count and deduplicate identical pieces, so a passage with a million copies costs no more than one with two.
3. Bucket pieces by core. To handle skew, split the pieces of oversized buckets around longer cores until all fit.
4. Build a suffix array per bucket to make identical windows adjacent. A window with no identical neighbour is unique.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    floor,
    greatest,
    inline,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from stratamart.llm.arrays import (
    slice_by_size,
    sizes_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)
from stratamart.llm.batches import byte_view, struct_array, slice_texts_by_bytes
from stratamart.llm.corpus import text_or_empty
from stratamart.llm.groups import aggregate_by_key
from stratamart.llm.suffix_array import build_suffix_arrays
from stratamart.operators.frames import union_all
from stratamart.operators.sizes import limit_output_partitions
from stratamart.storage.scratch import Stage, materialize, staging, with_partition_limit

# Long texts are split into overlapping segments of this many windows.
_SEGMENT_WINDOWS = 2**14
_HASHING_BYTES = 2**16
_BUCKET_SYMBOLS = 2**11
_SORTING_SYMBOLS = 2**19
_HASH_BASE = 0x9E3779B97F4A7C15
# Sentinel symbols precede the byte symbols. All pieces in a bucket share a core, so it is encoded as a single symbol.
_START, _PIECE_END, _CORE, _FIRST_BYTE = range(4)

# Ids may be null or duplicated, so texts use a composite key of id and content hash.
_TEXT_KEY = ["owner", "variant"]
_RUNS_SCHEMA = "owner long, variant long, start long, windows long"
_REMAINDER_SCHEMA = (
    "struct<kept: binary, removed: array<struct<start: long, end: long>>>"
)


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones. Returns `doc_id`, `n_bytes`, `removed` (maximal byte
    ranges, end-exclusive) and `kept` (the remaining UTF-8 bytes, possibly cut mid-character) for each row. Null texts
    are treated as empty. Duplicate rows count as repeats, ids may be null or duplicated, and extra columns are ignored.
    """
    if min_bytes < 2:
        raise ValueError("A repeat must have at least two bytes")
    content = text_or_empty().cast("binary")
    owner = coalesce(col("doc_id").cast("long"), lit(0))
    texts = docs.select(
        "doc_id",
        owner.alias("owner"),
        xxhash64(content).alias("variant"),
        content.alias("content"),
    )
    # Number of possible core positions per window at each refinement level. At width 1, the core is the whole window.
    sqrt_width = math.isqrt(min_bytes // 2)
    widths = [sqrt_width * sqrt_width, sqrt_width, 1]

    with staging(docs.sparkSession, "repeats") as write:
        stage = with_partition_limit(write)
        segments = _split_into_segments(texts, min_bytes)
        with staging(docs.sparkSession, "cores") as stage_cores:
            locations = stage_cores(_locate_pieces(segments, min_bytes, widths[0]))
            candidates = stage(
                locations.join(
                    aggregate_by_key(locations, "core").filter("members > 1"),
                    "core",
                    "semi",
                ).drop("core")
            )
        unique_runs = _find_unique_runs(
            _fetch_pieces(candidates, segments, min_bytes, widths[0]), widths, stage
        )
        boundaries = materialize(
            limit_output_partitions(_find_repeat_boundaries(candidates, unique_runs)),
            "repeats",
        )

    @arrow_udf(_REMAINDER_SCHEMA)
    def remove_spans(contents: pa.Array, boundary_lists: pa.Array) -> pa.Array:
        return _remove_repeated_spans(contents, boundary_lists, min_bytes)

    result = remove_spans(when(col("edges").isNotNull(), col("content")), "edges")
    return limit_output_partitions(texts.join(boundaries, _TEXT_KEY, "left")).select(
        "doc_id",
        F.length("content").cast("long").alias("n_bytes"),
        result["removed"].alias("removed"),
        coalesce(result["kept"], "content").alias("kept"),
    )


def _slice_bytes(column: str, start: Column | int, length: Column | int) -> Column:
    return substring(column, (lit(start) + 1).cast("int"), lit(length).cast("int"))


def _digest(*parts: Column) -> Column:
    return unhex(substring(sha2(concat(*parts), 256), 1, 32))


def _symbol_count() -> Column:
    return F.length("left") + F.length("right") + 2


def _split_into_segments(texts: DataFrame, min_bytes: int) -> DataFrame:
    last_start = F.length("content") - min_bytes
    segment_starts = explode(sequence(lit(0), last_start, lit(_SEGMENT_WINDOWS))).alias(
        "base"
    )
    segment = _slice_bytes("content", col("base"), _SEGMENT_WINDOWS + min_bytes - 1)
    return (
        texts.filter(last_start >= 0)
        .select("*", segment_starts)
        .select(*_TEXT_KEY, "base", segment.alias("content"))
    )


def _locate_pieces(segments: DataFrame, min_bytes: int, width: int) -> DataFrame:
    """Return each piece's `start` offset, number of `windows`, bytes before the core (`lead`) and `core` hash."""
    core_bytes = min_bytes - width + 1

    def locate_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        max_chunk_bytes = max(_HASHING_BYTES, _SEGMENT_WINDOWS + min_bytes)
        powers = np.full(max_chunk_bytes, _HASH_BASE, np.uint64).cumprod()
        inverse_powers = np.full(
            max_chunk_bytes, pow(_HASH_BASE, -1, 2**64), np.uint64
        ).cumprod() * np.uint64(_HASH_BASE)
        for chunk in (
            batch[part]
            for batch in batches
            for part in slice_texts_by_bytes(batch["content"], _HASHING_BYTES)
        ):
            data, offsets = byte_view(chunk["content"])
            prefix_sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
            hashes = (
                prefix_sums[core_bytes:] - prefix_sums[:-core_bytes]
            ) * inverse_powers[: len(prefix_sums) - core_bytes]
            core_positions = _find_minimizer_positions(hashes, width)

            # Find runs of windows that share a core, excluding windows that cross a segment boundary.
            window_ends = offsets[1:] - min_bytes + 1
            boundaries = np.unique(
                np.concatenate([run_offsets(core_positions), offsets[:-1], window_ends])
            )
            rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
            in_segment = boundaries[:-1] < window_ends[rows]
            starts, rows = boundaries[:-1][in_segment], rows[in_segment]
            yield pa.record_batch(
                {
                    **{name: chunk[name].take(rows) for name in _TEXT_KEY},
                    "start": starts - offsets[rows] + chunk["base"].to_numpy()[rows],
                    "windows": np.diff(boundaries)[in_segment],
                    "lead": core_positions[starts] - starts,
                    "core": hashes[core_positions[starts]].view(np.int64),
                }
            )

    return segments.mapInArrow(
        locate_in_partition, f"{_RUNS_SCHEMA}, lead long, core long"
    )


def _find_minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of `width` hashes, comparing the upper 32 bits."""
    index_mask = np.uint64(2**32 - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & index_mask).view(np.int64)


def _fetch_pieces(
    candidates: DataFrame, segments: DataFrame, min_bytes: int, width: int
) -> DataFrame:
    segment_start = (
        (col("start") - col("start") % _SEGMENT_WINDOWS).cast("int").alias("base")
    )
    by_segment = candidates.groupBy(*_TEXT_KEY, segment_start).agg(
        collect_set(struct("start", "windows", "lead")).alias("pieces")
    )
    piece_offset = col("start") - col("base")
    left_bytes = col("lead")
    core_bytes = min_bytes - width + 1
    pieces = segments.join(by_segment, [*_TEXT_KEY, "base"]).select(
        *segments.columns, inline("pieces")
    )
    return pieces.select(
        *_TEXT_KEY,
        "start",
        _slice_bytes("content", piece_offset, left_bytes).alias("left"),
        _digest(_slice_bytes("content", piece_offset + left_bytes, core_bytes)).alias(
            "core"
        ),
        _slice_bytes(
            "content",
            piece_offset + left_bytes + core_bytes,
            col("windows") + width - 2 - left_bytes,
        ).alias("right"),
        lit(1).alias("copies"),
    )


def _find_unique_runs(pieces: DataFrame, widths: list[int], stage: Stage) -> DataFrame:
    """Return runs of windows that occur exactly once across all pieces. Each window spans `widths[0]` symbols."""
    width, *remaining_widths = widths
    # The source location is used only for pieces with a single copy.
    source_aggs = (F.min(name).alias(name) for name in (*_TEXT_KEY, "start"))
    deduplicated = pieces.groupBy("left", "core", "right").agg(
        F.sum("copies").alias("copies"), *source_aggs
    )
    if width == 1:
        return deduplicated.filter("copies = 1").select(
            *_TEXT_KEY, "start", lit(1).alias("windows")
        )

    deduplicated = stage(deduplicated)
    bucket_sizes = deduplicated.groupBy("core").agg(
        F.sum(_symbol_count()).alias("symbols")
    )
    hot_keys = stage(
        bucket_sizes.filter(col("symbols") > _BUCKET_SYMBOLS).select("core")
    )
    if hot_keys.isEmpty():
        return _sort_buckets(deduplicated, width)
    refined = _extend_cores(
        deduplicated.join(hot_keys, "core", "semi"), width, remaining_widths[0]
    )
    return _sort_buckets(deduplicated.join(hot_keys, "core", "anti"), width).union(
        _find_unique_runs(refined, remaining_widths, stage)
    )


def _extend_cores(pieces: DataFrame, width: int, new_width: int) -> DataFrame:
    """Group each piece's windows by left context length, and extend the core with the bytes shared by each group."""
    left_bytes = F.length("left")
    right_bytes = F.length("right")
    groups = sequence(
        floor((width - 1 - right_bytes) / new_width), floor(left_bytes / new_width)
    )
    extra_left = col("group") * new_width
    extra_right = width - new_width - extra_left
    core_start = left_bytes - extra_left
    new_start = greatest(core_start - new_width + 1, lit(0))
    extension = [
        F.hex(extra_left).cast("binary"),
        _slice_bytes("left", core_start, extra_left),
        _slice_bytes("right", 0, extra_right),
    ]
    return pieces.withColumn("group", explode(groups)).select(
        *_TEXT_KEY,
        (col("start") + new_start).alias("start"),
        _slice_bytes("left", new_start, core_start - new_start).alias("left"),
        _digest(col("core"), *extension).alias("core"),
        _slice_bytes("right", extra_right, new_width - 1).alias("right"),
        "copies",
    )


def _sort_buckets(pieces: DataFrame, width: int) -> DataFrame:
    def find_runs_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_by_size(batch["symbols"].to_numpy(), _SORTING_SYMBOLS):
                yield _find_unique_runs_in_buckets(batch["pieces"][part], width)

    piece_list = collect_list(
        struct(*_TEXT_KEY, "start", "left", "right", "copies")
    ).alias("pieces")
    bucket_aggs = [
        F.sum(_symbol_count()).alias("symbols"),
        F.min("copies").alias("fewest_copies"),
    ]
    buckets = (
        pieces.repartition("core")
        .groupBy("core")
        .agg(piece_list, *bucket_aggs)
        .filter("fewest_copies = 1")
    )
    # Batch buckets of similar size, since the largest bucket determines the number of sorting passes for a batch.
    return (
        buckets.sortWithinPartitions("symbols")
        .select("pieces", "symbols")
        .mapInArrow(find_runs_in_partition, _RUNS_SCHEMA)
    )


def _find_unique_runs_in_buckets(buckets: pa.ListArray, width: int) -> pa.RecordBatch:
    pieces = buckets.flatten()
    (left, left_offsets), (right, right_offsets) = byte_view(
        pieces.field("left")
    ), byte_view(pieces.field("right"))
    left_bytes = np.diff(left_offsets)
    right_bytes = np.diff(right_offsets)
    bucket_offsets = sizes_to_offsets(buckets.value_lengths().to_numpy())

    sizes = left_bytes + right_bytes + 2
    sizes[bucket_offsets[:-1]] += 1
    offsets = sizes_to_offsets(sizes)
    core_positions = offsets[1:] - right_bytes - 2
    piece_starts = core_positions - left_bytes
    symbols = np.full(offsets[-1], _START, np.uint16)
    symbols[core_positions], symbols[offsets[1:] - 1] = _CORE, _PIECE_END
    symbols[concat_ranges(piece_starts, left_bytes)] = (
        left.astype(np.uint16) + _FIRST_BYTE
    )
    symbols[concat_ranges(core_positions + 1, right_bytes)] = (
        right.astype(np.uint16) + _FIRST_BYTE
    )

    # Windows can be equal only if they share a match key, which encodes the bucket and the distance to the core.
    n_windows = left_bytes + right_bytes + 2 - width
    window_starts = concat_ranges(piece_starts, n_windows)
    match_keys = np.full(len(symbols), -1, np.int32)
    match_keys[window_starts] = (
        offsets_to_row_indices(bucket_offsets) * width + core_positions
    ).repeat(n_windows) - window_starts
    is_unique = np.zeros(len(symbols), bool)
    is_unique[window_starts] = (pieces.field("copies").to_numpy() == 1).repeat(
        n_windows
    )

    suffix_array = build_suffix_arrays(symbols, offsets[bucket_offsets])
    suffix_array = suffix_array[match_keys[suffix_array] >= 0]
    pair_indices = np.flatnonzero(np.diff(match_keys[suffix_array]) == 0)
    prev_starts = suffix_array[pair_indices]
    next_starts = suffix_array[pair_indices + 1]
    prefixes = np.lib.stride_tricks.sliding_window_view(symbols, width)
    for part in slice_by_size(np.full(len(pair_indices), width), _SORTING_SYMBOLS):
        is_duplicate = (prefixes[prev_starts[part]] == prefixes[next_starts[part]]).all(
            axis=1
        )
        is_unique[prev_starts[part][is_duplicate]] = is_unique[
            next_starts[part][is_duplicate]
        ] = False

    starts, ends = run_offsets(is_unique)[1:-1].reshape(-1, 2).T
    rows = np.searchsorted(offsets, starts, "right") - 1
    text_offsets = starts - piece_starts[rows] + pieces.field("start").to_numpy()[rows]
    text_keys = {name: pieces.field(name).take(rows) for name in _TEXT_KEY}
    return pa.record_batch(
        {**text_keys, "start": text_offsets, "windows": ends - starts}
    )


def _find_repeat_boundaries(candidates: DataFrame, unique_runs: DataFrame) -> DataFrame:
    """Return each text's offsets where repeated runs start (positive `step`) and end. Other boundaries cancel out."""

    def to_deltas(runs: DataFrame, sign: int) -> DataFrame:
        return runs.selectExpr(
            *_TEXT_KEY,
            f"stack(2, start, {sign}, start + windows, {-sign}) AS (place, step)",
        )

    net_deltas = (
        union_all([to_deltas(candidates, 1), to_deltas(unique_runs, -1)])
        .groupBy(*_TEXT_KEY, "place")
        .sum("step")
    )
    boundaries = net_deltas.toDF(*_TEXT_KEY, "place", "step").filter("step != 0")
    return boundaries.groupBy(*_TEXT_KEY).agg(
        sort_array(collect_list(array("place", "step"))).alias("edges")
    )


def _remove_repeated_spans(
    contents: pa.Array, boundaries: pa.Array, min_bytes: int
) -> pa.Array:
    """Return each text's kept bytes and removed spans. Texts without boundaries are not sent to or from the UDF."""
    kept = [None] * len(contents)
    removed = [[] for _ in range(len(contents))]
    for row in np.flatnonzero(boundaries.is_valid()):
        content, spans, depth = contents[row].as_py(), removed[row], 0
        for offset, delta in boundaries[row].as_py():
            if depth == 0:
                start = spans.pop()[0] if spans and offset <= spans[-1][1] else offset
            depth += delta
            if depth == 0:
                spans.append((start, offset - 1 + min_bytes))
        split_points = [0, *(offset for span in spans for offset in span), len(content)]
        kept[row] = b"".join(
            content[start:end]
            for start, end in zip(split_points[::2], split_points[1::2])
        )
    span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return struct_array(
        {
            "kept": pa.array(kept, pa.binary()),
            "removed": pa.array(removed, pa.list_(span_type)),
        }
    )
