"""Helpers for running NumPy code over size-limited Arrow batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from stratamart.llm.arrays import slice_by_size
from stratamart.llm.corpus import text_or_empty

T = TypeVar("T")

BATCH_BYTES = 2**20
_MEMO_BYTES = 48 * 2**20
# Maximum parallelism of the reduce stage in `sum_over_texts`.
_SUM_SECTIONS = 1024


def sanitized_text() -> Column:
    """Return the text column with replacement characters for invalid UTF-8, so Python can decode it."""
    return make_valid_utf8(text_or_empty())


def slice_texts_by_bytes(
    texts: pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive texts totalling at most `max_bytes`. An oversized text gets its own slice."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and each text's offset into it."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array from bytes and offsets. The inverse of `byte_view`."""
    return pa.Array.from_buffers(
        kind,
        len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype("i4")), pa.py_buffer(data)],
    )


def struct_array(fields: Mapping[str, np.ndarray | pa.Array]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `func` to the text column as an Arrow UDF, in batches balanced by byte size."""

    @arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in slice_texts_by_bytes(texts, batch_bytes)]
        )

    return apply_in_batches(sanitized_text())


def sum_over_texts(
    docs: DataFrame, shape: tuple[int, ...], add: Callable[[np.ndarray, pa.Array], None]
) -> np.ndarray:
    """Aggregate the corpus into a fixed-shape array, with `add(total, texts)` accumulating each batch in place.

    Each task computes a partial sum. These are merged by section on the executors, so the driver collects one copy.
    """

    def to_record_batches(
        sections: Mapping[int, np.ndarray],
    ) -> Iterator[pa.RecordBatch]:
        if sections:
            yield pa.record_batch(
                {
                    "section": list(sections),
                    "sums": [sums.tobytes() for sums in sections.values()],
                }
            )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for chunk in slice_texts_by_bytes(batch["text"]):
                add(total, batch["text"][chunk])
        yield from to_record_batches(
            dict(enumerate(np.array_split(total.ravel(), _SUM_SECTIONS)))
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sections: dict[int, np.ndarray] = {}
        for batch in batches:
            for section_id, sums in zip(batch["section"].to_pylist(), batch["sums"]):
                sections[section_id] = sections.get(section_id, 0) + np.frombuffer(
                    sums.as_py()
                )
        yield from to_record_batches(sections)

    schema = "section long, sums binary"
    partial_sums = docs.select(sanitized_text().alias("text")).mapInArrow(
        sum_partition, schema
    )
    rows = sorted(
        partial_sums.repartition("section")
        .mapInArrow(merge_partial_sums, schema)
        .collect()
    )
    return (
        np.frombuffer(b"".join(row.sums for row in rows)).reshape(shape)
        if rows
        else np.zeros(shape)
    )


def cache_per_worker(spark: SparkSession, build: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for use in tasks that caches `build()` per Python worker across tasks of the same job."""
    # Each worker holds its own copy of a broadcast value and evicts it when it runs a task that doesn't use it.
    cache = spark.sparkContext.broadcast([])

    def get_or_build() -> T:
        if not cache.value:
            cache.value.append(build())
        return cache.value[0]

    return get_or_build


class MemoizedFunction:
    """Evaluates an expensive function once per distinct string and stores results in a size-limited cache."""

    def __init__(
        self, func: Callable[[list[str]], pa.Array], batch_bytes: int = 2**16
    ) -> None:
        self._function = func
        self._batch_bytes = batch_bytes
        self._strings = pa.array([], pa.string())
        self._results = func([])

    def __call__(self, strings: pa.Array) -> pa.Array:
        encoded = strings.dictionary_encode()
        hits = pc.index_in(self._strings, encoded.dictionary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[hits[hits >= 0]] = np.flatnonzero(hits >= 0)
        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._strings) + np.arange(len(misses))

        computed = [
            self._function(misses[chunk].to_pylist())
            for chunk in slice_texts_by_bytes(misses, self._batch_bytes)
        ]
        self._strings = pa.concat_arrays([self._strings, misses])
        self._results = pa.concat_arrays([self._results, *computed])
        results = self._results.take(cache_indices).take(encoded.indices)
        # Frequent strings tend to appear early, so evict the newer half of the cache.
        while self._strings.nbytes + self._results.nbytes > _MEMO_BYTES:
            half = len(self._strings) // 2
            self._strings, self._results = self._strings[:half], self._results[:half]
        # Release the replaced arrays' buffers: they are slightly too small to reuse for the next allocation.
        pa.default_memory_pool().release_unused()
        return results
