"""Array expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, get, lit, when


def long_array(values: Iterable[int]) -> Column:
    """Build an array literal of 64-bit integers. Avoids `lit`, which would make one JVM call per element."""
    return expr(
        f"cast(array({', '.join(f'{value:d}L' for value in values)}) AS array<bigint>)"
    )


def count_below(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements less than `value` by binary search in an ascending array of at most `max_length` elements."""
    strides = [1 << bit for bit in reversed(range(max(max_length, 1).bit_length()))]

    def advance_offset(offset: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, offset + stride - 1) < value, offset + stride
        ).otherwise(offset)

    return aggregate(lit(strides), lit(0), advance_offset)
