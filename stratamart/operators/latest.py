"""Deterministic deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the maximum row per key, ordering by `by`, then the remaining columns in schema order, nulls lowest.

    All remaining columns break ties, so the result doesn't depend on row order. Using an aggregation instead of a
    window means each task shuffles at most one row per key, regardless of the number of duplicates.
    """
    columns = df.columns
    order_cols = [
        *by,
        *(name for name in columns if name not in keys and name not in by),
    ]
    max_rows = df.groupBy(*keys).agg(F.max(struct(*order_cols)).alias("_row"))
    return max_rows.select(
        *(name if name in keys else f"_row.{name}" for name in columns)
    )
