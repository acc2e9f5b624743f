"""Exact selection by rank in groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from stratamart.storage.scratch import materialize_if_large

RankFilter = Callable[[Column, Column, Column], Column]


def select_ranks(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    band: Column,
    wanted: RankFilter,
    copies: Column | None = None,
) -> DataFrame:
    """Select rows by rank within each group, adding `first_rank`, `last_rank` and `group_size`.

    `copies` is the row's frequency weight (default 1), so each row covers a range of 1-based ranks.
    The predicate `wanted(first, last, group_size)` is true if any rank in the range should be selected.

    `band` assigns rows to range buckets and must be non-decreasing in the sort order. Row counts per band determine
    each band's rank range, so only the matching bands are shuffled and sorted, each independently.
    """
    copies = lit(1) if copies is None else copies
    materialized = materialize_if_large(df, "ranked")
    banded = materialized.withColumn(
        "_band", struct(struct(*groups).alias("group"), band.alias("number"))
    )
    group_window = Window.partitionBy("_band.group")
    rank_offset = col("_before")
    band_size = col("_size")
    selected_bands = (
        banded.groupBy("_band")
        .agg(F.sum(copies).alias("_size"))
        .withColumn(
            "_before",
            F.sum(band_size).over(group_window.orderBy("_band.number")) - band_size,
        )
        .withColumn("group_size", F.sum(band_size).over(group_window))
        .filter(wanted(rank_offset + 1, rank_offset + band_size, col("group_size")))
    )
    band_window = (
        Window.partitionBy("_band")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        banded.join(materialize_if_large(selected_bands, "bands"), "_band")
        .withColumn("last_rank", rank_offset + F.sum(copies).over(band_window))
        .withColumn("first_rank", col("last_rank") - copies + 1)
        .filter(wanted(col("first_rank"), col("last_rank"), col("group_size")))
        .select(*df.columns, "first_rank", "last_rank", "group_size")
    )
