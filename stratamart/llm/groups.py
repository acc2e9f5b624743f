"""Aggregates, samples and running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)


def aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return the row count (`members`) and aggregates per key, safe to join back to a skewed input.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. The key is
    therefore wrapped in an expression, which forces Spark to shuffle the aggregates again.
    """
    aggregated = df.groupBy(key).agg(count("*").alias("members"), *aggregates)
    return aggregated.withColumn(key, when(col("members") > 0, col(key)))


def sample_by_hash(df: DataFrame, sample_size: int) -> DataFrame:
    """Return a deterministic sample of up to `sample_size` rows with the smallest `draw`, a 64-bit hash column.

    A prefilter keeps only about twice that many rows, which reduces the input to each task's top-k.
    """
    row_count = max(df.count(), 1)
    max_hash = (2**64 - 1) * min(2 * sample_size + 100, row_count) // row_count - 2**63
    return df.filter(col("draw") <= max_hash).orderBy("draw").limit(sample_size)


def with_preceding_total(
    df: DataFrame,
    output_col: str,
    weight: Column,
    keys: Sequence[str],
    hash_cols: Sequence[str],
    rank: Sequence[str] = (),
) -> DataFrame:
    """Add the running total of `weight` per key, excluding the current row. Key and rank columns must not be null.

    Rows are ordered by the `rank` columns, then by a hash of `hash_cols`. Each shuffle partition gets one hash range,
    so even large groups are distributed evenly. The partition boundaries don't affect the result.
    """
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_hash = shiftrightunsigned(xxhash64(*hash_cols, lit(output_col)), 32)
    bucketed = df.drop(output_col).withColumn(
        "_cell", shiftright(row_hash * num_buckets, 32).cast("int")
    )
    bucket_keys = [*keys, *rank, "_cell"]

    def sum_preceding(
        value: Column, partition_cols: Sequence[str], *order_cols: Column | str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value).over(window), lit(0))

    bucket_totals = bucketed.groupBy(*bucket_keys).agg(F.sum(weight).alias(output_col))
    bucket_totals = bucket_totals.withColumn(
        output_col, sum_preceding(col(output_col), keys, *rank, "_cell")
    )
    running_total = col(output_col) + sum_preceding(
        weight, bucket_keys, row_hash, *hash_cols
    )
    # Hash partitioning would give some partitions several buckets of a large group, and a third of them none.
    bucketed, bucket_totals = (
        side.repartitionById(num_buckets, "_cell") for side in (bucketed, bucket_totals)
    )
    return (
        bucketed.join(bucket_totals, bucket_keys)
        .withColumn(output_col, running_total)
        .drop("_cell")
    )
