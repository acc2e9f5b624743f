"""Lead time from order placement to delivery, in whole seconds. Orders delivered before placement are excluded."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
)

from stratamart.facts.orders import read_orders_with_state
from stratamart.functions.times import seconds_between, week_of
from stratamart.operators.ranking import select_ranks
from stratamart.operators.skew import merge_group
from stratamart.sources.extracts import read_input

EXACT_PERCENTILES = {
    "p50_seconds": 50,
    "p90_seconds": 90,
    "p99_seconds": 99,
    "max_seconds": 100,
}
ESTIMATED_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}

# KLL sketches of this size have a normalized rank error below 0.15% with 99% confidence.
SKETCH_SIZE = 2048


def compute_exact_percentiles(orders: DataFrame) -> DataFrame:
    """Compute nearest-rank lead time percentiles per `state_id` and delivery week.

    Orders are pre-aggregated by lead time, and only the hourly buckets that contain a percentile are sorted, so no
    single task holds all orders for a state and week.
    """
    group_keys = ["state_id", "week_start"]
    lead_times = _with_lead_time(orders).withColumn(
        "week_start", week_of("delivered_on")
    )
    histogram = lead_times.groupBy(*group_keys, "seconds").count()

    def has_percentile(
        first_rank: Column, last_rank: Column, group_size: Column
    ) -> Column:
        return reduce(
            or_,
            (
                _contains_percentile_rank(percent, first_rank, last_rank, group_size)
                for percent in EXACT_PERCENTILES.values()
            ),
        )

    hour_bucket = expr("seconds div 3600")
    ranked = select_ranks(
        histogram,
        group_keys,
        ["seconds"],
        hour_bucket,
        has_percentile,
        copies=col("count"),
    )
    rank_columns = col("first_rank"), col("last_rank"), col("group_size")
    percentiles = [
        F.max(
            when(_contains_percentile_rank(percent, *rank_columns), col("seconds"))
        ).alias(name)
        for name, percent in EXACT_PERCENTILES.items()
    ]
    return ranked.groupBy(*group_keys).agg(
        F.max("group_size").alias("num_orders"), *percentiles
    )


def estimate_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate median and tail lead times per `item_name` in a single pass, using mergeable KLL sketches."""
    merged_sketch = kll_merge_agg_bigint("sketch", SKETCH_SIZE)
    quantiles = kll_sketch_get_quantile_bigint(
        merged_sketch, lit(list(ESTIMATED_QUANTILES.values()))
    )
    estimates = [
        col("estimates")[index].alias(name)
        for index, name in enumerate(ESTIMATED_QUANTILES)
    ]
    return (
        _with_lead_time(orders)
        .select("item_name", "seconds", merge_group().alias("merge_group"))
        .groupBy("item_name", "merge_group")
        .agg(
            count("*").alias("row_count"),
            kll_sketch_agg_bigint("seconds", SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("item_name")
        .agg(F.sum("row_count").alias("row_count"), quantiles.alias("estimates"))
        .select("item_name", "row_count", *estimates)
    )


def _with_lead_time(orders: DataFrame) -> DataFrame:
    deliveries = orders.filter("delivered_on >= datetime_order_placed")
    return deliveries.withColumn(
        "seconds", seconds_between("datetime_order_placed", "delivered_on")
    )


def _contains_percentile_rank(
    percent: int, first_rank: Column, last_rank: Column, group_size: Column
) -> Column:
    """Check whether the inclusive rank range contains ceil(percent * group_size / 100), using integer arithmetic."""
    return (group_size * percent).between(first_rank * 100 - 99, last_rank * 100)


def delivery_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact lead time percentiles per state and week over deduplicated orders."""
    return compute_exact_percentiles(
        read_orders_with_state(spark, data_dir, "datetime_order_placed", "delivered_on")
    )


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail lead times per item name in a single pass, to identify items with slow delivery."""
    return estimate_quantiles(read_input(spark, data_dir, "order_feed"))
