"""Approximate distinct buyer counts over any date range, using one HyperLogLog sketch per state and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import BinaryType

from stratamart.dimension.versions import get_extracted_states
from stratamart.functions.times import date_of
from stratamart.operators.skew import lookup
from stratamart.schemas import DATE, TEXT, schema
from stratamart.sources.extracts import read_inputs
from stratamart.storage.warehouse import Snapshotted, Warehouse

BUYER_SKETCHES = Snapshotted(
    "buyer_sketches", schema(state_id=TEXT, deliver_date=DATE, buyers=BinaryType())
)

# 2^13 registers: at most 8 KB per sketch, and a standard error of about 1.1%.
LOG2_REGISTERS = 13


def build_daily_sketches(orders: DataFrame, customer_states: DataFrame) -> DataFrame:
    """Build an HLL sketch of the customers with a delivery, per state and day."""
    deliveries = orders.select(
        "customer_id", date_of("delivered_on").alias("deliver_date")
    ).dropna()
    return (
        lookup(deliveries, customer_states, ["customer_id"])
        .groupBy("state_id", "deliver_date")
        .agg(hll_sketch_agg("customer_id", LOG2_REGISTERS).alias("buyers"))
    )


def estimate_rolling_buyers(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Estimate distinct buyers for each state and day with a sketch, both daily and over a trailing `days` window."""
    daily_buyers = when(col("age") == 0, hll_sketch_estimate("buyers"))
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy("state_id", date_add("deliver_date", "age").alias("deliver_date"))
        .agg(
            F.max(daily_buyers).alias("buyers_day"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias(f"buyers_{days}d"),
        )
        .filter("buyers_day IS NOT NULL")
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and 28-day distinct buyers per state from stored daily sketches, without rescanning orders."""
    orders, customers = read_inputs(spark, data_dir, "order_feed", "customer_feed")
    table = Warehouse.scratch(spark).table(BUYER_SKETCHES)
    return estimate_rolling_buyers(
        table.write(build_daily_sketches(orders, get_extracted_states(customers)))
    )
