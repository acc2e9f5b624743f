"""Order and buyer rollups, from the state-week grain up to the grand total."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from stratamart.dimension.versions import get_extracted_states
from stratamart.facts.orders import get_latest_orders
from stratamart.functions.times import week_of
from stratamart.sources.extracts import read_inputs

UNKNOWN = "unknown"

_GRAIN = """
    CASE WHEN region_name IS NULL THEN 'total'
         ELSE concat(if(state_id IS NULL, 'region', 'state'), if(week_start IS NULL, '', '_week'))
    END AS grain
"""


def rollup_deliveries(
    orders: DataFrame, customer_states: DataFrame, states: DataFrame
) -> DataFrame:
    """Count delivered orders and exact distinct buyers per state and region, weekly and all-time, plus a grand total.

    Each customer belongs to one state, so buyer counts are additive across states. After pre-aggregating to one row
    per customer and week, and one per customer, every grain needs only sums rather than distinct counts.
    """
    customer_totals = (
        orders.filter("delivered_on IS NOT NULL")
        .select("customer_id", week_of("delivered_on").alias("week_start"))
        .groupingSets(
            [["customer_id", "week_start"], ["customer_id"]],
            "customer_id",
            "week_start",
        )
        .agg(count("*").alias("num_orders"))
    )
    state_totals = (
        customer_totals.join(customer_states, "customer_id", "left")
        .groupBy("state_id", "week_start")
        .agg(
            F.sum("num_orders").alias("num_orders"),
            count("customer_id").alias("buyer_count"),
        )
        .join(states, "state_id", "left")
        .withColumn("state_id", when(isnotnull("region_name"), col("state_id")))
        .fillna(UNKNOWN, ["state_id", "region_name"])
    )
    grouping_sets = [
        ["week_start", "region_name", "state_id"],
        ["week_start", "region_name"],
        ["week_start"],
    ]
    return (
        state_totals.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.sum("num_orders").alias("num_orders"),
            F.sum("buyer_count").alias("buyer_count"),
        )
        .filter("region_name IS NOT NULL OR week_start IS NULL")
        .selectExpr(
            _GRAIN, "region_name", "state_id", "week_start", "num_orders", "buyer_count"
        )
    )


def mart_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up delivered orders and distinct buyers from state and week to region and grand total.

    Customers without a valid state are grouped under 'unknown'.
    """
    orders, customers, states = read_inputs(
        spark, data_dir, "order_feed", "customer_feed", "state_codes"
    )
    latest_orders = get_latest_orders(orders, "customer_id", "delivered_on")
    return rollup_deliveries(latest_orders, get_extracted_states(customers), states)
