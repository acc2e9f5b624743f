"""Delivery survival curves: the share of orders delivered within a given number of days.

Percentiles over delivered orders underestimate lead times, because the slowest orders have not arrived yet. The
Kaplan-Meier estimator treats undelivered orders as right-censored, counting them for their observed waiting time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, datediff, desc, expr, lit, product

from stratamart.facts.orders import get_orders_with_state
from stratamart.functions.times import date_of
from stratamart.marts.regions import UNKNOWN
from stratamart.sources.extracts import read_inputs


def compute_delivery_curves(
    orders: DataFrame, states: DataFrame, runs: DataFrame
) -> DataFrame:
    """Compute the orders still waiting, the orders delivered that day and the cumulative delivered share, by region
    and calendar days since placement.

    Undelivered orders are censored at the start of the latest run in `runs`. Orders with no placement time, or
    delivered before they were placed, are excluded.
    """
    observation_end = coalesce("delivered_on", runs.agg(F.max("started_at")).scalar())
    state_counts = (
        orders.withColumn("seen_until", observation_end)
        .filter("datetime_order_placed <= seen_until")
        .groupBy(
            "state_id",
            datediff(date_of("seen_until"), date_of("datetime_order_placed")).alias(
                "days_waited"
            ),
        )
        .agg(count("*").alias("orders"), count("delivered_on").alias("delivered"))
    )
    region_counts = (
        state_counts.join(states, "state_id", "left")
        .groupBy(
            coalesce("region_name", lit(UNKNOWN)).alias("region_name"), "days_waited"
        )
        .agg(
            F.sum("orders").alias("orders"), F.sum("delivered").alias("delivered_count")
        )
    )
    # Each region has one row per `days_waited` value, so the window partitions are small.
    window = Window.partitionBy("region_name")
    undelivered_share = product(expr("1 - delivered_count / waiting_count")).over(
        window.orderBy("days_waited")
    )
    return (
        region_counts.withColumn(
            "waiting_count", F.sum("orders").over(window.orderBy(desc("days_waited")))
        )
        .withColumn("delivered_share", 1 - undelivered_share)
        .select(
            "region_name",
            "days_waited",
            "waiting_count",
            "delivered_count",
            "delivered_share",
        )
    )


def delivery_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's cumulative delivered share by days since placement, accounting for undelivered orders."""
    input_names = ("order_feed", "customer_feed", "state_codes", "etl_runs")
    orders, customers, states, runs = read_inputs(spark, data_dir, *input_names)
    return compute_delivery_curves(
        get_orders_with_state(
            orders, customers, "delivered_on", "datetime_order_placed"
        ),
        states,
        runs,
    )
