"""Customer marts: per-customer order summaries and retention by monthly signup cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    isnull,
    lag,
    trunc,
)

from stratamart.facts.orders import get_latest_orders
from stratamart.functions.times import date_of
from stratamart.operators.frames import union_all
from stratamart.sources.extracts import read_input, read_inputs


def summarize_customer_orders(orders: DataFrame) -> DataFrame:
    """Compute each customer's order counts, first and last order times, active days, longest gap and top item.

    Orders are pre-aggregated by day and by item, which spreads high-volume customers across tasks.
    """
    customer_orders = orders.filter("customer_id IS NOT NULL")
    previous_active_day = lag("day").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    activity = (
        customer_orders.groupBy(
            "customer_id", date_of("datetime_order_placed").alias("day")
        )
        .agg(
            count("*").alias("orders"),
            count_if(isnull("delivered_on")).alias("undelivered"),
            F.min("datetime_order_placed").alias("first"),
            F.max("datetime_order_placed").alias("last"),
        )
        .withColumn("pause", datediff("day", previous_active_day))
        .groupBy("customer_id")
        .agg(
            F.sum("orders").alias("num_orders"),
            F.sum("undelivered").alias("undelivered_count"),
            F.min("first").alias("first_placed"),
            F.max("last").alias("last_placed"),
            count("day").alias("active_days"),
            F.max("pause").alias("longest_pause_days"),
        )
    )
    top_items = (
        customer_orders.filter("item_id IS NOT NULL")
        .groupBy("customer_id", "item_id")
        .count()
        .groupBy("customer_id")
        .agg(expr("min(struct(-count, item_id)).item_id AS top_item_id"))
    )
    return activity.join(top_items, "customer_id", "left")


def compute_cohort_activity(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the count and share of customers who ordered, by signup month and calendar months since signup."""
    cohorts = (
        customers.filter("id IS NOT NULL AND datetime_created IS NOT NULL")
        .groupBy(col("id").alias("customer_id"))
        .agg(trunc(F.min(date_of("datetime_created")), "month").alias("cohort_month"))
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    activity = orders.select(
        "customer_id",
        trunc(date_of("datetime_order_placed"), "month").alias("active_month"),
    )
    months_since = "12 * (year(active_month) - year(cohort_month)) + month(active_month) - month(cohort_month)"
    return (
        activity.dropna()
        .distinct()
        .join(cohorts, "customer_id")
        .filter("active_month >= cohort_month")
        .groupBy("cohort_month", expr(months_since).alias("months_since"))
        .agg(count("*").alias("active_count"))
        .join(cohort_sizes, "cohort_month")
        .select("cohort_month", "months_since", "cohort_size", "active_count")
        .withColumn("active_share", expr("active_count / cohort_size"))
    )


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deduplicated orders per customer: counts, first and last order times, longest gap and top item."""
    return summarize_customer_orders(
        get_latest_orders(read_input(spark, data_dir, "order_feed"))
    )


def signup_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure retention as the share of each monthly signup cohort that orders in each month since signup."""
    customers = union_all(
        read_inputs(spark, data_dir, "customer_feed", "stored_dim_customer")
    )
    return compute_cohort_activity(
        customers,
        union_all(read_inputs(spark, data_dir, "order_feed", "stored_fct_orders")),
    )
