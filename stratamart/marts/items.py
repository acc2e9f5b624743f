"""Top items per state and market basket analysis. Item names are compared ignoring case and surrounding whitespace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_distinct, desc, expr, row_number

from stratamart.dimension.versions import get_states_by_surrogate_key
from stratamart.functions.text import normalize_text
from stratamart.operators.pairs import find_frequent_pairs
from stratamart.operators.skew import lookup
from stratamart.sources.extracts import read_input, read_inputs
from stratamart.storage.scratch import materialize


def rank_top_items(facts: DataFrame, dimension: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each state's `top_n` item names by distinct order count, using the customer's state at load time."""
    items = facts.select(
        "order_id", "customer_sur_id", normalize_text("item_name").alias("item_name")
    )
    state_items = lookup(
        items.dropna(subset=["order_id", "item_name"]),
        get_states_by_surrogate_key(dimension),
        ["customer_sur_id"],
    )
    # Filtering on row_number lets Spark keep only each task's top rows per state before the shuffle.
    rank = row_number().over(
        Window.partitionBy("state_id").orderBy(desc("num_orders"), "item_name")
    )
    return (
        state_items.groupBy("state_id", "item_name")
        .agg(count_distinct("order_id").alias("num_orders"))
        .select("state_id", rank.alias("item_rank"), "item_name", "num_orders")
        .filter(col("item_rank") <= top_n)
    )


def compute_item_affinities(orders: DataFrame, min_customers: int = 5) -> DataFrame:
    """Find item name pairs ordered by at least `min_customers` customers; `lift` is observed over expected count."""
    basket_items = orders.select(
        col("customer_id").alias("basket"), normalize_text("item_name").alias("item")
    ).dropna()
    baskets = materialize(basket_items.distinct(), "baskets")
    num_customers = baskets.agg(count_distinct("basket")).scalar()
    pairs = find_frequent_pairs(baskets, min_customers)
    return pairs.withColumn(
        "lift",
        expr("double(both_count)") * num_customers / expr("double(a_count) * b_count"),
    )


def top_items_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's five best-selling items, using the customer's state when the order was loaded."""
    return rank_top_items(
        *read_inputs(spark, data_dir, "stored_fct_orders", "stored_dim_customer")
    )


def item_pairs_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item pairs ordered by at least five customers in the feed, with support and lift."""
    return compute_item_affinities(read_input(spark, data_dir, "order_feed"))
