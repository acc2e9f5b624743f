"""The sales mart: order counts per delivery date and state. Null dates and states form their own groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from stratamart.dimension.versions import (
    open_versions,
    get_current_states,
    get_states_by_surrogate_key,
)
from stratamart.functions.times import date_of, timestamp_literal, utc_now
from stratamart.operators.skew import lookup
from stratamart.sources.extracts import read_inputs
from stratamart.storage.warehouse import SALES_MART, Warehouse

MART_GRAIN = ("deliver_date", "state_id")


def count_by_day_and_state(
    orders: DataFrame, per: Sequence[str] = (), weight: Column | None = None
) -> DataFrame:
    """Compute `num_orders` by delivery date, state and the `per` columns. `orders` must already have a `state_id`."""
    num_orders = count("*") if weight is None else F.sum(weight)
    dated_orders = orders.withColumn("deliver_date", date_of("delivered_on"))
    return dated_orders.groupBy(*per, *MART_GRAIN).agg(num_orders.alias("num_orders"))


def count_by_customer_state(orders: DataFrame, states: DataFrame) -> DataFrame:
    """Count each order once, under the `state_id` looked up from `states` by `customer_id`."""
    return count_by_day_and_state(
        lookup(orders.select("customer_id", "delivered_on"), states, ["customer_id"])
    )


def count_by_version_state(
    facts: DataFrame, dimension: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Count each run's facts under the state of every open dimension version that matches their surrogate key.

    Unmatched facts count once under a null state. `within` lists additional join keys.
    """
    return _count_per_open_version(facts, dimension, [*within, "customer_sur_id"])


def compute_restatement(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compare order counts per day and state when attributed to the customer's load-time versus current state."""
    loaded_states = get_states_by_surrogate_key(dimension).withColumnRenamed(
        "state_id", "loaded_state"
    )
    current_states = get_current_states(dimension).withColumnRenamed(
        "state_id", "present_state"
    )
    dated_facts = facts.select(
        "customer_sur_id", "customer_id", date_of("delivered_on").alias("deliver_date")
    )
    joined = lookup(
        lookup(dated_facts, loaded_states, ["customer_sur_id"]),
        current_states,
        ["customer_id"],
        skewed_like=facts,
    )
    return (
        joined.selectExpr(
            "deliver_date",
            "stack(2, loaded_state, 1, 0, present_state, 0, 1) AS (state_id, loaded, now)",
        )
        .groupBy(*MART_GRAIN)
        .agg(
            F.sum("loaded").alias("orders_as_loaded"),
            F.sum("now").alias("orders_as_now"),
        )
        .withColumn("difference", expr("orders_as_now - orders_as_loaded"))
    )


def _count_per_open_version(
    orders: DataFrame, dimension: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Count orders, collapsing open versions with the same key and state to one weighted row to avoid join fan-out."""
    versions = (
        open_versions(dimension)
        .groupBy(*join_keys, "state_id")
        .agg(count("*").alias("copies"))
    )
    projected = orders.select(*dict.fromkeys(["run_id", "delivered_on", *join_keys]))
    return count_by_day_and_state(
        lookup(projected, versions, join_keys), ["run_id"], expr("coalesce(copies, 1)")
    )


def latest_run_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one mart partition per run and return the analyst-facing view, which exposes only the latest run."""
    orders, dimension = read_inputs(
        spark, data_dir, "order_feed", "stored_dim_customer"
    )
    sales = _count_per_open_version(
        orders, dimension.withColumnRenamed("id", "customer_id"), ["customer_id"]
    )
    warehouse = Warehouse.scratch(spark, in_catalog=True)
    warehouse.table(SALES_MART).write(
        sales.withColumn("etl_inserted", timestamp_literal(utc_now()))
    )
    return warehouse.create_view()


def mart_state_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the stored facts' daily counts would change if attributed to each customer's current state."""
    return compute_restatement(
        *read_inputs(spark, data_dir, "stored_fct_orders", "stored_dim_customer")
    )
