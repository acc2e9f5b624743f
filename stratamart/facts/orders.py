"""The order feed prepared for reporting: deduplicated by order id and enriched with the customer's state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratamart.dimension.versions import get_extracted_states
from stratamart.operators.latest import get_max_row_per_key
from stratamart.operators.skew import lookup
from stratamart.schemas import ORDER
from stratamart.sources.extracts import read_feeds


def get_latest_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Return each order's record from its latest run, with the given columns (all by default).

    Ties within a run go to the greatest row, so columns after the last requested one cannot affect the result and are
    pruned. Rows with a null order id cannot be deduplicated and are dropped.
    """
    columns = columns or (*ORDER.names, "run_id")
    required_columns = ORDER.names[
        : max(ORDER.names.index(name) for name in columns if name != "run_id") + 1
    ]
    valid_orders = orders.filter("order_id IS NOT NULL").select(
        *required_columns, "run_id"
    )
    return get_max_row_per_key(valid_orders, ["order_id"], by=["run_id"]).select(
        *columns
    )


def get_orders_with_state(
    orders: DataFrame, customers: DataFrame, *columns: str
) -> DataFrame:
    """Return `customer_id` and `columns` from `get_latest_orders`, plus the latest extracted `state_id` or null."""
    latest = get_latest_orders(orders, "customer_id", *columns)
    return lookup(
        latest, get_extracted_states(customers), ["customer_id"], skewed_like=orders
    )


def read_orders_with_state(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the feeds in `data_dir` and apply `get_orders_with_state`."""
    customers, orders = read_feeds(spark, data_dir)
    return get_orders_with_state(orders, customers, *columns)
