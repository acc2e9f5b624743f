"""Change detection for orders that the source resends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, lag, struct

from stratamart.functions.text import concat_matching_labels
from stratamart.operators.latest import get_max_row_per_key
from stratamart.schemas import ORDER, ORDER_FEED
from stratamart.sources.extracts import read_input


def classify_resent_orders(orders: DataFrame) -> DataFrame:
    """Compare each resent order with its most recent record from an earlier run and classify the change.

    `change_kind` is 'resent' if nothing changed, 'delivered' if only the missing delivery time was filled in,
    'withdrawn' if the delivery time became null, and 'corrected' otherwise. The last two alter published figures.
    """
    value_columns = [name for name in ORDER.names if name != "order_id"]
    deduplicated = get_max_row_per_key(
        orders.to(ORDER_FEED).filter("order_id IS NOT NULL"), ["order_id", "run_id"]
    )
    # After deduplication an order has at most one row per run, so every window partition is small.
    previous_record = lag(struct("run_id", *value_columns)).over(
        Window.partitionBy("order_id").orderBy("run_id")
    )
    changed_columns = concat_matching_labels(
        {name: expr(f"{name} IS DISTINCT FROM before.{name}") for name in value_columns}
    )
    change_kind_expr = """
        CASE WHEN changed_columns = '' THEN 'resent'
             WHEN changed_columns = 'delivered_on' AND before.delivered_on IS NULL THEN 'delivered'
             WHEN delivered_on IS NULL AND before.delivered_on IS NOT NULL THEN 'withdrawn'
             ELSE 'corrected'
        END AS change_kind
    """
    return (
        deduplicated.withColumn("before", previous_record)
        .filter("before IS NOT NULL")
        .withColumn("changed_columns", changed_columns)
        .selectExpr(
            "order_id",
            "run_id",
            "before.run_id AS previous_run_id",
            change_kind_expr,
            "changed_columns",
        )
    )


def order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders resent in a later run, distinguishing deliveries from corrections and unchanged resends."""
    return classify_resent_orders(read_input(spark, data_dir, "order_feed"))
