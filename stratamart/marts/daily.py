"""Daily time series per state. Orders are pre-aggregated by day, so windows run over days, not individual orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    sort_array,
    struct,
    to_date,
    unix_date,
    when,
)

from stratamart.facts.orders import read_orders_with_state
from stratamart.marts.sales import count_by_day_and_state
from stratamart.operators.frames import collect_control_rows
from stratamart.sources.extracts import read_input

# The first date with three full weeks of delivery history in the feed.
ANOMALY_START_DATE = date(2024, 2, 19)


def zero_fill_states(sales: DataFrame, states: DataFrame) -> DataFrame:
    """Return one row per valid state for each date in `sales`, filling missing `num_orders` with 0."""
    state_ids = [
        row.state_id for row in collect_control_rows(states.select("state_id"))
    ]
    # Collect each day's counts into one map, with at most one entry per state.
    map_entry = when(col("state_id").isin(state_ids), struct("state_id", "num_orders"))
    return (
        sales.filter("deliver_date IS NOT NULL")
        .groupBy("deliver_date")
        .agg(map_from_entries(collect_list(map_entry)).alias("counts"))
        .withColumn("state_id", explode(lit(state_ids).cast("array<string>")))
        .selectExpr(
            "state_id",
            "deliver_date",
            "coalesce(try_element_at(counts, state_id), 0) AS num_orders",
        )
    )


def add_rolling_metrics(daily_sales: DataFrame) -> DataFrame:
    """Add the 7-day rolling sum, 7-day lag and running total of orders per state."""
    return daily_sales.withColumns(
        {
            "orders_7d": _sum_orders_between(-6, 0),
            "orders_week_before": _sum_orders_between(-7, -7),
            "running_total": _sum_orders_between(Window.unboundedPreceding, 0),
        }
    )


def detect_volume_anomalies(daily_sales: DataFrame, start_date: date) -> DataFrame:
    """Detect spikes and drops from `start_date` onward, relative to the same-weekday median of the prior three weeks.

    The deviation must exceed all of: 3 orders, half the baseline, and three Poisson standard deviations.
    """
    same_weekday_counts = array(
        *(_sum_orders_between(-lag_days, -lag_days) for lag_days in (7, 14, 21))
    )
    return (
        daily_sales.withColumn("baseline", sort_array(same_weekday_counts)[1])
        .filter(col("deliver_date") >= start_date)
        .filter(
            "abs(num_orders - baseline) > greatest(3, baseline / 2, 3 * sqrt(baseline))"
        )
        .withColumn("direction", expr("if(num_orders > baseline, 'spike', 'drop')"))
    )


def compute_order_backlog(orders: DataFrame) -> DataFrame:
    """Count orders placed, delivered and still open at end of day, for each state and day with activity.

    Orders with no placement time, or delivered before they were placed, are excluded.
    """
    valid_orders = orders.filter(
        "datetime_order_placed <= coalesce(delivered_on, datetime_order_placed)"
    )
    cumulative_window = Window.partitionBy("state_id").orderBy("activity_date")
    events_expr = "stack(2, datetime_order_placed, 1, 0, delivered_on, 0, 1) AS (at, placed, done)"
    return (
        valid_orders.selectExpr("state_id", events_expr)
        .filter("at IS NOT NULL")
        .groupBy("state_id", to_date("at").alias("activity_date"))
        .agg(
            F.sum("placed").alias("placed_count"),
            F.sum("done").alias("delivered_count"),
        )
        .withColumn(
            "open_count",
            F.sum(expr("placed_count - delivered_count")).over(cumulative_window),
        )
    )


def _sum_orders_between(start_offset: int, end_offset: int) -> Column:
    """Sum the state's orders over an inclusive range of calendar-day offsets from the current row's date."""
    window = (
        Window.partitionBy("state_id")
        .orderBy(unix_date("deliver_date"))
        .rangeBetween(start_offset, end_offset)
    )
    return coalesce(F.sum("num_orders").over(window), lit(0))


def _read_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = count_by_day_and_state(
        read_orders_with_state(spark, data_dir, "delivered_on")
    )
    return zero_fill_states(sales, read_input(spark, data_dir, "state_codes"))


def mart_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled deliveries per state and day, with 7-day rolling sums, 7-day lags and running totals."""
    return add_rolling_metrics(_read_daily_sales(spark, data_dir))


def mart_volume_anomalies(
    spark: SparkSession, data_dir: str, start_date: date = ANOMALY_START_DATE
) -> DataFrame:
    """Return the days on which a state's deliveries spiked or dropped relative to the same weekday in prior weeks."""
    return detect_volume_anomalies(_read_daily_sales(spark, data_dir), start_date)


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily backlog of placed but undelivered orders per state."""
    return compute_order_backlog(
        read_orders_with_state(spark, data_dir, "datetime_order_placed", "delivered_on")
    )
