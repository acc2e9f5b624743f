"""Forecasting deliveries per state and day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    dayofweek,
    expr,
    floor,
    greatest,
    lit,
    nullifzero,
    percentile,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
)

from stratamart.facts.orders import read_orders_with_state
from stratamart.marts.daily import zero_fill_states
from stratamart.marts.sales import count_by_day_and_state
from stratamart.operators.frames import union_all
from stratamart.sources.extracts import read_input

FORECAST_START_DATE = date(2024, 3, 18)


def forecast(
    sales: DataFrame,
    states: DataFrame,
    first_day: date,
    horizon_days: int = 14,
    history_weeks: int = 7,
) -> DataFrame:
    """Return `predicted_orders` per state for `horizon_days` from `first_day`, alongside `actual_orders` from `sales`.

    Most states have too few orders to model individually, so the forecast is top-down: the overall weekly total is
    extrapolated linearly, then allocated by state and weekday. Each weekday's share is its median across weeks, which
    is robust to one-off promotions. Only the `history_weeks` before `first_day` are used for training.
    """
    day_offsets = sales.sparkSession.range(
        -7 * history_weeks, horizon_days, numPartitions=1
    )
    date_spine = day_offsets.select(
        date_add(lit(first_day), col("id").cast("int")).alias("deliver_date")
    )
    day_offset = datediff("deliver_date", lit(first_day))
    grid = zero_fill_states(
        union_all(
            [
                sales.filter(day_offset.between(-7 * history_weeks, horizon_days - 1)),
                date_spine,
            ]
        ),
        states,
    )

    # The grid has one row per state and day, so window partitions are small. The fit ignores weeks without orders.
    state_window = Window.partitionBy("state_id")
    totals = (
        grid.withColumns(
            {
                "week": floor(day_offset / 7),
                "learned": when(day_offset < 0, col("num_orders")),
            }
        )
        .withColumn(
            "week_total", nullifzero(F.sum("learned").over(Window.partitionBy("week")))
        )
        .withColumn(
            "day_total",
            F.sum("learned").over(Window.partitionBy("week", "deliver_date")),
        )
    )
    state_share = try_divide(
        F.sum("learned").over(state_window), F.sum("day_total").over(state_window)
    )
    weekday_window = Window.partitionBy("state_id", dayofweek("deliver_date"))
    weekday_share = percentile(expr("day_total / week_total"), 0.5).over(weekday_window)
    intercept, slope = (
        regr_fn("week_total", "week").over(state_window)
        for regr_fn in (regr_intercept, regr_slope)
    )
    week_total = coalesce(
        intercept + slope * col("week"), avg("week_total").over(state_window)
    )
    prediction = F.round(
        greatest(week_total * weekday_share * state_share, lit(0.0)), 6
    )
    return totals.select(
        "state_id",
        "deliver_date",
        col("num_orders").alias("actual_orders"),
        prediction.alias("predicted_orders"),
    ).filter(day_offset >= 0)


def daily_orders_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_START_DATE
) -> DataFrame:
    """Forecast two weeks of deliveries per state from the preceding weeks, and include actuals for comparison."""
    sales = count_by_day_and_state(
        read_orders_with_state(spark, data_dir, "delivered_on")
    )
    return forecast(sales, read_input(spark, data_dir, "state_codes"), first_day)
