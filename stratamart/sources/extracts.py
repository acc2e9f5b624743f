"""Readers that load input tables from a data directory and conform them to their declared schemas."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stratamart import schemas
from stratamart.functions.times import utc_now
from stratamart.operators.frames import (
    collect_control_rows,
    conform_to_schema,
    run_in_parallel,
    union_all,
)
from stratamart.schemas import BOOLEAN, LONG, TEXT, TIME, schema

# Run ids are formatted start times, so lexicographic order matches chronological order.
RUN_ID_FORMAT = "%Y-%m-%d-%H-%M"

INPUTS = {
    "customer_feed": schemas.CUSTOMER_FEED,
    "order_feed": schemas.ORDER_FEED,
    "order_messages": schemas.ORDER_MESSAGE,
    "stored_dim_customer": schemas.DIM_CUSTOMER,
    "stored_fct_orders": schemas.FCT_ORDERS,
    "etl_runs": schema(run_id=TEXT, started_at=TIME, is_pending=BOOLEAN),
    "quality_rules": schema(
        rule_id=LONG, suite=TEXT, rule_kind=TEXT, checked_column=TEXT
    ),
    "state_codes": schema(state_id=TEXT, state_name=TEXT, region_name=TEXT),
    "erasure_requests": schema(request_id=LONG, customer_id=LONG, requested_at=TIME),
    # Tables from the trade system, a second source of orders.
    "customer": schema(c_custkey=LONG, c_name=TEXT, c_nationkey=LONG),
    "nation": schema(n_nationkey=LONG, n_name=TEXT),
    "orders": schema(o_orderkey=LONG, o_custkey=LONG, o_orderdate=TIME),
    "lineitem": schema(l_orderkey=LONG, l_shipdate=TIME),
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or folder) and conform it to its declared schema."""
    return conform_to_schema(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), INPUTS[name]
    )


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read input tables and return them in the given order. File listing and schema inference run in parallel."""
    return run_in_parallel(
        spark, [partial(read_input, spark, data_dir, name) for name in table_names]
    )


def read_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the customer and order extracts from `data_dir`."""
    return read_inputs(spark, data_dir, "customer_feed", "order_feed")


def collect_run_ids(*dfs: DataFrame) -> list[str]:
    """Collect the distinct run ids across all given DataFrames, in ascending order."""
    run_ids_df = union_all(df.select("run_id") for df in dfs).distinct()
    return sorted(row.run_id for row in collect_control_rows(run_ids_df))


def make_run_id(started_at: datetime | None = None) -> str:
    """Build a run id from a UTC start time, which defaults to now."""
    return (started_at or utc_now()).strftime(RUN_ID_FORMAT)
