"""Helpers for building, closing and selecting SCD Type 2 customer versions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from stratamart.functions.keys import build_surrogate_key
from stratamart.functions.times import timestamp_literal
from stratamart.operators.frames import union_all
from stratamart.operators.latest import get_max_row_per_key
from stratamart.schemas import CUSTOMER_FEED, DIM_CUSTOMER, schema

# Sentinel `valid_to` for a version that has no successor yet.
OPEN_END_TIMESTAMP = datetime(2099, 1, 1, 12)

# Tracked attributes: a change in any of these columns warrants a new version.
ATTRIBUTES = ("first_name", "last_name", "state_id")


def open_versions(dimension: DataFrame) -> DataFrame:
    """Return the open (current) versions. A valid dimension has one per customer."""
    return dimension.filter("is_current")


def as_open_versions(customers: DataFrame, *carried: str) -> DataFrame:
    """Convert extracted rows to open versions effective from their update time, passing `carried` columns through."""
    return customers.withColumns(
        {
            "customer_sur_id": build_surrogate_key("id", "datetime_updated"),
            "is_current": lit(True),
            "valid_from": col("datetime_updated"),
            "valid_to": timestamp_literal(OPEN_END_TIMESTAMP),
        }
    ).to(
        schema(
            DIM_CUSTOMER, **{name: customers.schema[name].dataType for name in carried}
        )
    )


def close_versions_where(versions: DataFrame, condition: Column) -> DataFrame:
    """Close the versions that meet `condition` using their `successor` struct column, then drop that column.

    A closed version ends at its successor's update time and inherits the successor's update time and run id.
    """
    end_time = col("successor.datetime_updated")
    closed_values = {
        "is_current": lit(False),
        "valid_to": coalesce(end_time, "valid_to"),
        "datetime_updated": end_time,
        "run_id": col("successor.run_id"),
    }
    updates = {
        name: when(condition, value).otherwise(col(name))
        for name, value in closed_values.items()
    }
    return versions.withColumns(updates).drop("successor")


def filter_versionable_customers(customers: DataFrame) -> DataFrame:
    """Keep the extracted rows that have both an id and an update time, as required for versioning."""
    return customers.to(CUSTOMER_FEED).filter(
        "id IS NOT NULL AND datetime_updated IS NOT NULL"
    )


def get_latest_customers(customers: DataFrame) -> DataFrame:
    """Return each customer's most recently updated row, breaking ties by the latest run."""
    return get_max_row_per_key(
        filter_versionable_customers(customers),
        ["id"],
        by=["datetime_updated", "run_id"],
    )


def union_versions(
    dimension: DataFrame, customers: DataFrame, *carried: str
) -> DataFrame:
    """Union stored and extracted rows, dropping those with a null id or `valid_from`.

    `from_feed` flags the extracted rows. Only stored rows populate `stored_key` and the `carried` columns.
    """
    columns = ["id", *ATTRIBUTES, "datetime_created", "run_id"]
    stored = dimension.selectExpr(
        *columns,
        "valid_from",
        "false AS from_feed",
        "customer_sur_id AS stored_key",
        *carried,
    )
    extracted = customers.selectExpr(
        *columns, "datetime_updated AS valid_from", "true AS from_feed"
    )
    return union_all([stored, extracted]).filter(
        "id IS NOT NULL AND valid_from IS NOT NULL"
    )


def get_extracted_states(customers: DataFrame) -> DataFrame:
    """Return `customer_id` and `state_id` from each customer's most recently updated extract row."""
    return _get_latest_state(customers, "datetime_updated")


def get_current_states(dimension: DataFrame) -> DataFrame:
    """Return `customer_id` and `state_id` from each customer's latest open version."""
    return _get_latest_state(open_versions(dimension), "valid_from")


def get_states_by_surrogate_key(dimension: DataFrame) -> DataFrame:
    """Return one `state_id` per `customer_sur_id`, open or closed, taking the maximum if duplicate keys conflict."""
    keyed_versions = dimension.filter("customer_sur_id IS NOT NULL")
    return keyed_versions.groupBy("customer_sur_id").agg(
        F.max("state_id").alias("state_id")
    )


def _get_latest_state(df: DataFrame, time_column: str) -> DataFrame:
    customer_states = df.filter("id IS NOT NULL").selectExpr(
        "id AS customer_id", time_column, "state_id"
    )
    return get_max_row_per_key(customer_states, ["customer_id"]).drop(time_column)
