"""Helpers for building DataFrames and running actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any, TypeVar

import pyarrow
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, TimestampType

from stratamart.functions.times import as_utc

T = TypeVar("T")

# Control data such as run IDs and rules grows with time or configuration, not with data volume.
MAX_CONTROL_ROWS = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match `target_schema`, converting timezone-aware timestamps to UTC.

    Raises an error if a column is missing or would need parsing, such as a string where a timestamp is expected.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    missing = [name for name in target_schema.names if name not in actual_types]
    if missing:
        raise ValueError(f"The dataset lacks the declared columns {', '.join(missing)}")
    utc_cols = {
        name: as_utc(col(name))
        for name in target_schema.names
        if actual_types[name] == TimestampType()
    }
    return (df.withColumns(utc_cols) if utc_cols else df).to(target_schema)


def create_local_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so Spark knows its size and needs no Python worker to read it."""
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def collect_control_rows(df: DataFrame, at_most: int = MAX_CONTROL_ROWS) -> list[Row]:
    """Collect control data, such as run IDs or rules, to the driver. Raise if there are more than `at_most` rows."""
    rows = df.limit(at_most + 1).collect()
    if len(rows) > at_most:
        raise ValueError(f"Expected at most {at_most} rows of {', '.join(df.columns)}")
    return rows


def run_in_parallel(spark: SparkSession, actions: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, wait for all of them, and return their results in order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
