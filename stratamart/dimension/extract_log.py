"""Raw versions and a change log of the customer extracts, maintained separately from the dimension."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, isnotnull, lag, struct, when

from stratamart.dimension.versions import ATTRIBUTES
from stratamart.functions.text import concat_matching_labels
from stratamart.operators.frames import union_all
from stratamart.operators.latest import get_max_row_per_key
from stratamart.schemas import CUSTOMER_FEED
from stratamart.sources.extracts import read_input
from stratamart.storage.snapshots import SnapshotTable
from stratamart.storage.warehouse import Snapshotted, Warehouse

CUSTOMER_VERSIONS = Snapshotted("customer_versions", CUSTOMER_FEED)


def upsert_runs(table: SnapshotTable, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert the runs in `df` on `keys` as if applied in ascending order, and return the table as read back.

    The latest run wins for each key, so all runs are merged in one write. Rows with a null in any key column are
    always inserted.
    """
    has_key = reduce(and_, map(isnotnull, keys))
    source = union_all(
        [
            get_max_row_per_key(df.filter(has_key), keys, by=["run_id"]),
            df.filter(~has_key),
        ]
    )
    return table.merge(source, keys)


def build_change_log(customers: DataFrame) -> DataFrame:
    """Compare each customer's latest row per run with their latest row in the previous run that included them.

    `change_kind` is the first match among 'first_seen', 'no_time', 'late', 'resent' (same timestamp and attributes),
    'conflict' (same timestamp), 'touched' (same attributes) and 'changed'.
    """
    keyed_customers = customers.filter("id IS NOT NULL").select(
        "run_id", "id", "datetime_updated", *ATTRIBUTES
    )
    # The window is applied after deduplicating to one row per customer and run, so every partition is small.
    previous_row = lag(struct("*")).over(Window.partitionBy("id").orderBy("run_id"))
    changed_columns = concat_matching_labels(
        {name: expr(f"{name} IS DISTINCT FROM before.{name}") for name in ATTRIBUTES}
    )
    change_kind_sql = """
        CASE WHEN before IS NULL THEN 'first_seen'
             WHEN datetime_updated IS NULL OR before.datetime_updated IS NULL THEN 'no_time'
             WHEN datetime_updated < before.datetime_updated THEN 'late'
             WHEN datetime_updated = before.datetime_updated THEN if(changed_columns = '', 'resent', 'conflict')
             ELSE if(changed_columns = '', 'touched', 'changed')
        END AS change_kind
    """
    return (
        get_max_row_per_key(keyed_customers, ["run_id", "id"])
        .withColumn("before", previous_row)
        .withColumn("changed_columns", when(isnotnull("before"), changed_columns))
        .selectExpr(
            "run_id",
            "id",
            "before.run_id AS previous_run_id",
            change_kind_sql,
            "changed_columns",
        )
    )


def customer_version_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest run's raw row for each customer and update timestamp, for use in history rebuilds."""
    table = Warehouse.scratch(spark).table(CUSTOMER_VERSIONS)
    return upsert_runs(
        table, read_input(spark, data_dir, "customer_feed"), ["id", "datetime_updated"]
    )


def customer_extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a customer feed change log that distinguishes real changes from resends, no-op updates and late rows."""
    return build_change_log(read_input(spark, data_dir, "customer_feed"))
