"""SCD Type 2 merge strategies for batches with multiple rows per customer. They differ in how they handle late rows.

Each takes the dimension and the extracted rows and returns the full updated dimension. All merges are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, lit, struct

from stratamart.dimension.versions import (
    as_open_versions,
    close_versions_where,
    get_latest_customers,
    open_versions,
    filter_versionable_customers,
)
from stratamart.operators.frames import union_all
from stratamart.operators.latest import get_max_row_per_key
from stratamart.operators.skew import HotKeys, lookup
from stratamart.operators.timeline import Timeline
from stratamart.operators.upsert import upsert
from stratamart.quality.gate import QualityGate
from stratamart.sources.extracts import read_inputs, make_run_id
from stratamart.storage.scratch import materialize_if_large
from stratamart.storage.snapshots import Audit, SnapshotTable
from stratamart.storage.warehouse import DIM_CUSTOMER, Warehouse

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def merge_newest(dimension: DataFrame, customers: DataFrame) -> DataFrame:
    """Upsert each customer's latest row as an open version and close any strictly older open versions.

    Late and replayed rows are not filtered out: a late row opens a second version, and a replay reopens a closed one.
    """
    versions = as_open_versions(
        materialize_if_large(get_latest_customers(customers), "newest")
    )
    updated = _close_open_versions(
        dimension, versions, expr("datetime_updated < successor.datetime_updated"), None
    )
    return upsert(updated, versions, ["customer_sur_id"], keys_like=dimension)


def merge_current(dimension: DataFrame, customers: DataFrame) -> DataFrame:
    """Make each customer's latest row current, unless their version in `get_latest_versions_with_state` is newer.

    The row closes open versions with the same or an earlier update time, and replaces the customer's stored rows with
    the same surrogate key. Ties on update time are broken by the latest run, then by the greatest state.
    """
    latest = get_max_row_per_key(
        filter_versionable_customers(customers),
        ["id"],
        by=["datetime_updated", "run_id", "state_id"],
    )
    watermarks = (
        _filter_open_with_state(dimension)
        .groupBy("id")
        .agg(F.max("datetime_updated").alias("stored_time"))
    )
    is_late = expr("id = stored_id AND datetime_updated < stored_time")
    on_time = latest.join(
        watermarks.withColumnRenamed("id", "stored_id"), is_late, "anti"
    )
    versions = as_open_versions(materialize_if_large(on_time, "newest"))
    successors = versions.selectExpr(
        "id", "struct(datetime_updated, run_id, customer_sur_id) AS successor"
    )
    retained = lookup(dimension, successors, ["id"]).filter(
        "(customer_sur_id = successor.customer_sur_id) IS NOT TRUE"
    )
    updated = close_versions_where(
        retained, expr("is_current AND datetime_updated <= successor.datetime_updated")
    )
    return union_all([updated, versions])


def merge_ignoring_late(
    dimension: DataFrame,
    customers: DataFrame,
    closed: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a version for every row newer than its customer's latest stored update, each closing the previous version.

    Late and replayed rows are ignored, and ties on update time are broken by the latest run. Versions passed separately
    in `closed` count as stored but are not returned. `hot` holds the skewed customer ids, if known.
    """
    incoming = filter_versionable_customers(customers)
    existing = dimension if closed is None else dimension.union(closed)
    watermarks = existing.groupBy("id").agg(
        F.max("datetime_updated").alias("stored_time")
    )
    newer = lookup(
        incoming,
        watermarks,
        ["id"],
        "anti",
        condition=expr("datetime_updated <= stored_time"),
        hot=hot,
    )
    deduplicated = get_max_row_per_key(newer, ["id", "datetime_updated"], by=["run_id"])
    versions = as_open_versions(materialize_if_large(deduplicated, "versions"))
    successor = struct("datetime_updated", "run_id")
    chained = Timeline.of(versions, ["id"], "datetime_updated", hot=hot).with_next(
        versions, "successor", successor
    )
    earliest = (
        versions.groupBy("id")
        .agg(F.min(successor).alias("first"))
        .select("id", "first.*")
    )
    return union_all(
        [
            _close_open_versions(dimension, earliest, lit(True), hot),
            close_versions_where(chained, isnotnull("successor")),
        ]
    )


def get_latest_versions_with_state(
    dimension: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the most recently updated open version with a non-null state, per customer and `within` group."""
    candidates = _filter_open_with_state(dimension).select(
        *within, "id", "datetime_updated", "run_id", "state_id", "customer_sur_id"
    )
    return get_max_row_per_key(candidates, [*within, "id"])


def diff_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the versions that differ between two dimension snapshots, ignoring run id, and classify each change.

    `effect` is 'inserted', 'removed', 'closed', 'reopened' or, if none of these applies, 'rewritten'.
    """
    snapshots = [
        before.withColumn("is_before", lit(True)),
        after.withColumn("is_before", lit(False)),
    ]
    effect_expr = """
        CASE WHEN rows_before = 0 THEN 'inserted' WHEN rows_after = 0 THEN 'removed'
             WHEN opened < 0 THEN 'closed' WHEN opened > 0 THEN 'reopened' ELSE 'rewritten'
        END AS effect
    """
    return (
        union_all(snapshots)
        .groupBy(*before.drop("run_id").columns)
        .agg(expr("count_if(is_before) AS old"), expr("count_if(NOT is_before) AS new"))
        .groupBy("id", "customer_sur_id")
        .agg(
            expr("sum(old) AS rows_before"),
            expr("sum(new) AS rows_after"),
            expr("sum(if(is_current, new - old, 0)) AS opened"),
            expr("bool_or(old != new) AS differs"),
        )
        .filter("differs")
        .selectExpr("id", "customer_sur_id", effect_expr, "rows_before", "rows_after")
    )


def merge_into(
    table: SnapshotTable,
    merge_fn: MergeFunction,
    customers: DataFrame,
    label: str,
    audit: Audit,
) -> DataFrame:
    """Publish one of this module's merges, rewriting the files of closed versions only if it overwrites one of them."""
    if merge_fn is merge_ignoring_late:
        return publish_merge_ignoring_late(table, customers, label, audit)

    def select_merge_candidates(df: DataFrame) -> DataFrame:
        closed = df.filter("is_current IS NOT TRUE")
        return open_versions(df).union(
            lookup(closed, as_open_versions(customers), ["customer_sur_id"], "semi")
        )

    return table.update_parts(
        select_merge_candidates, lambda df, _: merge_fn(df, customers), label, audit
    )


def publish_merge_ignoring_late(
    table: SnapshotTable,
    customers: DataFrame,
    label: str,
    audit: Audit,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Publish the result of `merge_ignoring_late`, which reads closed versions but never modifies them."""

    def apply_merge(current: DataFrame, closed: DataFrame) -> DataFrame:
        return merge_ignoring_late(current, customers, closed, hot)

    return table.update_parts(open_versions, apply_merge, label, audit)


def publish_merge(
    warehouse: Warehouse, merge_fn: MergeFunction, customers: DataFrame, run_id: str
) -> DataFrame:
    """Merge rows into the warehouse's dimension and return the published table.

    Uses write-audit-publish: the new dimension is written and validated before it atomically replaces the old one.
    """
    with QualityGate(warehouse) as gate:
        audit = gate.audit(DIM_CUSTOMER.name, run_id)
        return merge_into(
            warehouse.table(DIM_CUSTOMER), merge_fn, customers, run_id, audit
        )


def _filter_open_with_state(dimension: DataFrame) -> DataFrame:
    return open_versions(dimension).filter(
        "state_id IS NOT NULL AND datetime_updated IS NOT NULL"
    )


def _close_open_versions(
    dimension: DataFrame, successors: DataFrame, condition: Column, hot: HotKeys | None
) -> DataFrame:
    """Close the open versions that meet `condition`, using `successors`, which must have one row per customer.

    Closed versions, which make up most of a long-lived dimension, bypass the join.
    """
    successor_lookup = successors.selectExpr(
        "id", "struct(datetime_updated, run_id) AS successor"
    )
    joined = lookup(open_versions(dimension), successor_lookup, ["id"], hot=hot)
    updated = close_versions_where(joined, isnotnull("successor") & condition)
    return union_all([updated, dimension.filter("is_current IS NOT TRUE")])


def _merge_feed(
    spark: SparkSession, data_dir: str, merge_fn: MergeFunction
) -> DataFrame:
    dimension, customers = read_inputs(
        spark, data_dir, "stored_dim_customer", "customer_feed"
    )
    warehouse = Warehouse.scratch(spark)
    warehouse.adopt({DIM_CUSTOMER: dimension})
    return publish_merge(warehouse, merge_fn, customers, make_run_id())


def dim_customer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each customer's latest extracted row into the stored dimension and return the result."""
    return _merge_feed(spark, data_dir, merge_newest)


def dim_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge of the latest extracted rows and return the changes per version, without publishing."""
    dimension, customers = read_inputs(
        spark, data_dir, "stored_dim_customer", "customer_feed"
    )
    return diff_versions(dimension, merge_newest(dimension, customers))


def scd2_merge_ignore_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all newer extracted versions, including intermediate ones, into the stored dimension and return it."""
    return _merge_feed(spark, data_dir, merge_ignoring_late)
