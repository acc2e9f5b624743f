"""Customer surrogate key lookups and repairs for orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from stratamart.dimension.versions import open_versions, union_versions
from stratamart.functions.keys import build_surrogate_key
from stratamart.operators.frames import union_all
from stratamart.operators.skew import HotKeys, lookup, lookup_skewed_table
from stratamart.operators.timeline import as_of_join
from stratamart.sources.extracts import read_inputs, collect_run_ids
from stratamart.storage.partitioned import PartitionedTable
from stratamart.storage.scratch import materialize, materialize_if_large
from stratamart.storage.warehouse import FCT_ORDERS, Warehouse


def add_current_customer_key(
    orders: DataFrame,
    dimension: DataFrame,
    extra_join_keys: Sequence[str] = (),
    **skew_options: DataFrame | HotKeys,
) -> DataFrame:
    """Add the `customer_sur_id` of the currently open version, regardless of when the order was placed.

    Unmatched orders get a null key. An order that matches several open versions fans out to one row per match, which
    lets the fact table's quality gate detect a corrupt dimension. Columns in `extra_join_keys` must also match.
    `skew_options` are hot key hints passed to `lookup_skewed_table`.
    """
    current_keys = open_versions(dimension).selectExpr(
        *extra_join_keys, "id AS customer_id", "customer_sur_id"
    )
    return lookup_skewed_table(
        orders, current_keys, [*extra_join_keys, "customer_id"], **skew_options
    )


def add_point_in_time_customer_key(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Add `valid_from`, `state_id` and `customer_sur_id` of the version in effect when each order was placed."""
    states = versions.selectExpr("id AS customer_id", "valid_from", "state_id")
    joined = as_of_join(
        orders, states, "customer_id", "datetime_order_placed", "valid_from"
    )
    return joined.withColumn(
        "customer_sur_id", build_surrogate_key("customer_id", "valid_from")
    )


def repair_keys(facts: PartitionedTable, dimension: DataFrame) -> DataFrame:
    """Re-key facts with a null or orphaned surrogate key to the version in effect when they were loaded.

    Only partitions with a repairable fact are rewritten. Returns each invalid fact's original row plus `new_sur_id`,
    which is null if no version was found and the fact was left unchanged.
    """
    stored_facts = facts.read()
    keyed_versions = dimension.filter("customer_sur_id IS NOT NULL")
    # Anti-join only the distinct keys. There are usually few enough orphans to avoid shuffling the fact table.
    fact_keys, dimension_keys = (
        df.select("customer_sur_id").distinct() for df in (stored_facts, keyed_versions)
    )
    orphaned_keys = materialize_if_large(
        fact_keys.join(dimension_keys, "customer_sur_id", "anti"), "dangling-keys"
    )
    flagged_facts = lookup(
        stored_facts,
        orphaned_keys.withColumn("is_dangling", lit(True)),
        ["customer_sur_id"],
    )
    has_invalid_key = expr("customer_sur_id IS NULL OR is_dangling IS NOT NULL")

    versions = keyed_versions.selectExpr(
        "id AS customer_id", "valid_from", "customer_sur_id AS new_sur_id"
    )
    invalid_facts = flagged_facts.filter(has_invalid_key).drop("is_dangling")
    repairs = materialize(
        as_of_join(
            invalid_facts, versions, "customer_id", "etl_inserted", "valid_from"
        ),
        "repairs",
    )
    run_ids = collect_run_ids(repairs.filter("new_sur_id IS NOT NULL"))
    if run_ids:
        repaired_facts = repairs.withColumn(
            "customer_sur_id", coalesce("new_sur_id", "customer_sur_id")
        )
        facts.replace(
            union_all([flagged_facts.filter(~has_invalid_key), repaired_facts]), run_ids
        )
    return repairs.drop("valid_from")


def fct_orders_current_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order feed keyed to the stored dimension's open versions, using the same lookup as the main job."""
    return add_current_customer_key(
        *read_inputs(spark, data_dir, "order_feed", "stored_dim_customer")
    )


def fct_orders_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order feed keyed to the version in effect at order time, for point-in-time reporting."""
    orders, dimension, customers = read_inputs(
        spark, data_dir, "order_feed", "stored_dim_customer", "customer_feed"
    )
    order_events = orders.select(
        "order_id", "customer_id", "datetime_order_placed", "run_id"
    )
    return add_point_in_time_customer_key(
        order_events, union_versions(dimension, customers)
    )


def fact_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair stored facts with a null or orphaned surrogate key and return them with their old and new keys."""
    facts, dimension = read_inputs(
        spark, data_dir, "stored_fct_orders", "stored_dim_customer"
    )
    table = Warehouse.scratch(spark).table(FCT_ORDERS)
    table.write(facts)
    repairs = repair_keys(table, dimension)
    return repairs.selectExpr(
        "order_id",
        "customer_id",
        "run_id",
        "customer_sur_id AS old_sur_id",
        "new_sur_id",
    )
