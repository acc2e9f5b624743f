"""In-place dimension repairs that preserve the link between each stored fact and its customer version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, make_dt_interval, struct

from stratamart.dimension.versions import close_versions_where, open_versions
from stratamart.functions.keys import build_surrogate_key
from stratamart.operators.frames import union_all
from stratamart.operators.latest import get_max_row_per_key
from stratamart.operators.skew import lookup
from stratamart.sources.extracts import read_input, read_inputs, collect_run_ids
from stratamart.storage.scratch import materialize
from stratamart.storage.warehouse import DIM_CUSTOMER, FCT_ORDERS, Warehouse

# Time zone offsets from UTC, in minutes: all whole hours plus the few fractional-hour offsets.
ZONE_OFFSETS = [
    *range(-720, 841, 60),
    -570,
    -210,
    -150,
    210,
    270,
    330,
    345,
    390,
    525,
    570,
    630,
    765,
    825,
]


def close_surplus_versions(dimension: DataFrame) -> DataFrame:
    """Return the dimension with at most one open version per customer, so that joins no longer duplicate orders.

    The most recently updated version stays open, with ties broken by the latest run. The others are closed as if that
    version had arrived last. Exact duplicates of an open row are removed.
    """
    deduplicated = open_versions(dimension).distinct()
    latest = get_max_row_per_key(
        deduplicated, ["id"], by=["datetime_updated", "run_id"]
    )
    joined = lookup(
        deduplicated,
        latest.selectExpr("id", "struct(*) AS successor"),
        ["id"],
        skewed_like=dimension,
    )
    updated = close_versions_where(
        joined, struct(*dimension.columns) != col("successor")
    )
    return union_all([updated, dimension.filter("is_current IS NOT TRUE")])


def find_non_utc_keys(dimension: DataFrame) -> DataFrame:
    """Return the surrogate keys built from local time instead of UTC, each with its `new_sur_id` and zone offset.

    Resending such a version fails to match the stored key and opens a second version. Keys that are shared by several
    versions, or whose replacement is already in use, are excluded: changing them would misattribute facts.
    """

    def matches_stored_key(offset_minutes: Column) -> Column:
        return build_surrogate_key(
            "id", col("valid_from") + make_dt_interval(mins=offset_minutes)
        ) == col("customer_sur_id")

    version = struct("id", "valid_from")
    key_versions = dimension.groupBy("customer_sur_id").agg(
        F.min(version).alias("owner"), F.max(version).alias("last_owner")
    )
    return (
        key_versions.filter("owner = last_owner")
        .select("customer_sur_id", "owner.*")
        .withColumn("new_sur_id", build_surrogate_key("id", "valid_from"))
        .filter("customer_sur_id != new_sur_id")
        .withColumn(
            "zone_offset_minutes",
            explode(F.filter(lit(ZONE_OFFSETS), matches_stored_key)),
        )
        .join(
            key_versions.selectExpr("customer_sur_id AS new_sur_id"),
            "new_sur_id",
            "anti",
        )
    )


def migrate_keys(warehouse: Warehouse) -> DataFrame:
    """Replace the keys from `find_non_utc_keys` in the fact and dimension tables, and return them with `facts_rekeyed`.

    Only fact partitions containing an affected key are rewritten. The dimension is updated last because a retry uses
    it to determine which keys still need migrating.
    """
    dimension = warehouse.table(DIM_CUSTOMER)
    facts = warehouse.table(FCT_ORDERS)
    migrations = materialize(find_non_utc_keys(dimension.read()), "key-moves")
    key_mapping = migrations.select("customer_sur_id", "new_sur_id")
    affected_facts = lookup(
        facts.read().select("customer_sur_id", "run_id"),
        key_mapping,
        ["customer_sur_id"],
        "semi",
    )
    fact_counts = materialize(
        affected_facts.groupBy("customer_sur_id", "run_id").count(), "rekeyed-facts"
    )

    def remap_keys(df: DataFrame) -> DataFrame:
        joined = lookup(df, key_mapping, ["customer_sur_id"])
        return joined.withColumn(
            "customer_sur_id", coalesce("new_sur_id", "customer_sur_id")
        )

    if run_ids := collect_run_ids(fact_counts):
        facts.replace(remap_keys(facts.read(run_ids)), run_ids)
    dimension.update(remap_keys, "key migration")
    totals = fact_counts.groupBy("customer_sur_id").agg(
        F.sum("count").alias("facts_rekeyed")
    )
    return migrations.join(totals, "customer_sur_id", "left").fillna(
        0, ["facts_rekeyed"]
    )


def dim_open_version_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the stored dimension's surplus open versions, which would duplicate orders, and return the result."""
    table = Warehouse.scratch(spark).table(DIM_CUSTOMER)
    table.write(read_input(spark, data_dir, "stored_dim_customer"))
    return table.update(close_surplus_versions, "open version repair")


def surrogate_key_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the stored tables from local-time surrogate keys to UTC keys and return the key mapping."""
    dimension, facts = read_inputs(
        spark, data_dir, "stored_dim_customer", "stored_fct_orders"
    )
    warehouse = Warehouse.scratch(spark)
    warehouse.adopt({DIM_CUSTOMER: dimension, FCT_ORDERS: facts})
    return migrate_keys(warehouse).selectExpr(
        "id",
        "valid_from",
        "customer_sur_id AS old_sur_id",
        "new_sur_id",
        "zone_offset_minutes",
        "facts_rekeyed",
    )
