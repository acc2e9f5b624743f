"""SCD2 change sets: the dimension inserts and updates produced by a batch of customer rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, when

from stratamart.dimension.versions import (
    as_open_versions,
    close_versions_where,
    open_versions,
    filter_versionable_customers,
)
from stratamart.functions.keys import build_surrogate_key
from stratamart.operators.frames import union_all
from stratamart.operators.skew import HotKeys, lookup, lookup_skewed_table
from stratamart.operators.timeline import Timeline
from stratamart.operators.upsert import MergeConflict, refuse_conflicts, repeated_keys
from stratamart.schemas import DIM_CUSTOMER
from stratamart.sources.extracts import read_inputs
from stratamart.storage.scratch import materialize_if_large


def change_set(
    customers: DataFrame, dimension: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Return the dimension rows to upsert by surrogate key, each tagged with a `change_kind`.

    A source row produces a 'new_version' row and a 'closed' row for each strictly older open version with the same id.
    If there is none, it is 'net_new': a new customer, an unchanged row that overwrites itself, or a late-arriving row.
    A single join produces all three kinds. `hot` optionally supplies the known hot keys on either side of the join.
    """
    incoming = as_open_versions(customers).selectExpr("id", "struct(*) AS successor")
    stored = (
        open_versions(dimension)
        .to(DIM_CUSTOMER)
        .selectExpr("id", "struct(*) AS stored")
    )
    is_older = expr("stored.datetime_updated < successor.datetime_updated")
    oldest_open = stored.groupBy("id").agg(
        min_by("stored", "stored.datetime_updated").alias("stored")
    )
    changes = (
        lookup_skewed_table(
            incoming,
            stored,
            ["id"],
            condition=is_older,
            likeliest=oldest_open,
            hot=hot,
            hot_in_table=hot,
        )
        .selectExpr(
            "*",
            "explode(if(stored IS NULL, array('net_new'), array('new_version', 'closed'))) AS change_kind",
        )
        .selectExpr(
            "change_kind",
            "successor",
            "if(change_kind = 'closed', stored, successor) AS version",
        )
        .select("change_kind", "version.*", "successor")
    )
    return close_versions_where(changes, expr("change_kind = 'closed'"))


def check_merge_conflicts(
    customers: DataFrame, dimension: DataFrame, hot: HotKeys | None = None
) -> None:
    """Raise `MergeConflict` if multiple source rows would close or overwrite the same stored version.

    Merging the change set would also fail, but building it can cost O(source rows * open versions) per customer.
    This check compares each row with only the customer's oldest open version.
    """
    keyed_versions = open_versions(dimension).filter("customer_sur_id IS NOT NULL")
    oldest_open = keyed_versions.groupBy("id").agg(
        F.min("datetime_updated").alias("oldest_open")
    )
    incoming = customers.select("id", "datetime_updated")
    newer_rows = lookup(
        incoming,
        oldest_open,
        ["id"],
        "semi",
        condition=expr("oldest_open < datetime_updated"),
        hot=hot,
    )
    conflict = (
        newer_rows.groupBy("id")
        .agg(count("*").alias("closings"))
        .filter("closings > 1")
        .first()
    )
    if conflict is not None:
        raise MergeConflict(
            f"{conflict.closings} rows would close the same version of customer {conflict.id}"
        )
    refuse_conflicts(
        dimension, repeated_keys(as_open_versions(customers), ["customer_sur_id"]), hot
    )


def find_duplicate_change_keys(customers: DataFrame, dimension: DataFrame) -> DataFrame:
    """Find duplicate surrogate keys in each run's change set, evaluating runs independently against `dimension`.

    `change_rows` and `stored_rows` count a key's rows in the change set and the dimension. `blocks_merge` is true if
    the key is already in the dimension. Instead of building the change set, this uses running counts per customer to
    find how many open versions precede each source row and how many source rows follow each open version.
    """
    events = materialize_if_large(
        _count_source_and_open_rows(customers, dimension), "events"
    )
    # On timestamp ties, sort the source row first because it doesn't close the open version.
    timeline = Timeline.of(events, ["run_id", "id"], "datetime_updated", ties=["open"])
    running_counts = timeline.with_running_sum(events, "open_so_far", col("open"))
    running_counts = timeline.with_running_sum(
        running_counts, "sent_so_far", col("sent")
    )

    key = when(
        col("sent") > 0, build_surrogate_key("id", "datetime_updated")
    ).otherwise(col("customer_sur_id"))
    num_opened = expr("sent * greatest(open_so_far, 1)")
    num_closed = expr("open * (sent_in_run - sent_so_far)")
    duplicate_keys = (
        running_counts.groupBy("run_id", key.alias("customer_sur_id"))
        .agg(F.sum(num_opened + num_closed).alias("change_rows"))
        .filter("customer_sur_id IS NOT NULL AND change_rows > 1")
    )
    stored_counts = dimension.groupBy("customer_sur_id").agg(
        count("*").alias("stored_rows")
    )
    return (
        duplicate_keys.join(stored_counts, "customer_sur_id", "left")
        .fillna(0, ["stored_rows"])
        .selectExpr(
            "run_id",
            "customer_sur_id",
            "change_rows",
            "stored_rows",
            "stored_rows > 0 AS blocks_merge",
        )
    )


def _count_source_and_open_rows(
    customers: DataFrame, dimension: DataFrame
) -> DataFrame:
    """For each customer in each run, count source rows per timestamp (`sent`) and open versions per key (`open`)."""
    versionable = filter_versionable_customers(customers)
    source_counts = versionable.groupBy("run_id", "id", "datetime_updated").agg(
        count("*").alias("sent")
    )
    run_totals = versionable.groupBy("run_id", "id").agg(
        count("*").alias("sent_in_run")
    )
    closable_versions = open_versions(dimension).filter("datetime_updated IS NOT NULL")
    open_counts = closable_versions.groupBy(
        "id", "datetime_updated", "customer_sur_id"
    ).agg(count("*").alias("open"))
    open_counts_by_run = lookup(
        open_counts, run_totals, ["id"], "inner", skewed_like=closable_versions
    )
    return union_all([source_counts, open_counts_by_run]).fillna(
        0, ["sent", "open", "sent_in_run"]
    )


def late_rows(
    customers: DataFrame, dimension: DataFrame, orders: DataFrame
) -> DataFrame:
    """Summarize, per run and customer, the source versions older than the customer's latest open version.

    Merging such a late-arriving row leaves two open versions. `late_versions` counts the distinct late timestamps and
    `replayed_versions` counts those already in the dimension. `orders_at_risk` counts the run's order rows that the
    resulting join fan-out would duplicate.
    """
    latest_open = (
        open_versions(dimension)
        .groupBy("id")
        .agg(F.max("datetime_updated").alias("open_since"))
    )
    incoming = customers.selectExpr("run_id", "id", "datetime_updated AS valid_from")
    late_versions = lookup(
        incoming,
        latest_open,
        ["id"],
        "inner",
        condition=expr("valid_from < open_since"),
    ).distinct()
    stored_versions = dimension.selectExpr(
        "id", "valid_from", "true AS is_stored"
    ).distinct()
    order_counts = orders.groupBy("run_id", col("customer_id").alias("id")).agg(
        count("*").alias("orders_at_risk")
    )
    return (
        late_versions.join(stored_versions, ["id", "valid_from"], "left")
        .groupBy("run_id", "id")
        .agg(
            F.max("open_since").alias("open_since"),
            count("*").alias("late_versions"),
            count("is_stored").alias("replayed_versions"),
        )
        .join(order_counts, ["run_id", "id"], "left")
        .fillna(0, ["orders_at_risk"])
    )


def scd2_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SCD2 change set for the stored dimension, treating the entire customer feed as one batch."""
    return change_set(
        *read_inputs(spark, data_dir, "customer_feed", "stored_dim_customer")
    ).drop("run_id")


def merge_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate surrogate keys in each run's change set and whether they would fail the merge."""
    return find_duplicate_change_keys(
        *read_inputs(spark, data_dir, "customer_feed", "stored_dim_customer")
    )


def scd2_late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers whose late or replayed rows would open a second version, and how many orders would fan out."""
    return late_rows(
        *read_inputs(
            spark, data_dir, "customer_feed", "stored_dim_customer", "order_feed"
        )
    )
