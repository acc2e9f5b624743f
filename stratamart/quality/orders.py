"""Order audits: duplicates, quarantine, fact table reconciliation, late arrivals and sampling for manual review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    datediff,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    md5,
    substring,
)

from stratamart.dimension.inferred import find_early_arriving_orders
from stratamart.facts.orders import read_orders_with_state
from stratamart.functions.text import concat_matching_labels
from stratamart.functions.times import date_of, epoch_micros
from stratamart.operators.bloom import BloomTable
from stratamart.operators.frames import union_all
from stratamart.operators.ranking import select_ranks
from stratamart.operators.skew import lookup
from stratamart.schemas import ORDER, ORDER_FEED, TEXT, schema
from stratamart.sources.extracts import read_inputs
from stratamart.sources.schedule import Schedule
from stratamart.storage.partitioned import stage_split_writes
from stratamart.storage.scratch import materialize_if_large, scratch_folder
from stratamart.storage.warehouse import Partitioned, Warehouse

ACCEPTED_ORDERS = Partitioned("accepted_orders", ORDER_FEED)
REJECTED_ORDERS = Partitioned(
    "rejected_orders", schema(ORDER, reasons=TEXT, run_id=TEXT)
)


def find_duplicate_order_ids(*tables: DataFrame) -> DataFrame:
    """Return duplicate order IDs with their batch count, maximum rows per batch and number of distinct variants.

    A batch is one run of one table.
    """
    tagged_dfs = (
        table.to(ORDER_FEED).withColumn("source", lit(index))
        for index, table in enumerate(tables)
    )
    all_orders = union_all(tagged_dfs).filter("order_id IS NOT NULL")
    duplicates = (
        all_orders.groupBy("order_id", "source", "run_id")
        .count()
        .groupBy("order_id")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("batch_count"),
            F.max("count").alias("most_in_batch"),
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
        )
        .filter("row_count > 1")
    )
    variant_counts = (
        all_orders.to(ORDER)
        .distinct()
        .groupBy("order_id")
        .agg(count("*").alias("variants"))
    )
    return (
        duplicates.join(variant_counts.filter("variants > 1"), "order_id", "left")
        .fillna(1, ["variants"])
        .select(
            "order_id",
            "row_count",
            "batch_count",
            "most_in_batch",
            "variants",
            "first_run_id",
            "last_run_id",
        )
    )


def with_rejection_reasons(
    orders: DataFrame, customers: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Add `reasons`, a comma-separated list of the rules each order row violates (empty for valid rows).

    The offending IDs are computed first from the key columns alone. If a size check shows there are few enough, the
    order rows themselves are not shuffled.
    """
    id_counts = (
        orders.filter("order_id IS NOT NULL")
        .groupBy("run_id", "order_id")
        .agg(count("*").alias("copies"))
    )
    duplicate_ids = materialize_if_large(id_counts.filter("copies > 1"), "repeated-ids")
    unknown_customers = materialize_if_large(
        find_early_arriving_orders(orders, customers, dimension), "unknown-customers"
    )
    flagged_orders = lookup(orders, duplicate_ids, ["run_id", "order_id"])
    flagged_orders = lookup(
        flagged_orders, unknown_customers, ["run_id", "customer_id"], skewed_like=orders
    )
    reasons = {
        "null_order_id": isnull("order_id"),
        "repeated_order_id": isnotnull("copies"),
        "unknown_customer": isnull("customer_id") | isnotnull("early_rows"),
        "delivered_before_placed": expr("delivered_on < datetime_order_placed"),
    }
    return flagged_orders.select(
        *orders.columns, concat_matching_labels(reasons).alias("reasons")
    )


def quarantine(warehouse: Warehouse, flagged_orders: DataFrame) -> None:
    """Split `with_rejection_reasons` output into accepted and rejected orders in a single pass.

    Overwrites the partitions for the input's runs in both tables.
    """
    accepted = warehouse.table(ACCEPTED_ORDERS)
    rejected = warehouse.table(REJECTED_ORDERS)
    staged_writes = stage_split_writes(
        flagged_orders, col("reasons") != "", accepted, rejected
    )
    run_ids = {
        run_id for staged_write in staged_writes for run_id in staged_write.partitions()
    }
    for staged_write in staged_writes:
        staged_write.table.publish(staged_write, run_ids)


def reconcile(orders: DataFrame, facts: DataFrame) -> DataFrame:
    """Count matched and unmatched rows per run between extracted and published orders, including duplicates."""
    tagged_dfs = [
        orders.to(ORDER_FEED).withColumn("in_feed", lit(1)),
        facts.to(ORDER_FEED).withColumn("in_fact", lit(1)),
    ]
    return (
        union_all(tagged_dfs)
        .groupBy(*ORDER_FEED.names)
        .agg(count("in_feed").alias("in_feed"), count("in_fact").alias("in_fact"))
        .groupBy("run_id")
        .agg(
            F.sum("in_feed").alias("feed_rows"),
            F.sum("in_fact").alias("fact_rows"),
            F.sum(least("in_feed", "in_fact")).alias("matched_rows"),
        )
        .selectExpr(
            "*",
            "feed_rows - matched_rows AS only_in_feed",
            "fact_rows - matched_rows AS only_in_fact",
        )
        .withColumn("in_step", expr("only_in_feed = 0 AND only_in_fact = 0"))
    )


def count_late_arrivals(orders: DataFrame, runs: DataFrame) -> DataFrame:
    """Count deliveries by the run that first reported them and the number of earlier runs they missed."""
    schedule = Schedule.of(runs)
    run_starts = runs.select(
        "run_id",
        "started_at",
        schedule.runs_before(epoch_micros("started_at")).alias("runs_before"),
    )
    deliveries = orders.select("order_id", "run_id", "delivered_on").dropna()
    first_arrivals = (
        lookup(deliveries, run_starts, ["run_id"], "semi")
        .groupBy("order_id")
        .agg(expr("min(struct(run_id, delivered_on)) AS first"))
        .select("first.*")
    )
    run_count_at_delivery = schedule.runs_before(epoch_micros("delivered_on") + 1)
    return (
        lookup(first_arrivals, run_starts, ["run_id"], "inner", skewed_like=deliveries)
        .groupBy(
            "run_id",
            greatest(col("runs_before") - run_count_at_delivery, lit(0)).alias(
                "runs_missed"
            ),
        )
        .agg(
            count("*").alias("num_orders"),
            F.max(datediff(date_of("started_at"), date_of("delivered_on"))).alias(
                "max_lag_days"
            ),
        )
    )


def stratified_sample(orders: DataFrame, one_in_n: int = 100) -> DataFrame:
    """Sample 1/`one_in_n` of each state's orders, rounded up, with `sample_weight` as the orders each row represents.

    Selects the orders with the lowest MD5 hash of `order_id`, so the sample is deterministic.
    """

    def compute_sample_size(group_size: Column) -> Column:
        return ceil(group_size / one_in_n)

    hashed_orders = orders.withColumn("digest", md5("order_id"))
    sampled_orders = select_ranks(
        hashed_orders,
        groups=["state_id"],
        order=["digest", "order_id"],
        band=substring("digest", 1, 3),
        wanted=lambda first_rank, last_rank, group_size: first_rank
        <= compute_sample_size(group_size),
    )
    weight = col("group_size") / compute_sample_size(col("group_size"))
    return sampled_orders.select(*orders.columns, weight.alias("sample_weight"))


def dq_duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order IDs within and across runs. The quality gate only detects those within a run."""
    return find_duplicate_order_ids(
        *read_inputs(spark, data_dir, "order_feed", "stored_fct_orders")
    )


def orders_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid order rows instead of failing the run, and return them with their rejection reasons."""
    flagged_orders = with_rejection_reasons(
        *read_inputs(
            spark, data_dir, "order_feed", "customer_feed", "stored_dim_customer"
        )
    )
    warehouse = Warehouse.scratch(spark)
    quarantine(warehouse, flagged_orders)
    return warehouse.table(REJECTED_ORDERS).read().select(*flagged_orders.columns)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's order extract with the stored fact table to find incomplete or unexpected loads."""
    return reconcile(*read_inputs(spark, data_dir, "order_feed", "stored_fct_orders"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ingestion lag of deliveries, which shows how long a published day's data can still change."""
    return count_late_arrivals(*read_inputs(spark, data_dir, "order_feed", "etl_runs"))


def seen_order_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming order IDs that may already be published, so that only those need an exact check.

    Uses a stored Bloom filter, with no false negatives and a false positive rate of about 0.5%.
    """
    orders, facts = read_inputs(spark, data_dir, "order_feed", "stored_fct_orders")
    bloom_filter = BloomTable(scratch_folder(spark, "published-ids"))
    bloom_filter.build(facts, "order_id")
    return bloom_filter.probe(orders, "order_id", "maybe_published")


def audit_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of each state's orders, with sample weights, for manual review."""
    orders = read_orders_with_state(spark, data_dir, "order_id")
    return stratified_sample(orders.select("order_id", "customer_id", "state_id"))
