"""Storage and reporting of data quality validation results."""

from __future__ import annotations

from itertools import groupby
from operator import attrgetter
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, every, lit, max_by, when

from stratamart.functions.times import timestamp_literal, utc_now
from stratamart.operators.frames import collect_control_rows, create_local_df
from stratamart.operators.latest import get_max_row_per_key
from stratamart.quality.rules import RESULT, Rule, parse_rules, evaluate
from stratamart.schemas import TEXT, TIME, schema
from stratamart.sources.extracts import read_inputs
from stratamart.storage.warehouse import Partitioned, Warehouse

DQ_RESULTS = Partitioned(
    "dq_results", schema(RESULT, checked_at=TIME, validation_id=TEXT)
)

# Input tables that configured rules can reference.
CHECKED_INPUTS = (
    "customer_feed",
    "order_feed",
    "stored_dim_customer",
    "stored_fct_orders",
)
# Later runs rewrite dimension rows, so the dimension is validated in full. The other tables are validated per run.
CHECKED_WHOLE = ("stored_dim_customer",)


def append_results(warehouse: Warehouse, results_df: DataFrame) -> DataFrame:
    """Append validation results to the results table and return the persisted rows.

    Each call writes a new partition, so earlier results are preserved and concurrent jobs don't conflict.
    """
    table = warehouse.table(DQ_RESULTS)
    now = utc_now()
    validation_id = f"{now:%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"
    table.write(
        results_df.withColumns(
            {"checked_at": timestamp_literal(now), "validation_id": lit(validation_id)}
        )
    )
    return table.read([validation_id]).to(RESULT)


def append_results_per_run(warehouse: Warehouse, results_df: DataFrame) -> None:
    """Append the results of a multi-run validation, writing a separate partition for each run."""
    sorted_rows = sorted(collect_control_rows(results_df), key=attrgetter("run_id"))
    for _, rows in groupby(sorted_rows, attrgetter("run_id")):
        append_results(
            warehouse,
            create_local_df(
                warehouse.spark, [row.asDict() for row in rows], RESULT
            ).coalesce(1),
        )


def summarize_suite_results(results_df: DataFrame) -> DataFrame:
    """Aggregate the row count, unexpected count and `success` per run and suite.

    `is_latest` flags each suite's latest run. If a run was validated more than once, only its latest results are used.
    """
    summary_df = (
        get_max_row_per_key(results_df, ["rule_id", "run_id"], by=["checked_at"])
        .groupBy("run_id", "suite")
        .agg(
            F.max("element_count").alias("element_count"),
            F.sum("unexpected_count").alias("unexpected_count"),
            every("success").alias("success"),
        )
    )
    return summary_df.withColumn(
        "is_latest", col("run_id") == F.max("run_id").over(Window.partitionBy("suite"))
    )


def get_latest_results(warehouse: Warehouse, limit: int = 1) -> DataFrame:
    """Return the most recently stored results, with failures first among those stored at the same time."""
    results_df = warehouse.table(DQ_RESULTS).read()
    return results_df.orderBy(
        desc("checked_at"), "success", desc("run_id"), "rule_id"
    ).limit(limit)


def summarize_rule_history(results_df: DataFrame) -> DataFrame:
    """Return each rule's checked and failed run counts, latest result and longest failure streak.

    If a run was validated more than once, only its latest result is used.
    """
    df = get_max_row_per_key(
        results_df.select("rule_id", "run_id", "checked_at", "success"),
        ["rule_id", "run_id"],
    )
    # Gaps and islands: consecutive failures share the same running count of successes.
    streak_id = count_if("success").over(
        Window.partitionBy("rule_id").orderBy("run_id")
    )
    is_failure = ~col("success")
    return (
        df.withColumn("streak", streak_id)
        .withColumn(
            "streak_failures",
            count_if(is_failure).over(Window.partitionBy("rule_id", "streak")),
        )
        .groupBy("rule_id")
        .agg(
            count("*").alias("runs_checked"),
            count_if(is_failure).alias("runs_failed"),
            F.max("run_id").alias("latest_run_id"),
            max_by("success", "run_id").alias("latest_success"),
            F.max(when(is_failure, col("run_id"))).alias("last_failed_run_id"),
            F.max("streak_failures").alias("longest_failure_streak"),
        )
    )


def read_suites(
    spark: SparkSession, data_dir: str, *table_names: str
) -> tuple[list[Rule], dict[str, DataFrame]]:
    """Read the given input tables and return their configured rules along with the tables, keyed by name."""
    config_df, *input_dfs = read_inputs(spark, data_dir, "quality_rules", *table_names)
    tables = dict(zip(table_names, input_dfs))
    return parse_rules(config_df, tables), tables


def check_inputs(warehouse: Warehouse, data_dir: str, *table_names: str) -> DataFrame:
    """Validate the given input tables against the rules in `data_dir`, then store and return the results."""
    rules, tables = read_suites(warehouse.spark, data_dir, *table_names)
    return append_results(
        warehouse, evaluate(warehouse.spark, rules, tables, CHECKED_WHOLE)
    )


def dq_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every batch of both feeds and both stored tables against the configured rules, and store the results."""
    return check_inputs(Warehouse.scratch(spark), data_dir, *CHECKED_INPUTS)


def dq_result_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each run's results and summarize them per rule to distinguish transient from persistent failures."""
    warehouse = Warehouse.scratch(spark)
    append_results_per_run(
        warehouse,
        evaluate(spark, *read_suites(spark, data_dir, "customer_feed", "order_feed")),
    )
    return summarize_rule_history(warehouse.table(DQ_RESULTS).read())
