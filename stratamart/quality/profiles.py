"""Per-run profiling of extracts: column statistics, drift from the previous run, and heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from stratamart.operators.frames import union_all
from stratamart.operators.skew import lookup, merge_group
from stratamart.schemas import TEXT
from stratamart.sources.extracts import read_feeds, read_input
from stratamart.storage.scratch import materialize_if_large

# A heavy hitter appears in at least 0.5% of a run's rows. The threshold is slightly lower to allow for sketch error.
HEAVY_HITTER_THRESHOLD = 0.0045

# Enough counters to keep the estimation error below 0.05% of a run's rows.
SKETCH_COUNTERS = 6000


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count and top value frequency per run and column.

    String columns also get a blank count and a maximum length.
    """
    fields = [field for field in df.schema if field.name != "run_id"]
    # Unpivot into one value column per data type to avoid casting numbers and timestamps to strings.
    column_by_type = {TEXT: "text"}
    for field in fields:
        column_by_type.setdefault(field.dataType, f"value_{len(column_by_type)}")
    value_structs = [
        struct(
            lit(field.name).alias("column_name"),
            lit(field.dataType == TEXT).alias("is_text"),
            isnotnull(field.name).alias("has_value"),
            *(
                (
                    col(field.name)
                    if dtype == field.dataType
                    else lit(None).cast(dtype)
                ).alias(column_by_type[dtype])
                for dtype in column_by_type
            ),
        )
        for field in fields
    ]
    unpivoted = df.select("run_id", inline(array(*value_structs)))
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .agg(count("*").alias("copies"))
        .groupBy("run_id", "column_name")
        .agg(
            expr("sum(copies) AS row_count"),
            expr("sum(if(has_value, 0, copies)) AS null_count"),
            expr("count_if(has_value) AS distinct_count"),
            expr("max(if(has_value, copies, 0)) AS top_count"),
            expr(
                "sum(if(trim(text) = '', copies, 0)) FILTER (WHERE is_text) AS blank_count"
            ),
            expr("max(char_length(text)) AS max_length"),
        )
    )


def compute_drift(orders: DataFrame) -> DataFrame:
    """Compute each run's row count and undelivered share, plus its row ratio and item drift from the previous run.

    `item_distance` is the total variation distance between the item name distributions: 0 if identical, 1 if disjoint.
    """
    aggregated = orders.groupBy("run_id", "item_name").agg(
        count("*").alias("rows"), count_if(isnull("delivered_on")).alias("undelivered")
    )
    item_counts = materialize_if_large(aggregated, "item-counts")
    run_totals = item_counts.groupBy("run_id").agg(
        F.sum("rows").alias("row_count"),
        (F.sum("undelivered") / F.sum("rows")).alias("undelivered_share"),
    )
    # One row per run, so this window needs no partitioning.
    run_window = Window.orderBy("run_id")
    window_columns = {
        "previous_run_id": lag("run_id").over(run_window),
        "row_ratio": col("row_count") / lag("row_count").over(run_window),
        "next_run_id": lead("run_id").over(run_window),
    }
    run_stats = materialize_if_large(run_totals.withColumns(window_columns), "runs")
    # Add each item's share to its own run and subtract it from the next, so the sum is the change between runs.
    shares_expr = "stack(2, run_id, rows / row_count, next_run_id, -rows / row_count) AS (run_id, share)"
    distances = (
        lookup(item_counts, run_stats, ["run_id"], "inner")
        .selectExpr("item_name", shares_expr)
        .groupBy("run_id", "item_name")
        .agg(F.sum("share").alias("shift"))
        .groupBy("run_id")
        .agg(expr("least(sum(abs(shift)) / 2, 1) AS distance"))
    )
    return (
        run_stats.join(distances, "run_id")
        .withColumn(
            "item_distance", when(isnotnull("previous_run_id"), col("distance"))
        )
        .drop("next_run_id", "distance")
    )


def find_heavy_hitters(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find the values in about 0.5% or more of a run's rows for each column, with their estimated row counts.

    Each task keeps a fixed-size frequent-items sketch, so the long tail of rare values is never shuffled.
    """
    sketches = [
        expr(f"approx_top_k_accumulate(`{name}`, {SKETCH_COUNTERS})").alias(name)
        for name in columns
    ]
    # Allow an extra entry because null can also appear in the top k.
    top_k = int(1 / HEAVY_HITTER_THRESHOLD) + 2
    top_k_estimates = [
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(`{name}`, {SKETCH_COUNTERS}), {top_k})"
        )
        .cast("array<struct<item: string, count: bigint>>")
        .alias(name)
        for name in columns
    ]
    return (
        df.select("run_id", *columns, merge_group().alias("merge_group"))
        .groupBy("run_id", "merge_group")
        .agg(count("*").alias("row_count"), *sketches)
        .groupBy("run_id")
        .agg(F.sum("row_count").alias("row_count"), *top_k_estimates)
        .unpivot(["run_id", "row_count"], list(columns), "column_name", "top")
        .selectExpr(
            "run_id",
            "row_count",
            "column_name",
            "inline(top) AS (key_value, estimated_rows)",
        )
        .filter(
            isnotnull("key_value")
            & (col("estimated_rows") >= col("row_count") * HEAVY_HITTER_THRESHOLD)
        )
        .drop("row_count")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both feeds per run, as a basis for choosing quality rules."""
    feeds = zip(("customer_feed", "order_feed"), read_feeds(spark, data_dir))
    return union_all(
        profile_columns(df).select(lit(name).alias("table_name"), "*")
        for name, df in feeds
    )


def run_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order extract with the previous one by volume, undelivered share and item distribution."""
    return compute_drift(read_input(spark, data_dir, "order_feed"))


def heavy_hitter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter customer, item and order IDs in each order extract to detect skew and placeholders early."""
    return find_heavy_hitters(
        read_input(spark, data_dir, "order_feed"),
        ["customer_id", "item_id", "order_id"],
    )
