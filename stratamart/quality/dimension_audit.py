"""Integrity checks for the customer dimension's SCD2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from stratamart.functions.keys import build_surrogate_key
from stratamart.operators.timeline import Timeline
from stratamart.sources.extracts import read_input


def audit_histories(dimension: DataFrame) -> DataFrame:
    """Count versions, open versions, invalid and duplicate keys, gaps and overlaps per ID, and flag valid histories."""
    has_valid_key = col("customer_sur_id") == build_surrogate_key("id", "valid_from")
    key_stats = (
        dimension.groupBy("id", "customer_sur_id")
        .agg(
            count("*").alias("rows"),
            count_if("is_current").alias("open"),
            count_if(has_valid_key).alias("right"),
        )
        .groupBy("id")
        .agg(
            F.sum("rows").alias("version_count"),
            F.sum("open").alias("open_count"),
            F.sum(col("rows") - col("right")).alias("wrong_keys"),
            expr("sum(if(customer_sur_id IS NULL, 0, rows - 1)) AS repeated_keys"),
        )
    )
    return (
        key_stats.join(_count_gaps_and_overlaps(dimension), "id", "left")
        .fillna(0, ["gap_count", "overlap_count"])
        .withColumn(
            "is_sound",
            expr(
                "open_count = 1 AND wrong_keys + repeated_keys + gap_count + overlap_count = 0"
            ),
        )
    )


def _count_gaps_and_overlaps(dimension: DataFrame) -> DataFrame:
    """Count the rows per ID that start after (gaps) or before (overlaps) the maximum `valid_to` of preceding rows.

    Rows are logically ordered by `valid_from`, then `valid_to`, but ties on `valid_from` are aggregated rather than
    sorted. Unless an earlier version covers their start, each tied row after the first is compared with the previous
    row's `valid_to`, which is equivalent to checking every `valid_to` in the group except the largest.
    """
    dated_versions = dimension.filter("valid_from IS NOT NULL")
    stats_by_start = dated_versions.groupBy("id", "valid_from").agg(
        count("*").alias("rows"),
        F.max("valid_to").alias("last_end"),
        expr(
            "count_if(valid_to < valid_from) - int(max(valid_to) < valid_from) AS after_own_end"
        ),
        expr(
            "count_if(valid_to > valid_from) - int(max(valid_to) > valid_from) AS before_own_end"
        ),
    )
    gaps_expr = "if(covered_until >= valid_from, 0, after_own_end + int(covered_until IS NOT NULL))"
    overlaps_expr = "if(covered_until > valid_from, rows, before_own_end)"
    return (
        Timeline.of(dated_versions, ["id"], "valid_from")
        .with_running_max(
            stats_by_start, "covered_until", col("last_end"), own_row=False
        )
        .groupBy("id")
        .agg(
            expr(f"sum({gaps_expr}) AS gap_count"),
            expr(f"sum({overlaps_expr}) AS overlap_count"),
        )
    )


def dim_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each customer's stored history for multiple open versions, invalid keys, gaps and overlaps."""
    return audit_histories(read_input(spark, data_dir, "stored_dim_customer"))
