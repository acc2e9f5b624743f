"""Tests that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, md5

from stratamart.marts.buyers import (
    approx_distinct_buyers,
    build_daily_sketches,
    estimate_rolling_buyers,
)
from stratamart.marts.lead_times import ESTIMATED_QUANTILES, approx_lead_time_quantiles
from stratamart.operators.bloom import BloomTable
from stratamart.quality.orders import seen_order_screen
from stratamart.quality.profiles import heavy_hitter_keys, find_heavy_hitters
from tests.brute_force import get_latest_customer_states, group_by
from tests.support import read_records, runs


@runs(approx_distinct_buyers)
def test_distinct_buyer_estimates_are_close_to_exact_counts(result, data_dir):
    states = get_latest_customer_states(read_records(data_dir, "customer_feed"))
    buyers = defaultdict(set)
    for order in read_records(data_dir, "order_feed"):
        if order["customer_id"] is not None and order["delivered_on"]:
            buyers[states.get(order["customer_id"]), order["delivered_on"].date()].add(
                order["customer_id"]
            )

    assert Counter((row["state_id"], row["deliver_date"]) for row in result) == Counter(
        buyers.keys()
    )
    for state, window_end, *estimates in map(dict.values, result):
        for estimate, window_days in zip(estimates, (1, 28), strict=True):
            daily_buyers = (
                buyers.get((state, window_end - timedelta(offset)), set())
                for offset in range(window_days)
            )
            exact_count = len(set().union(*daily_buyers))
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_buyer_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    orders = spark.range(300_000).selectExpr(
        "id % 200000 AS customer_id",
        "TIMESTAMP_NTZ '2024-03-01' + make_dt_interval(int(id div 150000)) AS delivered_on",
    )
    sketches = build_daily_sketches(
        orders, spark.range(0).selectExpr("id AS customer_id", "'AA' AS state_id")
    )
    assert sketches.agg(F.max(length("buyers"))).first()[0] < 9000
    second_day = estimate_rolling_buyers(sketches).orderBy(desc("deliver_date")).first()
    assert abs(second_day.buyers_day / 150_000 - 1) < 0.04
    assert abs(second_day.buyers_28d / 200_000 - 1) < 0.04


@runs(approx_lead_time_quantiles, on=("sample", "large", "messy", "empty"))
def test_lead_time_quantiles_are_within_rank_tolerance(result, data_dir):
    lead_times = defaultdict(list)
    for order in read_records(data_dir, "order_feed"):
        placed = order["datetime_order_placed"]
        delivered = order["delivered_on"]
        if placed and delivered and delivered >= placed:
            lead_times[order["item_name"]].append(
                (delivered - placed) // timedelta(seconds=1)
            )

    expected_counts = {name: len(values) for name, values in lead_times.items()}
    assert {row["item_name"]: row["row_count"] for row in result} == expected_counts
    for row in result:
        sorted_times = sorted(lead_times[row["item_name"]])
        tolerance = 0.005 * len(sorted_times) + 1
        assert row["p50_seconds"] <= row["p95_seconds"] <= row["p99_seconds"]
        for name, quantile in ESTIMATED_QUANTILES.items():
            min_rank = bisect_left(sorted_times, row[name]) + 1
            max_rank = bisect_right(sorted_times, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * len(sorted_times)
                <= max_rank + tolerance
            )


@runs(heavy_hitter_keys, on=("sample", "large", "messy", "empty"))
def test_heavy_hitters_include_frequent_values_and_exclude_infrequent_values(
    result, data_dir
):
    estimates = {
        (row["run_id"], row["column_name"], row["key_value"]): row["estimated_rows"]
        for row in result
    }
    orders_by_run = group_by(read_records(data_dir, "order_feed"), "run_id")
    exact_counts = {
        (run_id, name, str(value)): len(rows)
        for run_id, orders in orders_by_run.items()
        for name in ("customer_id", "item_id", "order_id")
        for value, rows in group_by(orders, name).items()
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.005 * len(orders_by_run[key[0]])
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.004 * len(orders_by_run[key[0]])
        assert abs(estimate - exact_counts[key]) <= 0.001 * len(orders_by_run[key[0]])


def test_heavy_hitters_are_detected_when_cardinality_far_exceeds_counters(spark):
    value_expr = "CASE WHEN id % 1000 < 5 THEN -1 WHEN id % 10000 BETWEEN 10 AND 48 THEN -2 ELSE id END AS value"
    df = spark.range(1_000_000, numPartitions=16).selectExpr(
        "'run' AS run_id", value_expr
    )
    (heavy_hitter,) = find_heavy_hitters(df, ["value"]).collect()
    assert heavy_hitter.key_value == "-1"
    assert abs(heavy_hitter.estimated_rows - 5000) <= 500


@runs(seen_order_screen)
def test_order_bloom_filter_has_no_false_negatives_and_few_false_positives(
    result, data_dir
):
    published_ids = set(
        group_by(read_records(data_dir, "stored_fct_orders"), "order_id")
    )
    incoming_ids = set(group_by(read_records(data_dir, "order_feed"), "order_id"))
    assert sorted(row["order_id"] for row in result) == sorted(incoming_ids)
    assert all(row["maybe_published"] is not None for row in result)
    flagged_ids = {row["order_id"] for row in result if row["maybe_published"]}
    assert incoming_ids & published_ids <= flagged_ids
    assert (
        len(flagged_ids - published_ids) <= 0.01 * len(incoming_ids - published_ids) + 5
    )


def test_bloom_table_uses_under_four_bytes_per_key(spark, folder):
    keys = spark.range(200_000).select("id", md5(col("id").cast("string")).alias("key"))
    BloomTable(folder).build(keys.filter("id < 100000"), "key")
    assert (
        sum(file.stat().st_size for file in Path(folder.path).rglob("*.parquet"))
        < 4 * 100_000
    )
    assert (
        100_000
        <= BloomTable(folder).probe(keys, "key", "found").filter("found").count()
        <= 101_000
    )
