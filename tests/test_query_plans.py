"""Tests for column pruning, predicate pushdown and shuffle counts in physical plans."""

from __future__ import annotations

import re

import pytest

from stratamart.dimension.changes import scd2_change_set
from stratamart.facts.keys import fct_orders_as_of, fct_orders_current_lookup
from stratamart.facts.orders import get_latest_orders
from stratamart.marts.lead_times import approx_lead_time_quantiles
from stratamart.marts.sales import count_by_version_state
from stratamart.operators.sizes import repartition_for_parallelism
from stratamart.operators.upsert import upsert
from stratamart.plans.load import filter_by_runs
from stratamart.quality.profiles import heavy_hitter_keys
from stratamart.session import temporary_settings
from stratamart.sources.extracts import read_input, read_inputs
from stratamart.sources.messages import member_census, parse_orders


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def get_scanned_columns(plan):
    return [
        re.findall(r"(\w+):", columns)
        for columns in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange$", plan, re.MULTILINE))


def test_single_run_filter_is_pushed_down(spark, messy_dir, plan_of):
    assert "EqualTo(run_id,r1)" in plan_of(
        filter_by_runs(read_input(spark, messy_dir, "order_feed"), "r1")
    )


def test_latest_orders_prunes_columns_after_last_requested(spark, messy_dir, plan_of):
    plan = plan_of(
        get_latest_orders(read_input(spark, messy_dir, "order_feed"), "customer_id")
    )
    assert get_scanned_columns(plan) == [["order_id", "customer_id", "run_id"]]


def test_salted_mart_prunes_columns_and_pushes_down_is_current_filter(
    spark, messy_dir, plan_of, as_if_large
):
    plan = plan_of(
        count_by_version_state(
            *read_inputs(spark, messy_dir, "stored_fct_orders", "stored_dim_customer")
        )
    )
    assert "_salt" in plan and "EqualTo(is_current,true)" in plan
    assert get_scanned_columns(plan) == [
        ["delivered_on", "customer_sur_id", "run_id"],
        ["customer_sur_id", "state_id", "is_current"],
    ]


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (heavy_hitter_keys, ["order_id", "customer_id", "item_id", "run_id"]),
        (
            approx_lead_time_quantiles,
            ["item_name", "delivered_on", "datetime_order_placed"],
        ),
    ],
)
def test_sketch_queries_use_single_pruned_scan(
    spark, messy_dir, plan_of, query, columns
):
    assert get_scanned_columns(plan_of(query(spark, messy_dir))) == [columns]


@pytest.mark.parametrize("query", [scd2_change_set, fct_orders_current_lookup])
def test_joins_with_few_open_versions_per_id_shuffle_each_side_once(
    spark, sample_dir, plan_of, as_if_large, query
):
    plan = plan_of(query(spark, sample_dir))
    assert count_shuffles(plan) == 2 and "Broadcast" not in plan


@pytest.mark.parametrize("query", [scd2_change_set, fct_orders_current_lookup])
def test_joins_split_skewed_key_with_many_open_versions(
    spark, messy_dir, plan_of, as_if_large, query
):
    plan = plan_of(query(spark, messy_dir))
    # Matched and unmatched rows use separate joins. The unmatched join also deduplicates the dimension by id.
    assert "_part#" in plan and count_shuffles(plan) == 5 and "Broadcast" not in plan


def test_joins_with_small_dimension_avoid_shuffle(spark, messy_dir, plan_of):
    assert count_shuffles(plan_of(fct_orders_current_lookup(spark, messy_dir))) == 0


def test_upsert_shuffles_source_once(spark, sample_dir, plan_of, as_if_large):
    facts, orders = read_inputs(spark, sample_dir, "stored_fct_orders", "order_feed")
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert "ReusedExchange" in plan_of(
            upsert(facts.select(*orders.columns), orders, ["order_id"])
        )


@pytest.mark.parametrize("read", [parse_orders, member_census])
def test_each_message_is_parsed_once(spark, messy_dir, plan_of, read):
    assert (
        plan_of(read(read_input(spark, messy_dir, "order_messages"))).count("from_json")
        == 1
    )


def test_as_of_lookup_uses_one_shuffle_and_no_join(spark, messy_dir, plan_of):
    plan = plan_of(fct_orders_as_of(spark, messy_dir))
    assert count_shuffles(plan) == 1 and "Join" not in plan


def test_only_medium_inputs_are_repartitioned_for_parallelism(spark, plan_of):
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "8m"}):
        plans = [
            plan_of(repartition_for_parallelism(spark.range(num_rows), "id"))
            for num_rows in (10**3, 10**6, 10**12)
        ]
    assert [count_shuffles(plan) for plan in plans] == [
        0,
        spark.sparkContext.defaultParallelism > 1,
        0,
    ]
