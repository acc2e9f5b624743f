"""Tests that skew-safe operators match their native Spark equivalents and distribute hot keys across partitions."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    floor,
    lag,
    lead,
    row_number,
    spark_partition_id,
)

from stratamart.operators.components import connected_components
from stratamart.operators.frames import collect_control_rows, create_local_df
from stratamart.operators.latest import get_max_row_per_key
from stratamart.operators.pairs import find_frequent_pairs
from stratamart.operators.ranking import select_ranks
from stratamart.operators.skew import find_hot_keys, lookup, lookup_skewed_table
from stratamart.operators.timeline import Timeline, as_of_join
from stratamart.schemas import LONG, schema
from stratamart.session import temporary_settings
from tests import brute_force
from tests.support import assert_same_rows, collect_records

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_skewed_df(spark, num_rows):
    """Create a DataFrame where a third of the keys are 7 and a quarter are null. Timestamps are unique and unsorted."""
    return spark.range(num_rows, numPartitions=4).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 8 < 3 THEN NULL ELSE id % 101 END AS key",
        "TIMESTAMP_NTZ '2024-03-10 02:00' + make_dt_interval(0, 0, 0, id * 7919 % 1000003 / 1e6) AS time",
        "hash(id) % 1000 AS value",
    )


def get_max_partition_fraction(df):
    partition_stats = (
        df.groupBy(spark_partition_id())
        .agg(F.count("*").alias("rows"), F.max(F.hash(*df.columns)))
        .collect()
    )
    return max(stats.rows for stats in partition_stats) / sum(
        stats.rows for stats in partition_stats
    )


def test_max_row_per_key_ranks_nulls_lowest_and_strings_by_code_point(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, 'ｚ', 2), (1, '🎁', 2), (1, NULL, 2), (1, '🎈', 1), (NULL, NULL, NULL)"
    )
    assert set(get_max_row_per_key(df, ["col1"], by=["col3"]).collect()) == {
        (1, "🎁", 2),
        (None, None, None),
    }


def test_hot_keys_must_exceed_average_partition_size(spark):
    with temporary_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        assert len(find_hot_keys(create_skewed_df(spark, 200_000), ["key"])) == 2
        assert find_hot_keys(create_skewed_df(spark, 200_000), ["value"]) == {}
        assert find_hot_keys(create_skewed_df(spark, 3_000), ["key"]) == {}


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("condition", ["true", "value < bound"])
def test_lookup_matches_native_join(spark, as_if_large, how, condition):
    df = create_skewed_df(spark, 600)
    lookup_df = spark.range(120).selectExpr(
        "int(nullif(id % 60, 0)) AS key", "id AS bound"
    )
    expected_df = df.join(
        lookup_df.toDF("other", "bound"), expr(f"key = other AND {condition}"), how
    ).drop("other")
    assert_same_rows(
        lookup(df, lookup_df, ["key"], how, condition=expr(condition)), expected_df
    )


@pytest.mark.parametrize("condition", [None, "value < bound"])
def test_lookup_skewed_table_matches_native_join(spark, as_if_large, condition):
    df = create_skewed_df(spark, 300)
    lookup_df = create_skewed_df(spark, 150).selectExpr(
        "int(key) AS key", "value AS bound"
    )
    expected_df = df.join(
        lookup_df.toDF("other", "bound"),
        expr(f"key = other AND {condition or 'true'}"),
        "left",
    )
    max_bounds_df = lookup_df.groupBy("key").agg(F.max("bound").alias("bound"))
    actual_df = lookup_skewed_table(
        df,
        lookup_df,
        ["key"],
        condition=condition and expr(condition),
        likeliest=max_bounds_df,
    )
    assert_same_rows(actual_df, expected_df.drop("other"))


def test_lookup_and_timeline_distribute_hot_key_across_partitions(spark):
    df = create_skewed_df(spark, 200_000)
    totals_df = df.groupBy("key").agg(F.sum("value").alias("total"))
    with temporary_settings(
        spark, NO_BROADCAST_OR_COALESCE_CONF | {"spark.sql.shuffle.partitions": "32"}
    ):
        assert get_max_partition_fraction(df.join(totals_df, "key", "left")) > 1 / 3
        assert get_max_partition_fraction(lookup(df, totals_df, ["key"])) < 1 / 8
        assert (
            get_max_partition_fraction(lookup_skewed_table(totals_df, df, ["key"]))
            < 1 / 8
        )
        timeline = Timeline.of(df, ["key"], "time")
        assert (
            get_max_partition_fraction(timeline.with_next(df, "next", col("value")))
            < 1 / 8
        )


def test_sliced_timeline_matches_native_window_functions(spark, as_if_large):
    df = create_skewed_df(spark, 900)
    value_col = col("value")
    timeline = Timeline.of(df, ["key"], "time")
    assert len(timeline.cuts) == 2
    window = Window.partitionBy("key").orderBy("time")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    # Filtering out most rows leaves some time slices empty.
    for input_df in (df, df.filter("value > 950")):
        for actual_df, expected_col in [
            (
                timeline.with_previous(input_df, "out", value_col),
                lag(value_col).over(window),
            ),
            (
                timeline.with_next(input_df, "out", value_col),
                lead(value_col).over(window),
            ),
            (
                timeline.with_running_sum(input_df, "out", value_col),
                F.sum(value_col).over(window),
            ),
            (
                timeline.with_running_max(input_df, "out", value_col),
                F.max(value_col).over(window),
            ),
            (
                timeline.with_running_max(input_df, "out", value_col, own_row=False),
                F.max(value_col).over(preceding_window),
            ),
        ]:
            assert_same_rows(actual_df, input_df.withColumn("out", expected_col))


def test_as_of_join_selects_latest_version_at_or_before_each_event(spark, as_if_large):
    events_df = create_skewed_df(spark, 600).selectExpr(
        "key", "if(value > 900, NULL, time) AS time"
    )
    events_df = events_df.union(events_df)
    versions_df = (
        create_skewed_df(spark, 900)
        .filter("value % 4 = 0")
        .toDF("key", "since", "value")
    )
    versions_by_key = brute_force.group_by(collect_records(versions_df), "key")

    def join_latest_version(event):
        candidates = [
            row
            for row in versions_by_key.get(event["key"], [])
            if event["time"] and row["since"] <= event["time"]
        ]
        return event | max(
            candidates,
            key=lambda row: row["since"],
            default={"since": None, "value": None},
        )

    assert_same_rows(
        as_of_join(events_df, versions_df, "key", "time", "since"),
        map(join_latest_version, collect_records(events_df)),
    )


def test_as_of_join_distributes_hot_key_with_identical_timestamps(spark):
    timestamp_literal = "TIMESTAMP_NTZ '2024-03-10 02:00:00.5'"
    df = create_skewed_df(spark, 200_000).withColumn(
        "time", expr(f"if(key = 7, {timestamp_literal}, time)")
    )
    max_value = df.filter("key = 7").agg(F.max("value")).first()[0]
    with temporary_settings(
        spark, NO_BROADCAST_OR_COALESCE_CONF | {"spark.sql.shuffle.partitions": "32"}
    ):
        events_df = df.toDF("key", "time", "own")
        versions_df = df.toDF("key", "since", "value")
        joined_df = as_of_join(events_df, versions_df, "key", "time", "since")
        assert get_max_partition_fraction(joined_df) < 1 / 8
        assert joined_df.filter("key = 7").select("value").distinct().collect() == [
            (max_value,)
        ]


def test_select_ranks_matches_filtered_row_number(spark):
    df = create_skewed_df(spark, 900)
    window = Window.partitionBy("key")
    rank = row_number().over(window.orderBy("value", "time"))
    ranked_df = df.withColumns(
        {"first_rank": rank, "last_rank": rank, "group_size": F.count("*").over(window)}
    )

    def contains_median(first_rank, last_rank, group_size):
        return ceil(group_size / 2).between(first_rank, last_rank)

    actual_df = select_ranks(
        df, ["key"], ["value", "time"], floor(col("value") / 100), contains_median
    )
    assert_same_rows(actual_df, ranked_df.filter("first_rank = ceil(group_size / 2)"))


def test_connected_components_on_path_star_and_random_graphs(spark, as_if_large):
    rng = Random(4)
    edges = [
        *pairwise(range(120)),
        *pairwise(rng.sample(range(200, 320), 120)),
        *((leaf, 999) for leaf in range(400, 600)),
        *((rng.randrange(700, 800), rng.randrange(700, 800)) for _ in range(60)),
    ]
    edges_df = create_local_df(
        spark, [{"a": a, "b": b} for a, b in edges], schema(a=LONG, b=LONG)
    )
    rows_by_component = brute_force.group_by(
        collect_records(connected_components(edges_df)), "component"
    )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    actual = sorted(
        sorted(row["node"] for row in rows) for rows in rows_by_component.values()
    )
    assert actual == sorted(map(sorted, set(expected.values())))


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_match_brute_force_counts(spark, as_if_large, min_baskets):
    rng = Random(5)
    baskets = [
        sorted(rng.sample(range(40), size)) for size in [40, 35, 30, 30, *range(1, 12)]
    ]
    basket_items = [
        {"basket": basket_id, "item": item}
        for basket_id, items in enumerate(baskets)
        for item in items
    ]
    item_counts = Counter(row["item"] for row in basket_items)
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    expected = [
        {
            "item_a": a,
            "item_b": b,
            "both_count": count,
            "a_count": item_counts[a],
            "b_count": item_counts[b],
        }
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    ]
    actual_df = find_frequent_pairs(
        create_local_df(spark, basket_items, schema(basket=LONG, item=LONG)),
        min_baskets,
        chunk_items=6,
    )
    assert_same_rows(actual_df, expected)


def test_collect_control_rows_raises_instead_of_truncating(spark):
    assert len(collect_control_rows(spark.range(3), at_most=3)) == 3
    with pytest.raises(ValueError, match="at most 3"):
        collect_control_rows(spark.range(4), at_most=3)
