"""Tests that evaluate the models on held-out data against naive baselines."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import mean, median

import numpy as np
import pandas as pd
import pytest

from stratamart.models.delivery_time import delivery_time_model
from stratamart.models.forecast import daily_orders_forecast
from stratamart.models.recommendations import (
    POPULARITY_PRIOR_WEIGHT,
    item_recommendations,
    recommend,
)
from stratamart.models.repeat_orders import repeat_order_model
from stratamart.models.segments import customer_segments
from stratamart.operators.frames import create_local_df
from stratamart.schemas import ORDER
from tests import brute_force
from tests.brute_force import day, group_by
from tests.messy import generate_messy_tables
from tests.support import (
    assert_same_rows,
    at,
    read_records,
    collect_records,
    runs,
    write_inputs,
)

MID_MARCH = at("2024-03-18")
REALISTIC_DATASETS = ("sample", "large")


def count_deliveries_by_state_and_day(data_dir):
    states = brute_force.get_latest_customer_states(
        read_records(data_dir, "customer_feed")
    )
    orders = brute_force.get_latest_orders(read_records(data_dir, "order_feed"))
    return Counter(
        (states.get(order["customer_id"]), day(order["delivered_on"]))
        for order in orders
    )


def compute_lead_time_hours(order):
    placed_at = order["datetime_order_placed"]
    delivered_at = order["delivered_on"]
    return (
        (delivered_at - placed_at) / timedelta(hours=1)
        if placed_at and delivered_at and delivered_at >= placed_at
        else None
    )


def read_placed_orders(data_dir):
    return [
        row
        for row in read_records(data_dir, "order_feed")
        if row["datetime_order_placed"]
    ]


def group_items_by_customer(orders):
    orders_with_item = (order for order in orders if order["item_id"] is not None)
    return {
        customer_id: {row["item_id"] for row in rows}
        for customer_id, rows in group_by(orders_with_item, "customer_id").items()
    }


@runs(daily_orders_forecast)
def test_forecast_covers_every_state_and_day(result, data_dir):
    assert all(0 <= row.pop("predicted_orders") < math.inf for row in result)
    delivery_counts = count_deliveries_by_state_and_day(data_dir)
    expected = [
        {
            "state_id": state["state_id"],
            "deliver_date": deliver_date,
            "actual_orders": delivery_counts[state["state_id"], deliver_date],
        }
        for state in read_records(data_dir, "state_codes")
        for deliver_date in (MID_MARCH.date() + timedelta(days) for days in range(14))
    ]
    assert_same_rows(result, expected)


@runs(daily_orders_forecast, on=REALISTIC_DATASETS)
def test_forecast_beats_state_daily_mean_baseline(result, data_dir):
    delivery_counts = count_deliveries_by_state_and_day(data_dir)
    train_dates = [date(2024, 1, 29) + timedelta(days) for days in range(49)]
    model_error = sum(
        abs(row["actual_orders"] - row["predicted_orders"]) for row in result
    )
    baseline_error = sum(
        abs(
            row["actual_orders"]
            - mean(
                delivery_counts[row["state_id"], train_date]
                for train_date in train_dates
            )
        )
        for row in result
    )
    assert model_error <= 0.95 * baseline_error


@runs(delivery_time_model)
def test_delivery_time_is_predicted_for_every_new_order(result, data_dir):
    assert all(0 <= row.pop("predicted_hours") < math.inf for row in result)
    expected = [
        {"order_id": order["order_id"], "actual_hours": compute_lead_time_hours(order)}
        for order in brute_force.get_latest_orders(read_records(data_dir, "order_feed"))
        if order["datetime_order_placed"]
        and order["datetime_order_placed"] >= MID_MARCH
    ]
    assert_same_rows(result, expected)


@runs(delivery_time_model, on=REALISTIC_DATASETS)
def test_delivery_time_beats_global_median_baseline(result, data_dir):
    orders = brute_force.get_latest_orders(read_records(data_dir, "order_feed"))
    baseline_hours = median(
        compute_lead_time_hours(row)
        for row in orders
        if compute_lead_time_hours(row) is not None and row["delivered_on"] < MID_MARCH
    )
    labeled_rows = [row for row in result if row["actual_hours"] is not None]
    model_error = median(
        abs(row["actual_hours"] - row["predicted_hours"]) for row in labeled_rows
    )
    assert model_error <= 0.6 * median(
        abs(row["actual_hours"] - baseline_hours) for row in labeled_rows
    )


@runs(repeat_order_model)
def test_repeat_order_model_scores_every_customer_with_orders_before_cutoff(
    result, data_dir
):
    assert all(0 <= row.pop("probability") <= 1 for row in result)
    cutoff = at("2024-03-11")
    horizon_end = at("2024-03-25")
    expected = [
        {
            "customer_id": customer_id,
            "ordered_again": any(
                cutoff <= row["datetime_order_placed"] < horizon_end for row in orders
            ),
        }
        for customer_id, orders in group_by(
            read_placed_orders(data_dir), "customer_id"
        ).items()
        if any(row["datetime_order_placed"] < cutoff for row in orders)
    ]
    assert_same_rows(result, expected)


@runs(repeat_order_model, on=REALISTIC_DATASETS)
def test_repeat_order_scores_meet_auc_and_calibration_thresholds(result):
    scores = pd.DataFrame(result)
    labels = scores["ordered_again"]
    roc_auc = (scores["probability"].rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()
    assert roc_auc >= 0.68
    assert abs(scores["probability"].mean() - labels.mean()) <= 0.15


@pytest.mark.parametrize(
    ("query", "outcome", "time", "cutoff"),
    [
        (daily_orders_forecast, "actual_orders", "delivered_on", MID_MARCH),
        (delivery_time_model, "actual_hours", "delivered_on", MID_MARCH),
        (
            repeat_order_model,
            "ordered_again",
            "datetime_order_placed",
            at("2024-03-11"),
        ),
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, small_dir, tmp_path, query, outcome, time, cutoff
):
    tables = {
        name: read_records(small_dir, name)
        for name in ("order_feed", "customer_feed", "state_codes")
    }
    for order in tables["order_feed"]:
        if order[time] and order[time] >= cutoff:
            order[time] += timedelta(days=10)
    shifted_df = query(spark, write_inputs(tmp_path, tables))
    assert_same_rows(shifted_df.drop(outcome), query(spark, small_dir).drop(outcome))


def standardize_features(segments):
    log_features = np.log1p(
        segments[["recency_days", "order_count", "item_count"]].astype(float)
    )
    return ((log_features - log_features.mean()) / log_features.std(ddof=0)).fillna(0)


@runs(customer_segments)
def test_segments_assign_customers_to_nearest_centroid(result_table, data_dir):
    as_of = at("2024-04-01")
    orders_by_customer = group_by(
        (
            row
            for row in read_placed_orders(data_dir)
            if row["datetime_order_placed"] < as_of
        ),
        "customer_id",
    )
    expected = [
        {
            "customer_id": customer_id,
            "recency_days": (
                as_of.date()
                - max(row["datetime_order_placed"] for row in orders).date()
            ).days,
            "order_count": len(group_by(orders, "order_id")),
            "item_count": len(group_by(orders, "item_id")),
        }
        for customer_id, orders in orders_by_customer.items()
    ]
    assert_same_rows(result_table.drop_columns("segment").to_pylist(), expected)
    if expected:
        segments = result_table.to_pandas()
        features = standardize_features(segments)
        centroids = features.groupby(segments["segment"]).mean()
        nearest_segments = centroids.index[
            ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
            .sum(axis=2)
            .argmin(axis=1)
        ]
        assert set(centroids.index) <= set(range(5))
        assert (nearest_segments == segments["segment"]).mean() >= 0.95


@runs(customer_segments, on=REALISTIC_DATASETS)
def test_segments_explain_most_variance(result):
    segments = pd.DataFrame(result)
    features = standardize_features(segments)
    residuals = features - features.groupby(segments["segment"]).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.3 * (features**2).to_numpy().sum()


@pytest.mark.parametrize(
    "query",
    [customer_segments, repeat_order_model, item_recommendations, delivery_time_model],
)
def test_models_handle_single_order(spark, tmp_path, query):
    order = {
        "order_id": "a",
        "customer_id": 1,
        "item_id": "i",
        "run_id": "2024-02-05-02-00",
    }
    timestamps = {
        "datetime_order_placed": at("2024-02-01"),
        "delivered_on": at("2024-02-03"),
    }
    rows = query(
        spark, write_inputs(tmp_path, {"order_feed": [order | timestamps]})
    ).collect()
    assert len(rows) == (1 if query in (customer_segments, repeat_order_model) else 0)


@runs(item_recommendations)
def test_recommendations_return_up_to_ten_unpurchased_items(result, data_dir):
    purchases = group_items_by_customer(
        row
        for row in read_placed_orders(data_dir)
        if row["datetime_order_placed"] < MID_MARCH
    )
    catalog = set().union(*purchases.values())
    recommendations = group_by(result, "customer_id")
    assert set(recommendations) <= set(purchases)
    for customer_id, items in purchases.items():
        rows = recommendations[customer_id]
        assert sorted(row["item_rank"] for row in rows) == list(
            range(1, min(10, len(catalog - items)) + 1)
        )
        assert len({row["item_id"] for row in rows} & (catalog - items)) == len(rows)


@runs(item_recommendations, on=REALISTIC_DATASETS)
def test_recommendations_beat_popularity_baseline(result, data_dir):
    orders = read_placed_orders(data_dir)
    train_purchases = group_items_by_customer(
        row for row in orders if row["datetime_order_placed"] < MID_MARCH
    )
    holdout_purchases = defaultdict(
        set,
        group_items_by_customer(
            row for row in orders if row["datetime_order_placed"] >= MID_MARCH
        ),
    )
    buyer_counts = Counter(item for items in train_purchases.values() for item in items)
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    baseline_hits = sum(
        len(
            holdout_purchases[customer_id].intersection(
                [item for item in best_sellers[: len(items) + 10] if item not in items][
                    :10
                ]
            )
        )
        for customer_id, items in train_purchases.items()
    )
    model_hits = sum(
        row["item_id"] in holdout_purchases[row["customer_id"]] for row in result
    )
    assert model_hits >= 2 * baseline_hits


def test_recommendations_match_brute_force_top_scores(spark, as_if_large):
    orders = [
        order
        for order in generate_messy_tables(seed=2)["order_feed"]
        if order["item_id"]
    ]
    categories = {
        order["item_id"]: ["lamp", "rug", "kite", "drum"][int(order["item_id"][5:]) % 4]
        for order in orders
    }
    orders_df = create_local_df(
        spark,
        [
            order | {"item_name": f"Oak {categories[order['item_id']]} "}
            for order in orders
        ],
        ORDER,
    )
    recommendations = group_by(
        collect_records(recommend(orders_df, count=3).orderBy("item_rank")),
        "customer_id",
    )

    purchases = group_items_by_customer(orders)
    buyer_counts = Counter(item for items in purchases.values() for item in items)
    category_totals = Counter(categories[item] for item in buyer_counts.elements())
    for customer_id, items in purchases.items():
        category_affinity = Counter(categories[item] for item in items)
        scores = {
            item: count
            * (
                category_affinity[categories[item]] / category_totals[categories[item]]
                + POPULARITY_PRIOR_WEIGHT / buyer_counts.total()
            )
            for item, count in buyer_counts.items()
            if item not in items
        }
        top_scores = sorted(scores.values(), reverse=True)[:3]
        assert [
            scores[row["item_id"]] for row in recommendations[customer_id]
        ] == pytest.approx(top_scores)
