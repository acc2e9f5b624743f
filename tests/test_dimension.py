"""Tests for dimension merge invariants and for dimension jobs that cannot be expressed in SQL."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from stratamart.dimension.extract_log import (
    CUSTOMER_VERSIONS,
    customer_version_upsert,
    upsert_runs,
)
from stratamart.dimension.history import (
    dim_customer_run_replay,
    rebuild_history,
    replay,
    weave,
    publish_history_merge,
)
from stratamart.dimension.identity import customer_identity_clusters
from stratamart.dimension.merges import (
    merge_current,
    merge_ignoring_late,
    merge_newest,
    publish_merge,
)
from stratamart.dimension.repairs import close_surplus_versions, migrate_keys
from stratamart.dimension.versions import ATTRIBUTES
from stratamart.functions.keys import build_surrogate_key
from stratamart.operators.frames import create_local_df
from stratamart.plans.load import filter_by_runs
from stratamart.quality.dimension_audit import audit_histories
from stratamart.schemas import CUSTOMER_FEED
from stratamart.sources.extracts import read_input, read_inputs, collect_run_ids
from stratamart.storage.folders import Folder
from stratamart.storage.warehouse import DIM_CUSTOMER, FCT_ORDERS
from tests import brute_force
from tests.brute_force import OPEN_END, get_max_row, group_by
from tests.scenarios import customer, order, stored
from tests.support import (
    assert_same_rows,
    at,
    data_files,
    read_records,
    runs,
    count_shuffled_rows,
)


@pytest.mark.parametrize(
    ("time", "text"),
    [
        ("2024-02-01 06:30:00.250", "72024-02-01 06:30:00.25"),
        ("2024-03-10 02:30:00.000", "72024-03-10 02:30:00"),
    ],
)
def test_surrogate_key_is_md5_of_id_and_timestamp(spark, time, text):
    df = spark.sql(
        f"SELECT 7L AS id, TIMESTAMP_NTZ '{time}' AS time, md5('{text}') AS expected"
    )
    surrogate_key, expected = df.select(
        build_surrogate_key("id", "time"), "expected"
    ).first()
    assert surrogate_key == expected


@pytest.mark.parametrize("merge", [merge_newest, merge_current, merge_ignoring_late])
def test_merge_is_idempotent(spark, warehouse, sample_dir, merge):
    dim_df, customers_df = read_inputs(
        spark, sample_dir, "stored_dim_customer", "customer_feed"
    )
    warehouse.adopt({DIM_CUSTOMER: dim_df})
    merged_df = publish_merge(warehouse, merge, customers_df, "once")
    assert merged_df.count() > dim_df.count()
    assert_same_rows(publish_merge(warehouse, merge, customers_df, "twice"), merged_df)


def test_rebuilt_history_passes_audit(spark, messy_dir):
    dim_df, customers_df = read_inputs(
        spark, messy_dir, "stored_dim_customer", "customer_feed"
    )
    assert audit_histories(dim_df).filter("NOT is_sound").count() > 0
    assert (
        audit_histories(rebuild_history(dim_df, customers_df, ["run_id"]))
        .filter("NOT is_sound")
        .count()
        == 0
    )


def test_history_merge_preserves_surrogate_keys_and_unaffected_customers(spark):
    versions = [
        stored(1, 5, customer_sur_id="odd"),
        stored(1, None, customer_sur_id="untimed"),
        *[stored(2, 5)] * 2,
    ]
    dim_df = create_local_df(spark, versions, DIM_CUSTOMER.schema)
    batch_df = create_local_df(
        spark, [customer("r01", 1, 3), customer("r01", 1, 5, "BB")], CUSTOMER_FEED
    )
    merged_df = weave(dim_df, batch_df, ["run_id"])
    assert_same_rows(merged_df.filter("id = 2"), versions[2:])
    assert set(
        merged_df.filter("id = 1")
        .select("customer_sur_id", "state_id", "is_current")
        .collect()
    ) == {
        (stored(1, 3)["customer_sur_id"], "AA", False),
        ("odd", "BB", True),
        ("untimed", "AA", False),
    }


def test_close_surplus_versions_leaves_one_current_version_and_preserves_keys(
    spark, messy_dir
):
    dim_df = read_input(spark, messy_dir, "stored_dim_customer")
    repaired_df = close_surplus_versions(dim_df)
    assert_same_rows(
        repaired_df.filter("is_current").select("id"),
        dim_df.filter("is_current").select("id").distinct(),
    )
    assert_same_rows(
        *(df.select("id", "customer_sur_id").distinct() for df in (repaired_df, dim_df))
    )
    assert_same_rows(close_surplus_versions(repaired_df), repaired_df)


def test_key_migration_rekeys_dimension_and_facts_idempotently(spark, warehouse):
    def build_tokyo_time_key(customer_id):
        return brute_force.version_key(customer_id, at("2024-01-06 09:00"))

    def build_fact(run_id, surrogate_key):
        return order(run_id, "a", 1) | {
            "customer_sur_id": surrogate_key,
            "etl_inserted": at("2024-02-02"),
        }

    unchanged_versions = [
        stored(2, 5, customer_sur_id="unexplained"),
        stored(3, 5),
        stored(3, 5, customer_sur_id=build_tokyo_time_key(3)),
    ]
    unchanged_facts = [
        build_fact("r1", None),
        build_fact("r2", "unexplained"),
        build_fact("r2", build_tokyo_time_key(3)),
    ]
    dim_table = warehouse.table(DIM_CUSTOMER)
    fact_table = warehouse.table(FCT_ORDERS)
    dim_table.write(
        create_local_df(
            spark,
            [
                stored(1, 5, customer_sur_id=build_tokyo_time_key(1)),
                *unchanged_versions,
            ],
            DIM_CUSTOMER.schema,
        )
    )
    fact_table.write(
        create_local_df(
            spark,
            [build_fact("r1", build_tokyo_time_key(1)), *unchanged_facts],
            FCT_ORDERS.schema,
        )
    )
    r2_files_before = data_files(fact_table.folders()["r2"])

    assert migrate_keys(warehouse).select(
        "id", "zone_offset_minutes", "facts_rekeyed"
    ).collect() == [(1, 540, 1)]
    assert migrate_keys(warehouse).collect() == []
    assert_same_rows(dim_table.read(), [stored(1, 5), *unchanged_versions])
    assert_same_rows(
        fact_table.read(),
        [build_fact("r1", stored(1, 5)["customer_sur_id"]), *unchanged_facts],
    )
    assert data_files(fact_table.folders()["r2"]) == r2_files_before


@runs(dim_customer_run_replay)
def test_replay_matches_applying_runs_sequentially(result, data_dir):
    timestamped_rows = (
        row
        for row in read_records(data_dir, "customer_feed")
        if row["datetime_updated"]
    )
    histories = defaultdict(dict)
    for run_id, run_rows in sorted(group_by(timestamped_rows, "run_id").items()):
        for customer_id, updates in group_by(run_rows, "id").items():
            latest_row = get_max_row(updates, "datetime_updated")
            updated_at = latest_row["datetime_updated"]
            for version in histories[customer_id].values():
                if version["is_current"] and version["datetime_updated"] < updated_at:
                    version.update(
                        is_current=False,
                        valid_to=updated_at,
                        datetime_updated=updated_at,
                        run_id=run_id,
                    )
            scd_fields = {
                "is_current": True,
                "valid_from": updated_at,
                "valid_to": OPEN_END,
            }
            histories[customer_id][updated_at] = (
                latest_row
                | scd_fields
                | {"customer_sur_id": brute_force.version_key(customer_id, updated_at)}
            )
    expected = [
        version for history in histories.values() for version in history.values()
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("merge", [merge_newest, merge_current, merge_ignoring_late])
def test_publish_merge_does_not_rewrite_closed_version_files(spark, warehouse, merge):
    table = warehouse.table(DIM_CUSTOMER)
    versions = [
        stored(1, 1, is_current=False),
        stored(1, 2),
        stored(2, 9, is_current=False),
    ]
    before_df = table.write(create_local_df(spark, versions, DIM_CUSTOMER.schema))
    batch_df = create_local_df(
        spark, [customer("r1", 1, 3), customer("r1", 2, 3)], CUSTOMER_FEED
    )
    after_df = publish_merge(warehouse, merge, batch_df, "r1")
    assert_same_rows(after_df, merge(before_df, batch_df))
    assert (
        set()
        < {file for file in before_df.inputFiles() if "=_closed/" in file}
        < set(after_df.inputFiles())
    )


def test_publish_history_merge_rewrites_closed_versions_only_for_late_arriving_rows(
    spark, warehouse
):
    table = warehouse.table(DIM_CUSTOMER)
    precedence = ["run_id", "state_id"]
    closed_files = []
    for run_id, days in {"r1": [1, 3], "r2": [3, 5], "r3": [4]}.items():
        batch_df = create_local_df(
            spark, [customer(run_id, 1, day) for day in days], CUSTOMER_FEED
        )
        expected_df = weave(table.read(), batch_df, precedence)
        after_df = publish_history_merge(table, batch_df, precedence, run_id)
        assert_same_rows(after_df, expected_df)
        closed_files.append(
            {file for file in after_df.inputFiles() if "=_closed/" in file}
        )
    r1_files, r2_files, r3_files = closed_files
    assert set() < r1_files < r2_files and r2_files & r3_files == r1_files


def test_publish_history_merge_matches_full_merge_on_corrupt_dimension(
    spark, warehouse, messy_dir, as_if_large
):
    dim_df, customers_df = read_inputs(
        spark, messy_dir, "stored_dim_customer", "customer_feed"
    )
    table = warehouse.table(DIM_CUSTOMER)
    precedence = ["run_id", "state_id"]
    batch_df = customers_df.filter("id % 3 != 2")
    table.write(dim_df)
    assert_same_rows(
        publish_history_merge(table, batch_df, precedence, "r1"),
        weave(dim_df, batch_df, precedence),
    )


def test_publish_history_merge_shuffles_stored_versions_at_most_three_times(
    spark, warehouse, monkeypatch, as_if_large
):
    initial_rows = [
        customer("r1", customer_id, day)
        for customer_id in range(100)
        for day in range(1, 21)
    ]
    table = warehouse.table(DIM_CUSTOMER)
    precedence = ["run_id", "state_id"]
    original_write = Folder.write
    shuffled_row_counts = []
    before_df = publish_history_merge(
        table, create_local_df(spark, initial_rows, CUSTOMER_FEED), precedence, "r1"
    )

    def write_with_shuffle_count(folder, df, *args, **kwargs):
        if df.sparkSession is spark:
            shuffled_row_counts.append(count_shuffled_rows(df))
        original_write(folder, df, *args, **kwargs)

    monkeypatch.setattr(Folder, "write", write_with_shuffle_count)
    batch_df = create_local_df(
        spark,
        [
            customer("r2", customer_id, day)
            for customer_id in range(100)
            for day in (7, 21)
        ],
        CUSTOMER_FEED,
    )
    assert_same_rows(
        publish_history_merge(table, batch_df, precedence, "r2"),
        rebuild_history(before_df, batch_df, precedence),
    )
    # Shuffling the batch and its keys adds fewer rows than a fourth shuffle of the stored versions would.
    assert len(initial_rows) <= sum(shuffled_row_counts) < 4 * len(initial_rows)


def test_publish_history_merge_deduplicates_unchanged_versions(spark, warehouse):
    table = warehouse.table(DIM_CUSTOMER)
    precedence = ["run_id"]
    batch_df = create_local_df(
        spark,
        [customer("r1", customer_id, day) for customer_id in (1, 2) for day in (1, 3)],
        CUSTOMER_FEED,
    )
    clean_df = publish_history_merge(table, batch_df, precedence, "r1")
    table.write(clean_df.union(clean_df.filter("NOT is_current")))
    after_df = publish_history_merge(table, batch_df.filter("id = 1"), precedence, "r2")
    assert_same_rows(
        after_df, clean_df.union(clean_df.filter("NOT is_current AND id = 2"))
    )


def test_replay_handles_late_arriving_rows_in_1000_runs_without_collect_list(spark):
    # Every customer changes in every run, except in run 500, which contains late-arriving rows.
    minutes_expr = "if(id div 100 = 500, -1, id div 100)"
    customers_df = spark.range(100_000).selectExpr(
        "id % 100 AS id",
        *(f"string(NULL) AS {name}" for name in ATTRIBUTES),
        "cast(NULL AS timestamp_ntz) AS datetime_created",
        f"TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, {minutes_expr}) AS datetime_updated",
        "lpad(id div 100, 3, '0') AS run_id",
    )
    dim_df = replay(customers_df)
    start = at("2024-01-01")
    closing_run_by_minute = {
        minute: minute + 1 for minute in range(999) if minute != 500
    } | {-1: 501, 499: 501, 999: 999}
    expected = [
        (start + timedelta(minutes=minute), f"{run:03}", minute == 999, 100)
        for minute, run in closing_run_by_minute.items()
    ]
    assert sorted(
        dim_df.groupBy("valid_from", "run_id", "is_current").count().collect()
    ) == sorted(expected)
    assert "collect_list" not in dim_df._jdf.queryExecution().optimizedPlan().toString()


def test_incremental_upserts_match_single_batch_upsert(spark, warehouse, messy_dir):
    customers_df = read_input(spark, messy_dir, "customer_feed")
    table = warehouse.table(CUSTOMER_VERSIONS)
    for run_id in collect_run_ids(customers_df):
        upsert_runs(
            table, filter_by_runs(customers_df, run_id), ["id", "datetime_updated"]
        )
    assert_same_rows(table.read(), customer_version_upsert(spark, messy_dir))


@runs(customer_identity_clusters)
def test_identity_clusters_link_matching_attributes_transitively(result, data_dir):
    versions_by_id = group_by(
        read_records(data_dir, "customer_feed")
        + read_records(data_dir, "stored_dim_customer"),
        "id",
    )
    ids_by_match_key = defaultdict(set)
    for customer_id, versions in versions_by_id.items():
        for version in versions:
            ids_by_match_key[
                tuple((version[name] or "").strip(" ").lower() for name in ATTRIBUTES)
            ].add(customer_id)
    edges = [
        edge
        for match_key, ids in ids_by_match_key.items()
        if all(match_key)
        for edge in pairwise(ids)
    ]
    expected = [
        {"id": customer_id, "cluster_id": min(cluster), "cluster_size": len(cluster)}
        for customer_id, cluster in brute_force.components(
            versions_by_id, edges
        ).items()
    ]
    assert_same_rows(result, expected)
