"""Tests for the helpers shared by all corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, lit, spark_partition_id

from stratamart.llm import batches
from stratamart.llm.arrays import SparseRows, slice_by_size, sizes_to_offsets
from stratamart.llm.groups import aggregate_by_key, with_preceding_total
from stratamart.llm.words import Words, build_translation_table
from stratamart.session import temporary_settings
from tests.llm.brute_force import WORD_PATTERN
from tests.llm.support import EDGE_CASE_TEXTS, generate_random_strings


def test_slice_by_size_balances_slices_and_isolates_oversized_row():
    sizes = np.array([4, 6, 0, 25, 3, 8])
    assert [sizes[row_slice].tolist() for row_slice in slice_by_size(sizes, 10)] == [
        [4, 6, 0],
        [25],
        [3],
        [8],
    ]


def test_word_hashes_match_iff_words_are_equal():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + generate_random_strings(
        ["a", "b", "aaaaaaaa", "\0", "é", " ", "\n"], 2000
    )
    words = Words.of(pa.array(["skipped", *texts])[1:], build_translation_table())
    expected = [word for text in texts for word in WORD_PATTERN.findall(text)]
    assert words.counts().tolist() == [
        len(WORD_PATTERN.findall(text)) for text in texts
    ]
    assert (
        len(set(expected))
        == len(set(words.hashes()))
        == len(set(zip(expected, words.hashes())))
    )


def test_memoized_function_caches_results_and_is_correct_after_eviction(monkeypatch):
    cache_misses = []
    memo = batches.MemoizedFunction(
        lambda strings: cache_misses.extend(strings)
        or pa.array(map(len, strings), pa.int64())
    )
    assert memo(pa.array(["a", "bb", "a"])).to_pylist() + memo(
        pa.array(["ccc", "bb"])
    ).to_pylist() == [1, 2, 1, 3, 2]
    assert cache_misses == ["a", "bb", "ccc"]
    monkeypatch.setattr(batches, "_MEMO_BYTES", 200)
    for strings in np.array_split(
        generate_random_strings(["a", "b"], 500, longest=7), 10
    ):
        assert memo(pa.array(strings)).to_pylist() == list(map(len, strings))


def test_sparse_matmul_matches_dense():
    rng = np.random.default_rng(0)
    dense = rng.random((30, 12)) * (rng.random((30, 12)) < 0.15)
    other = rng.random((12, 5))
    sparse = SparseRows(
        sizes_to_offsets((dense > 0).sum(axis=1)), dense.nonzero()[1], dense[dense > 0]
    )
    np.testing.assert_allclose(sparse[4:40] @ other, dense[4:] @ other)
    np.testing.assert_allclose(
        sparse.transposed(12) @ dense[:, 0], dense.T @ dense[:, 0]
    )


def test_running_totals_are_gapless_and_independent_of_partitioning(spark):
    df = spark.range(600).selectExpr("id", "id % 3 = 0 AS key", "id % 7 + 1 AS weight")
    results = []
    for num_partitions in ("1", "13"):
        with temporary_settings(
            spark, {"spark.sql.shuffle.partitions": num_partitions}
        ):
            results.append(
                sorted(
                    with_preceding_total(
                        df, "before", col("weight"), ["key"], ["id"]
                    ).collect()
                )
            )
    assert results[0] == results[1]
    preceding_totals, weights = zip(
        *sorted((row.before, row.weight) for row in results[0] if row.key)
    )
    assert list(preceding_totals) == sizes_to_offsets(np.array(weights))[:-1].tolist()


def test_running_totals_partition_one_group_evenly_in_a_single_shuffle(spark):
    df = spark.range(16_000).selectExpr("id", "0 * id AS key", "string(id) AS payload")
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        ranked = with_preceding_total(df, "rank", lit(1), ["key"], ["id"])
        plan = ranked._jdf.queryExecution().executedPlan().toString()
        partition_sizes = np.bincount(
            ranked.select("*", spark_partition_id().alias("task")).toArrow()["task"]
        )
    assert (
        len(partition_sizes) == 16
        and partition_sizes.max() < 1.15 * partition_sizes.mean()
    )
    # One exchange for the input rows and three for the per-bucket totals.
    assert plan.count("Exchange") == 4


def test_join_with_aggregates_uses_aqe_skew_join(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with temporary_settings(spark, settings):
        joined = df.join(aggregate_by_key(df, "key"), "key")
        assert joined.toArrow().num_rows == 60_000
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
