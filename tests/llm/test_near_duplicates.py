"""Tests that near-duplicate clusters match a brute-force comparison of all document pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from stratamart.llm import near_duplicates as module
from stratamart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from stratamart.llm.reports import near_duplicates
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator, create_docs_df, read_texts
from tests.support import assert_same_rows, runs


def make_numbered_words(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


def test_half_key_collision_rate_matches_two_independent_minhashes():
    # Each text has 90 shingles, and each pair shares 80 of them.
    texts = [
        make_numbered_words(start + shift, start + shift + 94)
        for start in range(0, 200_000, 200)
        for shift in (0, 10)
    ]
    half_keys = np.array(
        module._compute_minhash_sketches(pa.array(texts), SimilarityConfig())
        .field("halves")
        .to_pylist()
    )
    match_counts = (half_keys[::2] == half_keys[1::2]).sum(axis=1)
    assert half_keys.shape[1] == 15 and match_counts.min() >= 2
    assert (
        abs(match_counts.mean() - 15 * 0.64) < 0.3
        and abs(match_counts.var() - 15 * 0.64 * 0.36) < 0.6
    )


def test_chains_dense_clusters_and_threshold_pairs_match_brute_force(spark):
    generator = TextGenerator()
    base_text = generator.text(110)
    passage = generator.text(80)
    threshold_cases = [
        make_numbered_words(0, 104),
        make_numbered_words(0, 84),
        make_numbered_words(200, 304),
        make_numbered_words(200, 283),
    ]
    chain = [
        make_numbered_words(1000 + 8 * step, 1100 + 8 * step) for step in range(30)
    ]
    # Similarities are near the threshold, so no single document matches all the others.
    dense_cluster = [generator.edited(base_text, 1 + i % 4) for i in range(150)]
    near_duplicate_pairs = [
        text
        for text in (generator.edited(base_text, 4) for _ in range(30))
        for text in (text, text + " too")
    ]
    shared_prefix_texts = [f"{passage} {generator.text(5 + i)}" for i in range(60)]
    short_texts = ["A b", "a\nB ", "a b c", "É", "é"]
    texts = dict(
        enumerate(
            [
                *threshold_cases,
                *chain,
                *dense_cluster,
                *near_duplicate_pairs,
                *shared_prefix_texts,
                *short_texts,
                *EDGE_CASE_TEXTS * 2,
            ]
        )
    )
    clusters_df = cluster_near_duplicates(
        create_docs_df(spark, texts), SimilarityConfig(tile_shingles=8000)
    )
    assert_same_rows(clusters_df, brute_force.near_duplicates(texts, 80))


def test_keeps_one_row_per_cluster_and_all_rows_with_null_id_or_text(spark):
    text = make_numbered_words(0, 100)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (None, text),
        (7, None),
        (8, None),
    ]
    assert_same_rows(
        drop_near_duplicates(create_docs_df(spark, rows)),
        create_docs_df(spark, rows[2:]),
    )


@runs(near_duplicates, on=["sample"])
def test_report_matches_brute_force(result, data_dir):
    assert_same_rows(result, brute_force.near_duplicates(read_texts(data_dir), 85))
