"""Tests that quality statistics match the reference and the isolation forest rejects documents labelled low quality."""

from __future__ import annotations

from collections import Counter

import numpy as np

from stratamart.llm.corpus import is_held_out, read_table
from stratamart.llm.isolation_forest import IsolationForest
from stratamart.llm.quality import DEFAULT_THRESHOLD, judge_quality
from stratamart.llm.reports import quality_verdicts
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_docs_df,
    generate_random_strings,
    read_texts,
)
from tests.support import collect_records, runs


def assert_statistics_match_reference(rows, texts):
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        assert (
            brute_force.rule_statistics(texts[row["doc_id"]] or "").items()
            <= row.items()
        )
        assert not (row["kept"] and row["base_failed"])


def test_isolation_forest_scores_outlier_above_all_inliers():
    points = np.random.default_rng(0).random((2000, 3))
    scores = IsolationForest.fit(points, trees=100).scores(
        np.vstack([points, [3, 3, -2]])
    )
    assert np.median(scores) < 0.55 and scores.argmax() == len(points)


def test_isolation_forest_handles_constant_and_empty_training_data():
    assert np.allclose(
        IsolationForest.fit(np.ones((50, 2)), trees=5).scores(np.ones((1, 2))), 0.5
    )
    assert np.isfinite(
        IsolationForest.fit(np.ones((0, 2)), trees=5).scores(np.ones((1, 2)))
    ).all()


def test_computes_edge_case_statistics_and_rejects_junk_without_labels(spark):
    generator = TextGenerator()
    clean_texts = [generator.text(150) for _ in range(300)]
    junk_text = "$$$ ".join(generator.words(150)).upper()
    edge_cases = [
        *EDGE_CASE_TEXTS,
        generator.text(200_000),
        *generate_random_strings(["a ", "b ", "#é", "\n", "\r", " "], 500, longest=60),
    ]
    texts = dict(enumerate([junk_text, *clean_texts, *edge_cases]))
    rows = collect_records(
        judge_quality(
            create_docs_df(spark, texts),
            spark.sql("SELECT 0L AS doc_id, int(NULL) AS quality"),
        )
    )
    assert_statistics_match_reference(rows, texts)
    retained_ids = {row["doc_id"] for row in rows if row["kept"]}
    assert (
        0 not in retained_ids
        and len(retained_ids) >= 0.97 * len(clean_texts)
        and rows[0]["threshold"] == DEFAULT_THRESHOLD
    )


def test_calibrated_threshold_agrees_with_held_out_labels(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scored_df = judge_quality(docs_df, labels_df.filter(~is_held_out())).filter(
        "NOT base_failed"
    )
    confusion = Counter(
        scored_df.join(labels_df.filter(is_held_out()), "doc_id")
        .select("quality", "kept")
        .collect()
    )
    assert (
        confusion[0, False] >= 9 * confusion[0, True]
        and confusion[0, False]
        and confusion[1, True] >= 19 * confusion[1, False]
    )


@runs(quality_verdicts, on=["sample"])
def test_report_statistics_match_reference(result, data_dir):
    assert_statistics_match_reference(result, read_texts(data_dir))
