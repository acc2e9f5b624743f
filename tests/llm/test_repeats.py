"""Tests that suffix arrays match a naive suffix sort and substring deduplication matches brute-force window counting."""

from __future__ import annotations

import hashlib
from random import Random

import numpy as np
import pytest

from stratamart.llm.arrays import sizes_to_offsets
from stratamart.llm.repeats import remove_repeats
from stratamart.llm.reports import repeat_removal
from stratamart.llm.suffix_array import build_suffix_arrays
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_docs_df,
    generate_random_strings,
    read_texts,
)
from tests.support import assert_same_rows, collect_records, runs


def assert_matches_brute_force(spark, texts, min_bytes):
    texts = dict(enumerate(texts))
    actual = collect_records(remove_repeats(create_docs_df(spark, texts), min_bytes))
    assert sorted(
        actual, key=lambda row: row["doc_id"]
    ) == brute_force.remove_repeated_substrings(texts, min_bytes)


def test_batched_suffix_arrays_match_naive_suffix_sort():
    strings = [
        "",
        "graindraining",
        "a" * 90,
        "ab" * 40,
        "zyxwv",
        "",
        *generate_random_strings(["a", "b", "ab", "abc", "ccb"], 400, 50),
    ]
    texts = [b"\0" + string.encode() for string in strings]
    offsets = sizes_to_offsets(np.array([len(text) for text in texts]))
    expected = [
        start + position
        for start, text in zip(offsets, texts)
        for position in sorted(range(len(text)), key=lambda i: text[i:])
    ]
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


def test_repeats_must_meet_min_length_without_crossing_document_boundaries(spark):
    generator = TextGenerator()
    at_threshold, below_threshold, split_text, internal_repeat = (
        generator.text(200)[:length] for length in (400, 399, 600, 450)
    )
    texts = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        split_text[:300],
        split_text[300:],
        split_text,
    ]
    texts += [
        f"{internal_repeat}é{generator.text(50)}{internal_repeat}è",
        "x" * 400,
        "y" * 401,
        f"{generator.text(9000)[:16_300]}{at_threshold}!",
    ]
    assert_matches_brute_force(spark, [*texts, *EDGE_CASE_TEXTS, "long " * 60_000], 400)


@pytest.mark.parametrize("min_bytes", [2, 31, 400])
def test_shared_passage_removal_matches_brute_force_across_contexts(spark, min_bytes):
    rng = Random(1)
    passage = TextGenerator().text(200)[: min_bytes - 8]

    def generate_context():
        return "".join(rng.choices("abé", k=rng.randrange(min_bytes // 2 + 4)))

    assert_matches_brute_force(
        spark,
        [generate_context() + passage + generate_context() for _ in range(400)],
        min_bytes,
    )


def test_rows_with_null_or_duplicate_ids_are_treated_as_separate_documents(spark):
    generator = TextGenerator()
    duplicate_text, shared_text, unique_text = (
        generator.text(200)[:500] for _ in range(3)
    )
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (1, unique_text),
        (None, f"a{shared_text}"),
        (0, f"b{shared_text}"),
        (None, None),
    ]
    expected = zip(
        [1, 1, 1, None, 0, None], [b"", b"", unique_text.encode(), b"a", b"b", b""]
    )
    actual_df = remove_repeats(create_docs_df(spark, rows)).select("doc_id", "kept")
    assert_same_rows(
        actual_df,
        [
            {"doc_id": doc_id, "kept": retained_bytes}
            for doc_id, retained_bytes in expected
        ],
    )


@runs(repeat_removal, on=["small"])
def test_report_matches_brute_force(result, data_dir):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
        }
        | {
            "n_spans": len(row["removed"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for row in brute_force.remove_repeated_substrings(read_texts(data_dir), 400)
    ]
    assert_same_rows(result, expected)
