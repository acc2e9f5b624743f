"""Tests that sequence packing preserves every document's tokens and leaves little unused capacity."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pytest

from stratamart.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    plan_sequences,
)
from stratamart.llm.reports import sequence_packing
from stratamart.llm.tokens import resolve_tokenizer_path
from tests.brute_force import group_by
from tests.llm.brute_force import load_reference_encoder
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator, create_docs_df, read_texts
from tests.support import collect_records, runs

TOKENIZER_FILE = "byte_bpe_50k.json"


def assert_contiguous_packing(chunks, capacity):
    for sequence_chunks in group_by(chunks, "sequence_id").values():
        offsets, lengths = zip(
            *sorted((chunk["offset"], chunk["length"]) for chunk in sequence_chunks)
        )
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= capacity


def test_plan_replaces_shortest_chunk_with_better_fitting_pair():
    # Greedy packing alone needs three sequences: 5 + 4, 4 + 3 + 2, and 2.
    assert plan_sequences({5: 1, 4: 2, 3: 1, 2: 2}, 10) == [
        (Counter([5, 3, 2]), 1),
        (Counter([4, 4, 2]), 1),
    ]


def test_plan_for_billions_of_chunks_is_compact_complete_and_near_optimal():
    rng = Random(0)
    histogram = {
        length: rng.randrange(1, 10**12 // (length + 300) ** 2 * 1000)
        for length in range(1, 1025)
    }
    plan = plan_sequences(histogram, 1024)
    planned_counts = Counter()
    for pattern, repeats in plan:
        assert sum(pattern.elements()) <= 1024
        planned_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert planned_counts == histogram and len(plan) < 3 * 1024
    assert (
        sum(repeats for _, repeats in plan)
        < 1.002 * sum(length * n for length, n in histogram.items()) / 1024
    )


def test_documents_round_trip_through_packed_sequences(spark):
    generator = TextGenerator()
    encode = load_reference_encoder(TOKENIZER_FILE)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                " a" * 31,
                " a" * 32,
                *map(generator.text, range(60)),
                generator.text(5000),
            ]
        )
    )
    packed_df = pack_chunks(
        tokenize_and_chunk(
            create_docs_df(spark, texts),
            resolve_tokenizer_path(TOKENIZER_FILE),
            32,
            end_id=2,
        ),
        32,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    chunks = sorted(collect_records(packed_df), key=lambda chunk: chunk["piece"])
    restored = {doc_id: [] for doc_id in texts}
    for chunk in chunks:
        assert chunk["start"] == len(restored[chunk["doc_id"]]) and (
            chunk["length"] == 32 or chunk["piece"] == 0
        )
        restored[chunk["doc_id"]] += sequences[chunk["sequence_id"]][chunk["offset"] :][
            : chunk["length"]
        ].tolist()
    assert restored == {
        doc_id: [*encode(text or ""), 2] for doc_id, text in texts.items()
    }
    assert_contiguous_packing(chunks, 32)


def test_assigns_distinct_positions_to_duplicate_rows_and_rejects_oversized_chunks(
    spark,
):
    chunks_df = spark.range(90).selectExpr(
        "nullif(id % 2, 0) AS doc_id", "0 AS piece", "3L AS length", "7 AS offset"
    )
    packed_chunks = collect_records(pack_chunks(chunks_df, 10))
    assert (
        len(packed_chunks) == 90 and len(group_by(packed_chunks, "sequence_id")) == 30
    )
    assert_contiguous_packing(packed_chunks, 10)
    with pytest.raises(ValueError, match="90 pieces"):
        pack_chunks(chunks_df, 2)


@runs(sequence_packing, on=["small"])
def test_report_covers_every_token_once_with_high_packing_efficiency(result, data_dir):
    encode = load_reference_encoder(TOKENIZER_FILE)
    token_ids = {
        doc_id: np.array([*encode(text), 2], "<u4")
        for doc_id, text in read_texts(data_dir).items()
    }
    for chunk in result:
        assert chunk["ids_crc32"] == zlib.crc32(
            token_ids[chunk["doc_id"]][chunk["start"] :][: chunk["length"]]
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(chunk["length"] for chunk in result) == total_tokens
    assert len(group_by(result, "sequence_id")) <= 1.03 * total_tokens / 1024
    assert_contiguous_packing(result, 1024)
