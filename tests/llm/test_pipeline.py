"""Tests that the pipeline applies its stages and that all stages and reports handle malformed and empty tables.

The email addresses and insults are synthetic test data.
"""

from __future__ import annotations

import inspect
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet
import pytest

import corpus_pipeline
from stratamart.llm import reports
from stratamart.llm.corpus import read_table
from stratamart.operators.frames import run_in_parallel
from tests.llm.brute_force import load_reference_encoder
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator
from tests.support import to_multiset, collect_records

REPORTS = [
    function
    for _, function in inspect.getmembers(reports, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
]
# Input column names that collide with output and intermediate columns.
CONFLICTING_COLUMN_NAMES = "secrets personal_data leaks toxicity n_tokens kept size row shard slot length ids place start a.b".split()


def write_corpus(output_dir, documents, toxic_ids=(), benchmark_items=()):
    ids, texts = (
        pa.array([row[i] for row in documents], dtype)
        for i, dtype in enumerate([pa.int64(), pa.string()])
    )
    extra_columns = {
        name: pa.array(["theirs", None] * len(ids), pa.string())[: len(ids)]
        for name in ["lang", *CONFLICTING_COLUMN_NAMES]
    }
    labels = pa.array(
        [
            None if doc_id == 3 else int(doc_id in toxic_ids)
            for doc_id in ids.to_pylist()
        ],
        pa.int32(),
    )
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "n_chars": pa.compute.utf8_length(texts).cast("int64"),
            **extra_columns,
        },
        "labels": {"doc_id": ids, "toxic": labels, "quality": labels},
        "benchmark": {
            "item_id": pa.array(range(len(benchmark_items)), pa.int64()),
            "text": pa.array(benchmark_items, pa.string()),
        },
    }
    for name, columns in tables.items():
        pyarrow.parquet.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    generator = TextGenerator()
    texts, benchmark_item, toxic_ids = (
        {doc_id: generator.text(120) for doc_id in range(200)},
        generator.text(40),
        range(100, 140),
    )
    texts |= {
        doc_id: f"{generator.text(9)} nincompoop {texts[doc_id]}"
        for doc_id in toxic_ids
    }
    # Document 150 becomes its cluster's representative once its toxic near-duplicate is filtered out.
    texts |= {
        150: texts[100].replace("nincompoop", ""),
        151: texts[1],
        152: generator.edited(texts[2], 1),
    }
    texts |= {
        160: f"{texts[160]} {benchmark_item}",
        170: f"Ask ann@example.com about {texts[170]}",
    }
    chunks = collect_records(
        corpus_pipeline.run(
            spark,
            write_corpus(tmp_path, list(texts.items()), toxic_ids, [benchmark_item]),
        )
    )

    expected_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if doc_id not in (*toxic_ids, 151, 152, 160)
    }
    expected_texts[170] = expected_texts[170].replace("ann@example.com", "<EMAIL>")
    encode = load_reference_encoder(reports.PACKING_VOCABULARY)
    actual = {
        chunk["doc_id"]: np.frombuffer(chunk["ids"], "<u4").tolist() for chunk in chunks
    }
    assert actual == {
        doc_id: [*encode(text), reports.END_ID]
        for doc_id, text in expected_texts.items()
    }


@pytest.fixture(params=["damaged", "empty"])
def odd_corpus(request, tmp_path):
    if request.param == "empty":
        return write_corpus(tmp_path, [])
    generator = TextGenerator()
    duplicate_row = (50, generator.text(120))
    documents = [
        *enumerate(EDGE_CASE_TEXTS),
        duplicate_row,
        duplicate_row,
        (50, "other"),
        (None, "x"),
        (None, None),
        (-(2**63), "x"),
    ]
    return write_corpus(
        tmp_path,
        [*documents, (2**63 - 1, generator.text(100_000))],
        [4],
        [None, "", generator.text(30)],
    )


def test_every_report_covers_every_input_row(spark, odd_corpus):
    id_counts = Counter(
        row.doc_id
        for row in read_table(spark, odd_corpus, "documents").select("doc_id").collect()
    )
    results = run_in_parallel(
        spark,
        [
            partial(
                lambda report: collect_records(report(spark, odd_corpus)), report_fn
            )
            for report_fn in REPORTS
        ],
    )
    assert len(results) == 10
    for rows in results:
        assert (
            Counter(row["doc_id"] for row in rows if not row.get("piece")) == id_counts
        )
        assert {name for row in rows for name in row if row[name] is None} <= {
            "doc_id",
            "component_id",
            "grown_shard",
        }


def test_every_stage_passes_clean_rows_through_unchanged(spark, odd_corpus):
    docs_df = read_table(spark, odd_corpus, "documents")
    names, stages = zip(*corpus_pipeline.STAGES)
    tasks = [
        partial(lambda stage: stage(spark, docs_df, odd_corpus).toArrow(), stage_fn)
        for stage_fn in stages
    ]
    results = dict(zip(names, run_in_parallel(spark, tasks)))
    input_table = docs_df.toArrow()
    assert results.pop("packing")["piece"].to_pylist().count(0) == len(input_table)
    for name, output_table in results.items():
        assert output_table.schema == input_table.schema and to_multiset(
            output_table.to_pylist()
        ) <= to_multiset(input_table.to_pylist())
        expected_drop_count = (
            max(input_table["doc_id"].to_pylist().count(50) - 1, 0)
            if name == "near_duplicates"
            else 0
        )
        assert len(output_table) == len(input_table) - expected_drop_count
