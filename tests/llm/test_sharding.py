"""Tests that shards are balanced, have contiguous slots, and co-locate linked documents where balance allows."""

from __future__ import annotations

import zlib
from random import Random

import pyarrow.parquet
from pyspark.sql.functions import col

from stratamart.llm.reports import shard_assignment
from stratamart.llm.sharding import (
    assign_shards,
    build_exact_duplicate_edges,
    write_shards,
)
from tests.brute_force import group_by
from tests.llm.support import create_docs_df, read_texts
from tests.support import collect_records, runs


def assert_shards_balanced_and_contiguous(rows, num_shards):
    slots = [
        sorted(row["slot"] for row in rows if row["shard"] == shard)
        for shard in range(num_shards)
    ]
    assert (
        sum(map(len, slots)) == len(rows)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)


def test_splits_only_groups_larger_than_a_shard(spark):
    texts = (
        ["hot"] * 100
        + [f"group {i % 30}" for i in range(80)]
        + [None, "", *map(str, range(115))]
    )
    docs_df = create_docs_df(
        spark, [*enumerate(texts), (None, "x"), (None, "x"), (999, "y"), (999, "y")]
    )
    rows = collect_records(
        assign_shards(docs_df, build_exact_duplicate_edges(docs_df), 8)
    )
    assert len(rows) == 301
    assert_shards_balanced_and_contiguous(rows, 8)
    groups = group_by(
        (
            row | {"text": row["text"] or ""}
            for row in rows
            if row["doc_id"] not in (None, 999)
        ),
        "text",
    )
    assert [
        text
        for text, group_rows in groups.items()
        if len(group_by(group_rows, "shard")) > 1
    ] == ["hot"]


def test_partitions_communities_with_low_edge_cut_and_balanced_weights(spark, tmp_path):
    rng = Random(0)
    edges = [
        (node, node - node % 6 + rng.randrange(6))
        for node in range(600)
        for _ in range(2)
    ]
    docs_df = spark.range(800).selectExpr("id AS doc_id", "id % 20 + 1 AS size")
    assigned_df = assign_shards(
        docs_df,
        spark.createDataFrame(edges, "a long, b long"),
        4,
        col("size"),
        max_rounds=5,
    )
    write_shards(assigned_df, str(tmp_path / "shards"))
    shards = [
        pyarrow.parquet.read_table(tmp_path / "shards" / f"shard={shard}").to_pylist()
        for shard in range(4)
    ]
    assert all(
        [row["slot"] for row in rows] == list(range(len(rows))) for rows in shards
    )
    weights = [sum(row["size"] for row in rows) for rows in shards]
    shard_by_doc_id = {
        row["doc_id"]: shard for shard, rows in enumerate(shards) for row in rows
    }
    assert max(weights) - min(weights) <= 2 * 20 and len(shard_by_doc_id) == 800
    assert sum(
        shard_by_doc_id[src] != shard_by_doc_id[dst] for src, dst in edges
    ) < 0.15 * len(edges)


@runs(shard_assignment, on=["sample"])
def test_report_assigns_every_document_and_colocates_duplicates(result, data_dir):
    encoded_texts = {
        doc_id: text.encode() for doc_id, text in read_texts(data_dir).items()
    }
    actual = {
        row["doc_id"]: (row["size"], row["text_crc32"], row["law"], row["grown_shard"])
        for row in result
    }
    assert actual == {
        doc_id: (len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded_texts.items()
    }
    assert_shards_balanced_and_contiguous(result, 8)
    assert len({(encoded_texts[row["doc_id"]], row["shard"]) for row in result}) == len(
        set(encoded_texts.values())
    )
