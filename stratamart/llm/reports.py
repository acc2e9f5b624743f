"""Run each operator with its production settings on the full `documents` table of a data directory.

Reports contain counts and digests instead of texts and token ids, so that two runs are cheap to compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    transform,
)

from stratamart.llm.corpus import is_held_out, read_table, text_or_empty
from stratamart.llm.credentials import BASE_RULES, find_secrets
from stratamart.llm.decontamination import find_leaks
from stratamart.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from stratamart.llm.packing import tokenize_and_chunk, pack_chunks
from stratamart.llm.personal_data import find_personal_data
from stratamart.llm.personal_patterns import STRICT_FORMATS
from stratamart.llm.quality import judge_quality
from stratamart.llm.repeats import remove_repeats
from stratamart.llm.sharding import assign_shards, build_exact_duplicate_edges
from stratamart.llm.tokens import count_tokens, resolve_tokenizer_path
from stratamart.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from stratamart.storage.scratch import materialize

REPEAT_BYTES = 400
COUNTING_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
PACKING_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2
SHARDS = 8


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest for the three base rules, and spans for all rules."""
    detections = find_secrets(read_table(spark, data_dir, "documents"))
    return _build_span_report(
        detections, col("secrets"), [rule.kind for rule in BASE_RULES]
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes and spans removed per document by 400-byte substring deduplication, and a digest of the rest."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest for the four strict formats, and spans for all formats."""
    detections = find_personal_data(read_table(spark, data_dir, "documents"))
    return _build_span_report(
        detections, col("personal_data"), [fmt.kind for fmt in STRICT_FORMATS]
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, using an 85% similarity threshold on five-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matching benchmark items and maximum overlap with an item."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        coalesce(array_max("leaks.overlap"), lit(0.0)).alias("overlap"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context length."""
    return count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_VOCABULARY),
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document chunk's checksum and position in the packed training sequences."""
    docs = read_table(spark, data_dir, "documents")
    chunks = tokenize_and_chunk(
        docs, resolve_tokenizer_path(PACKING_VOCABULARY), SEQUENCE_TOKENS, END_ID
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's slot in one of eight shards, balanced by row count with exact duplicates co-located.

    `grown_shard` is null because a document's shard cannot be derived from its id and the shard count alone.
    """
    docs = read_table(spark, data_dir, "documents")
    content = text_or_empty().cast("binary")
    size = (length(content).cast("long") + 1).alias("size")
    doc_sizes = materialize(
        docs.select("doc_id", size, crc32(content).alias("text_crc32")), "sizes"
    )
    return assign_shards(doc_sizes, build_exact_duplicate_edges(docs), SHARDS).select(
        *doc_sizes.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and prediction, using a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's rule statistics, quality filter result and anomaly score."""
    scored = judge_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select(
        "doc_id", *stat_columns, "base_failed", "kept", "anomaly_score"
    )


def _build_span_report(
    detections: DataFrame, spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def serialize_spans(selected_spans: Column) -> Column:
        parts = transform(
            selected_spans,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(parts, ",")

    return detections.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    )
