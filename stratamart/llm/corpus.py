"""Corpus table access and column expressions shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2, unhex

_FOLDS, _HELD_OUT_FOLD = 4, 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, where `name` is `documents`, `labels` or `benchmark`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_digest() -> Column:
    """Return the binary SHA-256 digest of the text, a compact key for identifying exact duplicates."""
    return unhex(sha2(text_or_empty(), 256))


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set reserved for model evaluation."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % _FOLDS
    return fold.eqNullSafe(_HELD_OUT_FOLD)


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one boolean `label` per `doc_id`, ignoring nulls and dropping documents with conflicting labels."""
    label = col(label_col).cast("boolean")
    label_bounds = labels.groupBy("doc_id").agg(
        F.min(label).alias("least"), F.max(label).alias("label")
    )
    return label_bounds.filter("doc_id IS NOT NULL AND least = label").drop("least")
