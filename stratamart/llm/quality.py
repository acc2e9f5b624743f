"""Assess document quality from text statistics, using two fixed rules and an isolation forest for other anomalies.

The texts are scanned once. All later steps run on the small table of per-document statistics.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, floor, lit, struct, xxhash64

from stratamart.llm.arrays import mix64, offsets_to_row_indices, row_sums
from stratamart.llm.batches import byte_view, apply_text_udf, struct_array
from stratamart.llm.corpus import get_consistent_labels
from stratamart.llm.groups import sample_by_hash
from stratamart.llm.isolation_forest import POINTS_PER_TREE, IsolationForest
from stratamart.llm.words import Words, build_translation_table, hash_ngrams
from stratamart.storage.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Fallback used when the labels don't include both good and bad documents.
DEFAULT_THRESHOLD = 0.6

_REPEAT_WINDOW = 3
_SHORT_WORD_BYTES = 3
_SCORE_STEPS = 1000
# Byte values included in each character count. UTF-8 continuation bytes (0x80 to 0xBF) are excluded.
_COUNTED_BYTES = {
    "word_chars": sorted(
        set(range(256)) - set(string.whitespace.encode()) - set(range(0x80, 0xC0))
    ),
    "n_symbols": list(b"#*$%&|<>"),
    "n_marks": list(string.punctuation.encode()),
    "n_capitals": list(string.ascii_uppercase.encode()),
    "n_digits": list(string.digits.encode()),
}
STATISTICS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_short_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `STATISTICS` of each full text. Words are split on ASCII whitespace.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts the words covered by
    word trigrams that occur more than once.
    """
    schema = f"struct<{', '.join(f'{name}: long' for name in STATISTICS)}>"
    return docs.select(
        "doc_id", apply_text_udf(_compute_statistics, schema).alias("counts")
    ).select("doc_id", "counts.*")


def judge_quality(docs: DataFrame, labels: DataFrame, n_trees: int = 200) -> DataFrame:
    """Return each row's `rule_statistics` with `base_failed`, `anomaly_score`, `threshold` and `kept`.

    Documents that are too short (including null and empty texts) or too repetitive fail the base rules. The rest are
    kept if they score below the threshold. The forest is trained on at most `n_trees * 256` passing documents. The
    threshold maximizes accuracy against `labels.quality` (1 is good) over all passing documents that have a label.
    Rows with a null or duplicate id are evaluated like any other, and extra columns are ignored.
    """
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    stats = materialize(rule_statistics(docs), "rule-statistics")
    stats = stats.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )

    eligible = stats.filter("NOT base_failed").select(
        xxhash64("doc_id", *STATISTICS).alias("draw"), _build_rate_features()
    )
    sample = sample_by_hash(eligible, n_trees * POINTS_PER_TREE).toArrow()
    forest = IsolationForest.fit(
        _to_feature_matrix(sample["rates"].combine_chunks()), n_trees
    )

    @arrow_udf("double")
    def anomaly_score(rates: pa.Array) -> pa.Array:
        return pa.array(forest.scores(_to_feature_matrix(rates)))

    scored = stats.withColumn("anomaly_score", anomaly_score(_build_rate_features()))
    threshold = _calibrate_threshold(
        scored.filter("NOT base_failed").join(
            get_consistent_labels(labels, "quality"), "doc_id"
        )
    )
    is_inlier = col("anomaly_score") < threshold
    return scored.withColumns(
        {"threshold": lit(threshold), "kept": ~col("base_failed") & is_inlier}
    )


def _build_rate_features() -> Column:
    """Build a struct of length-normalized features for the isolation forest."""
    ratios = {
        "word_length": ("word_chars", "n_words"),
        "symbols": ("n_symbols", "n_words"),
        "marks": ("n_marks", "n_words"),
        "non_letters": ("n_marks + n_digits", "word_chars"),
        "capitals": ("n_capitals", "word_chars"),
        "short_words": ("n_short_words", "n_words"),
        "repeat_words": ("n_repeat_words", "n_words"),
        "dup_lines": ("n_dup_lines", "n_lines"),
    }
    rates = (
        expr(f"({numerator}) / greatest({denominator}, 1) AS {name}")
        for name, (numerator, denominator) in ratios.items()
    )
    return struct(*rates).alias("rates")


def _to_feature_matrix(rates: pa.StructArray) -> np.ndarray:
    return np.column_stack([rate.to_numpy() for rate in rates.flatten()])


def _calibrate_threshold(labelled: DataFrame) -> float:
    """Return the threshold with the fewest misclassifications, in steps of 0.001. On a tie, use the middle one."""
    score_bin = floor(col("anomaly_score") * _SCORE_STEPS)
    bad_counts, good_counts = histogram = np.zeros((2, _SCORE_STEPS + 2), np.int64)
    for label, bin_index, count in (
        labelled.groupBy("label", score_bin).count().collect()
    ):
        histogram[int(label), bin_index + 1] = count
    if not (bad_counts.any() and good_counts.any()):
        return DEFAULT_THRESHOLD
    errors = bad_counts.cumsum() + good_counts.sum() - good_counts.cumsum()
    best_bins = np.flatnonzero(errors == errors.min())
    return int(best_bins[len(best_bins) // 2]) / _SCORE_STEPS


def _compute_statistics(texts: pa.Array) -> pa.Array:
    data, offsets = byte_view(texts)
    byte_counts = np.zeros((len(texts), 256), np.int64)
    line_counts = np.zeros((2, len(texts)), np.int64)
    for row, text in enumerate(np.split(data, offsets[1:-1])):
        byte_counts[row] = np.bincount(text, minlength=256)
        lines = [line for line in text.tobytes().split(b"\n") if line.strip()]
        line_counts[:, row] = len(lines), len(lines) - len(set(lines))

    words = Words.of(texts, build_translation_table())
    return struct_array(
        {
            "n_words": words.counts(),
            **{
                name: byte_counts[:, byte_values].sum(axis=1)
                for name, byte_values in _COUNTED_BYTES.items()
            },
            "n_short_words": row_sums(
                words.ends - words.starts <= _SHORT_WORD_BYTES, words.offsets
            ),
            "n_repeat_words": row_sums(_is_in_repeated_window(words), words.offsets),
            "n_lines": line_counts[0],
            "n_dup_lines": line_counts[1],
        }
    )


def _is_in_repeated_window(words: Words) -> np.ndarray:
    window_starts, offsets = words.windows(_REPEAT_WINDOW)
    keys = hash_ngrams(words.hashes(), _REPEAT_WINDOW)[window_starts] ^ mix64(
        offsets_to_row_indices(offsets).view(np.uint64)
    )
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words.starts), bool)
    covered[window_starts[counts[inverse] > 1, None] + np.arange(_REPEAT_WINDOW)] = True
    return covered
