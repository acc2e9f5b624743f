"""Detect and redact personal data (PII).

Values that match a strict format and pass its checksum, if any, are always reported. Loose formats generate additional
candidate spans, which may overlap. Boosted trees score each candidate on its format and context words, and per-kind
thresholds, calibrated on held-out examples, filter the candidates. No shuffle is required.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from stratamart.llm.batches import apply_text_udf
from stratamart.llm.boosting import BoostedTrees
from stratamart.llm.personal_examples import Example, generate_synthetic_examples
from stratamart.llm.personal_patterns import (
    LOOSE_FORMATS,
    TRIGGER,
    certain_spans,
    extract_digits,
    find_candidate_spans,
)
from stratamart.llm.spans import SPANS_SCHEMA, Span, mask_texts, span_array

_KIND_INDEX = {fmt.kind: index for index, fmt in enumerate(LOOSE_FORMATS)}
_CONTEXT_CHARACTERS = 40
_WORDS_BEFORE, _WORDS_AFTER = 3, 1
_MIN_CUE_COUNT = 10
_SCORING_BATCH_SIZE = 4096
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_GROUP_PATTERN = re.compile(r"\w+")


@dataclass(frozen=True)
class SpanModel:
    """Candidate span classifier. `cues` maps each context word to the log odds that a nearby candidate is PII."""

    cues: dict[str, float]
    trees: BoostedTrees
    thresholds: dict[str, float]

    @classmethod
    def fit(cls, examples: Sequence[Example], precision: float = 0.98) -> SpanModel:
        """Train on texts with labelled spans, holding out every third text to calibrate the thresholds.

        Each kind gets the lowest threshold of at least 0.5 that reaches `precision` on the calibration set.
        """
        train_set, calibration_set = [], []
        for index, (text, true_spans) in enumerate(examples):
            # Skip ambiguous candidates: substrings of a labelled value, or the same value matched as another kind.
            pii_mask = _build_coverage_mask(text, true_spans)
            for span in find_candidate_spans(text):
                if span in true_spans or not pii_mask[span[1] : span[2]].all():
                    (train_set if index % 3 else calibration_set).append(
                        (text, span, span in true_spans)
                    )
        if not train_set or not calibration_set:
            raise ValueError("The examples hold too few candidates to learn from")

        counts = Counter(
            (word, label)
            for text, span, label in train_set
            for word in set(_get_context_words(text, span))
        )
        vocabulary = {
            word
            for word, _ in counts
            if counts[word, True] + counts[word, False] >= _MIN_CUE_COUNT
        }
        cues = {
            word: float(np.log((counts[word, True] + 1) / (counts[word, False] + 1)))
            for word in vocabulary
        }

        def build_dataset(
            candidates: list[tuple[str, Span, bool]],
        ) -> tuple[np.ndarray, np.ndarray]:
            features = [
                _extract_features(text, span, cues) for text, span, _ in candidates
            ]
            return np.array(features), np.array([label for _, _, label in candidates])

        trees = BoostedTrees.fit(*build_dataset(train_set))
        features, labels = build_dataset(calibration_set)
        scores = trees.chances(features)
        kinds = np.array([span[0] for _, span, _ in calibration_set])
        thresholds = {
            kind: _select_threshold(
                scores[kinds == kind], labels[kinds == kind], precision
            )
            for kind in _KIND_INDEX
        }
        return cls(cues, trees, thresholds)

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's strict matches and accepted candidates, ordered by kind and start offset."""
        prefilter_matches = pc.match_substring_regex(texts, TRIGGER).to_pylist()
        return [
            self._spans_of(text.as_py()) if matched else []
            for text, matched in zip(texts, prefilter_matches)
        ]

    def _spans_of(self, text: str) -> list[Span]:
        strict_spans = certain_spans(text)
        # Mask strict matches so that a candidate cannot extend into an adjacent, already matched number.
        covered = _build_coverage_mask(text, strict_spans)
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        candidates = find_candidate_spans(
            (code_points * ~covered).tobytes().decode("utf-32-le")
        )
        scores: list[float] = []
        for offset in range(0, len(candidates), _SCORING_BATCH_SIZE):
            features = [
                _extract_features(text, span, self.cues)
                for span in candidates[offset : offset + _SCORING_BATCH_SIZE]
            ]
            scores += self.trees.chances(np.array(features)).tolist()

        selected = []
        ranked_candidates = sorted(
            zip(candidates, scores),
            key=lambda scored: (scored[0][1] - scored[0][2], -scored[1]),
        )
        for (kind, start, end), score in ranked_candidates:
            if score >= self.thresholds[kind] and not covered[start:end].any():
                covered[start:end] = True
                selected.append((kind, start, end))
        return strict_spans + sorted(
            selected, key=lambda span: (_KIND_INDEX[span[0]], span[1])
        )


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Add a `personal_data` column with the (kind, start, end) spans in each full text, ordered by kind and start.

    If `model` is omitted, one is trained on synthetic examples. Overlaps between candidates that meet their threshold
    are resolved by longest span, then highest score. Null and empty texts have no spans. Rows are scanned independently
    of their ids. Other columns are preserved, and an existing `personal_data` column is overwritten.
    """
    model = model or SpanModel.fit(generate_synthetic_examples())
    return docs.withColumn(
        "personal_data",
        apply_text_udf(lambda texts: span_array(model.spans(texts)), SPANS_SCHEMA),
    )


def redact_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace each detected span with `<KIND>`. Texts without spans, including nulls, are unchanged."""
    model = model or SpanModel.fit(generate_synthetic_examples())
    redacted_text = apply_text_udf(
        lambda texts: mask_texts(texts, model.spans(texts)), "string"
    )
    return docs.withColumn("text", coalesce(redacted_text, "text"))


def _build_coverage_mask(text: str, spans: Sequence[Span]) -> np.ndarray:
    covered = np.zeros(len(text), bool)
    for _, start, end in spans:
        covered[start:end] = True
    return covered


def _get_context_words(text: str, span: Span) -> list[str]:
    _, start, end = span
    preceding = _WORD_PATTERN.findall(
        text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower()
    )
    return (
        preceding[-_WORDS_BEFORE:]
        + _WORD_PATTERN.findall(text[end : end + _CONTEXT_CHARACTERS].lower())[
            :_WORDS_AFTER
        ]
    )


def _extract_features(text: str, span: Span, cues: dict[str, float]) -> list[float]:
    kind, start, end = span
    value = text[start:end]
    digits = extract_digits(value)
    group_lengths = [len(group) for group in _GROUP_PATTERN.findall(value)]
    log_odds = [cues.get(word, 0.0) for word in _get_context_words(text, span)] + [0.0]
    return [
        *(kind == other_kind for other_kind in _KIND_INDEX),
        LOOSE_FORMATS[_KIND_INDEX[kind]].is_valid(value),
        len(digits),
        int(digits[0]) if digits else -1,
        len(group_lengths),
        *(group_lengths[0], group_lengths[len(group_lengths) // 2], group_lengths[-1]),
        *(
            sum(map(value.count, separators))
            for separators in (" ", "-", ".", "/", ":", "@", "([{<")
        ),
        text[max(start - 2, 0) : start].rstrip("./-").isdigit(),
        max(log_odds),
        min(log_odds),
    ]


def _select_threshold(
    scores: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.unique(np.append(scores[scores > 0.5], 0.5)):
        selected_labels = labels[scores >= threshold]
        if selected_labels.sum() >= precision * len(selected_labels):
            return float(threshold)
    return np.inf
