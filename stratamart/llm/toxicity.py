"""Toxicity scoring with a string-kernel support vector machine trained on labelled sentences.

A sentence's score is the maximum over its words, and a document's is the maximum over its sentences. Training uses
multiple-instance learning (Andrews, Tsochantaridis and Hofmann, 2002): every word of a clean sentence must be
classified as clean, and one word of each toxic sentence, its witness, as toxic. If only documents are labelled,
sentence labels are derived from the document labels first.

Punctuation or spaces inserted between letters are removed before scoring. The kernel handles inserted or deleted letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from stratamart.llm.arrays import (
    sizes_to_offsets,
    reduce_rows,
    offsets_to_row_indices,
    run_offsets,
)
from stratamart.llm.batches import (
    MemoizedFunction,
    array_from_bytes,
    cache_per_worker,
    apply_text_udf,
    slice_texts_by_bytes,
    sanitized_text,
)
from stratamart.llm.boosting import sigmoid
from stratamart.llm.corpus import get_consistent_labels
from stratamart.llm.groups import sample_by_hash
from stratamart.llm.string_kernel import BIAS, KernelMachine
from stratamart.llm.words import Words, build_translation_table
from stratamart.operators.frames import create_local_df
from stratamart.operators.sizes import limit_output_partitions
from stratamart.schemas import BOOLEAN, LONG, schema
from stratamart.storage.scratch import staging

THRESHOLD = 0.3

_LETTERS = re.compile(r"[^\W\d_]+")
_SENTENCE_END = re.compile(r"[.!?] |\n")
# Longer runs of letters are scored in sliding windows of this length with 50% overlap.
_MAX_LETTERS = 32
_SCORING_BATCH_BYTES = 2**22

_STEM_LENGTHS = range(3, 10)
_MIN_STEM_PRECISION = 0.7
_MAX_WITNESSES = 1024
_TOXIC_LANDMARKS, _CLEAN_LANDMARKS = 256, 640
_MINING_ROUNDS = 4
_MINED_PER_ROUND = 750
_MINING_POOL = 30_000
_MISSPELT_WITNESSES, _MIN_LETTERS_TO_SKIP = 64, 6
_COST, _MISSPELLING_COST = 30.0, 10.0

_MODEL_SCHEMA = pa.schema(
    {
        "landmarks": pa.list_(pa.utf8()),
        "weights": pa.list_(pa.float64()),
        "slope": "float64",
        "intercept": "float64",
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """Scores a text as `sigmoid(slope * margin + intercept)`, where `margin` is the maximum over its words."""

    machine: KernelMachine
    slope: float
    intercept: float


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_docs: int = 8000, max_bytes: int = 2**24
) -> ToxicityModel:
    """Train on a sample of at most `max_docs` documents and `max_bytes` of text, labelled by `labels.toxic`.

    A quarter of each limit is reserved for toxic documents. Null and conflicting labels are ignored. If no word
    distinguishes toxic documents, the model scores every text at the toxic base rate, or 0 if there are no labels.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            (row["draw"], row["text"], row["label"])
            for batch in batches
            for row in batch.to_pylist()
        )
        model = fit_documents(
            [text for _, text, _ in rows],
            np.array([label for _, _, label in rows], bool),
        )
        values = (
            model.machine.landmarks,
            model.machine.weights,
            model.slope,
            model.intercept,
        )
        yield pa.record_batch([[value] for value in values], schema=_MODEL_SCHEMA)

    sample = _sample_labelled_texts(
        docs, get_consistent_labels(labels, "toxic"), max_docs, max_bytes
    )
    model_rows = (
        sample.repartition(1)
        .mapInArrow(fit_partition, from_arrow_schema(_MODEL_SCHEMA))
        .collect()
    )
    if not model_rows:
        return fit_documents([], np.zeros(0, bool))
    ((landmarks, weights, slope, intercept),) = model_rows
    return ToxicityModel(KernelMachine(landmarks, np.array(weights)), slope, intercept)


def fit_documents(texts: Sequence[str], is_toxic: np.ndarray) -> ToxicityModel:
    """Fit and calibrate a model on labelled texts held in memory."""
    svm = fit_sentences(*label_sentences(texts, is_toxic))
    # The calibration must also cover insults that are more obfuscated than those in the sample.
    misspellings = _generate_misspellings(
        list(compress(svm.landmarks, svm.margins(svm.landmarks) > 0))
    )[: is_toxic.sum()]
    margins = _Scorer(svm).margins(pa.array([*texts, *misspellings], pa.string()))
    return ToxicityModel(
        svm,
        *_fit_platt_scaling(
            margins, np.pad(is_toxic, (0, len(misspellings)), constant_values=True)
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity`, a score from 0 to 1 that depends only on the row's full text. There is no shuffle.

    Null or empty text scores like text with only clean words. Rows are scored independently, regardless of id. An
    existing `toxicity` column is replaced; all other columns are preserved.
    """
    get_scorer = cache_per_worker(docs.sparkSession, lambda: _Scorer(model.machine))

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(model.slope * get_scorer().margins(texts) + model.intercept)
        )

    return docs.withColumn(
        "toxicity", apply_text_udf(score_batch, "double", _SCORING_BATCH_BYTES)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, with their original columns."""
    scored = score_toxicity(docs.select("text", struct("*").alias("row")), model)
    return scored.where(col("toxicity") < threshold).select("row.*")


def label_sentences(
    texts: Sequence[str], is_toxic: np.ndarray
) -> tuple[list[str], np.ndarray]:
    """Split labelled documents into sentences and derive the sentence labels.

    All sentences of a clean document are clean. In a toxic document, sentences with a discriminative stem are toxic and
    the rest are dropped. Near-duplicates of earlier documents are also dropped, since repetition would make all of
    their words look discriminative.
    """
    documents, labels, seen = [], [], set()
    for text, label in zip(texts, is_toxic):
        doc_sentences = list(dict.fromkeys(_SENTENCE_END.split(text)))
        if 2 * sum(
            len(sentence) for sentence in doc_sentences if (sentence, label) not in seen
        ) > sum(map(len, doc_sentences)):
            documents.append(doc_sentences)
            labels.append(label)
        seen.update((sentence, label) for sentence in doc_sentences)
    sentences = [sentence for document in documents for sentence in document]
    doc_indices = offsets_to_row_indices(
        sizes_to_offsets(np.array([len(document) for document in documents], np.int64))
    )
    in_toxic_doc = np.array(labels, bool)[doc_indices]

    bags = _WordBags.of(sentences)
    is_discriminative = (
        _evidence(
            bags,
            doc_indices[offsets_to_row_indices(bags.offsets)],
            np.array(labels, bool),
        )
        > 0
    )
    selected = np.flatnonzero(
        ~in_toxic_doc
        | reduce_rows(np.logical_or, is_discriminative[bags.codes], bags.offsets)
    )
    return [sentences[index] for index in selected], in_toxic_doc[selected]


def fit_sentences(sentences: Sequence[str], is_toxic: np.ndarray) -> KernelMachine:
    """Alternate between fitting the SVM and using it to select witnesses and mine hard negatives."""
    bags = _WordBags.of(sentences)
    sentence_indices = offsets_to_row_indices(bags.offsets)
    words = np.array(bags.words.to_pylist(), object)
    evidence = _evidence(bags, sentence_indices, is_toxic)
    witnesses = _count_witnesses(bags, is_toxic, evidence)
    clean_counts = np.bincount(
        bags.codes[~is_toxic[sentence_indices]], minlength=len(words)
    )
    if not witnesses or not clean_counts.any():
        return KernelMachine([], np.zeros(0))

    # An initial model finds the clean words that resemble a witness. Other clean words cannot affect the fit.
    toxic_words = list(words[list(witnesses)])
    ones = np.ones(len(witnesses))
    svm = KernelMachine.fit(
        toxic_words, ones, _COST * ones, toxic_words[:_TOXIC_LANDMARKS]
    )
    pool = np.flatnonzero(clean_counts)
    pool = pool[np.argsort(-svm.margins(words[pool]), kind="stable")[:_MINING_POOL]]
    witness_candidates = np.flatnonzero(evidence)
    hard_negatives = np.zeros(0, np.intp)
    for _ in range(_MINING_ROUNDS):
        ranked = pool[np.argsort(-svm.margins(words[pool]), kind="stable")]
        hard_negatives = np.concatenate(
            [
                hard_negatives,
                ranked[~np.isin(ranked, hard_negatives)][:_MINED_PER_ROUND],
            ]
        )
        toxic_words = list(words[list(witnesses)])
        misspellings = _generate_misspellings(toxic_words)
        counts = np.concatenate(
            [list(witnesses.values()), clean_counts[hard_negatives]]
        )
        clean_landmarks = hard_negatives[
            np.arange(len(hard_negatives)) % _MINED_PER_ROUND
            < _CLEAN_LANDMARKS // _MINING_ROUNDS
        ]
        svm = KernelMachine.fit(
            [*misspellings, *toxic_words, *words[hard_negatives]],
            np.repeat(
                [1.0, -1.0], [len(misspellings) + len(toxic_words), len(hard_negatives)]
            ),
            np.concatenate(
                [np.full(len(misspellings), _MISSPELLING_COST), _COST * np.sqrt(counts)]
            ),
            [*toxic_words[:_TOXIC_LANDMARKS], *words[clean_landmarks]],
        )
        evidence[witness_candidates] = np.maximum(
            svm.margins(words[witness_candidates]) - BIAS, 0
        )
        witnesses = _count_witnesses(bags, is_toxic, evidence) or witnesses
    return svm


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return whitespace-separated tokens and each text's offset. Consecutive single characters form one token."""
    words = Words.of(texts, build_translation_table())
    is_single_char = words.ends - words.starts == 1
    is_token_start = np.ones(len(is_single_char) + 1, bool)
    is_token_start[1:-1] = ~(is_single_char[:-1] & is_single_char[1:])
    is_token_start[words.offsets] = True
    boundaries = np.append(words.starts, len(words.data))[is_token_start]
    return (
        array_from_bytes(words.data, boundaries, pa.string()),
        sizes_to_offsets(is_token_start)[words.offsets],
    )


def _get_candidate_words(token: str) -> list[str]:
    """Return the candidate words for a token: each run of letters, plus the concatenation of all runs."""
    runs = _LETTERS.findall(token.lower())
    if len(runs) > 1:
        runs.append("".join(runs))
    if runs and len(runs[-1]) > _MAX_LETTERS:
        step = _MAX_LETTERS // 2
        return [
            run[start : start + _MAX_LETTERS]
            for run in runs
            for start in range(0, max(len(run) - step, 1), step)
        ]
    return runs


def _get_candidate_word_lists(tokens: list[str]) -> pa.ListArray:
    return pa.array(list(map(_get_candidate_words, tokens)), pa.list_(pa.string()))


class _Scorer:
    """Computes the maximum margin in each text, caching the margin of each distinct token."""

    def __init__(self, svm: KernelMachine) -> None:
        self._machine = svm
        self._memo = MemoizedFunction(self._token_margins, batch_bytes=2**19)

    def margins(self, texts: pa.Array) -> np.ndarray:
        margins = np.empty(len(texts))
        for batch_slice in slice_texts_by_bytes(texts, _SCORING_BATCH_BYTES):
            tokens, offsets = _tokenize(texts[batch_slice])
            margins[batch_slice] = reduce_rows(
                np.maximum, self._memo(tokens).to_numpy(), offsets, BIAS
            )
        return margins

    def _token_margins(self, tokens: list[str]) -> pa.Array:
        candidates = _get_candidate_word_lists(tokens)
        encoded = candidates.flatten().dictionary_encode()
        margins = self._machine.margins(encoded.dictionary.to_pylist())[
            encoded.indices.to_numpy()
        ]
        return pa.array(
            reduce_rows(np.maximum, margins, candidates.offsets.to_numpy(), BIAS)
        )


@dataclass(frozen=True)
class _WordBags:
    """The candidate words of each sentence, dictionary-encoded as `codes` into the distinct `words`."""

    words: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, sentences: Sequence[str]) -> _WordBags:
        tokens, offsets = _tokenize(pa.array(sentences, pa.string()))
        tokens = tokens.dictionary_encode()
        candidates = MemoizedFunction(_get_candidate_word_lists)(tokens.dictionary)
        words = candidates.flatten().dictionary_encode()
        codes = pa.ListArray.from_arrays(candidates.offsets, words.indices).take(
            tokens.indices
        )
        return cls(
            words.dictionary,
            codes.flatten().to_numpy(),
            codes.offsets.to_numpy()[offsets],
        )


def _evidence(
    bags: _WordBags, text_indices: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return the highest toxicity log-likelihood ratio among each word's discriminative stems, or 0 if it has none.

    A stem is discriminative if it occurs mostly in toxic texts, in more than one of them, and the association is
    statistically significant. Occurrences with the same neighbours count once, as they may come from a copied passage.
    """
    in_toxic_text = is_toxic[text_indices]
    evidence = np.zeros(len(bags.words))
    if in_toxic_text.all() or not in_toxic_text.any():
        return evidence

    def count_distinct(
        values: np.ndarray, keys: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        pairs = np.sort(keys[mask].astype(np.int64) << 32 | values[mask])
        return np.bincount(
            pairs[run_offsets(pairs)[:-1]] >> 32, minlength=len(bags.words)
        )

    toxic_counts, clean_counts = (
        count_distinct(text_indices, bags.codes, mask)
        for mask in (in_toxic_text, ~in_toxic_text)
    )
    neighbour_counts = (
        count_distinct(np.roll(bags.codes, shift), bags.codes, in_toxic_text)
        for shift in (-1, 1)
    )
    independent_counts = np.minimum.reduce([toxic_counts, *neighbour_counts])
    base_rate = toxic_counts.sum() / (toxic_counts + clean_counts).sum()
    terminated_words = pc.binary_join_element_wise(bags.words, "$", "")
    for length in _STEM_LENGTHS:
        stems = (
            pc.utf8_slice_codeunits(terminated_words, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        hits = np.bincount(stems, independent_counts)
        misses = np.bincount(stems, clean_counts)
        precision = np.clip(hits / (hits + misses), 1e-9, 1 - 1e-9)
        log_ratios = hits * np.log(precision / base_rate) + misses * np.log(
            (1 - precision) / (1 - base_rate)
        )
        num_comparisons = len(hits) - np.searchsorted(
            np.sort(hits + misses), hits + misses
        )
        in_multiple_texts = (
            count_distinct(text_indices, stems[bags.codes], in_toxic_text)[: len(hits)]
            > 1
        )
        is_discriminative = (
            (precision >= _MIN_STEM_PRECISION)
            & in_multiple_texts
            & (log_ratios > np.log(num_comparisons * len(_STEM_LENGTHS)))
        )
        evidence = np.maximum(
            evidence, np.where(is_discriminative, log_ratios, 0)[stems]
        )
    return np.where(toxic_counts > clean_counts, evidence, 0)


def _count_witnesses(
    bags: _WordBags, is_toxic: np.ndarray, scores: np.ndarray
) -> dict[int, int]:
    """Count how often each word has the highest positive score in a toxic sentence, most frequent first."""
    sentences = (
        bags.codes[bags.offsets[index] : bags.offsets[index + 1]]
        for index in np.flatnonzero(is_toxic)
    )
    top_codes = (
        int(codes[scores[codes].argmax()]) for codes in sentences if len(codes)
    )
    return dict(
        Counter(code for code in top_codes if scores[code] > 0).most_common(
            _MAX_WITNESSES
        )
    )


def _generate_misspellings(words: Sequence[str]) -> list[str]:
    """Misspell the first words by inserting a placeholder or, if long, deleting a letter at each interior position."""
    words = words[:_MISSPELT_WITNESSES]
    insertions = [
        f"{word[:index]}?{word[index:]}"
        for word in words
        for index in range(1, len(word))
    ]
    long_words = [word for word in words if len(word) >= _MIN_LETTERS_TO_SKIP]
    return insertions + [
        word[:index] + word[index + 1 :]
        for word in long_words
        for index in range(1, len(word) - 1)
    ]


def _fit_platt_scaling(
    margins: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    """Return the slope and intercept of a logistic fit. Platt's smoothed targets keep it stable on separable margins."""
    num_positives = int(is_toxic.sum())
    if not num_positives:
        return 0.0, -np.inf
    targets = np.where(
        is_toxic,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(is_toxic) - num_positives + 2),
    )
    features = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = sigmoid(features @ coefficients)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + 0.01 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, features.T @ (targets - probabilities) - 0.01 * coefficients
        )
    return float(coefficients[0]), float(coefficients[1])


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> DataFrame:
    """Sample distinct labelled texts in hash order, within each class's document and byte budget."""
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    sizes = texts.select(
        "doc_id", xxhash64("text").alias("draw"), octet_length("text").alias("size")
    )
    with staging(docs.sparkSession, "toxicity") as stage:
        deduplicated = (
            sizes.join(labels, "doc_id")
            .groupBy("draw", "size")
            .agg(F.max("label").alias("label"))
        )
        sizes = stage(limit_output_partitions(deduplicated))
        sampled_rows = []
        for label, fraction in ((True, 0.25), (False, 0.75)):
            remaining_bytes = fraction * max_bytes
            for row in sample_by_hash(
                sizes.where(col("label") == label), int(fraction * max_docs)
            ).collect():
                if row.size <= remaining_bytes:
                    sampled_rows.append(row.asDict())
                    remaining_bytes -= row.size
    sampled_hashes = create_local_df(
        docs.sparkSession, sampled_rows, schema(draw=LONG, label=BOOLEAN)
    )
    return (
        texts.select(xxhash64("text").alias("draw"), "text")
        .join(broadcast(sampled_hashes), "draw")
        .distinct()
    )
