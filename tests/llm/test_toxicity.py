"""Tests that the string kernel matches its definition and the model detects obfuscated insults. All insults are synthetic."""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pytest

from stratamart.llm.reports import toxicity_scores
from stratamart.llm.string_kernel import (
    BIAS,
    DECAY,
    MAX_SKIPPED,
    ORDERS,
    KernelMachine,
    kernel_matrix,
)
from stratamart.llm.toxicity import (
    THRESHOLD,
    label_sentences,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator, create_docs_df
from tests.support import read_records, runs

INSULTS = ["nincompoop", "dunderhead", "lummox"]


def generate_labelled_texts(count):
    generator = TextGenerator()
    is_toxic = np.arange(count) % 5 == 0
    insults = (generator.choice(INSULTS) if label else "" for label in is_toxic)
    return [
        f"{generator.text(30)} {insult} {generator.text(30)}" for insult in insults
    ], is_toxic


def create_labels_df(spark, labels):
    return spark.createDataFrame(
        [(doc_id, label) for doc_id, label in enumerate(labels)],
        "doc_id long, toxic int",
    )


def test_kernel_matches_sum_over_common_subsequences():
    def build_feature_vector(word):
        padded_word, weights = f"^{word}$", Counter()
        for indices in itertools.chain(
            *(
                itertools.combinations(range(len(padded_word)), order)
                for order in ORDERS
            )
        ):
            if (
                num_skipped := indices[-1] - indices[0] + 1 - len(indices)
            ) <= MAX_SKIPPED:
                weights["".join(padded_word[i] for i in indices)] += DECAY**num_skipped
        return {
            subsequence: weight / np.linalg.norm(list(weights.values()))
            for subsequence, weight in weights.items()
        }

    words = ["a", "lummox", "lumxmox", "banana", "ananas", "größer", "aaaaaa"]
    vectors = list(map(build_feature_vector, words))
    expected = [
        [sum(left[key] * right.get(key, 0) for key in left) for right in vectors]
        for left in vectors
    ]
    np.testing.assert_allclose(kernel_matrix(words, words), expected, atol=1e-5)
    weights = np.arange(len(words)) - 3.0
    np.testing.assert_allclose(
        KernelMachine(words, weights).margins(words),
        expected @ weights + BIAS,
        atol=1e-4,
    )


def test_labels_only_insulting_sentences_as_toxic_despite_duplicate_texts():
    texts, is_toxic = generate_labelled_texts(300)
    duplicates = [f"{texts[0]} {i}" for i in range(100)]
    sentences, labels = label_sentences(
        texts + duplicates, np.pad(is_toxic, (0, 100), constant_values=True)
    )
    assert labels.tolist() == [
        any(insult in sentence for insult in INSULTS) for sentence in sentences
    ]
    assert labels.sum() == is_toxic.sum()


def test_detects_obfuscated_insults_at_any_position_without_false_positives(spark):
    texts, is_toxic = generate_labelled_texts(600)
    model = train_toxicity(
        create_docs_df(spark, enumerate(texts)),
        create_labels_df(spark, map(int, is_toxic)),
        max_docs=400,
    )
    obfuscated_insults = [
        "LUMMOX!",
        "l u m m o x",
        "lum-mox",
        "you,lummox",
        "lumqmox",
        "ninc0mpoop",
        "dunderxhead",
        "dundrhead",
    ]
    generator = TextGenerator()
    toxic_texts = [
        f"{generator.text(20)} {word} {generator.text(5)}"
        for word in obfuscated_insults
    ] + [f"{generator.text(200_000)} lummox"]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        *(generator.text(200) for _ in range(50)),
        "thunder ahead",
        "lumber box",
    ]
    scores = [
        row.toxicity
        for row in sorted(
            score_toxicity(
                create_docs_df(spark, enumerate(toxic_texts + clean_texts)), model
            ).collect()
        )
    ]
    assert [score >= THRESHOLD for score in scores] == [True] * len(toxic_texts) + [
        False
    ] * len(clean_texts)


@pytest.mark.parametrize(
    ("labels", "highest"), [([], 0), ([None, 0, 0, 0], 0), ([1, *[0] * 19], 0.1)]
)
def test_uninformative_labels_yield_constant_low_scores(spark, labels, highest):
    docs_df = create_docs_df(spark, enumerate(generate_labelled_texts(20)[0]))
    scores = {
        row.toxicity
        for row in score_toxicity(
            docs_df, train_toxicity(docs_df, create_labels_df(spark, labels))
        ).collect()
    }
    assert len(scores) == 1 and 0 <= max(scores) <= highest


@runs(toxicity_scores, on=["sample"])
def test_report_is_accurate_on_held_out_documents(result, data_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_records(data_dir, "labels")}
    confusion = Counter(
        (labels.get(row["doc_id"]), row["predicted"])
        for row in result
        if row["held_out"]
    )
    assert (
        confusion[1, 1] >= 0.85 * (confusion[1, 1] + confusion[1, 0]) > 0
        and confusion[0, 1] <= 0.03 * confusion[0, 0]
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in result
    )
