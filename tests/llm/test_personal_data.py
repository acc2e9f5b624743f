"""Tests that rule-based PII spans match the reference and the model separates other PII from look-alikes. All values are synthetic."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pytest

from stratamart.llm.boosting import BoostedTrees
from stratamart.llm.personal_data import SpanModel, redact_personal_data
from stratamart.llm.personal_examples import generate_synthetic_examples
from stratamart.llm.personal_patterns import certain_spans
from stratamart.llm.reports import personal_data_scan
from tests.llm import brute_force
from tests.llm.support import create_docs_df, generate_random_strings, read_texts
from tests.support import runs


@pytest.fixture(scope="module")
def model():
    return SpanModel.fit(generate_synthetic_examples())


def test_rule_based_spans_match_reference_patterns():
    fragments = ["a", "_", "@", ".", "b.c", "1", "25", "256", "0", ".7"]
    fragments += [" ", "-", "+", "(", "4111 1111 1111 1111", "é", "٣"]
    texts = [
        *generate_random_strings(fragments, 30_000),
        "a@b.c_d@e.f",
        "999.1.2.3.4",
        "0004111111111111111",
    ]
    assert list(map(certain_spans, texts)) == list(
        map(brute_force.personal_data, texts)
    )


def test_prefilter_does_not_change_detected_spans(model, monkeypatch):
    # Synthetic addresses in every obfuscated form, with no other text that would trigger a scan.
    at_variants = [" at ", " AT ", "[at]", " (at) ", " {@} ", " @ "]
    dot_variants = [".", "[.]", " [.] ", "(.) ", " {.}", "<.>", " dot ", "(DOT)"]
    hosts = ["example", "my-example", "my_example", "mail.example", "exämple"]
    texts = [
        f"email: jane.doe{at}{host}{dot}org"
        for at in at_variants
        for host in hosts
        for dot in dot_variants
    ]
    texts += generate_random_strings(
        ["contact ", "jane", "example", "com", " at ", ".", "[.]", " ", "-", ":", "é"],
        3000,
        longest=12,
    )
    texts += [text for text, _ in generate_synthetic_examples(1000, seed=2)]
    prefiltered_spans = model.spans(pa.array(texts))
    monkeypatch.setattr("stratamart.llm.personal_data.TRIGGER", "")
    assert prefiltered_spans == model.spans(pa.array(texts))


def test_redacts_email_with_spelled_out_at_after_context_keyword(spark, model):
    # The email addresses are synthetic.
    texts = ["email: jane.doe at example.org", "contact jane at example.com"]
    actual = dict(
        redact_personal_data(create_docs_df(spark, enumerate(texts)), model).collect()
    )
    assert actual == {0: "email: <SPELLED_EMAIL>", 1: "contact <SPELLED_EMAIL>"}


def test_long_runs_are_scanned_in_linear_time(model):
    texts = [
        "a" * 300_000 + "@",
        "1" * 300_000,
        "+1" + " " * 300_000,
        "0" * 300_000 + ".1.2.3",
        "a." * 20_000 + "1",
    ]
    assert model.spans(pa.array(texts)) == [[], [], [], [("ip", 0, 300_006)], []]


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(0, 6, (900, 4)).astype(float)
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 3)
    assert (
        (BoostedTrees.fit(features[:600], labels[:600]).chances(features[600:]) > 0.5)
        == labels[600:]
    ).all()


def test_model_has_high_precision_and_recall_on_held_out_examples(model):
    texts, ground_truth = zip(*generate_synthetic_examples(2000, seed=1))
    predicted, expected = (
        {
            (i, start, end)
            for i, spans in enumerate(spans_per_text)
            for _, start, end in spans
        }
        for spans_per_text in (model.spans(pa.array(texts)), ground_truth)
    )
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_redaction_depends_on_format_and_context(spark, model):
    redactions = {
        "Write to jo [at] example [dot] com today.": "Write to <SPELLED_EMAIL> today.",
        "Zoë (212) 555-0123 or zoe@example.org": "Zoë <LOCAL_PHONE> or <EMAIL>",
        "My phone: 2125550123.": "My phone: <LOCAL_PHONE>.",
        "SSN 078-05-1120, from 2001:db8::8a2e:370:7334": "SSN <SSN>, from <LONG_IP>",
        "IBAN DE89 3704 0044 0532 0130 00": "IBAN <IBAN>",
        "It was 3782 822463 10005 then +44 20 7946 0000": "It was <OTHER_CARD> then <PHONE>",
        "4111111111111111 192.0.2.1": "<OTHER_CARD> <IP>",
        "+1 (212) 555-0123 4111111111111111": "+<LOCAL_PHONE> <OTHER_CARD>",
    }
    clean_texts = [
        "Your order: 2125550123.",
        "Updated 2024-03-15 at 10:30:00.",
        "See more at example.com",
        "",
        None,
    ]
    texts = dict(enumerate([*redactions, *clean_texts]))
    actual = dict(redact_personal_data(create_docs_df(spark, texts), model).collect())
    assert actual == dict(enumerate([*redactions.values(), *clean_texts]))


@runs(personal_data_scan, on=["sample"])
def test_report_includes_all_rule_based_spans_and_does_not_flag_clean_documents(
    result, data_dir
):
    texts = read_texts(data_dir)
    assert sorted(row["doc_id"] for row in result) == sorted(texts)
    for row in result:
        spans = brute_force.personal_data(texts[row["doc_id"]])
        assert (
            row["base_sha256"]
            == hashlib.sha256(brute_force.format_spans(spans).encode()).hexdigest()
        )
        assert row["n_email"] + row["n_ip"] + row["n_card"] + row["n_phone"] == len(
            spans
        )
        assert row["spans"].startswith(brute_force.format_spans(spans)) and bool(
            row["spans"]
        ) == bool(spans)
