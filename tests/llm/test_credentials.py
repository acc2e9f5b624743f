"""Tests that the secret scanner's automaton agrees with the equivalent regexes. All credentials here are synthetic."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stratamart.llm.automaton import compile_patterns
from stratamart.llm.credentials import (
    BASE_RULES,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from stratamart.llm.reports import secret_scan
from tests.llm import brute_force
from tests.llm.support import create_docs_df, generate_random_strings, read_texts
from tests.support import runs

PATTERNS = ["(a|b)*abb", "a{2,4}c?", "[^a]b+|ca", "(?i:A)(bc){2,}", "c[ab]*c"]


def test_combined_automaton_finds_all_match_starts_for_each_pattern():
    text = "".join(
        generate_random_strings(["a", "b", "c", "A", "ab" * 200], 40, longest=8)
    ).encode()
    automaton = compile_patterns(PATTERNS, anchored=False, backwards=True)
    masks = automaton.accepts[
        automaton.states_after(np.frombuffer(text[::-1], np.uint8))
    ][::-1]
    for index, pattern in enumerate(
        re.compile(pattern.encode()) for pattern in PATTERNS
    ):
        assert (masks >> index & 1).tolist() == [
            bool(pattern.match(text, start)) for start in range(len(text))
        ]


@pytest.mark.parametrize(
    ("pattern", "live_states"), [("(a|b)*abb", 4), ("ab|cb|db", 3), ("aa*a*|a+", 2)]
)
def test_automaton_is_minimal(pattern, live_states):
    assert (
        len(compile_patterns([pattern], anchored=True).transitions) == live_states + 1
    )


@pytest.mark.parametrize("pattern", ["a*", r"(a)\1", "a(?=b)", "a+?"])
def test_rejects_unsupported_pattern(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern], anchored=True)


def test_base_rule_spans_match_regex_reference():
    parts = ["Token", "api_key", "APIKEY", "paſſword", "passwd"]
    parts += ["=", ": ", "'", " ", "AKIA", "0123abcd", "Q7Q7Q7Q", "é🎁"]
    texts = generate_random_strings(parts, 5000) + [
        "token=token= abcdefghijklmnop",
        "f" * 100_000,
        "secret" + " " * 3000 + "=" * 3000,
    ]
    assert SecretScanner(BASE_RULES).spans(pa.array(texts)) == list(
        map(brute_force.secrets, texts)
    )


def test_detects_and_redacts_additional_secret_formats(spark):
    texts = {
        1: "é ghp_" + "X" * 36 + " and postgres://ann:hunter2@db",
        2: "-----BEGIN RSA PRIVATE KEY-----\nTUFERSBVUA==\n-----END RSA PRIVATE KEY----- password="
        + "0" * 20,
        3: "ghp_short",
        4: None,
    }
    detections = (
        find_secrets(create_docs_df(spark, texts))
        .orderBy("doc_id")
        .select("secrets.kind")
        .collect()
    )
    assert [row.kind for row in detections] == [
        ["github", "login"],
        ["pem", "assign", "hex"],
        [],
        [],
    ]
    redacted = dict(redact_secrets(create_docs_df(spark, texts)).collect())
    assert redacted == texts | {
        1: "é <GITHUB> and postgres<LOGIN>db",
        2: "<PEM> <ASSIGN>",
    }


@runs(secret_scan, on=["sample"])
def test_report_counts_and_digest_match_base_rules(result, data_dir):
    texts = read_texts(data_dir)
    assert sorted(row["doc_id"] for row in result) == sorted(texts)
    for row in result:
        spans = brute_force.secrets(texts[row["doc_id"]])
        assert (
            row["base_sha256"]
            == hashlib.sha256(brute_force.format_spans(spans).encode()).hexdigest()
        )
        assert Counter(span[0] for span in spans) == Counter(
            {rule.kind: row[f"n_{rule.kind}"] for rule in BASE_RULES}
        )
        assert row["spans"] == brute_force.format_spans(spans)
