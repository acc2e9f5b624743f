"""Tests that encoding text in segments matches encoding it whole with the reference tokenizer libraries."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stratamart.llm.reports import token_counts
from stratamart.llm.tokens import Encoder, count_tokens, resolve_tokenizer_path
from tests.llm.brute_force import load_reference_encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_docs_df,
    generate_random_strings,
    read_texts,
)
from tests.support import runs

TEXT_FRAGMENTS = [
    *" \n\t\r.,'s!1É\u0301\u00a0\u2003\u3000\x85\x1c▁Σ🎁",
    "  ",
    " the",
    "re",
    "<|endoftext|>",
    "</s>",
]
TEXTS = [text or "" for text in EDGE_CASE_TEXTS] + generate_random_strings(
    TEXT_FRAGMENTS, 4000, longest=14
)


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_segmented_encoding_matches_whole_text_encoding(name):
    tokenizer_path = resolve_tokenizer_path(name)
    expected = list(map(load_reference_encoder(name), TEXTS))
    encoder = Encoder(tokenizer_path.suffix, tokenizer_path.read_bytes())
    token_ids, offsets = encoder.encode(pa.array(TEXTS))
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == expected
    assert encoder.count(pa.array(TEXTS)).tolist() == list(map(len, expected))
    assert len(encoder._split(pa.array(["three short words"]))[0]) == 3


def test_falls_back_to_whole_text_encoding_when_splitting_is_unsafe():
    config = json.loads(resolve_tokenizer_path("byte_bpe_50k.json").read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    expected = [
        len(encoding)
        for encoding in Tokenizer.from_str(json.dumps(config)).encode_batch(TEXTS)
    ]
    assert (
        Encoder(".json", json.dumps(config).encode()).count(pa.array(TEXTS)).tolist()
        == expected
    )


def test_counts_all_tokens_when_text_exceeds_batch_size(spark):
    texts = dict(enumerate([TextGenerator().text(50_000), *EDGE_CASE_TEXTS]))
    tokenizer_name = "piece_bpe_32k.model"
    counts_df = count_tokens(
        create_docs_df(spark, texts),
        resolve_tokenizer_path(tokenizer_name),
        batch_bytes=1000,
    ).select("doc_id", "n_tokens")
    encode = load_reference_encoder(tokenizer_name)
    assert dict(counts_df.collect()) == {
        doc_id: len(encode(text or "")) for doc_id, text in texts.items()
    }


@runs(token_counts, on=["small"])
def test_report_counts_match_reference_tokenizer(result, data_dir):
    encode = load_reference_encoder("word_bpe_49k.json")
    expected_counts = [
        (doc_id, len(text.encode()), len(encode(text)))
        for doc_id, text in read_texts(data_dir).items()
    ]
    assert sorted(tuple(row.values()) for row in result) == [
        (*row, row[2] > 2048) for row in sorted(expected_counts)
    ]
