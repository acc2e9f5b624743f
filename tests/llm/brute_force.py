"""Plain Python reference implementations of the corpus operators, not built to scale. Texts are keyed by `doc_id`."""

from __future__ import annotations

import hashlib
import itertools
import re
import string
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stratamart.llm.spans import Span
from stratamart.llm.tokens import resolve_tokenizer_path
from tests.support import Record

Texts = Mapping[int, str | None]

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def secrets(text: str) -> list[Span]:
    assignment = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment, text, re.I | re.A)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def personal_data(text: str) -> list[Span]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card_number(value: str) -> bool:
        luhn_terms = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return (
            16 <= len(extract_digits(value)) <= 19
            and sum(term // 10 + term % 10 for term in luhn_terms) % 10 == 0
        )

    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in formats.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def format_spans(spans: Sequence[Span]) -> str:
    return ",".join(":".join(map(str, span)) for span in spans)


def remove_repeated_substrings(texts: Texts, min_bytes: int) -> list[Record]:
    contents = {doc_id: (text or "").encode() for doc_id, text in texts.items()}

    def hash_windows(content: bytes) -> list[bytes]:
        starts = range(len(content) - min_bytes + 1)
        return [
            hashlib.sha1(content[start : start + min_bytes]).digest()
            for start in starts
        ]

    hashes_by_doc = {
        doc_id: hash_windows(content) for doc_id, content in contents.items()
    }
    counts = Counter(itertools.chain(*hashes_by_doc.values()))
    rows = []
    for doc_id, content in contents.items():
        mask = bytearray(b"k" * len(content))
        for start, window_hash in enumerate(hashes_by_doc[doc_id]):
            if counts[window_hash] > 1:
                mask[start : start + min_bytes] = b"r" * min_bytes
        removed_spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"r+", mask)
        ]
        deduplicated = b"".join(
            content[match.start() : match.end()] for match in re.finditer(b"k+", mask)
        )
        rows.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(content),
                "removed": removed_spans,
                "kept": deduplicated,
            }
        )
    return rows


def near_duplicates(texts: Texts, percent: int, shingle_size: int = 5) -> list[Record]:
    shingles_by_doc = {}
    docs_by_shingle = defaultdict(set)
    for doc_id, text in texts.items():
        words = WORD_PATTERN.findall((text or "").translate(_ASCII_LOWERCASE_TABLE))
        shingles_by_doc[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for shingle in shingles_by_doc[doc_id]:
            docs_by_shingle[shingle].add(doc_id)
    components = {doc_id: {doc_id} for doc_id in texts}
    for doc_id, shingles in shingles_by_doc.items():
        for candidate_id in (
            set().union(*(docs_by_shingle[shingle] for shingle in shingles))
            - components[doc_id]
        ):
            overlap = len(shingles & shingles_by_doc[candidate_id])
            if 100 * overlap >= percent * (
                len(shingles) + len(shingles_by_doc[candidate_id]) - overlap
            ):
                merged = components[doc_id] | components[candidate_id]
                components.update(dict.fromkeys(merged, merged))
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles_by_doc[doc_id]),
            "component_id": min(group),
            "kept": doc_id == min(group),
        }
        for doc_id, group in components.items()
    ]


def rule_statistics(text: str) -> Record:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 2 * len(repeated) > len(words),
    }


def load_reference_encoder(name: str) -> Callable[[str], list[int]]:
    if name.endswith(".model"):
        return SentencePieceProcessor(
            model_file=str(resolve_tokenizer_path(name))
        ).encode
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def longest_common_subsequence_length(first: Sequence, second: Sequence) -> int:
    row = [0] * (len(second) + 1)
    for word in first:
        prev_row, row = row, [0]
        for j, other_word in enumerate(second):
            row.append(
                prev_row[j] + 1 if word == other_word else max(prev_row[j + 1], row[-1])
            )
    return row[-1]


def find_ngram_overlaps(
    texts: Texts, items: Texts, ngram_size: int = 13
) -> dict[int, set[int]]:
    """Map each document to the IDs of the items with which it shares at least one word n-gram."""

    def extract_ngrams(text: str | None) -> set[tuple[str, ...]]:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {
            tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
        }

    ngrams_by_item = {item_id: extract_ngrams(text) for item_id, text in items.items()}
    ngrams_by_doc = {doc_id: extract_ngrams(text) for doc_id, text in texts.items()}
    return {
        doc_id: {
            item_id for item_id, ngrams in ngrams_by_item.items() if ngrams & doc_ngrams
        }
        for doc_id, doc_ngrams in ngrams_by_doc.items()
    }
