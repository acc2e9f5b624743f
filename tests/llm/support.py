"""Helpers for building small corpora. All text, names, numbers and credentials in the corpus tests are synthetic."""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping
from random import Random

from pyspark.sql import DataFrame, SparkSession

from stratamart.operators.frames import create_local_df
from stratamart.schemas import LONG, TEXT, schema
from tests.support import read_records

DOCS_SCHEMA = schema(doc_id=LONG, text=TEXT)

# Edge cases for all operators: null, blank, non-ASCII, unusual whitespace and no whitespace.
EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        "\n\n\t\x0b\x0c\r",
        "one",
        "One  two\nthree",
        "\0 \0",
        "a\u00a0b \u2003 c\x1c d\x85",
    ],
    *[
        "Zoë ΟΔΟΣ İstanbul 🎁 e\u0301 \u0301",
        "<|endoftext|> <|startoftext|>x<s> </s>",
        "字" * 700,
        "ab" * 900,
    ],
]


def create_docs_df(
    spark: SparkSession,
    texts: Mapping[int, str | None] | Iterable[tuple[int | None, str | None]],
) -> DataFrame:
    pairs = texts.items() if isinstance(texts, Mapping) else texts
    return create_local_df(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in pairs], DOCS_SCHEMA
    ).coalesce(3)


def read_texts(data_dir: str, table: str = "documents") -> dict[int, str]:
    return {
        next(iter(row.values())): row["text"] or ""
        for row in read_records(data_dir, table)
    }


def generate_random_strings(
    parts: list[str], count: int, longest: int = 25
) -> list[str]:
    """Generate random concatenations of `parts` to cover combinations of adjacent parts."""
    rng = Random(0)
    return ["".join(rng.choices(parts, k=rng.randrange(longest))) for _ in range(count)]


class TextGenerator(Random):
    """Generates synthetic text with a Zipf-like word frequency distribution."""

    def __init__(self, seed: int = 0):
        super().__init__(seed)
        self.vocabulary = [
            "".join(self.choices(string.ascii_lowercase, k=2 + rank % 7))
            for rank in range(4000)
        ]

    def words(self, count: int) -> list[str]:
        return [
            self.vocabulary[int(len(self.vocabulary) ** self.random()) - 1]
            for _ in range(count)
        ]

    def text(self, num_words: int) -> str:
        return " ".join(
            word + "." * (self.random() < 0.1) for word in self.words(num_words)
        )

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split()
        for index in self.sample(range(len(words)), num_edits):
            words[index] = self.choice(self.vocabulary)
        return " ".join(words)
