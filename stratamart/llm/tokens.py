"""Token counting and encoding in Arrow batches.

Texts are split into segments at safe boundaries that no token crosses, so tokenizing the segments gives exactly the
tokens of the whole text. This bounds the tokenizer's memory use regardless of text length. It also lets repeated
segments, which include most words, be encoded only once.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stratamart.llm.arrays import sizes_to_offsets, row_sums
from stratamart.llm.batches import (
    MemoizedFunction,
    byte_view,
    array_from_bytes,
    cache_per_worker,
    apply_text_udf,
)
from stratamart.llm.words import SPACE

ENCODING_BATCH_BYTES = 2**22

# U+3000 is the highest Unicode whitespace. U+180E was formerly whitespace, and sentencepiece encodes a space as U+2581.
_WHITESPACE_CHARS = [
    *filter(str.isspace, map(chr, range(0x3001))),
    chr(0x180E),
    chr(0x2581),
]
_MULTIBYTE_WHITESPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:])
    for char in _WHITESPACE_CHARS
    if not char.isascii()
]
_IS_LETTER = np.array([chr(byte) in string.ascii_letters for byte in range(256)])
_PROBE_TEXT = " It's 1,024 of the  best, e.g. naïve ones.\n\nSo-called   www.example.org... (x, y)\n  end "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes batches of texts with a `tokenizers` (.json) or `sentencepiece` (.model) vocabulary.

    No special tokens are added, and nothing is truncated or padded. If splitting changes the tokens of a probe text,
    the encoder falls back to encoding whole texts.
    """

    def __init__(self, suffix: str, content: bytes) -> None:
        self._library = _BACKENDS_BY_SUFFIX[suffix](content)
        self._counts = MemoizedFunction(
            lambda segments: pa.array(self._library.counts(segments), pa.int32())
        )
        self._ids = MemoizedFunction(
            lambda segments: pa.array(
                self._library.ids(segments), pa.list_(pa.uint32())
            )
        )
        self._splits = False
        unsplit_ids, _ = self.encode(pa.array([_PROBE_TEXT]))
        self._splits = True
        self._splits = np.array_equal(
            unsplit_ids, self.encode(pa.array([_PROBE_TEXT]))[0]
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        segments, offsets = self._split(texts)
        return row_sums(self._counts(segments).to_numpy(), offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        segments, offsets = self._split(texts)
        ids = self._ids(segments)
        return (
            ids.flatten().to_numpy(),
            sizes_to_offsets(ids.value_lengths().to_numpy())[offsets],
        )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = byte_view(self._library.prepared(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._splits:
            is_boundary[self._library.boundaries(data, offsets)] = True
        boundaries = np.flatnonzero(is_boundary)
        return array_from_bytes(data, boundaries, pa.string()), np.searchsorted(
            boundaries, offsets
        )


class _TokenizersBackend:
    """Backend for BPE vocabularies that pre-tokenize text into runs of letters, digits, punctuation and whitespace."""

    def __init__(self, content: bytes) -> None:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def prepared(self, texts: pa.Array) -> pa.Array:
        return texts

    def boundaries(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte positions where whitespace begins or where a period or comma follows a letter."""
        punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        whitespace = np.flatnonzero((data == SPACE) | (data == ord("\n")))
        return np.concatenate(
            [
                _filter_after_non_whitespace(data, whitespace),
                punctuation[_IS_LETTER[data[punctuation - 1]]],
            ]
        )

    def counts(self, segments: list[str]) -> list[int]:
        return list(
            map(
                len,
                self._tokenizer.encode_batch_fast(segments, add_special_tokens=False),
            )
        )

    def ids(self, segments: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                segments, add_special_tokens=False
            )
        ]


class _SentencePieceBackend:
    """Backend for SentencePiece, which prepends a space to its input, so each segment's leading space is stripped."""

    def __init__(self, content: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=content)

    def prepared(self, texts: pa.Array) -> pa.Array:
        return pc.binary_replace_slice(texts, 0, 0, " ")

    def boundaries(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte positions where runs of spaces begin, excluding a single trailing space in a text."""
        spaces = _filter_after_non_whitespace(data, np.flatnonzero(data == SPACE))
        return spaces[~np.isin(spaces + 1, offsets)]

    def counts(self, segments: list[str]) -> list[int]:
        return list(map(len, self.ids(segments)))

    def ids(self, segments: list[str]) -> list[list[int]]:
        return self._processor.encode(
            [segment[1:] for segment in segments], num_threads=1
        )


_BACKENDS_BY_SUFFIX = {".json": _TokenizersBackend, ".model": _SentencePieceBackend}


def _filter_after_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the positions that directly follow a non-whitespace character."""
    previous_bytes = data[positions - 1]
    is_non_whitespace = previous_bytes > SPACE
    multibyte = np.flatnonzero(previous_bytes >= 0x80)
    suffixes = (
        data[positions[multibyte] - 2].astype(np.uint16) << 8
        | previous_bytes[multibyte]
    )
    is_non_whitespace[multibyte] = ~np.isin(suffixes, _MULTIBYTE_WHITESPACE_SUFFIXES)
    return positions[is_non_whitespace]


def make_encoder_factory(
    spark: SparkSession, vocab_path: Path | str
) -> Callable[[], Encoder]:
    """Return an encoder factory for tasks. The file is read on the driver and shipped, so executors don't need it."""
    suffix = Path(vocab_path).suffix
    content = Path(vocab_path).read_bytes()
    if suffix not in _BACKENDS_BY_SUFFIX:
        raise ValueError(
            f"Expected a vocabulary file ending in {' or '.join(_BACKENDS_BY_SUFFIX)}, not {vocab_path}"
        )
    return cache_per_worker(spark, lambda: Encoder(suffix, content))


def count_tokens(
    docs: DataFrame, vocab_path: Path | str, batch_bytes: int = ENCODING_BATCH_BYTES
) -> DataFrame:
    """Add `n_tokens`, the token count of each full text. Only counts are returned to the JVM, and there is no shuffle.

    Null or empty text has 0 tokens. Rows are counted independently, regardless of id. An existing `n_tokens` column is
    replaced; all other columns are preserved. A run of text with no safe boundary is encoded as a single segment.
    """
    get_encoder = make_encoder_factory(docs.sparkSession, vocab_path)
    return docs.withColumn(
        "n_tokens",
        apply_text_udf(
            lambda texts: pa.array(get_encoder().count(texts)), "long", batch_bytes
        ),
    )
