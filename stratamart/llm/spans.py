"""Labelled text spans. Offsets are 0-based code point indices, and end offsets are exclusive."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa

Span = tuple[str, int, int]

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


def span_array(spans_by_text: list[list[Span]]) -> pa.Array:
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    )
    return pa.array(spans_by_text, pa.list_(span_type))


def mask_text(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a `<KIND>` placeholder. Overlapping spans are merged and use the first span's kind."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def mask_texts(texts: pa.Array, spans_by_text: list[list[Span]]) -> pa.Array:
    """Apply `mask_text` to each text. Texts without spans yield null, to avoid sending unchanged text back to Spark."""
    masked_texts = [
        mask_text(text.as_py(), spans) if spans else None
        for text, spans in zip(texts, spans_by_text)
    ]
    return pa.array(masked_texts, pa.string())
