"""Detect passwords, keys and tokens using a single DFA for all rules.

The combined DFA scans each batch once in reverse to find every offset where a match of any rule starts. The cost of
this scan is independent of the number of rules. Only the matches are rescanned forwards to find their end offsets.
No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from stratamart.llm.automaton import BOUNDARY, compile_patterns
from stratamart.llm.batches import byte_view, apply_text_udf
from stratamart.llm.spans import SPANS_SCHEMA, Span, mask_texts, span_array


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret. Its matches are leftmost-longest and non-overlapping.

    If the pattern ends in `[...]+`, matches where that suffix has fewer than `min_tail` characters are discarded.
    Scanning still resumes at the end of the discarded match.
    """

    kind: str
    pattern: str
    min_tail: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]+""",
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 14),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Other publicly documented credential formats.
FORMAT_RULES = (
    Rule(
        "pem",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 16),
    Rule("bearer", r"Bearer [A-Za-z0-9+/_.=~-]+", 20),
    Rule("login", r"://[A-Za-z0-9_.-]+:[A-Za-z0-9_.%+!$*=~-]+@"),
    Rule("github", r"(gh[pousr]|github_pat)_[A-Za-z0-9_]+", 36),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("stripe", r"[sr]k_live_[A-Za-z0-9]+", 20),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 35),
)
RULES = BASE_RULES + FORMAT_RULES


class SecretScanner:
    """Scans texts for secrets using rules compiled to DFAs."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self.rules = rules
        self.finder = compile_patterns(
            [rule.pattern for rule in rules], anchored=False, backwards=True
        )
        self._measurers = [
            compile_patterns([rule.pattern], anchored=True) for rule in rules
        ]

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the secret spans in each text, sorted by start offset and then by rule order."""
        data, offsets = byte_view(texts)
        joined = np.insert(data, offsets[1:], BOUNDARY)
        text_starts = offsets[:-1] + np.arange(len(texts))
        starts, rule_ids, ends = (
            np.array(sorted(self._matches(joined)), np.int64).reshape(-1, 3).T
        )
        rows = np.searchsorted(text_starts, starts, "right") - 1

        continuations = np.flatnonzero(joined & 0xC0 == 0x80)
        row_starts, starts, ends = (
            pos - np.searchsorted(continuations, pos)
            for pos in (text_starts[rows], starts, ends)
        )
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for row, rule_id, start, end in np.column_stack(
            [rows, rule_ids, starts - row_starts, ends - row_starts]
        ).tolist():
            spans_by_row[row].append((self.rules[rule_id].kind, start, end))
        return spans_by_row

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        states = self.finder.states_after(data[::-1])[::-1]
        candidate_starts = np.flatnonzero((self.finder.accepts > 0).take(states))
        rule_masks = self.finder.accepts[states[candidate_starts]]
        content = data.tobytes()
        for rule_id, (rule, forward_dfa) in enumerate(zip(self.rules, self._measurers)):
            starts = candidate_starts[rule_masks >> rule_id & 1 == 1]
            end = 0
            while (next_index := starts.searchsorted(end)) < len(starts):
                start = int(starts[next_index])
                shortest_end, end = forward_dfa.match_ends(content, start)
                if end - shortest_end + 1 >= rule.min_tail:
                    yield start, rule_id, end


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a `secrets` column of (kind, start, end) spans, sorted by start offset and then by rule order.

    Spans of different kinds may overlap. Null or empty text has no spans. Each row's full text is scanned
    independently, regardless of its ID. An existing `secrets` column is overwritten; other columns are preserved.
    """
    scanner = SecretScanner(rules)
    return docs.withColumn(
        "secrets",
        apply_text_udf(lambda texts: span_array(scanner.spans(texts)), SPANS_SCHEMA),
    )


def redact_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Replace each secret with a `<KIND>` placeholder. Texts without secrets, including nulls, are unchanged."""
    scanner = SecretScanner(rules)
    redacted_text = apply_text_udf(
        lambda texts: mask_texts(texts, scanner.spans(texts)), "string"
    )
    return docs.withColumn("text", coalesce(redacted_text, "text"))
