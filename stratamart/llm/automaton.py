"""Compile byte-level regular expressions into a single minimal deterministic finite automaton (DFA).

Patterns may use literals, character classes, groups, `(?i:...)`, alternation and greedy quantifiers. Compilation builds
a Glushkov position automaton, then applies subset construction and Moore's minimisation. Position sets are stored as
integer bitmasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from re import _parser as syntax
from typing import NamedTuple

import numpy as np

# This byte never occurs in valid UTF-8 and no pattern matches it, so it is a safe separator between texts.
BOUNDARY = 0xFF
MAX_RULES = 63
MAX_STATES = 200_000
_LANE_BYTES = 256


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0. Bit `r` of `accepts[state]` is set if the state accepts pattern `r`."""

    byte_classes: bytes
    transitions: np.ndarray
    accepts: np.ndarray

    def states_after(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The data is split into lanes that run in lockstep, each speculatively from the start state. Lanes with the wrong
        entry state are then rescanned until both runs converge, which usually takes only a few bytes.
        """
        padded = np.pad(data, (0, -len(data) % _LANE_BYTES), constant_values=BOUNDARY)
        classes = np.frombuffer(padded.tobytes().translate(self.byte_classes), np.uint8)
        steps = np.ascontiguousarray(classes.reshape(-1, _LANE_BYTES).T)
        table = self.transitions.ravel()
        num_classes = self.transitions.shape[1]
        states = np.empty(steps.shape, np.int32)
        current = entry_states = np.zeros(steps.shape[1], np.int32)
        for step, row in zip(steps, states):
            row[:] = current = table.take(current * num_classes + step)

        while len(lanes := np.flatnonzero(states[-1, :-1] != entry_states[1:]) + 1):
            entry_states[lanes] = current = states[-1, lanes - 1]
            for step, row in zip(steps, states):
                current = table.take(current * num_classes + step[lanes])
                mismatched = current != row[lanes]
                lanes = lanes[mismatched]
                current = current[mismatched]
                if not len(lanes):
                    break
                row[lanes] = current
        return states.T.ravel()[: len(data)]

    def match_ends(self, data: bytes, start: int) -> tuple[int, int]:
        """Return the shortest and longest match end offsets. Requires an anchored DFA and a match at `start`."""
        dead_state = self.transitions.item(0, self.byte_classes[BOUNDARY])
        state, shortest_end, longest_end = 0, 0, 0
        for offset in range(start, len(data)):
            state = self.transitions.item(state, self.byte_classes[data[offset]])
            if state == dead_state:
                break
            if self.accepts.item(state):
                shortest_end = shortest_end or offset + 1
                longest_end = offset + 1
        return shortest_end, longest_end


def compile_patterns(
    patterns: Sequence[str], *, anchored: bool, backwards: bool = False
) -> Automaton:
    """Compile all patterns into one DFA. Unless `anchored` is set, a match may start at any byte."""
    if len(patterns) > MAX_RULES:
        raise ValueError(f"One automaton holds at most {MAX_RULES} patterns")
    positions, final_masks = _Positions(backwards), []
    for pattern in patterns:
        parsed = syntax.parse(pattern.encode())
        fragment = positions.sequence(parsed, parsed.state.flags)
        if fragment.optional:
            raise ValueError(f"The pattern {pattern!r} matches the empty text")
        positions.follow[0] |= fragment.first
        final_masks.append(fragment.last)
    return _minimise_automaton(_subset_construction(positions, final_masks, anchored))


class _Fragment(NamedTuple):
    optional: bool = True
    first: int = 0
    last: int = 0


class _Positions:
    """Builder for the Glushkov position automaton. Position 0 is the start position shared by all patterns."""

    def __init__(self, backwards: bool) -> None:
        self.backwards = backwards
        self.follow = [0]
        self.reading = [0] * 256

    def sequence(self, items: Iterable[tuple], flags: int) -> _Fragment:
        fragments = [self._item(opcode, operand, flags) for opcode, operand in items]
        return self._chain(fragments[::-1] if self.backwards else fragments)

    def _item(self, opcode: object, operand: object, flags: int) -> _Fragment:
        if opcode is syntax.SUBPATTERN:
            _, added_flags, removed_flags, items = operand
            return self.sequence(items, (flags | added_flags) & ~removed_flags)
        if opcode is syntax.BRANCH:
            optional, first, last = zip(
                *(self.sequence(items, flags) for items in operand[1])
            )
            return _Fragment(any(optional), sum(first), sum(last))
        if opcode is syntax.MAX_REPEAT:
            lower, upper, items = operand
            copies = [
                self.sequence(items, flags)
                for _ in range(max(lower, 1) if upper is syntax.MAXREPEAT else upper)
            ]
            if upper is syntax.MAXREPEAT:
                self._link(copies[-1].last, copies[-1].first)
            return self._chain(
                [
                    *copies[:lower],
                    *(copy._replace(optional=True) for copy in copies[lower:]),
                ]
            )
        position_bit = 1 << len(self.follow)
        self.follow.append(0)
        for byte in _byte_set(opcode, operand, flags) - {BOUNDARY}:
            self.reading[byte] |= position_bit
        return _Fragment(False, position_bit, position_bit)

    def _chain(self, fragments: Iterable[_Fragment]) -> _Fragment:
        combined = _Fragment()
        for fragment in fragments:
            self._link(combined.last, fragment.first)
            first = (
                combined.first | fragment.first if combined.optional else combined.first
            )
            last = combined.last | fragment.last if fragment.optional else fragment.last
            combined = _Fragment(combined.optional and fragment.optional, first, last)
        return combined

    def _link(self, sources: int, targets: int) -> None:
        for position in _iter_set_bits(sources):
            self.follow[position] |= targets


def _byte_set(opcode: object, operand: object, flags: int) -> set[int]:
    if opcode is syntax.NOT_LITERAL:
        return set(range(256)) - _byte_set(syntax.LITERAL, operand, flags)
    if opcode is syntax.IN:
        negated = operand[0][0] is syntax.NEGATE
        members = set().union(*(_byte_set(*item, flags) for item in operand[negated:]))
        return set(range(256)) - members if negated else members
    if opcode not in (syntax.LITERAL, syntax.RANGE):
        raise ValueError(f"A scanning rule cannot use {opcode}")
    members = bytes(
        [operand] if opcode is syntax.LITERAL else range(operand[0], operand[1] + 1)
    )
    return set(members + members.swapcase() if flags & re.IGNORECASE else members)


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1


def _subset_construction(
    positions: _Positions, final_masks: Sequence[int], anchored: bool
) -> Automaton:
    # Bytes matched by the same positions form an equivalence class and share one transition table column.
    classes = list(dict.fromkeys(positions.reading))
    restart_mask = 0 if anchored else 1
    subsets, state_ids, rows = [1], {1: 0}, []
    for subset in subsets:
        reachable = 0
        for position in _iter_set_bits(subset):
            reachable |= positions.follow[position]
        targets = [reachable & class_mask | restart_mask for class_mask in classes]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The patterns need more than {MAX_STATES} states; scan with fewer at a time"
            )
        rows.append([state_ids[target] for target in targets])
    accepts = [
        sum(1 << rule for rule, mask in enumerate(final_masks) if subset & mask)
        for subset in subsets
    ]
    return Automaton(
        bytes(map(classes.index, positions.reading)),
        np.array(rows, np.int32),
        np.array(accepts),
    )


def _minimise_automaton(dfa: Automaton) -> Automaton:
    """Merge equivalent states, refining groups until their members share accepted patterns and successor groups."""
    groups, num_groups = dfa.accepts, 0
    while True:
        group_ids: dict[bytes, int] = {}
        signatures = np.column_stack([groups, groups[dfa.transitions]])
        groups = np.array(
            [group_ids.setdefault(row.tobytes(), len(group_ids)) for row in signatures],
            np.int32,
        )
        if len(group_ids) == num_groups:
            break
        num_groups = len(group_ids)
    _, representatives = np.unique(groups, return_index=True)
    return Automaton(
        dfa.byte_classes,
        groups[dfa.transitions[representatives]],
        dfa.accepts[representatives],
    )
