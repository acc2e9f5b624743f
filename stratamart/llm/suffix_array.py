"""Non-recursive suffix array construction by Lyndon grouping (Baier, "Linear-time suffix sorting", 2016).

The first phase visits suffix groups in descending order. The suffixes of a visited group share their longest Lyndon
prefix. Each points to its previous smaller suffix, which has its prefix extended and is promoted to a new group. The
second phase scans the suffixes in ascending order and follows the same pointers to insert each at the front of its
group.

Both phases are sequential within a text, so this implementation vectorises across texts. Each step advances every text
by one group or suffix and takes a few array operations, regardless of the number of texts.
"""

from __future__ import annotations

import numpy as np

from stratamart.llm.arrays import concat_ranges, offsets_to_row_indices, run_offsets


def build_suffix_arrays(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the suffix array of each text `symbols[offsets[i]:offsets[i + 1]]`, concatenated at the same offsets.

    Each text must begin with a sentinel that is smaller than all its other symbols. Entries are indices into `symbols`.
    """
    groups = _SuffixGroups(symbols, offsets)
    previous_smaller = _group_by_lyndon_prefix(groups, offsets)
    return _order_within_groups(groups.first_slot, previous_smaller, offsets)


class _SuffixGroups:
    """Ordered suffix groups, initially by first symbol. Each group is a slot range identified by its first slot."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        symbol_order = np.argsort(symbols, kind="stable")
        text_ids = offsets_to_row_indices(offsets).astype(
            np.min_scalar_type(len(offsets))
        )
        self.suffix_at = symbol_order[
            np.argsort(text_ids[symbol_order], kind="stable")
        ].astype(np.int32)
        bounds = np.union1d(run_offsets(symbols[self.suffix_at]), offsets)
        self.slot, self.first_slot, self.size = np.zeros((3, len(symbols)), np.int32)
        self.slot[self.suffix_at] = np.arange(len(symbols))
        self.first_slot[self.suffix_at] = bounds[:-1].repeat(np.diff(bounds))
        self.size[bounds[:-1]] = np.diff(bounds)

    def promote(self, suffixes: np.ndarray, ranks: np.ndarray) -> None:
        """Move the suffixes to the end of their groups and split them into one new group per rank."""
        keys = self.first_slot.take(suffixes).astype(np.int64) << 32 | ranks
        order = keys.argsort()
        suffixes = suffixes.take(order)
        keys = keys.take(order)
        old_groups = keys >> 32

        old_group_offsets = run_offsets(old_groups)
        num_promoted = old_group_offsets[1:] - old_group_offsets[:-1]
        split_groups = old_groups.take(old_group_offsets[:-1])
        self.size[split_groups] = num_remaining = (
            self.size.take(split_groups) - num_promoted
        )
        targets = concat_ranges(split_groups + num_remaining, num_promoted)
        old_ends = (split_groups + num_remaining).repeat(num_promoted)

        new_group_offsets = run_offsets(keys)
        new_groups = targets.take(new_group_offsets[:-1])
        sizes = new_group_offsets[1:] - new_group_offsets[:-1]
        self.first_slot[suffixes] = new_groups.repeat(sizes)
        self.size[new_groups] = sizes

        # Swap unpromoted suffixes out of the new groups' slots and into the slots vacated by promoted ones.
        sources = self.slot.take(suffixes)
        occupants = self.suffix_at.take(targets)
        vacated = sources[sources < old_ends]
        displaced = occupants[self.first_slot.take(occupants) < old_ends]
        self.suffix_at[vacated], self.slot[displaced] = displaced, vacated
        self.suffix_at[targets], self.slot[suffixes] = suffixes, targets


def _group_by_lyndon_prefix(groups: _SuffixGroups, offsets: np.ndarray) -> np.ndarray:
    """Refine the groups in place and return each suffix's nearest predecessor in a lower group.

    Unvisited suffixes form a doubly linked list in text order. They are all in lower groups than the visited ones,
    so a suffix's pointer is its left neighbour at the time its group is removed from the list.
    """
    left = np.arange(-1, offsets[-1], dtype=np.int32)
    right = np.arange(1, offsets[-1] + 1, dtype=np.int32)
    starts, ends = offsets[:-1] + 1, offsets[1:]
    while (unfinished := ends > starts).any():
        starts = starts[unfinished]
        ends = ends[unfinished]
        group_starts = groups.first_slot.take(groups.suffix_at.take(ends - 1))
        members = np.sort(
            groups.suffix_at.take(concat_ranges(group_starts, ends - group_starts))
        ).astype(np.intp)

        # Members that are adjacent in the list share a parent, whose prefix is extended by all of their prefixes.
        predecessors = left.take(members)
        is_boundary = np.ones(len(members) + 1, bool)
        np.not_equal(predecessors[1:], members[:-1], out=is_boundary[1:-1])
        chain_offsets = is_boundary.nonzero()[0]
        parents = predecessors.take(chain_offsets[:-1]).astype(np.intp)
        child_counts = chain_offsets[1:] - chain_offsets[:-1]
        successors = right.take(members.take(chain_offsets[1:] - 1))
        left[members] = parents.repeat(child_counts)
        right[parents], left[successors] = successors, parents

        groups.promote(parents, child_counts)
        ends = group_starts
    return left


def _order_within_groups(
    first_slot: np.ndarray, previous_smaller: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Induce the final order: for each suffix, ascending, insert those whose Lyndon prefix ends just before it."""
    order = np.empty(offsets[-1], np.int32)
    next_free = np.arange(offsets[-1], dtype=np.int32)
    # The extra last entry is a sentinel for index -1, the position before the first text.
    pending = np.append(np.ones(offsets[-1], bool), False)
    cursors, last_indices = offsets[:-1].copy(), offsets[1:] - 1
    order[cursors], pending[cursors] = cursors, False
    suffixes = last_indices.copy()
    while len(cursors):
        active_texts = pending.take(suffixes).nonzero()[0]
        to_insert = suffixes.take(active_texts)
        group_starts = first_slot.take(to_insert)
        slots = next_free.take(group_starts)
        order[slots], next_free[group_starts], pending[to_insert] = (
            to_insert,
            slots + 1,
            False,
        )
        suffixes[active_texts] = previous_smaller.take(to_insert)

        should_advance = ~pending.take(suffixes)
        if (finished := should_advance & (cursors == last_indices)).any():
            cursors, last_indices, suffixes, should_advance = (
                values[~finished]
                for values in (cursors, last_indices, suffixes, should_advance)
            )
        cursors += should_advance
        suffixes = np.where(should_advance, order.take(cursors) - 1, suffixes)
    return order
