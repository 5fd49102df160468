"""Batched, non-recursive suffix array construction using Baier's grouping algorithm (2016).

The first phase sorts suffixes into groups that share their longest Lyndon prefix. The second
induces the order within each group from the suffixes that are already sorted.

The groups of one text must be processed sequentially, but texts are independent. Each step
therefore processes the next group of every text in a few vectorised operations, including one sort.
This is fastest for many short texts of similar length.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fjordtally.llm.arrays import run_start_mask, concat_ranges, run_offsets


def build_suffix_array(
    data: np.ndarray, offsets: np.ndarray | None = None
) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order.

    If ``offsets`` is given, ``data`` holds concatenated texts, and each is sorted independently.
    """
    # Insert a zero sentinel, which sorts below every byte, before and after each text.
    boundaries = [0, len(data)] if offsets is None else offsets
    symbols = np.insert(data.astype(np.int64) + 1, boundaries, 0)
    is_sentinel = symbols == 0
    rank = np.zeros_like(symbols)
    order = np.zeros_like(symbols)
    for step in reversed(list(_iter_lyndon_groups(symbols))):
        sorted_members = step.members[
            np.argsort(step.tier << 32 | rank[step.rest], kind="stable")
        ]
        rank[sorted_members], order[step.slots] = step.slots, sorted_members
    return (order - np.cumsum(is_sentinel))[~is_sentinel]


class _FinalisedGroups(NamedTuple):
    """The ``members`` of one group per text, and the suffix array ``slots`` they will occupy.

    Each member consists of one or more repetitions of its Lyndon prefix, followed by a smaller
    suffix that starts at ``rest``. ``tier`` is a sort key ordered by group, then repetition count.
    """

    members: np.ndarray
    slots: np.ndarray
    tier: np.ndarray
    rest: np.ndarray


class _SuffixGroups:
    """Ordered groups of suffixes, initially grouped by key. A group's id is its first slot."""

    def __init__(self, keys: np.ndarray):
        size = len(keys)
        self.of = np.empty(size, np.int64)
        # Stored contiguously per group: exclusive end slot, preceding group and member list range.
        self.limit, self.below, self.list_start, self.list_size = np.zeros(
            (size + 1, 4), int
        ).T
        # Member lists retain stale entries for moved suffixes. There are at most ``size`` moves.
        self.lists = np.empty(2 * size, np.int64)
        self.n_listed = 0
        index_bits = size.bit_length()
        packed_keys = np.sort(keys << index_bits | np.arange(size))
        offsets = run_offsets(run_start_mask(packed_keys >> index_bits))
        self._form(packed_keys & ((1 << index_bits) - 1), offsets, offsets[1:])

    def _form(
        self, members: np.ndarray, offsets: np.ndarray, limits: np.ndarray
    ) -> None:
        sizes = offsets[1:] - offsets[:-1]
        groups = limits - sizes
        self.of[members], self.limit[groups], self.below[limits] = (
            groups.repeat(sizes),
            limits,
            groups,
        )
        self.list_start[groups], self.list_size[groups] = (
            self.n_listed + offsets[:-1],
            sizes,
        )
        self.lists[self.n_listed : self.n_listed + len(members)] = members
        self.n_listed += len(members)

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the suffixes in ``groups``, ordered by start position within each group."""
        sizes = self.list_size[groups]
        entries = self.lists[concat_ranges(self.list_start[groups], sizes)]
        return entries[self.of[entries] == groups.repeat(sizes)]

    def lift(self, suffixes: np.ndarray, priorities: np.ndarray) -> None:
        """Split suffixes into new groups, one per priority, at the end of their current groups."""
        keys = self.of[suffixes] << 32 | priorities
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        offsets = run_offsets(run_start_mask(keys))
        old_groups = keys[offsets[:-1]] >> 32
        splits = run_offsets(run_start_mask(old_groups))
        old_groups = old_groups[splits[:-1]]
        moved_offsets = offsets[splits]
        shift = self.limit[old_groups] - moved_offsets[1:]
        new_limits = shift + moved_offsets[:-1]
        is_nonempty = new_limits > old_groups
        self.limit[old_groups], self.below[new_limits[is_nonempty]] = (
            new_limits,
            old_groups[is_nonempty],
        )
        self._form(
            suffixes[order],
            offsets,
            shift.repeat(splits[1:] - splits[:-1]) + offsets[1:],
        )


def _iter_lyndon_groups(symbols: np.ndarray) -> Iterator[_FinalisedGroups]:
    """Finalise and yield one group per text at each step, in descending lexicographic order.

    Each text's suffixes are initially grouped by first byte. A finalised group's prefix extends the
    prefix of each member's previous smaller suffix, so those suffixes move to new groups at the end
    of their current ones, ordered by how many members point to them.
    """
    is_sentinel = symbols == 0
    groups = _SuffixGroups(np.cumsum(is_sentinel) << 9 | symbols)
    # Doubly linked list of the suffixes not yet finalised, ordered by start position.
    prev_suffix = np.arange(len(symbols)) - 1
    next_suffix = np.arange(len(symbols)) + 1
    current = groups.below[np.flatnonzero(is_sentinel)[1:]]
    while len(current := current[~is_sentinel[current]]):
        members = groups.members(current)
        sizes = groups.limit[current] - current
        group_ids = current.repeat(sizes)
        predecessors = prev_suffix[members]
        # Consecutive members share the same previous smaller suffix.
        chains = run_offsets(groups.of[predecessors] != group_ids)
        counts = chains[1:] - chains[:-1]
        prev_smaller = predecessors[chains[:-1]]
        next_smaller = next_suffix[members[chains[1:] - 1]]
        prev_suffix[next_smaller], next_suffix[prev_smaller] = (
            prev_smaller,
            next_smaller,
        )
        tier = group_ids + chains[1:].repeat(counts) - np.arange(len(members))
        yield _FinalisedGroups(
            members, concat_ranges(current, sizes), tier, next_smaller.repeat(counts)
        )
        groups.lift(prev_smaller, counts)
        current = groups.below[current]
