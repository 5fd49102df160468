"""Prefix-filter join keys (subsets or single shingles) that similar sets are guaranteed to share.

All sets use the same global sort order. If two sets overlap enough, their first few shared shingles
fall within a short *prefix* of each. Following the size-aware overlap join of Deng, Tao and Li
(2018), a *small* set emits the two-element subsets of its prefix and is paired with any small set
that shares one. A *large* set is added to the inverted lists of its prefix, and a candidate pair
must share several lists. The sort order and the small/large boundary do not affect which matches
are found; both are chosen to reduce cost.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from fjordtally.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from fjordtally.llm.hashing import hash_pairs, mix
from fjordtally.llm.shingles import ShingleSets

# Above this size, a set generates over a hundred subsets per prefix shingle.
MAX_SMALL_SET_SIZE = 1024
# The lowest bit distinguishes subset keys from single-shingle keys.
SUBSET_BIT = 1

_COMMON_RANKS = np.uint64(1 << 63)


@dataclass(frozen=True)
class Similarity:
    """Match criterion: Jaccard similarity of at least ``percent`` on ``words``-word shingles."""

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage must be from 51 to 100."
            )

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap with a matching set, which is also that set's minimum size."""
        return (size * self.percent + 99) // 100

    def subset_prefix(self, size: np.ndarray) -> np.ndarray:
        return np.minimum(size - self.least_overlap(size) + 2, size)

    def list_prefix(self, size: np.ndarray) -> np.ndarray:
        return size - self.least_overlap(size) + self._shared_in_prefix(size)

    def least_lists(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum number of inverted lists that a set shares with any matching set."""
        return self._shared_in_prefix(self.least_overlap(size))

    def _shared_in_prefix(self, size: np.ndarray) -> np.ndarray:
        # Scale with set size, so one shared phrase does not make two long texts a candidate pair.
        return np.minimum(3 + size // 16, self.least_overlap(size))


class SizeCosts(NamedTuple):
    """Counts of sets and of the inverted list entries they would scan, indexed by set size."""

    n_sets: np.ndarray
    n_scanned: np.ndarray

    def cheapest_boundary(self, similarity: Similarity) -> int:
        """Return the small-set size limit that minimises total keys and scanned entries."""
        sizes = np.arange(len(self.n_sets))
        prefix_len = similarity.subset_prefix(sizes)
        cumulative_subsets = np.cumsum(
            self.n_sets * (prefix_len * (prefix_len - 1) // 2)
        )
        cumulative_entries = lengths_to_offsets(
            self.n_sets * similarity.list_prefix(sizes)
        )
        savings = cumulative_entries[similarity.least_overlap(sizes + 1)] + np.cumsum(
            self.n_scanned
        )
        return int(np.argmin(cumulative_subsets - savings))


def compute_signature_keys(
    sets: ShingleSets,
    similarity: Similarity,
    size_boundary: int,
    frequent_shingles: pd.Index,
) -> tuple[np.ndarray, np.ndarray]:
    """Return all signature keys of ``sets``, and the row index of each key's set.

    ``frequent_shingles`` is in ascending order of frequency; these shingles sort after all others.
    A small set that could match a large one is also added to the inverted lists, so that the pair
    can be found.
    """
    rank = frequent_shingles.get_indexer(sets.values.view(np.int64))
    sort_keys = np.where(rank < 0, sets.values, rank.astype(np.uint64) | _COMMON_RANKS)
    values, offsets = ShingleSets.of_rows(sort_keys, sets.offsets)
    sizes = sets.sizes

    prefix_len = np.where(sizes <= size_boundary, similarity.subset_prefix(sizes), 0)
    left_idx = concat_ranges(offsets[:-1], prefix_len)
    n_pairs = np.repeat(offsets[:-1] + prefix_len, prefix_len) - left_idx - 1
    subset_hashes = hash_pairs(
        np.repeat(values[left_idx], n_pairs),
        values[concat_ranges(left_idx + 1, n_pairs)],
    )
    subset_rows = np.repeat(
        offsets_to_row_indices(lengths_to_offsets(prefix_len)), n_pairs
    )

    is_indexed = sizes >= similarity.least_overlap(size_boundary + 1)
    prefix_len = np.where(is_indexed, similarity.list_prefix(sizes), 0)
    shingle_hashes = mix(values[concat_ranges(offsets[:-1], prefix_len)])
    keys = np.concatenate((subset_hashes | SUBSET_BIT, shingle_hashes << 1))
    return keys, np.concatenate(
        (subset_rows, offsets_to_row_indices(lengths_to_offsets(prefix_len)))
    )
