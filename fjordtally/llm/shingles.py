"""Convert texts to sets of hashed word shingles and compute exact intersection sizes."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fjordtally.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    text_bytes,
)
from fjordtally.llm.hashing import WHITE_SPACE, hash_words, mix

_WORD_BYTES = bytes(byte not in WHITE_SPACE for byte in range(256))
_LISTS_PER_BATCH = 2048


class ShingleSets(NamedTuple):
    """Sets of 63-bit hashes, each sorted ascending, stored as a flat array with offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_rows(cls, values: np.ndarray, offsets: np.ndarray) -> "ShingleSets":
        """Sort each row in place and return the rows with duplicate values removed."""
        for start, stop in pairwise(offsets.tolist()):
            values[start:stop].sort()
        is_distinct = run_start_mask(values)
        is_distinct[offsets[offsets < len(values)]] = True
        distinct_indices = np.flatnonzero(is_distinct)
        return cls(values[distinct_indices], np.searchsorted(distinct_indices, offsets))

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Hash ``width``-word shingles after ASCII lowercasing. A shorter text is one shingle."""
        words = hash_words(*text_bytes(pc.ascii_lower(texts)), _WORD_BYTES)
        n_words = np.diff(words.offsets)
        # Zero-pad each text so a short text fills a shingle without including the next text.
        padded_offsets = lengths_to_offsets(n_words + width)
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], n_words)] = words.hashes
        hashes = np.zeros(padded_offsets[-1], np.uint64)
        for shift, multiplier in enumerate(mix(np.arange(width)) | 1):
            hashes += padded[shift : shift + len(hashes)] * multiplier
        n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
        return cls.of_rows(
            hashes[concat_ranges(padded_offsets[:-1], n_shingles)] >> 1,
            lengths_to_offsets(n_shingles),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> "ShingleSets":
        sizes = self.sizes[rows]
        return ShingleSets(
            self.values[concat_ranges(self.offsets[rows], sizes)],
            lengths_to_offsets(sizes),
        )

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a fingerprint for each set, made of two independent 64-bit sums."""
        hash_arrays = self.values, mix(self.values)
        return tuple(
            row_sums(hashes, self.offsets).view(np.int64) for hashes in hash_arrays
        )

    def overlaps(self) -> np.ndarray:
        """Return a square matrix of pairwise intersection sizes, valid off the diagonal only.

        Near-duplicates share most of their inverted lists, so this multiplies binary incidence
        matrices instead of iterating over pairs.
        """
        order = np.argsort(self.values)
        set_ids = offsets_to_row_indices(self.offsets)[order]
        list_offsets = run_offsets(run_start_mask(self.values[order]))
        shared_lists = np.flatnonzero(np.diff(list_offsets) > 1)
        counts = np.zeros((len(self.sizes),) * 2, np.int64)
        for start in range(0, len(shared_lists), _LISTS_PER_BATCH):
            batch = shared_lists[start : start + _LISTS_PER_BATCH]
            lengths = list_offsets[batch + 1] - list_offsets[batch]
            incidence = np.zeros((len(counts), len(batch)), np.float32)
            incidence[
                set_ids[concat_ranges(list_offsets[batch], lengths)],
                offsets_to_row_indices(lengths_to_offsets(lengths)),
            ] = 1
            counts += (incidence @ incidence.T).astype(np.int64)
        return counts
