"""Deterministic, platform-independent 64-bit hashing of words and other byte spans."""

from typing import NamedTuple

import numpy as np

from fjordtally.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_offsets,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so each output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each pair of integers."""
    return mix(mix(first) + second.astype(np.uint64, copy=False))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding the end of the data."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span in 8-byte chunks."""
    windows = sliding_uint64(data)
    hashes = mix(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) >> 3
    span_indices = np.repeat(long_spans, n_tail_chunks)
    chunk_offsets = concat_ranges(1, n_tail_chunks) << 3
    tail_chunks = (
        windows[starts[span_indices] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - chunk_offsets, 8)]
    )
    hashes[long_spans] += row_sums(
        hash_pairs(chunk_offsets, tail_chunks), lengths_to_offsets(n_tail_chunks)
    )
    return mix(hashes)


class HashedWords(NamedTuple):
    """Word start positions and hashes for a batch of texts, with per-text offsets into both."""

    starts: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def hash_words(
    data: np.ndarray, offsets: np.ndarray, byte_classes: bytes
) -> HashedWords:
    """Hash each run of same-class bytes within a text. Class 0 is a delimiter and is skipped."""
    classes = np.frombuffer(data.tobytes().translate(byte_classes), np.uint8)
    is_run_start = run_start_mask(classes)
    is_run_start[offsets[offsets < len(data)]] = True
    run_bounds = run_offsets(is_run_start)
    word_runs = np.flatnonzero(classes[run_bounds[:-1]])
    starts = run_bounds[word_runs]
    hashes = hash_spans(data, starts, run_bounds[word_runs + 1] - starts)
    return HashedWords(starts, hashes, np.searchsorted(starts, offsets))
