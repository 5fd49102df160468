"""Document fingerprints based on locally consistent parsing.

A text's bytes are split into short phrases, each phrase is hashed, and the hashes are recursively
split into phrases until one root hash remains. Boundaries come from deterministic coin tossing
(Cole and Vishkin, 1986; Sahinalp and Vishkin, 1994), which depends only on a few neighbours.
Identical substrings therefore have the same interior phrases regardless of position, and an edit
changes only a few hashes per level.

A fingerprint is 528 hex digits: the root hash, which identifies exact duplicates, and a MinHash
sketch of all phrase hashes, which estimates the similarity of two texts.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fjordtally.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    text_bytes,
    text_slices,
)
from fjordtally.llm.hashing import GOLDEN_GAMMA, hash_spans, mix

SKETCH_BINS = 128

_ROOT_BYTES = 8
# Each round shrinks labels logarithmically; four rounds reduce 64-bit labels to six values.
_COIN_TOSS_ROUNDS = 4
_PARSE_CHUNK_BYTES = 1 << 18
_EMPTY_BIN = np.iinfo(np.uint64).max
_LOW_PRIORITY_OFFSET = np.uint64(1 << 62)


class ParseLevel(NamedTuple):
    """One parse tree level: phrase hashes (``names``), their texts' row indices, and a root mask."""

    names: np.ndarray
    rows: np.ndarray
    is_root: np.ndarray


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a full text of any length, treating null as empty.

    The result depends only on the text, not on other columns or duplicate rows.
    """
    return fingerprints(text)[0]


def fingerprints(*texts: Column | str) -> Column:
    """Return an array with each text's fingerprint. Duplicate texts in a chunk are parsed once."""

    @F.arrow_udf("array<string>")
    def parsed_fingerprints(*columns: pa.Array) -> pa.Array:
        results = []
        for row_slice in text_slices(columns[0]):
            combined = pa.concat_arrays([column[row_slice] for column in columns])
            encoded = combined.fill_null("").dictionary_encode()
            chunks = text_slices(encoded.dictionary, _PARSE_CHUNK_BYTES)
            digests = np.vstack(
                [_compute_fingerprints(encoded.dictionary[chunk]) for chunk in chunks]
            )
            indices_by_row = encoded.indices.to_numpy().reshape(len(columns), -1).T
            results += (
                [digest.tobytes().hex() for digest in row]
                for row in digests[indices_by_row]
            )
        return pa.array(results, pa.list_(pa.string()))

    return parsed_fingerprints(*texts)


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrases from their fingerprints.

    Returns 1 for identical texts, including empty ones, and null if either fingerprint is null.
    """
    bin_positions = F.lit(
        list(range(_ROOT_BYTES + 1, _ROOT_BYTES + 2 * SKETCH_BINS, 2))
    )

    def compare_bins(acc: Column, position: Column) -> Column:
        left_bin = F.substring(acc["one"], position, 2)
        right_bin = F.substring(acc["other"], position, 2)
        n_matches = acc["same"] + (
            (left_bin == right_bin) & (left_bin != F.lit(bytes(2)))
        ).cast("int")
        return make_accumulator(
            acc["one"],
            acc["other"],
            n_matches,
            acc["different"] + (left_bin != right_bin).cast("int"),
        )

    def make_accumulator(*values: Column) -> Column:
        return F.struct(
            *map(Column.alias, values, ("one", "other", "same", "different"))
        )

    def compute_match_ratio(acc: Column) -> Column:
        n_non_empty = acc["same"] + acc["different"]
        return F.when(n_non_empty == 0, 1.0).otherwise(acc["same"] / n_non_empty)

    return F.aggregate(
        bin_positions,
        make_accumulator(F.unhex(left), F.unhex(right), F.lit(0), F.lit(0)),
        compare_bins,
        compute_match_ratio,
    )


def parse(data: np.ndarray, offsets: np.ndarray) -> Iterator[ParseLevel]:
    """Yield the parse tree levels of a batch of texts, bottom-up. Empty texts have no levels."""
    symbols = data
    text_indices = np.flatnonzero(np.diff(offsets))
    offsets = np.unique(offsets)
    while len(symbols):
        phrase_offsets = run_offsets(_phrase_starts(symbols, offsets))
        hashes = _hash_phrases(symbols, phrase_offsets)
        offsets = np.searchsorted(phrase_offsets, offsets)
        sizes = np.diff(offsets)
        row_indices = offsets_to_row_indices(offsets)
        is_root = (sizes == 1)[row_indices]
        yield ParseLevel(hashes, text_indices[row_indices], is_root)
        symbols = hashes[~is_root]
        text_indices = text_indices[sizes > 1]
        offsets = lengths_to_offsets(sizes[sizes > 1])


def _phrase_starts(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag phrase starts at local minima of the coin-toss labels, treating each run as one symbol.

    Adjacent labels always differ and are reduced to six values, so a phrase has 2 to 11 runs.
    """
    is_start = run_start_mask(symbols)
    is_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_start)
    labels = symbols[run_starts]
    text_offsets = np.searchsorted(run_starts, offsets)
    first_runs = text_offsets[:-1]
    last_runs = text_offsets[1:] - 1
    for _ in range(_COIN_TOSS_ROUNDS):
        labels = _deterministic_coin_toss(labels, first_runs)
    is_boundary = np.zeros(len(run_starts), bool)
    is_boundary[1:-1] = (labels[1:-1] < labels[:-2]) & (labels[1:-1] < labels[2:])
    is_boundary[last_runs] = is_boundary[np.minimum(first_runs + 1, last_runs)] = False
    is_boundary[first_runs] = True
    is_start[run_starts] = is_boundary
    return is_start


def _deterministic_coin_toss(labels: np.ndarray, first_runs: np.ndarray) -> np.ndarray:
    """Relabel with the index and value of the lowest bit that differs from the previous label."""
    differing_bits = labels ^ np.roll(labels, 1)
    differing_bits[first_runs] = 1
    lowest_bit = differing_bits & -differing_bits
    return np.bitwise_count(lowest_bit - 1) * 2 + ((labels & lowest_bit) != 0)


def _hash_phrases(symbols: np.ndarray, phrase_offsets: np.ndarray) -> np.ndarray:
    if symbols.dtype == np.uint8:
        return hash_spans(symbols, phrase_offsets[:-1], np.diff(phrase_offsets))
    positions = np.arange(len(symbols)) - np.repeat(
        phrase_offsets[:-1], np.diff(phrase_offsets)
    )
    prefix_sums = np.cumsum(mix(symbols + positions.view(np.uint64) * GOLDEN_GAMMA))
    return np.diff(prefix_sums[phrase_offsets[1:] - 1], prepend=np.uint64(0))


def _compute_fingerprints(texts: pa.Array) -> np.ndarray:
    """Return one row of bytes per text: its root hash, then 16 bits of each bin's minimum hash.

    Lowest-level phrases are only a few bytes long and often shared by unrelated texts, so they
    only fill bins that a short text would otherwise leave empty.
    """
    roots = np.zeros((len(texts), 1), ">u8")
    bins = np.full(len(texts) * SKETCH_BINS, _EMPTY_BIN)
    for level, (hashes, row_indices, is_root) in enumerate(parse(*text_bytes(texts))):
        roots[row_indices[is_root], 0] = hashes[is_root]
        ranks = hashes >> 8 if level else hashes >> 8 | _LOW_PRIORITY_OFFSET
        np.minimum.at(
            bins,
            row_indices * SKETCH_BINS + (hashes.view(np.int64) & SKETCH_BINS - 1),
            ranks,
        )
    sketch = np.where(bins == _EMPTY_BIN, 0, bins % 0xFFFF + 1).astype(">u2")
    return np.hstack(
        (roots.view(np.uint8), sketch.reshape(len(texts), -1).view(np.uint8))
    )
