"""Find duplicate keys at scale.

Texts produce a key every few bytes, far too many to store one per row. Keys are therefore shuffled
as arrays, one per hash bucket: first by key, then, for shared keys only, by source text.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fjordtally.llm.arrays import (
    run_start_mask,
    list_array,
    lengths_to_offsets,
    row_sums,
    run_offsets,
    rebatch_by_text_size,
)
from fjordtally.llm.hashing import hash_pairs, mix
from fjordtally.llm.workspace import get_shuffle_partitions

# Hot-key threshold: a task with this many occurrences of a key routes one by key, salting the rest.
CROWD = 64
NO_PLACE = -1

_BUCKET_SIZE = 500_000

_SENT_SCHEMA = "bucket int, key array<long>, owner array<long>, place array<long>, scattered array<boolean>"
_SHARED_SCHEMA = (
    "bucket int, owner array<long>, place array<long>, count array<byte>, company array<long>, "
    "first_owner array<long>, first_place array<long>"
)


class Occurrences(NamedTuple):
    """Uniformly distributed 64-bit keys with their text id (``owner``) and position (``place``)."""

    key: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    scattered: np.ndarray

    @classmethod
    def of(cls, key: np.ndarray, owner: np.ndarray, place: np.ndarray) -> "Occurrences":
        return cls(
            *(column.view(np.int64) for column in (key, owner, place)),
            np.zeros(len(key), bool),
        )

    @classmethod
    def joined(cls, chunks: Iterable["Occurrences"]) -> "Occurrences":
        return cls(*map(np.concatenate, zip(*chunks)))

    def take(self, rows: np.ndarray) -> "Occurrences":
        return Occurrences(*(column[rows] for column in self))


def summarise_shared_keys(
    texts: DataFrame,
    extract: Callable[[pa.RecordBatch], Occurrences],
    n_expected: int,
    needed: Sequence[str],
    summarise: Callable[..., pa.RecordBatch],
    schema: str,
    n_tasks: int | None = None,
) -> DataFrame:
    """Find keys with multiple distinct occurrences and aggregate those occurrences by owner.

    ``extract`` receives batches of ``texts`` and should return about ``n_expected`` occurrences in
    total. ``summarise`` receives all occurrences for a subset of owners, as the arrays named in
    ``needed``: ``owner``, ``place``, ``count`` (per key, capped at ``CROWD``), ``company`` (a hash
    of the key's owners), and ``first_owner`` and ``first_place`` (the key's smallest occurrence).

    All occurrences of a salted hot key are included too, but are never colocated in one task. Their
    ``company`` and ``first_owner`` are set to the key itself, and ``first_place`` to ``NO_PLACE``.

    Each bucket gets its own task unless ``n_tasks`` is set, in which case each task processes its
    buckets sequentially. A shuffle creates one block per pair of tasks, so using fewer tasks is
    much cheaper when there are thousands of buckets.
    """
    min_buckets = n_tasks or get_shuffle_partitions(texts.sparkSession)
    n_buckets = max(math.ceil(n_expected / _BUCKET_SIZE), min_buckets)
    n_tasks = n_tasks or n_buckets

    def filter_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _filter_shared_keys(n_buckets, batches)

    def summarise_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if chunks := [_flatten_columns(batch, needed) for batch in batches]:
            yield summarise(*map(np.concatenate, zip(*chunks)))

    def apply_per_bucket(
        df: DataFrame, func: Callable, output_schema: str
    ) -> DataFrame:
        partitioned_df = df.repartitionById(n_tasks, "bucket")
        if n_tasks == n_buckets:
            return partitioned_df.mapInArrow(func, output_schema)
        return partitioned_df.groupBy("bucket").applyInArrow(func, output_schema)

    bucketed_df = texts.mapInArrow(
        partial(_extract_to_buckets, extract, n_buckets), _SENT_SCHEMA
    )
    shared_df = apply_per_bucket(bucketed_df, filter_bucket, _SHARED_SCHEMA)
    return apply_per_bucket(
        shared_df.select("bucket", *needed), summarise_bucket, schema
    )


def _flatten_columns(
    batch: pa.RecordBatch, column_names: Sequence[str]
) -> list[np.ndarray]:
    return [
        pc.list_flatten(batch[name]).to_numpy(zero_copy_only=False)
        for name in column_names
    ]


def _filter_shared_keys(
    n_buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield shared-key occurrences. Only hot keys can overflow a bucket, so flush them early."""
    chunks = (
        Occurrences(*_flatten_columns(batch, Occurrences._fields)) for batch in batches
    )
    coalesced_chunks = _coalesce_occurrences(chunks, 2 * _BUCKET_SIZE)
    if (buffered := next(coalesced_chunks, None)) is None:
        return
    for chunk in coalesced_chunks:
        colocated, overflow = _split_hot_keys(buffered)
        yield _annotate_shared_keys(overflow, n_buckets)
        buffered = Occurrences.joined([colocated, chunk])
    yield _annotate_shared_keys(buffered, n_buckets)


def _extract_to_buckets(
    extract: Callable, n_buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for occurrences in _coalesce_occurrences(
        map(extract, rebatch_by_text_size(batches)), _BUCKET_SIZE
    ):
        colocated, overflow = _split_hot_keys(occurrences)
        partition_hashes = np.append(
            colocated.key.view(np.uint64), hash_pairs(overflow.key, overflow.owner)
        )
        yield _partition_into_buckets(
            Occurrences.joined([colocated, overflow])._asdict(),
            partition_hashes,
            n_buckets,
        )


def _coalesce_occurrences(
    chunks: Iterable[Occurrences], min_size: int
) -> Iterator[Occurrences]:
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(chunk.key)
        if size >= min_size:
            yield Occurrences.joined(buffer)
            buffer, size = [], 0
    if size:
        yield Occurrences.joined(buffer)


def _partition_into_buckets(
    columns: dict[str, np.ndarray], partition_hashes: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Build one row of arrays per bucket, preserving element order for better compression."""
    buckets = ((partition_hashes >> 8) % n_buckets).astype(np.int64)
    order = np.sort(buckets << 32 | np.arange(len(buckets))) & 0xFFFFFFFF
    offsets = run_offsets(run_start_mask(buckets[order]))
    arrays = {
        name: list_array(column[order], offsets) for name, column in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[offsets[:-1]]].astype(np.int32), **arrays}
    )


def _group_by_key(
    occurrences: Occurrences,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted indices of the distinct occurrences, plus per-key offsets and hot-key flags."""
    order = np.argsort(occurrences.key)
    is_key_start = run_start_mask(occurrences.key[order])
    tie_indices = np.flatnonzero(~(is_key_start & np.roll(is_key_start, -1)))
    key, owner, position, _ = occurrences.take(order[tie_indices])
    tie_order = np.lexsort((position, owner, key))
    order[tie_indices] = order[tie_indices][tie_order]
    is_distinct = np.ones(len(order), bool)
    is_distinct[tie_indices] = run_start_mask(
        key[tie_order], owner[tie_order], position[tie_order]
    )
    is_hot_key = np.logical_or.reduceat(
        occurrences.scattered[order], np.flatnonzero(is_key_start)
    )
    return order[is_distinct], run_offsets(is_key_start[is_distinct]), is_hot_key


def _split_hot_keys(occurrences: Occurrences) -> tuple[Occurrences, Occurrences]:
    """Split distinct occurrences into those that must be colocated by key and hot-key overflow."""
    rows, key_offsets, is_hot_key = _group_by_key(occurrences)
    occurrences.scattered[rows] = is_overflow = np.repeat(
        is_hot_key | (np.diff(key_offsets) >= CROWD), np.diff(key_offsets)
    )
    is_overflow[key_offsets[:-1]] = False
    return occurrences.take(np.sort(rows[~is_overflow])), occurrences.take(
        rows[is_overflow]
    )


def _annotate_shared_keys(occurrences: Occurrences, n_buckets: int) -> pa.RecordBatch:
    """Return the occurrences of shared keys with per-key statistics, bucketed by owner."""
    rows, key_offsets, is_hot_key = _group_by_key(occurrences)
    counts = np.diff(key_offsets)
    is_shared = is_hot_key | (counts > 1)
    _, owner, position, _ = occurrences.take(rows[np.repeat(is_shared, counts)])
    counts, is_hot_key, first = (
        counts[is_shared],
        is_hot_key[is_shared],
        occurrences.take(rows[key_offsets[:-1][is_shared]]),
    )
    owners_hash = row_sums(mix(owner), lengths_to_offsets(counts)).view(np.int64)
    key_stats = {
        "count": np.where(is_hot_key, CROWD, np.minimum(counts, CROWD)).astype(np.int8),
        "company": np.where(is_hot_key, first.key, owners_hash),
        "first_owner": np.where(is_hot_key, first.key, first.owner),
        "first_place": np.where(is_hot_key, NO_PLACE, first.place),
    }
    occurrence_stats = {
        name: np.repeat(column, counts) for name, column in key_stats.items()
    }
    return _partition_into_buckets(
        {"owner": owner, "place": position, **occurrence_stats}, mix(owner), n_buckets
    )
