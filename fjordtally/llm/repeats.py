"""Exact substring deduplication across documents, using suffix arrays.

A *window* is ``length`` consecutive bytes. A suffix array over the whole corpus is too large for
one task, so windows are first partitioned into *buckets* (the ``home`` column) such that identical
windows always share a bucket:

1. A window's *anchor* is its minimiser: the smallest hash of any half-length substring. A window
   whose anchor occurs nowhere else is unique, which rules out most windows.
2. Windows are bucketed by the location of their anchor's first occurrence. Adjacent windows in the
   same bucket are shuffled as one *passage*. Identical passages are deduplicated wherever they are
   co-located: copies in later documents are marked as duplicates in full, and the rest are merged.
3. A suffix array over each bucket's passages makes identical windows adjacent, and all except
   those with the smallest ``doc_id`` are marked as duplicates.

A *hot* anchor, shared by very many texts, would skew its bucket. The distinct passages around hot
anchors go through a second pass that uses the whole window as the anchor.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fjordtally.llm.arrays import (
    binary_array,
    bounded_slices,
    run_start_mask,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    text_bytes,
    rebatch_by_text_size,
)
from fjordtally.llm.hashing import GOLDEN_GAMMA, hash_pairs, mix
from fjordtally.llm.occurrences import (
    CROWD,
    NO_PLACE,
    Occurrences,
    summarise_shared_keys,
)
from fjordtally.llm.suffix_array import build_suffix_array
from fjordtally.llm.workspace import SaveFn, release_shuffles, workspace
from fjordtally.session import get_core_count
from fjordtally.sources.tables import stage

# A ``place`` packs a run of windows: its start in the high bits, its count in this many low bits.
_COUNT_BITS = 8
_MAX_COUNT = (1 << _COUNT_BITS) - 1
# Block size in bytes for bucketing first occurrences, and the maximum windows per passage.
_HOME_BYTES = 256
_WINDOWS_PER_PASSAGE = 4096
# Approximate number of anchors matched per task, one hash bucket of anchors at a time.
_ANCHORS_PER_TASK = 4_000_000
# Approximate passage bytes per task, and per suffix array build.
_BYTES_PER_TASK = 8 << 20
_SEARCH_CHUNK_BYTES = 1 << 19
# Block size that keeps working arrays in the CPU cache.
_CACHE_BLOCK_BYTES = 1 << 15
# Sentinel for hot-anchor passages, which are bucketed in the next pass. Real bucket ids are odd.
_NO_HOME = 0

# The hash distinguishes texts that share a doc_id.
_TEXT_KEY = ["doc_id", "text_hash"]

_RUN_SCHEMA = "owner long, runs array<struct<at: long, count: long, home: long>>"
# A piece is either a candidate passage with all its ``starts``, or a confirmed duplicate span.
_PIECE_FIELDS = pa.schema(
    {
        **dict.fromkeys([*_TEXT_KEY, "start", "end", "home"], pa.int64()),
        "text": pa.binary(),
        "starts": pa.list_(pa.int64()),
    }
)
_PIECE_SCHEMA = from_arrow_schema(_PIECE_FIELDS)
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def deduplicate_substrings(documents: DataFrame, length: int = 50) -> DataFrame:
    """Remove every window of ``length`` bytes that also occurs under a smaller ``doc_id``.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal ``removed`` spans
    (``start``, ``end``) and the ``kept`` bytes, which may begin or end inside a UTF-8 character.
    Windows are matched against the original input and never cross document boundaries.

    Null text is treated as empty, and long text is not truncated. Repeats within one id are
    retained, so duplicate rows get the same result. Rows with a null id are left unchanged and
    never count as an earlier occurrence. Only ``doc_id`` and ``text`` are read, and empty input
    gives an empty result.
    """
    if length < 1:
        raise ValueError("A window needs at least one byte.")
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = documents.select(F.col("doc_id").cast("long"), text.alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    with workspace(documents.sparkSession, frees_shuffles=True) as save:
        texts_with_id = texts.where("doc_id IS NOT NULL")
        full_texts = texts_with_id.selectExpr(
            "*", "doc_id AS owner", "array(0L) AS starts"
        )
        spans = _find_duplicate_spans(full_texts, length, (length + 1) // 2, save)
        spans_by_text = stage(_collect_spans(spans), "repeats")
    release_shuffles(documents.sparkSession)
    return texts.join(spans_by_text, _TEXT_KEY, "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _find_duplicate_spans(
    texts: DataFrame, length: int, anchor: int, save: SaveFn
) -> DataFrame:
    """Return document spans (``start``, ``end``) that exactly cover the duplicate windows.

    Each row of ``texts`` has its document's key, its ``starts`` in that document, and a numeric
    ``owner`` id for its anchors. Sharing an owner between texts is safe; it only shuffles more
    passages than necessary.
    """
    candidates = texts.join(
        save(_find_candidate_runs(texts, length, anchor)).hint("merge"), "owner"
    )
    extracted = save(
        candidates.mapInArrow(partial(_extract_passages, length), _PIECE_SCHEMA)
    )
    search_results = _search_homes(extracted.where("text IS NOT NULL"), length)
    search_results = save(
        search_results.withColumn("owner", F.monotonically_increasing_id())
    )
    pieces = extracted.union(search_results.drop("owner"))
    spans = pieces.where("start IS NOT NULL").select(*_TEXT_KEY, "start", "end")
    hot_passages = search_results.where("text IS NOT NULL").select(
        *_TEXT_KEY, "text", "owner", "starts"
    )
    if anchor == length or hot_passages.isEmpty():
        return spans
    return spans.union(_find_duplicate_spans(hot_passages, length, length, save))


def _collect_spans(spans: DataFrame) -> DataFrame:
    """Collect each text's distinct spans into an array, which is bounded by the text's length."""
    return spans.groupBy(_TEXT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


def _total_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def _find_candidate_runs(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    """Return each owner's ``runs`` of candidate windows: offset ``at``, ``count`` and ``home``."""
    n_anchors = 2 * _total_bytes(texts) // (length - anchor + 2)
    return summarise_shared_keys(
        texts.select("owner", "text"),
        partial(_extract_anchors, length, anchor),
        n_expected=n_anchors,
        needed=["place", "owner", "count", "first_owner", "first_place"],
        summarise=partial(_merge_adjacent_runs, is_last_level=anchor == length),
        schema=_RUN_SCHEMA,
        n_tasks=max(n_anchors // _ANCHORS_PER_TASK, get_core_count(texts.sparkSession)),
    )


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every substring of ``width`` bytes by repeatedly doubling the hashed width."""
    hashes = mix(np.arange(256))[data]
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * (GOLDEN_GAMMA + np.uint64(2 * current_width))
        combined ^= hashes[step:]
        hashes = combined
        current_width = current_width + step
    return hashes


def _rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _window_anchors(data: np.ndarray, length: int, anchor: int) -> np.ndarray:
    """Return the minimum hash over the ``anchor``-byte substrings of each window."""
    min_hashes = np.empty(max(len(data) - length + 1, 0), np.uint64)
    for start in range(0, len(min_hashes), _CACHE_BLOCK_BYTES):
        hashes = _rolling_hashes(
            data[start : start + _CACHE_BLOCK_BYTES + length - 1], anchor
        )
        min_hashes[start : start + _CACHE_BLOCK_BYTES] = _rolling_min(
            hashes, length - anchor + 1
        )
    return min_hashes


def _extract_anchors(length: int, anchor: int, batch: pa.RecordBatch) -> Occurrences:
    """Return one occurrence per run of adjacent windows with the same anchor."""
    data, offsets = text_bytes(batch["text"])
    min_hashes = _window_anchors(data, length, anchor)
    n_windows = np.maximum(np.diff(offsets) - length + 1, 0)
    text_bounds = np.concatenate((offsets, offsets[:-1] + n_windows))
    is_run_start = run_start_mask(min_hashes)
    is_run_start[text_bounds[text_bounds < len(min_hashes)]] = True
    bounds = run_offsets(is_run_start)
    # Split runs that would overflow the count bits of ``place``. Only repetitive text has them.
    n_parts = -(-np.diff(bounds) // _MAX_COUNT)
    bounds = np.append(
        np.repeat(bounds[:-1], n_parts) + concat_ranges(0, n_parts) * _MAX_COUNT,
        bounds[-1],
    )
    row = np.searchsorted(offsets, bounds[:-1], "right") - 1
    start = bounds[:-1] - offsets[row]
    packed_run = start << _COUNT_BITS | np.diff(bounds)
    occurrences = Occurrences.of(
        mix(min_hashes[bounds[:-1]]), batch["owner"].to_numpy()[row], packed_run
    )
    return occurrences.take(start < n_windows[row])


def _merge_adjacent_runs(*columns: np.ndarray, is_last_level: bool) -> pa.RecordBatch:
    """Merge each owner's adjacent ``runs`` of windows that share a bucket.

    Hot anchors get separate runs, so all copies of a frequent passage have the same boundaries.
    """
    order = np.lexsort(columns[:2])
    packed_run, owner, frequency, first_owner, first_packed_run = (
        column[order] for column in columns
    )
    start = packed_run >> _COUNT_BITS
    count = packed_run & _MAX_COUNT
    is_hot = first_packed_run == NO_PLACE if is_last_level else frequency == CROWD
    block = np.where(
        is_hot, first_packed_run, (first_packed_run >> _COUNT_BITS) // _HOME_BYTES
    )
    bucket = hash_pairs(first_owner, block).view(np.int64) | 1
    cumulative_gap = start - lengths_to_offsets(count)[:-1]
    runs = run_offsets(
        run_start_mask(
            owner, bucket, is_hot, cumulative_gap, start // _WINDOWS_PER_PASSAGE
        )
    )
    first = runs[:-1]
    if not is_last_level:
        bucket[is_hot] = _NO_HOME
    fields = [start[first], row_sums(count, runs), bucket[first]]
    merged = pa.StructArray.from_arrays(fields, ["at", "count", "home"])
    owner_offsets = run_offsets(run_start_mask(owner[first]))
    return pa.record_batch(
        {
            "owner": owner[first[owner_offsets[:-1]]],
            "runs": list_array(merged, owner_offsets),
        }
    )


def _build_piece_batch(
    source: pa.RecordBatch, rows: np.ndarray, **columns
) -> pa.RecordBatch:
    """Build a piece batch with the text keys of ``rows`` in ``source``; other columns default to null."""
    null_columns = {
        field.name: pa.nulls(len(rows), field.type) for field in _PIECE_FIELDS
    }
    keys = {name: source[name].take(rows) for name in _TEXT_KEY}
    return pa.record_batch(null_columns | keys | columns, schema=_PIECE_FIELDS)


def _flatten_starts(
    passages: pa.RecordBatch, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened ``starts`` of the given rows, and their list offsets."""
    starts = passages["starts"].take(rows)
    return pc.list_flatten(starts).to_numpy(), lengths_to_offsets(
        pc.list_value_length(starts).to_numpy()
    )


def _build_merged_spans(
    passages: pa.RecordBatch,
    rows: np.ndarray,
    relative_start: np.ndarray,
    size: np.ndarray,
) -> pa.RecordBatch:
    """Map passage-relative byte ranges to merged document spans, at each occurrence of ``rows``."""
    start, offsets = _flatten_starts(passages, rows)
    range_idx = offsets_to_row_indices(offsets)
    start = start + relative_start[range_idx]
    keys = [passages[name].to_numpy()[rows[range_idx]] for name in _TEXT_KEY]
    order = np.lexsort([start, *keys])
    start, range_idx, is_new_text = (
        start[order],
        range_idx[order],
        run_start_mask(*(key[order] for key in keys)),
    )
    # Texts are shorter than 2**32 bytes, so this shift resets the running maximum for each text.
    shift = np.cumsum(is_new_text) << 32
    max_end = np.maximum.accumulate(start + size[range_idx] + shift) - shift
    runs = run_offsets(is_new_text | (start > np.roll(max_end, 1)))
    first, last = runs[:-1], runs[1:] - 1
    return _build_piece_batch(
        passages, rows[range_idx[first]], start=start[first], end=max_end[last]
    )


def _deduplicate_passages(
    passages: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return each distinct passage for its earliest document, and duplicate spans for the rest."""
    doc_id, text_hash, bucket = (
        passages[name].to_numpy() for name in [*_TEXT_KEY, "home"]
    )
    content_id = pc.dictionary_encode(passages["text"]).indices.to_numpy()
    min_doc_id = np.full(len(content_id), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_id, content_id, doc_id)
    is_duplicate = doc_id > min_doc_id[content_id]
    duplicates, originals = np.flatnonzero(is_duplicate), np.flatnonzero(~is_duplicate)
    size = pc.binary_length(passages["text"]).to_numpy()
    duplicate_spans = _build_merged_spans(
        passages, duplicates, np.zeros_like(duplicates), size[duplicates]
    )

    originals = originals[
        np.lexsort([column[originals] for column in (text_hash, bucket, content_id)])
    ]
    group_offsets = run_offsets(
        run_start_mask(text_hash[originals], bucket[originals], content_id[originals])
    )
    start, offsets = _flatten_starts(passages, originals)
    packed_starts = np.sort(
        offsets_to_row_indices(offsets[group_offsets]) << 32 | start
    )
    packed_starts = packed_starts[run_start_mask(packed_starts)]
    starts = list_array(
        packed_starts & 0xFFFFFFFF, run_offsets(run_start_mask(packed_starts >> 32))
    )
    rows = originals[group_offsets[:-1]]
    text = passages["text"].take(rows)
    return (
        _build_piece_batch(passages, rows, home=bucket[rows], text=text, starts=starts),
        duplicate_spans,
    )


def _extract_passages(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract each text's ``runs`` as passages, deduplicating locally before the shuffle."""
    for batch in rebatch_by_text_size(batches, 4 * _BYTES_PER_TASK):
        data, offsets = text_bytes(batch["text"])
        runs = pc.list_flatten(batch["runs"])
        run_start, count, bucket = (
            runs.field(name).to_numpy() for name in ("at", "count", "home")
        )
        row = offsets_to_row_indices(
            lengths_to_offsets(pc.list_value_length(batch["runs"]).to_numpy())
        )
        # A run from another text with the same owner may extend past the end of this one.
        size = np.minimum(count + length - 1, np.diff(offsets)[row] - run_start)
        valid_runs = np.flatnonzero(size >= length)
        estimated_bytes = (
            size + 8 * pc.list_value_length(batch["starts"]).to_numpy()[row]
        )
        for chunk in bounded_slices(estimated_bytes[valid_runs], _BYTES_PER_TASK):
            selected = valid_runs[chunk]
            rows = row[selected]
            start, list_offsets = _flatten_starts(batch, rows)
            starts = list_array(
                start + np.repeat(run_start[selected], np.diff(list_offsets)),
                list_offsets,
            )
            text = _slice_bytes(
                data, offsets[rows] + run_start[selected], size[selected]
            )
            passages = _build_piece_batch(
                batch, rows, home=bucket[selected], text=text, starts=starts
            )
            yield from _deduplicate_passages(passages)


def _slice_bytes(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.Array:
    chunks = [
        data[concat_ranges(start[chunk], size[chunk])]
        for chunk in bounded_slices(size, _CACHE_BLOCK_BYTES)
    ]
    return binary_array(np.concatenate(chunks), lengths_to_offsets(size))


def _search_homes(passages: DataFrame, length: int) -> DataFrame:
    """Return spans covering windows that also occur under a smaller ``doc_id`` in their bucket.

    Passages without a bucket are only compared in full, and the earliest copy of each is also
    returned.
    """
    n_tasks = max(
        _total_bytes(passages) // _BYTES_PER_TASK, get_core_count(passages.sparkSession)
    )
    partition_key = F.when(F.col("home") == _NO_HOME, F.xxhash64("text")).otherwise(
        F.col("home")
    )
    return passages.repartition(n_tasks, partition_key).mapInArrow(
        partial(_find_spans_in_partition, length), _PIECE_SCHEMA
    )


def _find_spans_in_partition(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's duplicate spans and its distinct hot-anchor passages.

    A frequent passage arrives from every upstream task, so batches are deduplicated before they
    are buffered.
    """
    buffered = []
    for originals, duplicate_spans in map(_deduplicate_passages, batches):
        buffered.append(originals)
        yield duplicate_spans
    if not buffered:
        return
    passages, duplicate_spans = _deduplicate_passages(pa.concat_batches(buffered))
    yield duplicate_spans
    is_hot = passages["home"].to_numpy() == _NO_HOME
    yield passages.filter(is_hot)
    for batch in _batch_multi_document_buckets(passages.filter(~is_hot)):
        yield _find_repeated_windows(batch, length)


def _batch_multi_document_buckets(passages: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Batch buckets of similar size, skipping single-document ones as they have no duplicates."""
    passages = passages.sort_by([("home", "ascending"), ("doc_id", "ascending")])
    offsets = run_offsets(run_start_mask(passages["home"].to_numpy()))
    sizes = row_sums(pc.binary_length(passages["text"]).to_numpy(), offsets)
    doc_ids = passages["doc_id"].to_numpy()
    by_size = np.argsort(-sizes)
    multi_doc_buckets = by_size[
        doc_ids[offsets[by_size]] != doc_ids[offsets[by_size + 1] - 1]
    ]
    for chunk in bounded_slices(sizes[multi_doc_buckets], _SEARCH_CHUNK_BYTES):
        selected = multi_doc_buckets[chunk]
        yield passages.take(
            concat_ranges(offsets[selected], offsets[selected + 1] - offsets[selected])
        )


def _find_repeated_windows(passages: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, offsets = text_bytes(passages["text"])
    bucket_offsets = offsets[run_offsets(run_start_mask(passages["home"].to_numpy()))]
    suffixes = build_suffix_array(data, bucket_offsets)
    byte_to_row = offsets_to_row_indices(offsets)
    windows = suffixes[suffixes + length <= offsets[byte_to_row[suffixes] + 1]]
    content = sliding_window_view(np.pad(data, (0, length)), length)[windows]
    group_offsets = run_offsets(run_start_mask(content.view(f"V{length}").ravel()))
    doc_ids = passages["doc_id"].to_numpy()[byte_to_row[windows]]
    min_doc_id = np.repeat(
        np.minimum.reduceat(doc_ids, group_offsets[:-1]), np.diff(group_offsets)
    )
    duplicates = np.sort(windows[doc_ids > min_doc_id])
    runs = run_offsets(
        run_start_mask(duplicates - np.arange(len(duplicates)), byte_to_row[duplicates])
    )
    rows = byte_to_row[duplicates[runs[:-1]]]
    return _build_merged_spans(
        passages,
        rows,
        duplicates[runs[:-1]] - offsets[rows],
        np.diff(runs) + length - 1,
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's overlapping or adjacent spans and remove the bytes they cover."""
    for batch in rebatch_by_text_size(batches):
        data, offsets = text_bytes(batch["text"])
        spans = pc.list_flatten(batch["spans"])
        row = offsets_to_row_indices(
            lengths_to_offsets(
                pc.list_value_length(batch["spans"]).fill_null(0).to_numpy()
            )
        )
        start, end = (
            spans.field(name).to_numpy() + offsets[row] for name in ("start", "end")
        )
        order = np.argsort(start)
        start = start[order]
        max_end = np.maximum.accumulate(end[order])
        runs = run_offsets(run_start_mask(row) | (start > np.roll(max_end, 1)))
        row, start, end = row[runs[:-1]], start[runs[:-1]], max_end[runs[1:] - 1]
        list_offsets = np.searchsorted(row, np.arange(len(offsets)))
        segment_lengths = np.diff(
            np.column_stack((start, end)).ravel(), prepend=0, append=len(data)
        )
        retained_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        removed_spans = pa.StructArray.from_arrays(
            [start - offsets[row], end - offsets[row]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": list_array(removed_spans, list_offsets),
                "kept": binary_array(
                    retained_bytes,
                    offsets - lengths_to_offsets(end - start)[list_offsets],
                ),
            }
        )
