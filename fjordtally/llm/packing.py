"""Pack documents into fixed-length token sequences with a configurable source mixture.

Each source is a token queue, and deficit round-robin (see ``round_robin``) draws from the queues
until a sequence is full. Only the final sequence is padded. Texts are tokenised once and never
shuffled: each task only needs the per-queue token counts of the other partitions.
"""

import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordtally.llm.arrays import (
    binary_array,
    bounded_slices,
    run_start_mask,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    text_bytes,
    rebatch_by_text_size,
)
from fjordtally.llm.round_robin import RoundRobin
from fjordtally.llm.tokenising import Encoder, default_tokenizer_path
from fjordtally.operators.lookup import join_lookup
from fjordtally.operators.ranking import with_running_total
from fjordtally.sources.tables import stage

_TOKENISE_CHUNK_BYTES = 16 << 20
_SPLIT_CHUNK_TOKENS = 1 << 19

_TOKENISED_SCHEMA = (
    "doc_id long, source string, queue int, ahead long, doc_tokens long, ids binary"
)
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
    "offset long, source string"
)


@dataclass(frozen=True)
class Mixture:
    """The target share of each source in every sequence.

    ``shares`` sets fixed shares for specific sources. The other sources split the remainder in
    proportion to their token counts raised to ``exponent``: 1 matches the corpus distribution, so
    no source is exhausted early, and 0 weights them uniformly. Of those, the top ``max_queues`` by
    document count get a dedicated queue, and the rest, including the null source, share one.
    """

    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0
    max_queues: int = 64

    def __post_init__(self):
        if (
            min(self.shares.values(), default=1) <= 0
            or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError("Shares must be positive and add up to 1 at most.")

    def queues(self, sources: DataFrame) -> list[str]:
        """Return the sources with a dedicated queue. The shared queue is indexed after these."""
        other_sources = sources.where(
            F.col("source").isNotNull() & ~F.col("source").isin(list(self.shares))
        )
        ranked_sources = (
            other_sources.groupBy("source").count().orderBy(F.desc("count"), "source")
        )
        return sorted(
            [
                *self.shares,
                *(row.source for row in ranked_sources.take(self.max_queues)),
            ]
        )

    def weights(self, queues: list[str], lengths: np.ndarray) -> np.ndarray:
        fixed_shares = np.array(
            [*(self.shares.get(source, 0.0) for source in queues), 0.0]
        )
        size_weights = np.where(
            (fixed_shares == 0) & (lengths > 0),
            np.maximum(lengths, 1.0) ** self.exponent,
            0,
        )
        return fixed_shares + size_weights * max(1 - fixed_shares.sum(), 0) / (
            size_weights.sum() or 1
        )


def pack_documents(
    documents: DataFrame,
    mixture: Mixture = Mixture(),
    sequence_length: int = 4096,
    end_id: int = 2,
    tokenizer_path: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split it into pieces assigned to sequences.

    Each output row is a piece, with its ``doc_id`` and ``source``, its ``start`` and ``length``
    within the document's ``doc_tokens`` token ids, the CRC-32 of its ids as little-endian 32-bit
    integers, and its ``offset`` in sequence ``sequence_id``. Set ``with_ids`` to include the
    ``ids`` column, which ``assemble_sequences`` requires.

    Documents are queued in input partition and row order. A null or empty text yields only the end
    id, and a long text spans as many sequences as needed. Every row is packed, including duplicates
    and rows with a null id. Only ``doc_id``, ``source`` and ``text`` are read, and an empty input
    produces no pieces.
    """
    tokenizer_json = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    id_type = np.dtype(
        "<u2"
        if max(Encoder(tokenizer_json).vocabulary_size, end_id) < 1 << 16
        else "<u4"
    )
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.col("text").cast("string"),
    )
    queues = mixture.queues(texts.select("source"))
    vocabulary = documents.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    tokenise = partial(_tokenise, vocabulary, queues, end_id, id_type)
    tokenised = texts.mapInArrow(tokenise, _TOKENISED_SCHEMA)
    # Materialise the tokens so that queue order stays stable across task retries.
    tokenised = stage(tokenised.withColumn("block", F.spark_partition_id()), "tokens")

    block_counts = tokenised.groupBy("queue", "block").agg(
        F.sum("doc_tokens").alias("n_tokens")
    )
    block_counts = with_running_total(
        block_counts, ["queue"], ["block"], F.col("n_tokens"), "through"
    )
    queue_lengths = np.zeros(len(queues) + 1, np.int64)
    for queue_id, n_tokens in block_counts.groupBy("queue").sum("n_tokens").collect():
        queue_lengths[queue_id] = n_tokens
    schedule = RoundRobin(queue_lengths, mixture.weights(queues, queue_lengths))

    block_offsets = block_counts.select(
        "queue", "block", F.expr("through - n_tokens AS earlier")
    )
    with_offsets = join_lookup(tokenised, block_offsets, ["queue", "block"])
    split_documents = partial(
        _split_documents, schedule, sequence_length, id_type, with_ids
    )
    return with_offsets.mapInArrow(
        split_documents, _PIECE_SCHEMA + ", ids array<int>" * with_ids
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded ``ids`` and its pieces' start ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    ids = F.flatten("pieces.ids")
    padded = F.concat(ids, F.array_repeat(F.lit(pad_id), sequence_length - F.size(ids)))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", padded.alias("ids"), F.expr("pieces.offset AS offsets")
    )


def _tokenise(
    vocabulary: Broadcast,
    queues: list[str],
    end_id: int,
    id_type: np.dtype,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token ids and its partition-local offset in its queue (``ahead``)."""
    # Workers reuse broadcast values across tasks, so storing the encoder here keeps its word cache.
    worker_cache = vocabulary.value
    if "encoder" not in worker_cache:
        worker_cache["encoder"] = Encoder(worker_cache["definition"])
    encoder = worker_cache["encoder"]
    queue_names = pa.array(queues, pa.string())
    queue_lengths = np.zeros(len(queues) + 1, np.int64)
    for batch in rebatch_by_text_size(batches, _TOKENISE_CHUNK_BYTES):
        for rows, ids, offsets in encoder.encode(batch["text"]):
            chunk, lengths = batch[rows], np.diff(offsets) + 1
            queue_ids = (
                pc.index_in(chunk["source"], queue_names)
                .fill_null(len(queues))
                .to_numpy()
            )
            queue_offsets = queue_lengths[queue_ids] + _grouped_exclusive_cumsum(
                lengths, queue_ids
            )
            np.add.at(queue_lengths, queue_ids, lengths)
            ids_with_eos = np.insert(ids.astype(id_type), offsets[1:], end_id)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "source": chunk["source"],
                    "queue": queue_ids,
                    "ahead": queue_offsets,
                    "doc_tokens": lengths,
                    "ids": binary_array(ids_with_eos, lengths_to_offsets(lengths)),
                }
            )


def _grouped_exclusive_cumsum(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return, for each element, the sum of the preceding values in its group."""
    order = np.argsort(groups, kind="stable")
    prefix_sums = lengths_to_offsets(values[order])[:-1]
    sums = np.empty_like(prefix_sums)
    sums[order] = prefix_sums - np.maximum.accumulate(
        prefix_sums * run_start_mask(groups[order])
    )
    return sums


def _assign_to_sequences(
    schedule: RoundRobin,
    size: int,
    queue_ids: np.ndarray,
    queue_offsets: np.ndarray,
    n_tokens: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the row index, start, length, sequence id and offset of each document piece.

    Tokens from the same queue are contiguous within a sequence.
    """
    first_sequence = schedule.position(queue_ids, queue_offsets) // size
    n_sequences = (
        schedule.position(queue_ids, queue_offsets + n_tokens - 1) // size
        - first_sequence
        + 1
    )
    row = offsets_to_row_indices(lengths_to_offsets(n_sequences))
    sequence = concat_ranges(first_sequence, n_sequences)
    unique_sequences, inverse = np.unique(sequence, return_inverse=True)
    queue_starts = schedule.sent_before(unique_sequences * size)
    queue_ends = schedule.sent_before(unique_sequences * size + size)
    index = inverse, queue_ids[row]
    start = np.maximum(queue_starts[index], queue_offsets[row])
    length = np.minimum(queue_ends[index], (queue_offsets + n_tokens)[row]) - start
    offset = np.cumsum(queue_ends - queue_starts, axis=1)[index] - (
        queue_ends[index] - start
    )
    return tuple(
        column[length > 0]
        for column in (row, start - queue_offsets[row], length, sequence, offset)
    )


def _split_documents(
    schedule: RoundRobin,
    size: int,
    id_type: np.dtype,
    with_ids: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in bounded_slices(batch["doc_tokens"].to_numpy(), _SPLIT_CHUNK_TOKENS):
            chunk = batch[rows]
            queue_ids = chunk["queue"].to_numpy()
            n_tokens = chunk["doc_tokens"].to_numpy()
            queue_offsets = chunk["earlier"].to_numpy() + chunk["ahead"].to_numpy()
            row, start, length, sequence, offset = _assign_to_sequences(
                schedule, size, queue_ids, queue_offsets, n_tokens
            )
            ids, bounds = text_bytes(chunk["ids"])[0].view(id_type).astype(
                "<i4"
            ), lengths_to_offsets(length)
            pieces = {
                "doc_id": chunk["doc_id"].take(row),
                "start": start,
                "length": length,
                "ids_crc32": [
                    zlib.crc32(ids[a:b]) for a, b in pairwise(bounds.tolist())
                ],
                "doc_tokens": n_tokens[row],
                "sequence_id": sequence,
                "offset": offset,
                "source": chunk["source"].take(row),
            }
            yield pa.record_batch(
                pieces | ({"ids": list_array(ids, bounds)} if with_ids else {})
            )
