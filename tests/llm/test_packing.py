"""Tests for sequence packing: lossless token ID round trips and deficit round-robin scheduling."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fjordtally.llm.packing import Mixture, assemble_sequences, pack_documents
from fjordtally.llm.queries import mixture_packing
from fjordtally.llm.round_robin import TOKEN_COST, RoundRobin
from fjordtally.llm.tokenising import default_tokenizer_path
from tests.llm.corpora import make_documents_df, make_text, read_texts


def encode_texts(texts, path=None):
    tokenizer = Tokenizer.from_file(path or default_tokenizer_path())
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }


def assert_packs_exactly(chunks, token_ids, sequence_length):
    """Assert that each token is packed once, without gaps, and all but the last sequence are full."""
    doc_offsets, seq_lengths = Counter(), Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        chunk_tokens = np.array(
            token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert (chunk.start, chunk.doc_tokens) == (
            doc_offsets[chunk.doc_id],
            len(token_ids[chunk.doc_id]),
        )
        assert chunk.length > 0 and chunk.ids_crc32 == zlib.crc32(chunk_tokens)
        doc_offsets[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == seq_lengths[chunk.sequence_id]
        seq_lengths[chunk.sequence_id] += chunk.length
    assert doc_offsets == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    assert (
        all(seq_lengths[i] == sequence_length for i in range(len(seq_lengths) - 1))
        and max(seq_lengths.values()) <= sequence_length
    )


@pytest.mark.parametrize("seed", range(8))
def test_schedule_matches_simulated_deficit_round_robin(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([0, 1, 17, 60, 200]) for _ in range(5)] + [30]
    schedule = RoundRobin(lengths, [rng.uniform(0.02, 1) for _ in lengths])
    deficits = [0] * 6
    sent = [0] * 6
    order = []
    sent_history = []
    while sent != lengths:
        for queue, quantum in enumerate(schedule.quanta):
            deficits[queue] += quantum
            if deficits[queue] >= TOKEN_COST and sent[queue] < lengths[queue]:
                order.append((queue, sent[queue]))
                sent_history.append(list(sent))
                deficits[queue] -= TOKEN_COST
                sent[queue] += 1
    assert schedule.position(*np.array(order).T).tolist() == list(range(len(order)))
    assert schedule.sent_before(np.arange(len(order) + 2)).tolist() == [
        *sent_history,
        lengths,
        lengths,
    ]


def test_stored_corpus_is_packed_exactly(spark, corpus_dir):
    chunks = mixture_packing(spark, corpus_dir).collect()
    assert_packs_exactly(chunks, encode_texts(read_texts(corpus_dir)), 4096)


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_texts_round_trip_through_sequences(spark, vocabulary, either_size):
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    texts = [
        None,
        "",
        " \n",
        "It's <|endoftext|> é ́ ΟΔΟΣ a b\x1c\x00 🙂",
        make_text(30_000, 1),
    ]
    texts = dict(enumerate(texts + [make_text(seed, seed) for seed in range(40)])) | {
        None: "no id"
    }
    rows = [
        (doc_id, text, [None, "a", "b", "c", "d"][i % 5])
        for i, (doc_id, text) in enumerate(texts.items())
    ]
    packed_df = pack_documents(
        make_documents_df(spark, rows),
        Mixture(max_queues=2),
        100,
        tokenizer_path=path,
        with_ids=True,
    )
    chunks = packed_df.collect()
    token_ids = encode_texts(texts, path)
    assert_packs_exactly(chunks, token_ids, 100)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 100).collect()
    }
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        assert len(sequence.ids) == 100 and chunk.offset in sequence.offsets
        packed_ids = sequence.ids[chunk.offset : chunk.offset + chunk.length]
        assert (
            packed_ids
            == token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )


def test_sequences_match_target_shares_and_deficits_carry_over(spark):
    shares = {"books": 0.7, "code": 0.297, "rare": 0.003}
    rows = [(i, make_text(80, i), list(shares)[i % 3]) for i in range(300)]
    counts = defaultdict(Counter)
    for chunk in pack_documents(
        make_documents_df(spark, rows, partitions=7), Mixture(shares), 128
    ).collect():
        counts[chunk.sequence_id][chunk.source] += chunk.length
    cumulative_counts = Counter()
    for seq_id in range(max(seq_id for seq_id in counts if counts[seq_id]["books"])):
        cumulative_counts += counts[seq_id]
        for source, share in shares.items():
            assert abs(counts[seq_id][source] - 128 * share) <= 2
            assert abs(cumulative_counts[source] - 128 * share * (seq_id + 1)) <= 2
    assert cumulative_counts["rare"] > 50


def test_duplicate_rows_are_packed_separately(spark):
    chunks = pack_documents(make_documents_df(spark, [(1, "the same")] * 3)).collect()
    assert sorted((chunk.offset, chunk.length) for chunk in chunks) == [
        (0, 3),
        (3, 3),
        (6, 3),
    ]


def test_empty_table(spark):
    assert pack_documents(make_documents_df(spark, [])).collect() == []


def test_rejects_shares_summing_to_more_than_one():
    with pytest.raises(ValueError, match="add up"):
        Mixture({"a": 0.8, "b": 0.3})
