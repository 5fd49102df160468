"""Tests for suffix arrays and substring deduplication against brute-force results."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fjordtally.llm import occurrences, workspace
from fjordtally.llm.arrays import lengths_to_offsets
from fjordtally.llm.queries import repeated_passages
from fjordtally.llm.repeats import deduplicate_substrings
from fjordtally.llm.suffix_array import build_suffix_array
from fjordtally.sources.tables import read_table
from tests.llm.brute_force import without_repeats
from tests.llm.corpora import make_documents_df, replace_words, make_text, read_texts


def get_removed_and_kept(row):
    return [tuple(span) for span in row.removed], row.kept


@settings(max_examples=500, database=None, deadline=None)
@given(
    st.binary(max_size=80) | st.text("ab", max_size=200).map(str.encode),
    st.integers(1, 4),
)
def test_suffix_array_sorts_suffixes(pattern, n_repeats):
    data = pattern * n_repeats
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    assert build_suffix_array(np.frombuffer(data, np.uint8)).tolist() == expected


@settings(max_examples=100, database=None, deadline=None)
@given(
    st.lists(
        st.binary(max_size=20) | st.text("ab", max_size=60).map(str.encode), max_size=12
    )
)
def test_suffix_array_sorts_each_text_independently(texts):
    offsets = lengths_to_offsets([len(text) for text in texts])
    expected = [
        offset + start
        for offset, text in zip(offsets, texts)
        for _, start in sorted((text[start:], start) for start in range(len(text)))
    ]
    assert (
        build_suffix_array(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


def test_stored_corpus_matches_brute_force(spark, corpus_dir):
    texts = read_texts(corpus_dir)
    expected = []
    for doc_id, (removed_spans, kept_bytes) in without_repeats(texts).items():
        n_bytes = len((texts[doc_id] or "").encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(removed_spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert (
        sorted(map(tuple, repeated_passages(spark, corpus_dir).collect())) == expected
    )


def test_handles_edge_case_rows_and_high_frequency_passages(spark):
    shared_text = make_text(30, 1)
    long_text = make_text(200_000, 2)
    texts = [
        None,
        "",
        "short",
        shared_text[:49],
        shared_text[:50],
        shared_text[25:75],
        "ø" * 400,
        "ø" * 30 + "å",
    ]
    texts += [
        "a" * 9000,
        "a" * 50,
        "ab" * 3000,
        long_text,
        long_text[5000:90_000] + "!",
        make_text(20, 3) * 2,
    ]
    texts += [
        f"{make_text(seed % 9, seed)} {shared_text} {make_text(seed % 7, -seed)}"
        for seed in range(10, 210)
    ]
    texts += [replace_words(make_text(200, 4), 3, seed) for seed in range(20)] + [
        make_text(50, 5)
    ] * 100
    rows = list(
        zip(random.Random(0).sample(range(-(10**15), 10**15), len(texts)), texts)
    )
    actual = deduplicate_substrings(
        make_documents_df(spark, [*rows, *rows[::9], (None, shared_text)])
    ).collect()
    expected = without_repeats(dict(rows)) | {None: ([], shared_text.encode())}
    assert len(actual) == len(rows) + len(rows[::9]) + 1
    assert all(get_removed_and_kept(row) == expected[row.doc_id] for row in actual)


@pytest.mark.parametrize("length", [1, 12])
def test_short_windows_with_two_letter_alphabet(spark, length):
    rng = random.Random(length)
    texts = {i: "".join(rng.choices("ab", k=rng.randint(0, 60))) for i in range(120)}
    actual = deduplicate_substrings(
        make_documents_df(spark, texts.items()), length
    ).collect()
    assert {row.doc_id: get_removed_and_kept(row) for row in actual} == without_repeats(
        texts, length
    )


def test_texts_with_same_doc_id_are_deduplicated_independently(spark):
    first_text = make_text(20, 1)
    second_text = make_text(20, 2)
    result_df = deduplicate_substrings(
        make_documents_df(
            spark,
            [
                (1, first_text),
                (2, first_text),
                (2, second_text),
                (2, second_text + "!"),
            ],
        )
    )
    assert sorted(row.kept.decode() for row in result_df.collect()) == sorted(
        [first_text, "", second_text, second_text + "!"]
    )


def test_short_texts_are_unaffected_by_longer_texts_with_same_doc_id(spark):
    long_text = make_text(20, 1)
    result_df = deduplicate_substrings(
        make_documents_df(
            spark, [(1, long_text), (1, "short"), (2, long_text), (2, "short")]
        )
    )
    actual = sorted((row.doc_id, row.kept.decode()) for row in result_df.collect())
    assert actual == sorted([(1, long_text), (1, "short"), (2, ""), (2, "short")])


@pytest.fixture
def stored_steps(monkeypatch):
    """Record row and file counts per intermediate table. Each non-empty task writes one file."""
    table_stats = []

    def read_table_spy(*args):
        df = read_table(*args)
        table_stats.append((df.count(), len(df.inputFiles())))
        return df

    monkeypatch.setattr(workspace, "read_table", read_table_spy)
    return table_stats


def test_task_count_is_bounded_with_many_anchor_buckets(
    spark, monkeypatch, stored_steps
):
    monkeypatch.setattr(occurrences, "_BUCKET_SIZE", 100)
    texts = {i: replace_words(make_text(60, i % 20), 2, 100 + i) for i in range(100)}
    actual = deduplicate_substrings(make_documents_df(spark, texts.items())).collect()
    assert {row.doc_id: get_removed_and_kept(row) for row in actual} == without_repeats(
        texts
    )
    assert (
        max(n_files for _, n_files in stored_steps)
        <= spark.sparkContext.defaultParallelism
    )


def test_repetitive_text_does_not_write_one_row_per_window(spark, stored_steps):
    texts = {
        i: make_text(9, i) + f" {make_text(1, i % 3)}" * (4000 - 100 * i)
        for i in range(9)
    }
    actual = deduplicate_substrings(make_documents_df(spark, texts.items())).collect()
    assert {row.doc_id: get_removed_and_kept(row) for row in actual} == without_repeats(
        texts
    )
    assert (
        sum(n_rows for n_rows, _ in stored_steps) < sum(map(len, texts.values())) / 100
    )


def test_empty_table(spark):
    assert deduplicate_substrings(make_documents_df(spark, [])).collect() == []
