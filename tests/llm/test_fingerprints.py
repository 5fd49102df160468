"""Tests for locally consistent parsing (against a scalar reference) and fingerprint similarity."""

from itertools import groupby, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fjordtally.llm.arrays import text_bytes
from fjordtally.llm.fingerprints import fingerprint, estimate_similarity, parse
from tests.llm.corpora import make_documents_df, make_text


def get_names_by_level(texts, row=0):
    levels = parse(*text_bytes(pa.array(texts, pa.string())))
    return [
        names for level in levels if (names := level.names[level.rows == row].tolist())
    ]


def compute_phrases_by_level(text):
    """Yield each level's phrases, computed symbol by symbol from the previous level's names."""
    for symbols in [list(text.encode()), *get_names_by_level([text])][:-1]:
        runs = [tuple(run) for _, run in groupby(symbols)]
        labels = [run[0] for run in runs]
        for _ in range(4):
            bits = [
                0,
                *(((a ^ b) & -(a ^ b)).bit_length() - 1 for a, b in pairwise(labels)),
            ]
            labels = [2 * bit + (label >> bit & 1) for bit, label in zip(bits, labels)]
        assert max(labels) < 6 and all(a != b for a, b in pairwise(labels))
        boundaries = [
            i
            for i in range(2, len(runs) - 1)
            if labels[i - 1] > labels[i] < labels[i + 1]
        ]
        yield [sum(runs[a:b], ()) for a, b in pairwise([0, *boundaries, len(runs)])]


@settings(max_examples=200, database=None, deadline=None)
@given(st.lists(st.text("abø ", max_size=200), min_size=1, max_size=4))
def test_parse_is_batch_independent_and_names_phrases_consistently(texts):
    for row, text in enumerate(texts):
        assert get_names_by_level(texts, row) == get_names_by_level([text])
        for names, phrases in zip(
            get_names_by_level(texts, row), compute_phrases_by_level(text), strict=True
        ):
            name_phrase_pairs = set(zip(names, phrases, strict=True))
            assert len(name_phrase_pairs) == len(set(names)) == len(set(phrases))


@pytest.mark.parametrize("shift", [1, 2, 7, 500])
def test_substring_interior_names_are_shift_invariant(shift):
    substring = make_text(2000, 1)
    shifted_levels = get_names_by_level(
        [make_text(200, 2)[:shift] + substring + make_text(50, 3)]
    )
    for names, shifted_names in zip(get_names_by_level([substring]), shifted_levels):
        assert set(names[6:-3]) <= set(shifted_names)


def test_similarity_approximates_overlap_and_handles_edge_cases(spark):
    text = make_text(1000, 1)
    other_text = make_text(1000, 2)
    long_text = make_text(300_000, 3)
    cases = [
        (text, text, 1),
        (text, "x" + text, 1),
        (text, text[:3500] + other_text[3500:], 1 / 3),
        (text, other_text, 0),
        (long_text, long_text[:1_000_000], 0.48),
        ("a" * 5000, "a" * 5000, 1),
        (None, "", 1),
        ("", text, 0),
    ]
    pairs_df = spark.createDataFrame(
        [case[:2] for case in cases], "one string, other string"
    )
    fingerprints_df = pairs_df.select(
        fingerprint("one").alias("one"), fingerprint("other").alias("other")
    )
    rows = fingerprints_df.select("*", estimate_similarity("one", "other")).collect()
    for (first_text, other_text, expected), (
        first_fingerprint,
        other_fingerprint,
        actual,
    ) in zip(cases, rows, strict=True):
        assert (first_fingerprint == other_fingerprint) == (
            (first_text or "") == other_text
        )
        assert actual == pytest.approx(expected, abs=0.12) and 0 <= actual <= 1


def test_handles_duplicate_rows_and_empty_table(spark):
    df = make_documents_df(
        spark, [(1, "same"), (1, "same"), (None, "same"), (2, "else")]
    )
    assert df.select(fingerprint("text")).distinct().count() == 2
    assert make_documents_df(spark, []).select(fingerprint("text")).collect() == []
