"""Tests for patience alignment and the licence scanner."""

from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fjordtally.llm.licence_notices import STANDARD_NOTICES, Notice
from fjordtally.llm.licences import LicenceScanner
from fjordtally.llm.patience import align, longest_increasing_subsequence
from fjordtally.llm.queries import licence_scan
from tests.llm.corpora import make_documents_df, replace_words, make_text, read_texts

LICENCE_BY_LINE = {
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "CC BY-NC 4.0": "CC-BY-NC-4.0",
    "under the GNU General Public License, version 3": "GPL-3.0",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
    "under the MIT License": "MIT",
}


def rises(values):
    return all(a < b for a, b in pairwise(values))


@settings(database=None, deadline=None)
@given(st.permutations(range(9)))
def test_longest_increasing_subsequence_matches_brute_force(values):
    subsequence = longest_increasing_subsequence(list(enumerate(values)))
    assert all(map(rises, zip(*subsequence)))
    assert not any(map(rises, combinations(values, len(subsequence) + 1)))


@settings(database=None, deadline=None)
@given(st.text("abcdefgh", max_size=30), st.text("abcdefgh", max_size=30))
def test_align_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[a] == template[b] for a, b in pairs) and all(
        map(rises, zip(*pairs))
    )


def test_aligns_words_unique_only_within_a_gap():
    assert align("-a-X-a-Y-a-", "aXaYa") == [(1, 0), (3, 1), (5, 2), (7, 3), (9, 4)]


def test_each_standard_notice_matches_only_its_own_licence():
    scanner = LicenceScanner()
    prefix = make_text(80, 1) + "\n"
    for notice in STANDARD_NOTICES:
        matches = scanner.find(f"{prefix}{notice.text.upper()} {make_text(80, 2)}")
        assert matches == [
            (notice.licence, 1, len(prefix), len(prefix + notice.text.rstrip(".")))
        ]


def test_coverage_is_fraction_of_notice_words_matched():
    terms = make_text(100, 1)
    scanner = LicenceScanner([Notice("own", terms)])
    assert [match[1] for match in scanner.find(replace_words(terms, 25, 2))] == [0.75]
    assert scanner.find(replace_words(terms, 26, 2)) == []
    assert scanner.find(" ".join(reversed(terms.split()))) == []
    assert scanner.find(terms.replace(" ", " far too far ")) == []


def test_detects_licences_in_stored_corpus(spark, corpus_dir):
    texts = read_texts(corpus_dir)
    rows = licence_scan(spark, corpus_dir).collect()
    assert {row.doc_id: row.licences for row in rows} == {
        doc_id: [
            licence for line, licence in LICENCE_BY_LINE.items() if line in (text or "")
        ]
        for doc_id, text in texts.items()
    }


def test_handles_edge_case_rows(spark):
    line = "Released under the MIT License. "
    texts = [
        None,
        "",
        "under the BSD License",
        "🙂 " + line * 2,
        f"{make_text(200_000, 1)} {line}",
    ]
    df = make_documents_df(spark, [*enumerate(texts), (3, texts[3])])
    actual = sorted(df.select("doc_id", LicenceScanner().matches("text")).collect())
    assert [len(matches) for _, matches in actual] == [0, 0, 0, 2, 2, 1]
    assert tuple(actual[3][1][0]) == ("MIT", 1, 11, 32)
    assert (
        make_documents_df(spark, []).select(LicenceScanner().matches("text")).collect()
        == []
    )


def test_rejects_notice_missing_required_words():
    with pytest.raises(ValueError, match="required"):
        LicenceScanner([Notice("own", "some terms", "other")])
