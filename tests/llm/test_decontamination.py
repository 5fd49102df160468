"""Tests for spaced-seed decontamination, checked against a brute-force scan of all alignments."""

import random
import re
from itertools import combinations

import pytest

from fjordtally.llm.decontamination import (
    OverlapConfig,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from fjordtally.llm.queries import benchmark_contamination
from tests.llm.corpora import make_documents_df, make_text, read_rows, read_texts, words


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def tokenize_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def find_leaks_brute_force(texts, items, config=OverlapConfig()):
    for doc_id, text in texts.items():
        for item_id, item in items.items():
            doc_tokens, item_tokens = tokenize_words(text), tokenize_words(item)
            width = min(len(item_tokens), config.window)
            max_mismatches = config.tolerance(width)
            for shift in range(-len(item_tokens), len(doc_tokens)):
                span = range(
                    max(shift, 0), min(shift + len(item_tokens), len(doc_tokens))
                )
                mismatches = [doc_tokens[i] != item_tokens[i - shift] for i in span]
                starts = [
                    i
                    for i in range(len(span) - width + 1)
                    if sum(mismatches[i : i + width]) <= max_mismatches
                ]
                if starts:
                    leak_mismatches = mismatches[starts[0] : starts[-1] + width]
                    yield doc_id, item_id, span[starts[0]], len(leak_mismatches), sum(
                        leak_mismatches
                    )


def test_flags_sample_documents_containing_benchmark_items(spark, corpus_dir):
    items = [
        " ".join(tokenize_words(row["text"]))
        for row in read_rows(corpus_dir, "benchmark")
    ]
    texts = {
        doc_id: " ".join(tokenize_words(text))
        for doc_id, text in read_texts(corpus_dir).items()
    }
    report_df = benchmark_contamination(spark, corpus_dir)
    actual = {row.doc_id: row.contaminated for row in report_df.collect()}
    assert actual == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(actual.values())


def test_detects_leaks_with_any_two_substitutions_but_not_three(spark):
    item = words(13, 1)
    substitutions = [*combinations(range(13), 2), (0, 1, 2), (0, 6, 12)]
    texts = [
        " ".join("x" if i in positions else word for i, word in enumerate(item))
        for positions in substitutions
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, [(1, " ".join(item))]),
    )
    assert sorted(map(tuple, leaks_df.drop("text_hash").collect())) == [
        (doc_id, 1, 0, 13, 2) for doc_id in range(78)
    ]


def test_matches_brute_force_on_random_texts_with_two_word_vocabulary(
    spark, either_size
):
    rng = random.Random(0)
    texts = {
        doc_id: " ".join(rng.choices("ab", k=rng.randint(0, 50)))
        for doc_id in range(40)
    }
    items = {
        size: " ".join(rng.choices("ab", k=size)) for size in (3, 7, 9, 11, 13, 20, 30)
    }
    leaks_df = find_leaks(
        make_documents_df(spark, texts.items()), make_benchmark_df(spark, items.items())
    )
    assert sorted(map(tuple, leaks_df.drop("text_hash").collect())) == sorted(
        find_leaks_brute_force(texts, items)
    )


def test_handles_edge_case_rows(spark):
    item = make_text(20, 1)
    reformatted = item.upper().replace(" ", ",\n")
    rows = [
        (1, None),
        (2, ""),
        (3, f"{make_text(150_000, 2)} {item}"),
        (4, reformatted),
        (4, reformatted),
    ]
    documents_df = make_documents_df(
        spark, [*rows, (5, make_text(20, 3)), (None, item), (None, "clean")]
    )
    benchmark_df = make_benchmark_df(
        spark, [(8, item), (7, item), (9, None), (10, ""), (None, make_text(20, 4))]
    )
    assert sorted(
        map(tuple, contamination_report(documents_df, benchmark_df).collect()), key=str
    ) == [
        (1, False, [], 0),
        (2, False, [], 0),
        (3, True, [7], 20),
        (4, True, [7], 20),
        (4, True, [7], 20),
        (5, False, [], 0),
        (None, False, [], 0),
        (None, True, [7], 20),
    ]
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert clean_df.columns == documents_df.columns
    assert sorted((row.doc_id for row in clean_df.collect()), key=str) == [
        1,
        2,
        5,
        None,
    ]


def test_handles_empty_tables(spark):
    rows = [(1, make_text(20, 1))]
    assert (
        contamination_report(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    report_df = contamination_report(
        make_documents_df(spark, rows), make_benchmark_df(spark, [])
    )
    assert not report_df.first().contaminated


def test_rejects_masks_that_could_miss_a_leak():
    with pytest.raises(ValueError, match="miss"):
        OverlapConfig(masks=("111111",))
