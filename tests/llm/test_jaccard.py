"""Tests for the Jaccard join, signatures and connected components against brute-force results."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from fjordtally.llm.components import component_roots
from fjordtally.llm.jaccard import drop_near_duplicates, jaccard_join
from fjordtally.llm.queries import near_duplicate_components
from fjordtally.llm.shingles import ShingleSets
from fjordtally.llm.signatures import (
    SUBSET_BIT,
    Similarity,
    SizeCosts,
    compute_signature_keys,
)
from fjordtally.llm.tiles import Tiling
from fjordtally.llm.workspace import workspace
from tests.llm.brute_force import jaccard_components, shingles
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    make_text,
    read_texts,
    words,
)


def collect_by_doc_id(df):
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: (row.n_shingles, row.component_id, row.n_links) for row in rows}


def test_stored_corpus_matches_brute_force(spark, corpus_dir):
    expected = jaccard_components(read_texts(corpus_dir))
    assert collect_by_doc_id(near_duplicate_components(spark, corpus_dir)) == expected


def test_handles_edge_cases_chains_and_groups_larger_than_block_size(spark):
    base = make_text(150, 1)
    chain = words(400, 2)
    long_text = make_text(200_000, 3)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "one two",
        "Æ b",
        "æ b",
        "a b",
        "a b",
        "x " * 300,
    ]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "a b c d e f g h i j",
        long_text,
        long_text + " more",
    ]
    texts += [replace_words(base, 1 + seed % 6, seed) for seed in range(150)] + [
        base
    ] * 100
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{base[:400]} {make_text(seed % 40, seed)}" for seed in range(1000, 1080)
    ]
    ids = random.Random(0).sample(range(-(10**15), 10**15), len(texts))
    rows = list(zip(ids, texts))
    result_df = jaccard_join(
        make_documents_df(spark, [*rows, *rows[::7], (None, base)]), block_sets=16
    )
    assert collect_by_doc_id(result_df) == jaccard_components(dict(rows))


def test_links_contained_texts_that_meet_similarity_threshold(spark):
    rng, texts = random.Random(2), {}
    for base_id in range(0, 900, 3):
        size = rng.randint(5, 300)
        all_words = words(size + rng.randint(0, size // 2), base_id)
        parts = all_words[:size], all_words, all_words[rng.randint(0, size // 2) :]
        texts |= {
            base_id + n: " ".join(part)
            for n, part in enumerate(parts[: 2 + base_id % 2])
        }
    result_df = jaccard_join(make_documents_df(spark, texts.items(), partitions=1))
    assert collect_by_doc_id(result_df) == jaccard_components(texts)


def test_short_texts_with_small_vocabulary_and_custom_threshold(spark):
    rng = random.Random(1)
    texts = {i: " ".join(rng.choices("abcd", k=rng.randint(1, 14))) for i in range(500)}
    result_df = jaccard_join(
        make_documents_df(spark, texts.items()), Similarity(2, 80), block_sets=32
    )
    assert collect_by_doc_id(result_df) == jaccard_components(texts, 2, 80)


@pytest.fixture
def meeting_counts(monkeypatch):
    """Record the number of set-to-tile assignments in each join."""

    def compare_spy(tiling, assignments_df):
        counts.append(assignments_df.count())
        return original_compare(tiling, assignments_df)

    original_compare, counts = Tiling._compare, []
    monkeypatch.setattr(Tiling, "_compare", compare_spy)
    return counts


@pytest.mark.parametrize("count_links, most_edits", [(True, 1), (False, 3)])
def test_large_near_duplicate_group_avoids_all_pairs_comparison(
    spark, meeting_counts, count_links, most_edits
):
    texts = {
        i: replace_words(make_text(150, -1), 1 + i % most_edits, i)
        for i in range(2, 3002)
    }
    result_df = jaccard_join(
        make_documents_df(spark, texts.items()), count_links=count_links, block_sets=16
    )
    expected = (2, 2999) if count_links else (2,)
    assert result_df.drop("doc_id", "n_shingles").distinct().collect() == [expected]
    assert meeting_counts[0] < 3000 * 3000 / 16 / 10


def test_shared_boilerplate_does_not_trigger_comparisons(spark, meeting_counts):
    texts = {i: f"{make_text(160, 0)} {make_text(40, i)}" for i in range(1, 300)}
    result_df = jaccard_join(make_documents_df(spark, texts.items()), block_sets=16)
    assert result_df.where("n_links > 0").count() == 0 and meeting_counts == [0]


def test_components_without_link_counts_match_brute_force(spark):
    texts = {
        i: replace_words(make_text(100, -(i % 3)), 1 + i % 7, i) for i in range(3, 500)
    }
    result_df = jaccard_join(
        make_documents_df(spark, texts.items()), count_links=False, block_sets=8
    )
    expected = [
        (doc_id, *stats[:2]) for doc_id, stats in jaccard_components(texts).items()
    ]
    assert sorted(result_df.collect()) == expected


def test_duplicate_doc_id_uses_larger_shingle_set(spark):
    long_text = make_text(60, 1)
    short_text = make_text(30, 2)
    rows = [
        (1, long_text + " end"),
        (2, long_text),
        (2, short_text),
        (3, short_text + " end"),
    ]
    assert collect_by_doc_id(jaccard_join(make_documents_df(spark, rows))) == {
        1: (57, 1, 1),
        2: (56, 1, 1),
        3: (27, 3, 0),
    }


def test_drop_near_duplicates_keeps_lowest_id_per_group_and_all_columns(
    spark, either_size
):
    text = make_text(100, 1)
    rows = [
        (5, text),
        (2, replace_words(text, 1, 1)),
        (9, text),
        (3, None),
        (4, None),
        (None, text),
    ]
    df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert {row.doc_id for row in deduplicated_df.collect()} == {2, 3, 4, None}


def test_empty_table(spark):
    assert jaccard_join(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("percent", [51, 75, 90])
@pytest.mark.parametrize("boundary", [0, 1, 3, 12, 40, 100])
def test_similar_sets_share_signature_keys_for_any_boundary(boundary, percent):
    rng = random.Random(boundary)
    similarity = Similarity(1, percent)
    texts = [
        " ".join(rng.sample(words(size, size), rng.randint((size + 1) // 2, size)))
        for size in (2, 4, 5, 8, 14, 20, 48, 64)
        for _ in range(25)
    ]
    sets = ShingleSets.of_texts(pa.array(texts), 1)
    common_shingles = pd.Index(np.unique(sets.values)[::3].view(np.int64))
    keys, rows = compute_signature_keys(sets, similarity, boundary, common_shingles)
    sets_with_keys = [
        (shingles(text, 1), set(keys[rows == i].tolist()))
        for i, text in enumerate(texts)
    ]
    for left, left_keys in sets_with_keys:
        for right, right_keys in sets_with_keys:
            if left != right and 100 * len(left & right) >= percent * len(left | right):
                subset_flags = [key & SUBSET_BIT for key in left_keys & right_keys]
                if max(len(left), len(right)) <= boundary:
                    assert any(subset_flags)
                else:
                    assert len(subset_flags) >= similarity.least_lists(len(left))
                    max_unindexed = max(
                        n - similarity.list_prefix(n) for n in (len(left), len(right))
                    )
                    assert len(subset_flags) >= len(left & right) - max_unindexed


def test_boundary_increases_when_inverted_lists_are_long():
    n_sets = np.full(100, 1000)
    high_list_costs = np.where(np.arange(100) <= 30, 1e7, 0)
    assert SizeCosts(n_sets, np.zeros(100)).cheapest_boundary(Similarity()) < 10
    assert SizeCosts(n_sets, high_list_costs).cheapest_boundary(Similarity()) == 30


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="51 to 100"):
        Similarity(percent=50)


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (7000, 7000),
    ]
    with workspace(spark) as save:
        roots = component_roots(
            spark.createDataFrame(edges, "a long, b long"), save
        ).collect()
    assert dict(roots) == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 300), 500], 100
    )
