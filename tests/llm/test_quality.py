"""Tests for the text quality classifier: held-out accuracy, FTRL updates and edge cases."""

import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fjordtally.llm.quality import (
    FEATURE_BITS,
    TrainingConfig,
    fit_classifier,
    ftrl_update,
    hashed_ngrams,
)
from fjordtally.llm.queries import quality_scores
from tests.llm.corpora import make_documents_df, make_text, read_rows
from tests.test_plans import explain_plan

LABEL_SCHEMA = "doc_id long, quality int"


def make_noisy_text(seed):
    return make_text(30, seed).upper().replace(" ", "!! ")


def test_held_out_accuracy(spark, large_sample_dir):
    predictions = {
        row.doc_id: row for row in quality_scores(spark, large_sample_dir).collect()
    }
    held_out = [
        row
        for row in read_rows(large_sample_dir, "labels")
        if predictions[row["doc_id"]].held_out
    ]
    for label in (0, 1):
        is_correct = [
            predictions[row["doc_id"]].predicted == label
            for row in held_out
            if row["quality"] == label
        ]
        assert len(is_correct) > 50 and np.mean(is_correct) >= 0.97


def test_assigns_score_and_fold_to_every_document(spark, corpus_dir):
    rows = quality_scores(spark, corpus_dir).collect()
    assert len(rows) == len(read_rows(corpus_dir, "documents"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)


def test_scores_with_edge_case_rows_are_independent_of_partitioning(spark):
    rows = [(i, make_text(30, i) if i % 2 else make_noisy_text(i)) for i in range(200)]
    rows += [(200, None), (201, ""), (None, "no id"), (1, rows[1][1])]
    labels = [(i, i % 2) for i in range(202)] + [
        (None, 1),
        (3, None),
        (5, 7),
        (7, 1),
        (9, 0),
        (999, 1),
    ]
    test_df = make_documents_df(
        spark,
        enumerate(
            [None, "", make_text(300_000, 1), make_noisy_text(-1), make_text(30, -1)]
        ),
    )
    scores = []
    for partitions in (1, 5):
        model = fit_classifier(
            make_documents_df(spark, rows, partitions),
            spark.createDataFrame(labels, LABEL_SCHEMA),
        )
        scores.append(
            [
                score
                for _, score in sorted(
                    test_df.select("doc_id", model.score("text")).collect()
                )
            ]
        )
    null_score, empty_score, long_score, noisy_score, clean_score = scores[0]
    assert scores[0] == scores[1]
    assert null_score == empty_score and noisy_score < 0.3 < 0.7 < min(
        clean_score, long_score
    )


def test_texts_are_shuffled_once_across_training_passes(spark, monkeypatch):
    corpus_df = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    plans = []

    def capture_plan(action):
        def wrapper(df):
            plans.append(explain_plan(df))
            return action(df)

        return wrapper

    for name in ("checkpoint", "collect"):
        monkeypatch.setattr(
            type(corpus_df), name, capture_plan(getattr(type(corpus_df), name))
        )
    fit_classifier(corpus_df, spark.createDataFrame([(1, 0), (2, 1)], LABEL_SCHEMA))
    assert len(re.findall(r"\) Exchange\nInput .*\btext#", "".join(plans))) == 1


@pytest.mark.parametrize("repeats", [[], [(0, None), (1, ""), (2, ""), (3, None)]])
def test_weights_match_average_of_locally_trained_shards(spark, repeats):
    texts = [None, "", *(make_text(30, i) for i in range(8))]
    config = TrainingConfig(rounds=2)
    labels_df = spark.createDataFrame(
        [(i, i % 2) for i in range(11)] + [(None, 1)], LABEL_SCHEMA
    )
    shards = {}
    for id_hash, doc_id in sorted(
        spark.range(len(texts)).select(F.xxhash64("id"), "id").collect()
    ):
        shards.setdefault(id_hash % config.shards, []).append(doc_id)
    assert (
        1 < len(shards) < config.shards
    ), "an empty shard should not count in the mean"

    state = np.zeros((2, 2**FEATURE_BITS + 1), np.float32)
    for _ in range(config.rounds):
        shard_states = np.repeat([state], len(shards), axis=0)
        for shard_state, (_, ids) in zip(shard_states, sorted(shards.items())):
            ftrl_update(
                shard_state, pa.array(texts).take(ids), np.array(ids) % 2.0, config
            )
        state = state + (shard_states - state).mean(axis=0)

    corpus_df = make_documents_df(
        spark, [*enumerate(texts), (None, "no id"), (None, "no id"), *repeats]
    )
    model = fit_classifier(corpus_df, labels_df, training=config)
    assert np.array_equal(model.weights.value, config.weights(*state))


def test_score_is_one_half_without_training_examples(spark):
    model = fit_classifier(
        make_documents_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert (
        make_documents_df(spark, [(1, "text")]).select(model.score("text")).first()[0]
        == 0.5
    )
    assert make_documents_df(spark, []).select(model.score("text")).collect() == []


def test_ftrl_update_matches_published_algorithm():
    config = TrainingConfig(l1=0.05)
    texts = ["a b", "a a !", "b c", "a b"]
    targets = [1, 0, 1, 1]
    z, n = np.zeros((2, 2**FEATURE_BITS + 1))
    for text, target in zip(texts, targets):
        features = dict(zip(*hashed_ngrams(pa.array([text]))[:2]))
        weights = dict.fromkeys(features, 0.0)
        for i in features:
            if abs(z[i]) > config.l1:
                denominator = (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
                weights[i] = -(z[i] - math.copysign(config.l1, z[i])) / denominator
        probability = 1 / (
            1 + math.exp(-sum(weights[i] * value for i, value in features.items()))
        )
        for i, value in features.items():
            gradient = (probability - target) * value
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / config.alpha
            z[i] += gradient - sigma * weights[i]
            n[i] += gradient**2
    state = np.zeros((2, len(z)))
    ftrl_update(state, pa.array(texts), np.array(targets), config)
    assert np.abs(state - [z, n]).max() == pytest.approx(0, abs=1e-12)
