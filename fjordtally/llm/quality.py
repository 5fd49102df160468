"""A text classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al. (2013). Shards of the training set are trained in parallel,
and their accumulators are averaged after every round. Scoring is a sparse dot product per text and
requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjordtally.llm.arrays import (
    run_start_mask,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    text_bytes,
    text_slices,
)
from fjordtally.llm.hashing import GOLDEN_GAMMA, WHITE_SPACE, hash_words, mix
from fjordtally.llm.workspace import workspace
from fjordtally.session import checkpoint

FEATURE_BITS = 20
_BIAS_INDEX = 1 << FEATURE_BITS
# Average the accumulators in this many chunks, so no task holds the full state of every shard.
_PARTS = 128

# A word is a run of alphanumeric bytes (including all non-ASCII bytes) or a run of symbols.
_BYTE_CLASSES = bytes(
    0 if byte in WHITE_SPACE else 1 if byte > 127 or chr(byte).isalnum() else 2
    for byte in range(256)
)
# A word's shape is its first byte, normalised to "0" (digit), "A" (capital) or "a" (other letter).
_SHAPES = np.array(
    [
        ord(
            "a"
            if byte > 127 or c.islower()
            else "A" if c.isupper() else "0" if c.isdigit() else c
        )
        for byte, c in enumerate(map(chr, range(256)))
    ],
    np.uint64,
)
# Shape assigned to a word that equals either of the two preceding words.
_REPEATED_WORD = 256


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a classifier.

    ``max_examples`` caps the number of labelled training documents; larger inputs are sampled by
    a hash of the id. The other fields set the number of shards and training rounds, and FTRL's
    learning rate (``alpha``, ``beta``) and regularisation (``l1``, ``l2``).
    """

    max_examples: int = 20_000
    shards: int = 8
    rounds: int = 3
    alpha: float = 8.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss; most are exactly 0."""
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


class SparseRows(NamedTuple):
    """Sparse feature vectors in compressed sparse row (CSR) layout, one row per text."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


def hashed_ngrams(texts: pa.Array) -> SparseRows:
    """Extract hashed unigrams and bigrams of words and word shapes, plus a constant bias feature.

    Each value is the square root of the n-gram's relative frequency in its text, so text length
    does not affect the score.
    """
    data, offsets = text_bytes(texts)
    words = hash_words(data, offsets, _BYTE_CLASSES)
    rows = offsets_to_row_indices(words.offsets)
    shapes = _SHAPES[data[words.starts]]
    for lag in (2, 1):
        is_repeat = (words.hashes[lag:] == words.hashes[:-lag]) & (
            rows[lag:] == rows[:-lag]
        )
        shapes[lag:][is_repeat] = _REPEATED_WORD
    row_bits = rows << (FEATURE_BITS + 1)
    is_first_word = run_start_mask(rows)
    packed_keys = [np.arange(len(texts)) << (FEATURE_BITS + 1) | _BIAS_INDEX]
    for unigrams in (words.hashes, mix(shapes)):
        bigrams = (
            np.where(is_first_word, 1, np.roll(unigrams, 1)) * GOLDEN_GAMMA + unigrams
        )
        for ngrams in (unigrams, bigrams):
            packed_keys.append(
                row_bits | (ngrams >> (64 - FEATURE_BITS)).view(np.int64)
            )
    n_ngrams = (len(packed_keys) - 1) * np.maximum(np.diff(words.offsets), 1)
    packed_keys = np.sort(np.concatenate(packed_keys))
    runs = run_offsets(run_start_mask(packed_keys))
    features = packed_keys[runs[:-1]] & (2 * _BIAS_INDEX - 1)
    row_offsets = np.append(0, np.flatnonzero(features == _BIAS_INDEX) + 1)
    values = np.sqrt(np.diff(runs) / np.repeat(n_ngrams, np.diff(row_offsets)))
    values[row_offsets[1:] - 1] = 1
    return SparseRows(features, values, row_offsets)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


@dataclass(frozen=True)
class TextClassifier:
    """Fitted weights, one per hashed feature plus the bias: 4 MB regardless of corpus size."""

    weights: Broadcast

    def score(self, text: Column | str) -> Column:
        """Return each full text's probability of label 1. Null or empty text uses only the bias."""
        weights = self.weights

        @F.arrow_udf("double")
        def classifier_score(texts: pa.Array) -> pa.Array:
            margins = np.zeros(len(texts))
            for rows in text_slices(texts):
                features, values, offsets = hashed_ngrams(texts[rows])
                margins[rows] = row_sums(weights.value[features] * values, offsets)
            return pa.array(_sigmoid(margins))

        return classifier_score(text)


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> TextClassifier:
    """Train a binary classifier to predict ``labels[label_col]`` from ``documents.text``.

    The tables are joined on ``doc_id``, and features come only from the text. Rows with a null id
    or a label other than 0 or 1 are ignored, null text is treated as empty, and duplicate rows
    count once. An id with both labels gets a target of 0.5, and an id with several texts uses the
    lexicographically greatest. With no training examples, every score is 0.5. The weights do not
    depend on how the tables are partitioned.
    """
    sc = documents.sparkSession.sparkContext
    state = np.zeros((2, _BIAS_INDEX + 1), np.float32)
    with workspace(documents.sparkSession) as save:
        sample = save(
            _sample_examples(documents, labels, label_col, training.max_examples)
        )
        shards = checkpoint(_shard_examples(documents, sample, training.shards))
    for _ in range(training.rounds):
        state_bc = sc.broadcast(state)
        state = state + _mean_shard_update(shards, state_bc, training)
        state_bc.destroy()
    return TextClassifier(sc.broadcast(training.weights(*state)))


def _sample_examples(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    raw_targets = labels.select(
        "doc_id", F.col(label_col).cast("double").alias("target")
    )
    targets = raw_targets.where("target IN (0, 1)").groupBy("doc_id")
    targets = targets.agg(((F.min("target") + F.max("target")) / 2).alias("target"))
    doc_ids = documents.groupBy("doc_id").agg((F.count("*") > 1).alias("is_repeated"))
    matched = targets.join(doc_ids, "doc_id")
    return (
        matched.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )


def _shard_examples(
    documents: DataFrame, sample: DataFrame, n_shards: int
) -> DataFrame:
    """Return one text per sampled id, with one partition per ``shard``."""
    examples = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    # Deduplicate with map-side aggregation first, so no shard receives every copy of one id.
    if not sample.where("is_repeated").isEmpty():
        examples = examples.groupBy("draw", "target").agg(F.max("text").alias("text"))
    shard = F.pmod("draw", F.lit(n_shards)).cast("int").alias("shard")
    return examples.select(shard, "draw", "target", "text").repartitionById(
        n_shards, "shard"
    )


def _iter_feature_vectors(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for rows in text_slices(texts):
        features, values, offsets = hashed_ngrams(texts[rows])
        for start, stop in pairwise(offsets):
            yield features[start:stop], values[start:stop]


def ftrl_update(
    state: np.ndarray, texts: pa.Array, targets: np.ndarray, training: TrainingConfig
) -> None:
    """Update the accumulators ``z`` and ``n`` in place, one example at a time."""
    all_z, all_n = state
    for (features, values), target in zip(
        _iter_feature_vectors(texts), targets, strict=True
    ):
        z, n = all_z[features], all_n[features]
        weights = training.weights(z, n)
        gradient = (_sigmoid(weights @ values) - target) * values
        new_n = n + gradient**2
        all_z[features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / training.alpha * weights
        )
        all_n[features] = new_n


def _mean_shard_update(
    shards: DataFrame, state_bc: Broadcast, training: TrainingConfig
) -> np.ndarray:
    """Train each shard (one per partition) for one pass and return the mean accumulator delta."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if examples := list(batches):
            yield from train_shard(pa.Table.from_batches(examples)).to_batches()

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        state = state_bc.value.copy()
        texts = shard["text"].combine_chunks()
        targets = shard["target"].to_numpy()
        ftrl_update(state, texts, targets, training)
        deltas = [
            chunk.tobytes()
            for chunk in np.array_split((state - state_bc.value).ravel(), _PARTS)
        ]
        return pa.table(
            {
                "part": range(_PARTS),
                "shard": [shard["shard"][0]] * _PARTS,
                "moved": deltas,
            }
        )

    def average_deltas(chunk: pa.Table) -> pa.Table:
        deltas = (
            text_bytes(chunk.sort_by("shard")["moved"])[0]
            .view(np.float32)
            .reshape(len(chunk), -1)
        )
        return pa.table(
            {"part": chunk["part"][:1], "moved": [deltas.mean(axis=0).tobytes()]}
        )

    chunks = shards.mapInArrow(
        train_partition, "part long, shard int, moved binary"
    ).groupBy("part")
    means = sorted(
        chunks.applyInArrow(average_deltas, "part long, moved binary").collect()
    )
    mean_delta = np.frombuffer(b"".join(mean for _, mean in means), np.float32)
    return mean_delta.reshape(2, -1) if means else np.zeros((2, 1), np.float32)
