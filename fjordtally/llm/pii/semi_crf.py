"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling segments a token sequence into bounded-length entities and single outside tokens. An
entity is scored from its span-level features, an outside token scores 0, and each pair of adjacent
segments adds the transition weight for their labels. Label 0 is "outside".
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fjordtally.llm.arrays import lengths_to_offsets, offsets_to_row_indices

_LOG_ZERO = -1e30
_EPSILON = 1e-4


class Candidates(NamedTuple):
    """Candidate entity spans as token offsets, each with a row of feature indices."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


class Example(NamedTuple):
    """A labelled sequence. ``entities`` holds the (start, end, label) of its gold candidates."""

    n_tokens: int
    candidates: Candidates
    entities: list[tuple[int, int, int]]


@dataclass
class SemiCrf:
    """A semi-CRF with ``weights`` per feature and entity label, and label ``transitions``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def blank(cls, n_features: int, n_labels: int) -> "SemiCrf":
        return cls(
            np.zeros((n_features, n_labels - 1), np.float32),
            np.zeros((n_labels, n_labels)),
        )

    def scores(self, candidates: Candidates) -> np.ndarray:
        """Return a score matrix with one row per candidate and one column per entity label."""
        total = np.zeros((len(candidates.starts), self.weights.shape[1]), np.float32)
        for column in candidates.features.T:
            total += self.weights.take(column, axis=0)
        return total

    def contenders(self, candidates: Candidates) -> list[tuple[int, int, int, float]]:
        """Return (start, end, label, score) for each entity an optimal labelling could contain.

        The rest are pruned because outside tokens score at least as well, for any adjacent labels.
        """
        transitions = self.transitions
        scores = self.scores(candidates)
        max_gain = (transitions[:, 1:] - transitions[:, :1]).max(axis=0) + (
            transitions[1:] - transitions[:1]
        ).max(axis=1)
        rows, columns = np.nonzero(scores + max_gain > 0)
        span_columns = (
            candidates.starts[rows],
            candidates.ends[rows],
            columns + 1,
            scores[rows, columns],
        )
        return list(zip(*(column.tolist() for column in span_columns)))

    def best_entities(self, scored_spans: list[tuple]) -> list[tuple[int, int, int]]:
        """Return the best labelling's entities by joint Viterbi decoding of spans and labels."""
        transitions = self.transitions.tolist()
        spans_by_end = {
            boundary: [] for entity in scored_spans for boundary in entity[:2]
        }
        for entity in scored_spans:
            spans_by_end[entity[1]].append(entity)

        def find_best_transition(states: dict, label: int) -> tuple[float, tuple]:
            prev_label = max(
                states, key=lambda prev: states[prev][0] + transitions[prev][label]
            )
            return (
                states[prev_label][0] + transitions[prev_label][label],
                states[prev_label][1],
            )

        # Per boundary and last label: the best score and its entities as a linked list, last first.
        trellis, states = {}, {0: (0.0, ())}
        for boundary in sorted(spans_by_end):
            trellis[boundary] = states = {0: find_best_transition(states, 0)}
            for start, end, label, score in spans_by_end[boundary]:
                prefix_score, path = find_best_transition(trellis[start], label)
                if label not in states or prefix_score + score > states[label][0]:
                    states[label] = prefix_score + score, ((start, end, label), path)
        entities = []
        path = find_best_transition(states, 0)[1]
        while path:
            entity, path = path
            entities.append(entity)
        return entities[::-1]

    def expectations(
        self, examples: Sequence[Example]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return marginal probabilities per candidate and label, and expected transition counts.

        The forward-backward algorithm is vectorised across all examples.
        """
        candidate_sets = [example.candidates for example in examples]
        spans = Candidates(*map(np.concatenate, zip(*candidate_sets)))
        example_ids = offsets_to_row_indices(
            lengths_to_offsets(
                np.array([len(candidates.starts) for candidates in candidate_sets])
            )
        )
        lengths = np.array([example.n_tokens for example in examples])
        max_tokens = lengths.max()
        max_span_length = (spans.ends - spans.starts).max(initial=1)
        transitions = self.transitions
        rows = np.arange(len(examples))

        # Indexed by [segment start, segment length - 1, example, label].
        segment_scores = np.full(
            (max_tokens, max_span_length, len(examples), len(transitions)),
            _LOG_ZERO,
            np.float32,
        )
        segment_scores[:, 0, :, 0] = np.where(
            np.arange(max_tokens)[:, None] < lengths, 0, _LOG_ZERO
        )
        scores = self.scores(spans)
        segment_scores[spans.starts, spans.ends - spans.starts - 1, example_ids, 1:] = (
            scores
        )

        # Log-space forward (alpha) and backward (beta) scores for a segment with a given label
        # ending or starting at each boundary.
        shape = 4, max_tokens + 1, len(examples), len(transitions)
        alpha_end, alpha_start, beta_end, beta_start = np.full(
            shape, _LOG_ZERO, np.float32
        )
        alpha_end[0, :, 0] = 0
        for boundary in range(max_tokens + 1):
            if boundary:
                length_indices = np.arange(min(boundary, max_span_length))
                starts = boundary - 1 - length_indices
                alpha_end[boundary] = _logsumexp(
                    alpha_start[starts] + segment_scores[starts, length_indices], 0
                )
            alpha_start[boundary] = _logsumexp(
                alpha_end[boundary][:, :, None] + transitions, 1
            )
        for boundary in range(max_tokens, -1, -1):
            if boundary < max_tokens:
                next_beta = beta_end[boundary + 1 : boundary + 1 + max_span_length]
                beta_start[boundary] = _logsumexp(
                    segment_scores[boundary, : len(next_beta)] + next_beta, 0
                )
            beta_start[boundary, lengths == boundary, 0] = 0
            beta_end[boundary] = _logsumexp(
                transitions + beta_start[boundary][:, None, :], 2
            )

        log_z = alpha_start[lengths, rows, 0]
        context_scores = (
            alpha_start[spans.starts, example_ids, 1:]
            + beta_end[spans.ends, example_ids, 1:]
        )
        transition_log_probs = (
            alpha_end[..., None]
            + transitions
            + beta_start[:, :, None, :]
            - log_z[:, None, None]
        )
        return np.exp(context_scores + scores - log_z[example_ids, None]), np.exp(
            transition_log_probs
        ).sum(axis=(0, 1))

    def fit(
        self,
        examples: Sequence[Example],
        epochs: int = 3,
        batch_size: int = 32,
        learning_rate: float = 0.4,
    ) -> "SemiCrf":
        """Maximise the conditional log-likelihood of the examples with AdaGrad."""
        squared_grad_sums = [
            np.full_like(param, 0.1) for param in (self.weights, self.transitions)
        ]
        for _ in range(epochs):
            for start in range(0, len(examples), batch_size):
                gradients = self.gradients(examples[start : start + batch_size])
                for param, squared_grad_sum, grad in zip(
                    (self.weights, self.transitions), squared_grad_sums, gradients
                ):
                    squared_grad_sum += grad**2
                    param += learning_rate * grad / np.sqrt(squared_grad_sum)
        return self

    def gradients(self, examples: Sequence[Example]) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and transition gradients (observed minus expected counts)."""
        marginals, expected_transitions = self.expectations(examples)
        residuals = -marginals
        transition_grad = -expected_transitions
        offset = 0
        for _, spans, entities in examples:
            label_by_end = {end: label for _, end, label in entities}
            starts = {start for start, _, _ in entities}
            for start, end, label in entities:
                gold_index = np.flatnonzero(
                    (spans.starts == start) & (spans.ends == end)
                )
                residuals[offset + gold_index, label - 1] += 1
                transition_grad[label_by_end.get(start, 0), label] += 1
                transition_grad[label, 0] += end not in starts
            offset += len(spans.starts)
        # Keep the outside-to-outside weight at 0 so that decoding can skip runs of outside tokens.
        transition_grad[0, 0] = 0
        features = np.concatenate([example.candidates.features for example in examples])
        rows, columns = np.nonzero(np.abs(residuals) > _EPSILON)
        flat_indices = features[rows] * residuals.shape[1] + columns[:, None]
        contributions = np.repeat(residuals[rows, columns], features.shape[1])
        weight_grad = np.bincount(
            flat_indices.ravel(), contributions, self.weights.size
        )
        return (
            weight_grad.reshape(self.weights.shape).astype(np.float32),
            transition_grad,
        )


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_value = values.max(axis=axis, keepdims=True)
    return np.log(
        np.exp(np.maximum(values - max_value, -60)).sum(axis=axis)
    ) + max_value.squeeze(axis)
