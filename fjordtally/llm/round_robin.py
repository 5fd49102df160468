"""Seekable deficit round-robin scheduling over token queues (Shreedhar and Varghese, 1995).

Each round visits the queues in order and adds each queue's quantum to its deficit. If the deficit
reaches ``TOKEN_COST``, that cost is deducted and the queue emits a token. Deficits are never reset.
After r rounds a queue has therefore emitted ``r * quantum // TOKEN_COST`` tokens, and its deficit
is the remainder. This lets a task resume the schedule at any token with the exact deficits,
without waiting for the tasks that process earlier tokens.
"""

import numpy as np

TOKEN_COST = 1 << 16


class RoundRobin:
    """A deterministic schedule that interleaves all tokens from queues of known lengths.

    Quanta are proportional to the weights, at a resolution of ``1 / TOKEN_COST`` of the largest.
    When a queue is exhausted, the others continue in the same relative proportions.
    """

    def __init__(self, lengths: np.ndarray, weights: np.ndarray):
        self.lengths = np.asarray(lengths, np.int64)
        scaled_weights = np.asarray(weights, float) / np.max(
            weights, initial=np.finfo(float).tiny
        )
        self.quanta = np.maximum(np.rint(scaled_weights * TOKEN_COST), 1).astype(
            np.int64
        )
        self._last_rounds = -(-self.lengths * TOKEN_COST // self.quanta)

    def position(self, queues: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the zero-based global position of each (queue, token index) pair."""
        emit_round = -(-(tokens + 1) * TOKEN_COST // self.quanta[queues])
        visited = np.arange(len(self.lengths)) < queues[:, None]
        return self._sent_in((emit_round - 1)[:, None] + visited).sum(axis=1)

    def sent_before(self, positions: np.ndarray) -> np.ndarray:
        """Return per-queue counts of tokens emitted before each position, one row per position."""
        rounds = np.zeros((len(positions), 1), np.int64)
        for bit in reversed(range(int(self._last_rounds.max(initial=0)).bit_length())):
            candidate_rounds = rounds + (1 << bit)
            in_range = self._sent_in(candidate_rounds).sum(axis=1) <= positions
            rounds[in_range] = candidate_rounds[in_range]
        n_emitted = self._sent_in(rounds)
        emits_next = self._sent_in(rounds + 1) - n_emitted
        n_remaining = positions - n_emitted.sum(axis=1)
        return n_emitted + emits_next * (
            emits_next.cumsum(axis=1) <= n_remaining[:, None]
        )

    def _sent_in(self, rounds: np.ndarray) -> np.ndarray:
        return np.minimum(rounds, self._last_rounds) * self.quanta // TOKEN_COST
