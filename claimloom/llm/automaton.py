"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

States are histories and arcs are n-grams observed in the training corpus. If a state has no arc for a token, its
failure arc applies the backoff weight and transitions to the history without its oldest token. The root is the
empty history and has an arc for every token.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

END_TOKEN = 0
ROOT_STATE = 0

_LANE_TOKENS = 64


@dataclass(frozen=True)
class Smoothing:
    """Two-stage smoothing (Zhai and Lafferty, 2002), which yields a normalized distribution from counts alone.

    With Q the probability under the next lower-order history, P = (1 - mix) * (c(hw) + prior * Q) / (c(h) + prior)
    + mix * Q.
    """

    prior: float = 2.0
    mix: float = 0.7

    def per_occurrence(self, history_counts: np.ndarray) -> np.ndarray:
        """Return the probability mass contributed by each occurrence of an n-gram."""
        return (1 - self.mix) / (history_counts + self.prior)

    def backoff(self, history_counts: np.ndarray) -> np.ndarray:
        """Return the backoff weight: the probability mass reserved for the next lower-order history."""
        return self.mix + self.prior * self.per_occurrence(history_counts)


class NGrams(NamedTuple):
    """The distinct n-grams of a single order in a token stream."""

    ending_at: np.ndarray
    """For each position, the ID of the n-gram that ends there, if any."""
    position: np.ndarray
    """For each n-gram, the end position of one occurrence."""
    count: np.ndarray
    """For each n-gram, its count in the full training corpus."""


class BackoffAutomaton:
    """The states and arcs of a model that are reachable from a given token stream.

    The stream contains documents as token IDs, each followed by `END_TOKEN`, which is also the next document's initial
    history. `ngrams_by_order` contains the stream's `NGrams` in ascending order. Unigram IDs match token IDs, and
    `unigram_probs` holds their probabilities.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        ngrams_by_order: Sequence[NGrams],
        unigram_probs: np.ndarray,
        smoothing: Smoothing,
    ) -> None:
        self._labels = len(unigram_probs)
        self._order = len(ngrams_by_order)
        failure_targets = [np.array([ROOT_STATE])]
        backoff_weights = [np.zeros(1)]
        keys, targets, weights = [], [], []
        # Each order builds on the `probability` and `target` state of the lower-order n-grams.
        for order, ngrams in enumerate(ngrams_by_order, 1):
            label = tokens[ngrams.position]
            if order == 1:
                source = np.full(len(unigram_probs), ROOT_STATE)
                target = np.full(len(unigram_probs), ROOT_STATE)
                probability = unigram_probs
            else:
                lower_order = ngrams_by_order[order - 2]
                history = lower_order.ending_at[ngrams.position - 1]
                suffix = lower_order.ending_at[ngrams.position]
                history_counts = lower_order.count[history]
                backoff_prob = smoothing.backoff(history_counts) * probability[suffix]
                probability = (
                    ngrams.count * smoothing.per_occurrence(history_counts)
                    + backoff_prob
                )
                source, target = target[history], target[suffix]
            if order < self._order:
                is_state = (ngrams.count > 0) & ((label != END_TOKEN) | (order == 1))
                state_ids = sum(map(len, failure_targets)) + np.arange(
                    np.count_nonzero(is_state)
                )
                failure_targets.append(target[is_state])
                backoff_weights.append(
                    np.log10(smoothing.backoff(ngrams.count[is_state]))
                )
                target[is_state] = state_ids
            is_arc = (ngrams.count > 0) | (order == 1)
            keys.append(source[is_arc] * self._labels + label[is_arc])
            targets.append(target[is_arc].astype(np.int32))
            weights.append(np.log10(probability[is_arc]))

        self._failure = np.concatenate(failure_targets)
        self._penalty = np.concatenate(backoff_weights)
        sort_order = np.argsort(np.concatenate(keys))
        self._key, self._target, self._weight = (
            np.concatenate(arrays)[sort_order] for arrays in (keys, targets, weights)
        )

    def log_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Compute the log10 probability of each token in a single left-to-right traversal.

        To vectorize with NumPy, the stream is split into lanes that advance in lockstep. A state depends only on the
        last few tokens, so each lane initializes its state by first reading the tokens that precede it.
        """
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), ROOT_STATE)
        scores = []
        for step in range(1 - self._order, _LANE_TOKENS):
            scores.append(
                self._advance(states, tokens.take(lane_starts + step, mode="wrap"))
            )
        return np.column_stack(scores[-_LANE_TOKENS:]).ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Advance each state in place on its label, following failure arcs as needed, and return the summed weights."""
        log_probs = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            lookup_keys = states[pending] * self._labels + labels[pending]
            sort_order = np.argsort(lookup_keys)
            pending = pending[sort_order]
            lookup_keys = lookup_keys[sort_order]
            arcs = np.searchsorted(self._key[:-1], lookup_keys)
            found = self._key[arcs] == lookup_keys
            matched = pending[found]
            arcs = arcs[found]
            pending = pending[~found]
            log_probs[matched] += self._weight[arcs]
            states[matched] = self._target[arcs]
            log_probs[pending] += self._penalty[states[pending]]
            states[pending] = self._failure[states[pending]]
        return log_probs
