"""N-gram extraction for a block of texts, and a weighted backoff automaton over those n-grams."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, factorize_codes, mix_bits

ROOT_STATE = 0
TOKENS_PER_LANE = 64


class NGrams(NamedTuple):
    """A block's distinct n-grams of one order, sorted by history and then by word.

    ``history`` and ``suffix`` are indices into the (n-1)-grams, pointing to the n-gram without its
    last word and without its first word, respectively.
    """

    at: (
        np.ndarray
    )  # index of the n-gram ending at each token, or -1 if it would span two texts
    keys: np.ndarray  # hashes, stable across blocks
    history: np.ndarray
    word: np.ndarray
    suffix: np.ndarray


def distinct_grams(
    tokens: np.ndarray, word_keys: np.ndarray, max_order: int
) -> list[NGrams]:
    """Extract the distinct n-grams of orders 1 to ``max_order``.

    ``tokens`` must start with the end-of-text token.
    """
    vocab_size = len(word_keys)
    zeros = np.zeros(vocab_size, np.int64)
    ngrams_by_order = [NGrams(tokens, word_keys, zeros, np.arange(vocab_size), zeros)]
    for order in range(2, max_order + 1):
        lower_order = ngrams_by_order[-1]
        can_extend = lower_order.at[:-1] >= 0
        if order > 2:
            can_extend &= tokens[:-1] != tokens[0]
        ends = np.flatnonzero(can_extend) + 1
        ids = np.full(len(tokens), -1)
        indices, ids[ends] = factorize_codes(
            lower_order.at[ends - 1] * vocab_size + tokens[ends]
        )
        ends = ends[indices]
        history = lower_order.at[ends - 1]
        word = tokens[ends]
        suffix = lower_order.at[ends]
        keys = mix_bits(mix_bits(lower_order.keys)[history] + word_keys[word])
        ngrams_by_order.append(NGrams(ids, keys, history, word, suffix))
    return ngrams_by_order


class BackoffAutomaton(NamedTuple):
    """An n-gram model whose states are histories seen in training and arcs are their next words.

    If a word has no arc, the lookup backs off along the state's failure arc to the next shorter
    history and retries. The root has an arc for every word. Weights are base-10 logarithms.
    """

    order: int
    words: int
    arc_labels: np.ndarray  # state * words + word, ascending
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word and return the next states and accumulated weights."""
        states, weights = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            labels = states[pending] * self.words + words[pending]
            sort_order = np.argsort(labels)
            labels = labels[sort_order]
            pending = pending[sort_order]
            arcs = np.searchsorted(self.arc_labels, labels, side="right") - 1
            has_arc = self.arc_labels[arcs] == labels
            matched = pending[has_arc]
            arcs = arcs[has_arc]
            pending = pending[~has_arc]
            weights[matched] += self.arc_weights[arcs]
            states[matched] = self.arc_targets[arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Compute the weight of each token in a single left-to-right pass.

        Tokens are split into lanes that advance in parallel. A state depends on at most
        ``order - 1`` words, so each lane starts that many tokens early to reach the correct state.
        """
        lane_starts = np.arange(0, len(tokens), TOKENS_PER_LANE)
        states = np.full(len(lane_starts), ROOT_STATE)
        weights = np.empty((len(lane_starts), TOKENS_PER_LANE))
        for offset in range(1 - self.order, TOKENS_PER_LANE):
            states, step_weights = self.step(
                states, tokens.take(lane_starts + offset, mode="clip")
            )
            if offset >= 0:
                weights[:, offset] = step_weights
        return weights.ravel()[: len(tokens)]


def compile_automaton(
    ngrams_by_order: Sequence[NGrams],
    counts: Sequence[np.ndarray],
    successor_counts: Sequence[np.ndarray],
    unigram_probs: np.ndarray,
    discount: float,
) -> BackoffAutomaton:
    """Build an automaton from corpus-wide counts, smoothed by interpolated absolute discounting.

    For each order, ``counts`` holds each n-gram's frequency and ``successor_counts`` the number of
    distinct words that follow it. ``discount`` is subtracted from each successor's count and
    redistributed through the lower-order model.
    """
    vocab_size = len(unigram_probs)
    state_offsets = 1 + lengths_to_offsets(
        [len(ngrams.keys) for ngrams in ngrams_by_order[:-1]]
    )
    failure_weights = np.zeros(state_offsets[-1])
    failure_targets = np.full(state_offsets[-1], ROOT_STATE)

    probs = unigram_probs
    targets = np.where(
        successor_counts[0] > 0, state_offsets[0] + np.arange(vocab_size), ROOT_STATE
    )
    arcs = [(np.arange(vocab_size), np.log10(probs), targets)]
    for level, ngrams in enumerate(ngrams_by_order[1:], start=1):
        history_counts = np.maximum(counts[level - 1], 1, dtype=float)
        backoff_mass = (
            discount * successor_counts[level - 1].astype(float) / history_counts
        )
        histories = np.flatnonzero(backoff_mass)
        failure_weights[state_offsets[level - 1] + histories] = np.log10(
            backoff_mass[histories]
        )

        discounted_probs = (counts[level].astype(float) - discount) / history_counts[
            ngrams.history
        ]
        probs = discounted_probs + backoff_mass[ngrams.history] * probs[ngrams.suffix]
        targets = targets[ngrams.suffix]
        states = np.flatnonzero(successor_counts[level])
        failure_targets[state_offsets[level] + states] = targets[states]
        targets[states] = state_offsets[level] + states

        seen = np.flatnonzero(counts[level])
        labels = (
            state_offsets[level - 1] + ngrams.history[seen]
        ) * vocab_size + ngrams.word[seen]
        arcs.append((labels, np.log10(probs[seen]), targets[seen]))
    arc_arrays = map(np.concatenate, zip(*arcs))
    return BackoffAutomaton(
        len(ngrams_by_order), vocab_size, *arc_arrays, failure_weights, failure_targets
    )
