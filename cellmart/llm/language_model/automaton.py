"""A smoothed n-gram model as a weighted automaton with failure arcs.

A state is a history seen in training, and an arc is an observed n-gram. If a state has no arc for
a token, its failure arc leads to the next shorter history and applies the state's backoff
weight (Allauzen et al., "Generalized algorithms for constructing statistical language models").

A history ``h`` with count ``c(h)`` is interpolated with the shorter one, ``h'``::

    P(w | h) = (c(h w) + a P(w | h')) / (c(h) + a),   a = PRIOR_STRENGTH * c(h) ** PRIOR_GROWTH

This is Witten-Bell smoothing with the number of distinct continuations estimated by Heaps' law.
Unigrams use absolute discounting, and all out-of-vocabulary words count as one extra word type.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from cellmart.llm.language_model.ngrams import EMPTY, END, NGrams

PRIOR_STRENGTH = 8.0
PRIOR_GROWTH = 0.8
DISCOUNT = 0.75

_LANE_TOKENS = 64


@dataclass(frozen=True)
class CorpusTotals:
    """Total and distinct token counts of the training texts."""

    tokens: int
    types: int


class BackoffAutomaton:
    """The states and arcs reachable from a set of n-grams, given their corpus-wide ``counts``."""

    def __init__(
        self, ngrams: NGrams, counts: np.ndarray, totals: CorpusTotals
    ) -> None:
        unigrams = ngrams.orders[0]
        highest_order = ngrams.orders[-1]
        history_counts = counts[: highest_order.start]
        prior = PRIOR_STRENGTH * np.maximum(history_counts, 1) ** PRIOR_GROWTH
        probs = np.ones(len(counts))
        if totals.tokens:
            pseudocount = DISCOUNT * totals.types / (totals.types + 1)
            probs[unigrams] = (
                (counts[unigrams] - DISCOUNT).clip(0) + pseudocount
            ) / totals.tokens

        # An arc targets its own n-gram if that is a history, otherwise the longest suffix that is.
        targets = np.full(len(counts), EMPTY, np.int32)
        for order in ngrams.orders:
            prefixes = ngrams.prefix[order]
            suffixes = ngrams.suffix[order]
            is_history = (counts[order] > 0) & (order is not highest_order)
            if order is not unigrams:
                weight = prior[prefixes]
                prefix_counts = counts[prefixes]
                joint_counts = np.minimum(counts[order], prefix_counts)
                probs[order] = (joint_counts + weight * probs[suffixes]) / (
                    prefix_counts + weight
                )
                is_history &= ngrams.last[order] != END
            ngram_ids = np.arange(order.start, order.stop)
            targets[order] = np.where(is_history, ngram_ids, targets[suffixes])

        has_arc = counts > 0
        has_arc[unigrams] = True
        self._alphabet = unigrams.stop
        self._history_tokens = len(ngrams.orders) - 1
        self._arcs = pd.Index(
            self._arc_keys(ngrams.prefix[has_arc], ngrams.last[has_arc])
        )
        self._arc_weights = np.log10(probs[has_arc])
        self._arc_targets = targets[has_arc]
        self._failure_weights = np.log10(prior / (history_counts + prior))
        self._failure_targets = ngrams.suffix[: highest_order.start]

    def walk(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, computed in one left-to-right pass.

        A state depends only on the last few tokens, so the sequence is split into lanes that are
        processed in lockstep. Each lane first reads that context from the end of the previous one.
        """
        overlap = self._history_tokens
        padded = np.pad(
            tokens, (overlap, -len(tokens) % _LANE_TOKENS), constant_values=END
        )
        lanes = np.lib.stride_tricks.sliding_window_view(padded, overlap + _LANE_TOKENS)
        steps = lanes[::_LANE_TOKENS].T
        states = np.full(steps.shape[1], EMPTY, np.int32)
        weights = np.array([self._advance(states, step) for step in steps])
        return weights[overlap:].T.ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state in place by its token, backing off as needed; return total weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(
                self._arc_keys(states[pending], tokens[pending])
            )
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            weights[matched] += self._arc_weights[arcs]
            states[matched] = self._arc_targets[arcs]
            weights[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failure_targets[states[pending]]
        return weights

    def _arc_keys(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self._alphabet + tokens
