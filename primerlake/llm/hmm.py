"""A hidden Markov model over integer symbols, vectorised across sequences.

See Rabiner, "A Tutorial on Hidden Markov Models" (1989). Forward probabilities are rescaled at
every time step to prevent underflow at any sequence length. The product of the scaling factors is
the exact likelihood of the sequence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from primerlake.llm.batches import split_by_size
from primerlake.llm.hashing import concat_ranges

CELLS_AT_ONCE = 1 << 22
INITIAL_SELF_TRANSITION_PROB = 0.9
PSEUDO_COUNT = 0.1


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Start, transition (state, next state) and emission (symbol, state) probabilities."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def near_unigram(
        cls, symbol_counts: np.ndarray, states: int, seed: int
    ) -> HiddenMarkovModel:
        """Initialise a model with sticky states and randomly perturbed unigram emissions."""
        noise = np.random.default_rng(seed).exponential(
            size=(len(symbol_counts), states)
        )
        emission = (symbol_counts[:, None] + 1) * (noise + PSEUDO_COUNT)
        transition = (
            INITIAL_SELF_TRANSITION_PROB * np.eye(states)
            + (1 - INITIAL_SELF_TRANSITION_PROB) / states
        )
        return cls(
            np.full(states, 1 / states), transition, emission / emission.sum(axis=0)
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> HiddenMarkovModel:
        """Run the Baum-Welch M-step on summed `expected_counts`, with smoothing to avoid zeros."""
        start, transition, emission = np.split(
            counts + PSEUDO_COUNT, [1, 1 + counts.shape[1]]
        )
        return cls(
            start[0] / start.sum(),
            transition / transition.sum(axis=1, keepdims=True),
            emission / emission.sum(axis=0),
        )

    def no_counts(self) -> np.ndarray:
        """Return zeroed start, transition and emission counts, stacked with a column per state."""
        return np.zeros_like(np.vstack([self.start, self.transition, self.emission]))

    def log10_likelihoods(self, sequences: Sequence[np.ndarray]) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence. Sequences must be non-empty."""
        log_likelihoods = np.zeros(len(sequences))
        for sequence_indices, symbols, steps in self._side_by_side(sequences):
            _, scales = self._forward(symbols, steps)
            log_likelihoods += np.bincount(
                sequence_indices, np.log10(scales[:, 0]), len(sequences)
            )
        return log_likelihoods

    def expected_counts(self, sequences: Sequence[np.ndarray]) -> np.ndarray:
        """Compute expected start, transition and emission counts using forward-backward."""
        counts = self.no_counts()
        start_counts, transition_counts, emission_counts = np.split(
            counts, [1, 1 + len(self.start)]
        )
        transition_transposed = np.ascontiguousarray(self.transition.T)
        for _, symbols, steps in self._side_by_side(sequences):
            posterior, scales = self._forward(symbols, steps)
            evidence = self.emission.take(symbols, axis=0)
            evidence /= scales
            for step, prev_step in pairwise(reversed(steps)):
                prev_active = slice(
                    prev_step.start, prev_step.start + step.stop - step.start
                )
                step_evidence = evidence[step]
                prev_posterior = posterior[prev_active]
                transition_counts += prev_posterior.T.dot(step_evidence)
                backward = step_evidence.dot(transition_transposed)
                prev_posterior *= backward
                evidence[prev_active] *= backward
            start_counts += posterior[steps[0]].sum(axis=0)
            for state, weights in enumerate(posterior.T):
                emission_counts[:, state] += np.bincount(
                    symbols, weights, len(emission_counts)
                )
        transition_counts *= self.transition
        return counts

    def _forward(
        self, symbols: np.ndarray, steps: list[slice]
    ) -> tuple[np.ndarray, np.ndarray]:
        forward = self.emission.take(symbols, axis=0)
        scales = np.empty((len(symbols), 1))
        predicted = self.start[None, :]
        ones = np.ones((len(self.start), 1))
        for step in steps:
            step_probs = forward[step]
            step_probs *= predicted[: len(step_probs)]
            step_probs /= step_probs.dot(ones, out=scales[step])
            predicted = step_probs.dot(self.transition)
        return forward, scales

    def _side_by_side(self, sequences: Sequence[np.ndarray]) -> Iterator[tuple]:
        """Yield packed, time-major batches as (sequence indices, symbols, time step slices).

        Sequences are sorted longest first, so those active at each time step are a prefix of those
        active at the previous step.
        """
        lengths = np.array(list(map(len, sequences)), np.int64)
        order = np.argsort(-lengths, kind="stable")
        for batch in split_by_size(lengths[order], CELLS_AT_ONCE // len(self.start)):
            batch_indices = order[batch]
            batch_lengths = lengths[batch_indices]
            active_counts = np.searchsorted(
                -batch_lengths, -np.arange(batch_lengths[0])
            )
            ranks = concat_ranges(np.zeros_like(active_counts), active_counts)
            positions = (np.cumsum(batch_lengths) - batch_lengths)[ranks] + np.repeat(
                np.arange(batch_lengths[0]), active_counts
            )
            symbols = np.concatenate([sequences[i] for i in batch_indices])[positions]
            steps = [
                slice(*bounds)
                for bounds in pairwise([0, *np.cumsum(active_counts).tolist()])
            ]
            yield batch_indices[ranks], symbols.astype(np.intp), steps
