"""The forward-backward algorithm for a hidden Markov model, vectorised over a batch of sequences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from slotwise.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
)

# Pseudocount added to each symbol and each row of transitions, split among the states by their occupancy.
PRIOR_COUNT = 2.0


@dataclass(frozen=True)
class _PackedSequences:
    """Sequences by descending length, stored time-major: step t has a symbol for each of the first ``alive[t]``."""

    order: np.ndarray
    alive: np.ndarray
    symbols: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, lengths: np.ndarray) -> _PackedSequences:
        order = np.argsort(-lengths, kind="stable")
        n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        return cls(
            order,
            n_active,
            symbols[
                lengths_to_offsets(lengths)[order][concat_ranges(0, n_active)]
                + lengths_to_segment_ids(n_active)
            ],
        )

    def steps(self) -> list[slice]:
        offsets = lengths_to_offsets(self.alive).tolist()
        return list(map(slice, offsets, offsets[1:]))


@dataclass(frozen=True)
class HiddenMarkovModel:
    """The probabilities ``start[state]``, ``transition[state, next state]`` and ``emission[symbol, state]``.

    A *counts* matrix has one column per state: a row of start counts, then the transition rows, then the emission rows.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def at_random(
        cls, symbol_weights: np.ndarray, n_states: int, group_size: int
    ) -> HiddenMarkovModel:
        """Initialise a model with randomly perturbed symbol frequencies and mostly within-group transitions."""
        rng = np.random.default_rng(0)
        group = np.arange(n_states) // group_size
        emission = symbol_weights[:, None] * rng.gamma(
            2, size=(len(symbol_weights), n_states)
        )
        within_group = rng.gamma(1, size=(n_states, n_states)) * (
            group[:, None] == group
        )
        transition = (
            0.9 * within_group / within_group.sum(axis=1, keepdims=True)
            + 0.1 / n_states
        )
        return cls(
            np.full(n_states, 1 / n_states), transition, emission / emission.sum(axis=0)
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, symbol_weights: np.ndarray
    ) -> HiddenMarkovModel:
        """Run the M-step. The counts determine how each symbol's weight is split among the states."""
        n_states = counts.shape[1]
        occupancy = counts[1 + n_states :].sum(axis=0) + 1
        probs = counts + PRIOR_COUNT * occupancy / occupancy.sum()
        probs /= probs.sum(axis=1, keepdims=True)
        emission = probs[1 + n_states :] * symbol_weights[:, None]
        return cls(probs[0], probs[1 : 1 + n_states], emission / emission.sum(axis=0))

    def no_counts(self) -> np.ndarray:
        return np.zeros(
            (1 + len(self.transition) + len(self.emission), len(self.start))
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        packed = _PackedSequences.of(symbols, lengths)
        scales = np.empty(len(symbols))
        for step, _, scale in self._forward(packed, self.start[None, :]):
            scales[step] = scale
        return np.bincount(
            packed.order[concat_ranges(0, packed.alive)], np.log10(scales), len(lengths)
        )

    def expected_counts(
        self, symbols: np.ndarray, lengths: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        """Run the E-step. A sequence that is not the start of a text may begin in any state."""
        n_states = len(self.start)
        model = HiddenMarkovModel(
            *(
                probs.astype(np.float32)
                for probs in (self.start, self.transition, self.emission)
            )
        )
        packed = _PackedSequences.of(symbols, lengths)
        start_mask = is_text_start[packed.order]
        posteriors = np.empty((len(symbols), n_states), np.float32)
        scales = np.empty((len(symbols), 1), np.float32)
        for step, filtered, scale in model._forward(
            packed, np.where(start_mask[:, None], model.start, 1 / n_states)
        ):
            posteriors[step], scales[step, 0] = filtered, scale

        counts = self.no_counts()
        weighted_backward = np.empty((0, n_states), np.float32)
        for step in reversed(packed.steps()):
            continuing = posteriors[step][: len(weighted_backward)]
            backward = weighted_backward @ model.transition.T
            counts[1 : 1 + n_states] += continuing.T @ weighted_backward
            continuing *= backward
            weighted_backward = (
                model.emission.take(packed.symbols[step], axis=0) / scales[step]
            )
            weighted_backward[: len(backward)] *= backward
        counts[0] = posteriors[: len(lengths)][start_mask].sum(axis=0)
        counts[1 : 1 + n_states] *= self.transition

        symbol_order = np.argsort(packed.symbols, kind="stable")
        run_starts, _ = find_runs(packed.symbols[symbol_order])
        emission_counts = np.add.reduceat(
            posteriors.take(symbol_order, axis=0), run_starts, axis=0
        )
        counts[1 + n_states :][
            packed.symbols[symbol_order[run_starts]]
        ] = emission_counts
        return counts

    def _forward(
        self, packed: _PackedSequences, prior: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each step's slice, P(state | symbols so far) and the scale factor P(symbol | previous symbols).

        Dividing by the scale factor at every step prevents underflow on long sequences.
        """
        ones = np.ones(len(self.start), self.emission.dtype)
        for step in packed.steps():
            joint = self.emission.take(packed.symbols[step], axis=0)
            joint *= prior[: len(joint)]
            scale = joint @ ones
            joint /= scale[:, None]
            yield step, joint, scale
            prior = joint @ self.transition
