"""A discrete hidden Markov model, trained with Baum-Welch on Spark and scored with the forward algorithm."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm import ragged
from skyledger.llm.corpus import iter_batch_slices

SYMBOL_TYPE = np.dtype("<u2")

# Training splits each sequence into segments of at most this many symbols, so that a task can vectorize over thousands
# of them at once. Likelihoods are computed on the full sequences.
_SEGMENT_LENGTH = 128
_TRAINING_BATCH_BYTES = 512 << 10
# Minimum weight of the prior relative to the total count, so that no observed event ends up with zero probability.
_MIN_SMOOTHING = 1e-4


def _group_by_time_step(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return the sequence indices by descending length, and the symbols of the active sequences at each time step."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts = offsets[order]
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return order, (
        symbols[starts[:count] + step].astype(np.intp)
        for step, count in enumerate(n_active)
    )


@dataclass(frozen=True)
class HiddenMarkov:
    """An HMM with probabilities `start[state]`, `transitions[state, next state]` and `emissions[state, symbol]`."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def random(cls, frequencies: np.ndarray, n_states: int, seed: int) -> HiddenMarkov:
        """Initialize a model with strong self-transitions and randomly perturbed symbol frequencies as emissions."""
        emissions = frequencies * np.random.default_rng(seed).lognormal(
            sigma=1.5, size=(n_states, len(frequencies))
        )
        uniform = np.full(n_states, 1 / n_states)
        return cls(
            uniform,
            0.95 * np.eye(n_states) + 0.05 * uniform,
            emissions / emissions.sum(1, keepdims=True),
        )

    def _forward(
        self, steps: Iterable[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per step, each sequence's P(state | symbols so far) and scaling factor P(symbol | earlier symbols)."""
        predicted = self.start[:, None]
        for symbols in steps:
            belief = self.emissions.take(symbols, axis=1)
            belief *= predicted[:, : len(symbols)]
            scale = belief.sum(0)
            belief /= scale
            yield belief, scale
            predicted = self.transitions.T @ belief

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each sequence's log10 likelihood over all state paths. Per-step scaling prevents underflow."""
        order, steps = _group_by_time_step(symbols, offsets)
        totals = np.zeros(len(order))
        for _, scale in self._forward(steps):
            totals[: len(scale)] += np.log10(scale)
        return totals[np.argsort(order)]

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute expected start, transition and emission counts by forward-backward (E-step), one row per state."""
        n_states, n_symbols = self.emissions.shape
        counts = np.zeros((n_states, 1 + n_states + n_symbols))
        steps = list(_group_by_time_step(symbols, offsets)[1])
        if not steps:
            return counts
        beliefs, scales = zip(*self._forward(steps))
        weighted_beta = np.empty((n_states, 0), self.emissions.dtype)
        for step_symbols, belief, scale in zip(
            reversed(steps), reversed(beliefs), reversed(scales)
        ):
            n_continuing = weighted_beta.shape[1]
            counts[:, 1 : 1 + n_states] += self.transitions * (
                belief[:, :n_continuing] @ weighted_beta.T
            )
            beta = self.transitions @ weighted_beta
            belief[:, :n_continuing] *= beta
            weighted_beta = self.emissions.take(step_symbols, axis=1)
            weighted_beta /= scale
            weighted_beta[:, :n_continuing] *= beta
        counts[:, 0] = beliefs[0].sum(1)
        observations = np.concatenate(steps)
        for state, posterior in enumerate(np.concatenate(beliefs, axis=1)):
            counts[state, 1 + n_states :] = np.bincount(
                observations, posterior, n_symbols
            )
        return counts

    @classmethod
    def from_counts(cls, counts: np.ndarray, frequencies: np.ndarray) -> HiddenMarkov:
        """Estimate a model from counts (M-step), smoothed towards uniform transitions and overall frequencies."""

        def smooth(
            event_counts: np.ndarray, prior: np.ndarray, prior_weight: float
        ) -> np.ndarray:
            total = event_counts.sum(-1, keepdims=True)
            prior_weight = np.maximum(prior_weight, _MIN_SMOOTHING * total)
            return (event_counts + prior_weight * prior) / (total + prior_weight)

        n_states = len(counts)
        uniform = np.full(n_states, 1 / n_states)
        starts, transitions, emissions = np.split(counts, [1, 1 + n_states], axis=1)
        return cls(
            smooth(starts[:, 0], uniform, 1),
            smooth(transitions, uniform, 1),
            smooth(emissions, frequencies, 500),
        )

    def in_single_precision(self) -> HiddenMarkov:
        return HiddenMarkov(
            *(
                probs.astype(np.float32)
                for probs in (self.start, self.transitions, self.emissions)
            )
        )


def compute_expected_counts(sequences: DataFrame, model: HiddenMarkov) -> np.ndarray:
    """Compute the expected counts over the `symbols` column. Each task emits one partial matrix for Spark to sum."""
    n_states, n_symbols = model.emissions.shape
    state_cols = [f"state_{state}" for state in range(n_states)]
    shape = n_states, 1 + n_states + n_symbols
    broadcast_model = sequences.sparkSession.sparkContext.broadcast(
        model.in_single_precision()
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            for batch_slice in iter_batch_slices(
                batch["symbols"], limit=_TRAINING_BATCH_BYTES
            ):
                symbols, offsets = ragged.unpack(
                    batch["symbols"][batch_slice], SYMBOL_TYPE
                )
                n_segments = -(-np.diff(offsets) // _SEGMENT_LENGTH)
                starts = np.repeat(
                    offsets[:-1], n_segments
                ) + _SEGMENT_LENGTH * ragged.expand_spans(0, n_segments)
                counts += broadcast_model.value.expected_counts(
                    symbols, np.append(starts, len(symbols))
                )
        events = np.flatnonzero(counts.any(0))
        yield pa.record_batch(
            [events, *counts[:, events].copy()], ["event", *state_cols]
        )

    partial = sequences.mapInArrow(
        count_partition,
        ", ".join(["event bigint", *(f"{col} double" for col in state_cols)]),
    )
    events, *sums = partial.groupBy("event").sum(*state_cols).toArrow().columns
    broadcast_model.unpersist()
    counts = np.zeros(shape)
    counts[:, events.to_numpy()] = [column.to_numpy() for column in sums]
    return counts


def baum_welch(
    sequences: DataFrame, frequencies: np.ndarray, n_states: int, passes: int, seed: int
) -> HiddenMarkov:
    """Fit a model to the packed `symbols` column, scanning the input once per pass."""
    model = HiddenMarkov.random(frequencies, n_states, seed)
    for _ in range(passes):
        model = HiddenMarkov.from_counts(
            compute_expected_counts(sequences, model), frequencies
        )
    return model
