"""Scaled forward-backward algorithm for a hidden Markov model, vectorised across sequences.

Sequences are processed in parallel *lanes*: each time step is one operation on an array of shape
``(states, lanes)``. A long sequence is split across several lanes. Each of those is first reduced
to a transfer matrix, and chaining the matrices gives exact boundary conditions for every lane, so
splitting does not affect the results.

Each step uses the dtype of the given model; totals are always float64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tickloom.llm.batches import split_runs, lengths_to_offsets, positions_in_runs

LANE_LENGTH = 1024


class Hmm(NamedTuple):
    """HMM probabilities or expected counts.

    ``start`` is indexed by state, ``transition`` by ``[from, to]`` and ``emission`` by
    ``[state, symbol]``.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def flattened(self) -> np.ndarray:
        """Concatenate all parameters into a single vector."""
        return np.concatenate([param.ravel() for param in self])

    def refilled(self, values: np.ndarray) -> Hmm:
        """Build a model with the same shape as this one from a ``flattened`` vector."""
        parts = np.split(values, np.cumsum([self.start.size, self.transition.size]))
        return Hmm(*(part.reshape(param.shape) for part, param in zip(parts, self)))


def log10_likelihoods(
    model: Hmm, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the log10 likelihood of each of the concatenated, non-empty sequences in ``symbols``."""
    lanes = _Lanes(model, symbols, lengths)
    lane_log_likelihoods = np.zeros(len(lanes.sizes))
    for _, _, scale in _forward(model, symbols, lanes):
        lane_log_likelihoods[: len(scale)] += np.log10(scale)
    return np.bincount(lanes.sequences, lane_log_likelihoods)


def expected_counts(
    model: Hmm, symbols: np.ndarray, lengths: np.ndarray
) -> tuple[Hmm, float]:
    """Return the Baum-Welch expected counts and the total log10 likelihood of the sequences."""
    lanes = _Lanes(model, symbols, lengths)
    step_symbols, beliefs, scales = zip(*_forward(model, symbols, lanes))
    transition_weights = np.zeros(model.transition.shape)
    next_belief = beliefs[0][:, :0]
    # Backward pass: convert each filtered state distribution to a smoothed posterior in place.
    for belief in reversed(beliefs):
        continuing = belief[:, : next_belief.shape[1]]
        ending = belief[:, next_belief.shape[1] :]
        posterior_ratio = next_belief / (model.transition.T @ continuing)
        transition_weights += continuing @ posterior_ratio.T
        continuing *= model.transition @ posterior_ratio
        if ending.size:
            ending *= lanes.after[:, next_belief.shape[1] : belief.shape[1]]
            ending /= ending.sum(axis=0)
        next_belief = belief
    transition_weights += lanes.before @ (next_belief / lanes.prior).T

    observations = np.concatenate(step_symbols)
    emission_counts = np.zeros(model.emission.shape)
    for state, state_counts in enumerate(emission_counts):
        weights = np.concatenate([belief[state] for belief in beliefs]).astype(
            np.float64
        )
        np.add.at(state_counts, observations, weights)
    counts = Hmm(
        next_belief[:, lanes.opens].sum(axis=1),
        transition_weights * model.transition,
        emission_counts,
    )
    return counts, np.log10(np.concatenate(scales)).sum(dtype=np.float64)


class _Lanes:
    """Sequences split into lanes, sorted by descending length, with their boundary conditions.

    For each lane, ``sequences`` holds its sequence index and ``opens`` whether it starts that
    sequence. ``before`` is the filtered state distribution at the preceding symbol (zero for a
    sequence's first lane), ``prior`` is the predicted distribution of its first state, and
    ``after`` is the relative likelihood of the rest of the sequence given its last state.
    """

    def __init__(self, model: Hmm, symbols: np.ndarray, lengths: np.ndarray) -> None:
        sizes, lane_counts = split_runs(lengths, LANE_LENGTH)
        starts = lengths_to_offsets(sizes)[:-1]
        is_first_lane = positions_in_runs(lane_counts) == 0
        order = np.argsort(-sizes, kind="stable")
        chained = order[np.repeat(lane_counts > 1, lane_counts)[order]]
        transfer = dict(
            zip(
                chained,
                _transfer_matrices(model, symbols, starts[chained], sizes[chained]),
            )
        )

        prior = np.tile(model.start, (len(sizes), 1))
        alpha = np.zeros_like(prior)
        beta = np.ones_like(prior)
        continuation_lanes = np.flatnonzero(~is_first_lane)
        for lane in continuation_lanes:
            alpha[lane] = normalised(prior[lane - 1] @ transfer[lane - 1])
            prior[lane] = alpha[lane] @ model.transition
        for lane in continuation_lanes[::-1]:
            beta[lane - 1] = normalised(model.transition @ transfer[lane] @ beta[lane])

        self.firsts = starts[order]
        self.sizes = sizes[order]
        self.opens = is_first_lane[order]
        self.sequences = (np.cumsum(is_first_lane) - 1)[order]
        self.before = alpha[order].T
        self.prior = prior[order].T
        self.after = beta[order].T


def normalised(weights: np.ndarray) -> np.ndarray:
    """Return the weights scaled so that each row sums to one."""
    return weights / weights.sum(axis=-1, keepdims=True)


def _forward(
    model: Hmm, symbols: np.ndarray, lanes: _Lanes
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the symbols, filtered state distributions and symbol probabilities at each step."""
    prior = lanes.prior
    ones = np.ones_like(model.start)
    for step_symbols in _iter_step_symbols(symbols, lanes.firsts, lanes.sizes):
        belief = model.emission.take(step_symbols, axis=1)
        belief *= prior[:, : len(step_symbols)]
        scale = ones @ belief
        belief *= 1 / scale
        prior = model.transition.T @ belief
        yield step_symbols, belief, scale


def _transfer_matrices(
    model: Hmm, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute ``P(symbols, last state | first state)`` for each lane, up to a scale factor."""
    n_states = len(model.start)
    # Indexed by last state, first state and lane.
    active = np.repeat(
        np.eye(n_states, dtype=model.start.dtype)[:, :, None], len(sizes), axis=2
    )
    finished = np.empty_like(active)
    for step, step_symbols in enumerate(_iter_step_symbols(symbols, starts, sizes)):
        finished[:, :, len(step_symbols) : active.shape[2]] = active[
            :, :, len(step_symbols) :
        ]
        active = active[:, :, : len(step_symbols)]
        if step:
            active = (model.transition.T @ active.reshape(n_states, -1)).reshape(
                active.shape
            )
        scaled_emission = model.emission.take(step_symbols, axis=1)
        scaled_emission /= (scaled_emission * active[:, 0]).sum(axis=0)
        active *= scaled_emission[:, None]
    finished[:, :, : active.shape[2]] = active
    return finished.T


def _iter_step_symbols(
    symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the symbols of the active lanes at each step. ``sizes`` must be in descending order."""
    active_counts = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)))
    for step, n_active in enumerate(active_counts.tolist()):
        yield symbols[step:].take(starts[:n_active]).astype(np.intp)
