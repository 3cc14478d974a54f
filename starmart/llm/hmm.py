"""Hidden Markov models over symbol sequences, computed for many sequences at a time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SEGMENT = 192  # symbols that are counted at a time in training
_CONTEXT = 24  # symbols before and after them from which their states are told, too


@dataclass
class Model:
    start: np.ndarray  # chance of each state at the first symbol
    moves: np.ndarray  # state to next state
    emits: np.ndarray  # symbol to state: chance of the symbol in the state


@dataclass
class Counts:
    """Expected counts of a Baum-Welch pass; those of parts of the data add up."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    def __add__(self, other: "Counts") -> "Counts":
        return Counts(self.start + other.start, self.moves + other.moves, self.emits + other.emits)


def fitted(counts: Counts, usual: np.ndarray, weight: float = 100.0) -> Model:
    """The model of expected counts; each state's symbols are smoothed by ``weight`` occurrences shared out as ``usual``."""
    emits = counts.emits + weight * usual[:, None]
    start, moves = counts.start + 1e-3, counts.moves + 1e-3
    return Model(start / start.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))


def first_model(usual: np.ndarray, states: int, seed: int = 11) -> Model:
    """A model whose states differ by chance, from which training starts."""
    random = np.random.default_rng(seed)
    emits = usual[:, None] * random.gamma(1.0, size=(len(usual), states))
    moves = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    return Model(np.full(states, 1 / states), moves, emits / emits.sum(0))


def expected_counts(model: Model, symbols: np.ndarray, lengths: np.ndarray) -> Counts:
    """One forward-backward pass over sequences that lie one after the other in ``symbols``.

    Long sequences are cut into segments, so that many symbols are computed at
    a time.  Each begins and ends some symbols beyond what it counts, by when
    the states no longer depend on where it was cut; so every symbol and every
    move is counted once, those across the cuts included.
    """
    states = len(model.start)
    begins = np.cumsum(lengths) - lengths
    pieces = -(-lengths // _SEGMENT)
    inner = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    whole = np.repeat(lengths, pieces)
    lead = np.where(inner > 0, _CONTEXT, 0)
    upto = lead + np.minimum(_SEGMENT, whole - inner * _SEGMENT)
    at = np.repeat(begins, pieces) + inner * _SEGMENT - lead
    sizes = np.minimum(upto + _CONTEXT, np.repeat(begins + lengths, pieces) - at)
    order = np.argsort(-sizes, kind="stable")
    at, sizes, lead, upto = at[order], sizes[order], lead[order], upto[order]
    steps = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(1, steps + 1), side="right")
    start = np.where(lead[:, None] > 0, 1 / states, model.start)
    forward, scales, emitted = [], [], []
    for t, m in enumerate(active.tolist()):
        emit = model.emits[symbols[at[:m] + t]]
        now = emit * (start if t == 0 else forward[-1][:m] @ model.moves)
        scale = now.sum(1, keepdims=True)
        now /= scale
        forward.append(now)
        scales.append(scale)
        emitted.append(emit)
    total = Counts(np.zeros(states), np.zeros((states, states)), np.zeros_like(model.emits))
    backward, counted = np.ones((0, states)), np.zeros(0, bool)
    chances, seen = [], []
    for t in range(steps - 1, -1, -1):
        m, ahead = active[t], len(backward)
        if ahead:
            later = emitted[t + 1] * backward / scales[t + 1]
            total.moves += model.moves * (forward[t][:ahead].T @ (later * counted[:, None]))
            backward = later @ model.moves.T
        backward = np.concatenate([backward, np.ones((m - ahead, states))])
        counted = (lead[:m] <= t) & (t < upto[:m])
        both = (forward[t] * backward)[counted]
        chances.append(both)
        seen.append(symbols[at[:m][counted] + t])
        if t == 0:
            total.start += both.sum(0)  # only what begins a sequence is counted from the first symbol on
    if steps:
        chance, where = np.concatenate(chances), np.concatenate(seen)
        for k in range(states):
            total.emits[:, k] = np.bincount(where, chance[:, k], len(model.emits))
    return total


def log10_likelihoods(model: Model, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The exact log10 probability of each whole sequence, by the scaled forward recursion."""
    order = np.argsort(-lengths, kind="stable")
    begins, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    out = np.zeros(len(lengths))
    now, gathered = None, np.ones(len(lengths))
    active = np.searchsorted(-sizes, -np.arange(1, (sizes[0] if len(sizes) else 0) + 1), side="right")
    for t, m in enumerate(active.tolist()):
        now = model.emits[symbols[begins[:m] + t]] * (model.start if t == 0 else now[:m] @ model.moves)
        scale = now.sum(1)
        now /= scale[:, None]
        gathered[:m] *= scale
        if t % 16 == 15:  # before the product of the scales leaves the range of a double
            out += np.log10(gathered)
            gathered[:] = 1
    out += np.log10(gathered)
    result = np.empty(len(lengths))
    result[order] = out
    return result
