"""A linear-chain conditional random field that labels each line of a text bad (0) or good (1).

The emission score for the good label uses the features of the current, previous and next lines, and
each pair of consecutive labels adds a transition score. The first and last lines use their own
features for the missing neighbour (edge padding), so short and long texts are scored consistently.
Sequences are stored as a ragged array and processed together, one position at a time.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class LineCrf(NamedTuple):
    """CRF parameters. ``weights`` has one column each for the current, previous and next line."""

    weights: np.ndarray
    transitions: np.ndarray

    def evidence(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each line's emission score for the good label, excluding transition scores."""
        return np.take_along_axis(
            features @ self.weights, _context_indices(offsets), 0
        ).sum(axis=1)

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each line is good, given its whole text."""
        _, forward, backward = self.sweep(self.evidence(features, offsets), offsets)
        return _softmax(forward + backward)[:, 1]

    def sweep(
        self, emissions: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run the forward-backward algorithm in log space.

        Returns the potentials, forward scores and backward scores, indexed by line and label.
        """
        potentials = np.stack([np.zeros_like(emissions), emissions], axis=1)
        forward = potentials.copy()
        backward = np.zeros_like(potentials)
        starts = offsets[:-1]
        ends = offsets[1:]
        transitions = self.transitions
        for step in range(1, np.diff(offsets).max(initial=0)):
            is_active = ends - starts > step
            starts, ends = starts[is_active], ends[is_active]
            prev_scores = forward[starts + step - 1]
            incoming = (
                prev_scores[:, :1] + transitions[0],
                prev_scores[:, 1:] + transitions[1],
            )
            forward[starts + step] += np.logaddexp(*incoming)
            next_scores = backward[ends - step] + potentials[ends - step]
            outgoing = (
                next_scores[:, :1] + transitions[:, 0],
                next_scores[:, 1:] + transitions[:, 1],
            )
            backward[ends - step - 1] = np.logaddexp(*outgoing)
        return potentials, forward, backward


def _non_initial_line_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the indices of all lines except the first of each text."""
    return np.delete(np.arange(offsets[-1]), offsets[:-1])


def _context_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the (current, previous, next) indices for each line, clamped to its text."""
    indices = np.arange(offsets[-1])[:, None] + [0, -1, 1]
    indices[offsets[:-1], 1] += 1
    indices[offsets[1:] - 1, 2] -= 1
    return indices


def _softmax(log_scores: np.ndarray) -> np.ndarray:
    scores = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _unpack(parameters: np.ndarray) -> LineCrf:
    return LineCrf(parameters[:-4].reshape(-1, 3), parameters[-4:].reshape(2, 2))


def negative_log_likelihood(
    parameters: np.ndarray,
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the loss on the labelled sequences and its gradient.

    ``parameters`` holds the flattened weights and transitions.
    """
    model = _unpack(parameters)
    non_initial = _non_initial_line_indices(offsets)
    emissions = model.evidence(features, offsets)
    potentials, forward, backward = model.sweep(emissions, offsets)
    observed_counts = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    )
    log_partition = np.logaddexp(*forward[offsets[1:] - 1].T).sum()
    loss = (
        log_partition - emissions @ labels - model.transitions.ravel() @ observed_counts
    )

    errors = _softmax(forward + backward)[:, 1] - labels
    context = _context_indices(offsets).T
    error_sums = np.stack(
        [np.bincount(idx, errors, len(errors)) for idx in context], axis=1
    )
    next_scores = potentials[non_initial] + backward[non_initial]
    pairwise_scores = (
        forward[non_initial - 1, :, None] + model.transitions + next_scores[:, None]
    )
    expected_counts = _softmax(pairwise_scores.reshape(-1, 4)).sum(axis=0)
    return loss, np.concatenate(
        [(features.T @ error_sums).ravel(), expected_counts - observed_counts]
    )


def fit_crf(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, penalty: float = 0.1
) -> LineCrf:
    """Fit by maximum likelihood with an L2 ``penalty``. With no data, every marginal is 0.5."""
    features = features.astype(np.float64)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(parameters, features, offsets, labels)
        return (
            loss + penalty / 2 * parameters @ parameters,
            gradient + penalty * parameters,
        )

    return _unpack(_minimize(objective, np.zeros(3 * features.shape[1] + 4)))


def _minimize(objective: Callable, x: np.ndarray, max_iter: int = 150) -> np.ndarray:
    """Minimize a smooth, strictly convex objective using L-BFGS with backtracking line search."""
    loss, gradient = objective(x)
    history = deque(maxlen=30)
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-2:
            break
        direction, alphas = -gradient, []
        for s, y in reversed(history):
            alphas.append(s @ direction / (s @ y))
            direction = direction - alphas[-1] * y
        s, y = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction = direction * (s @ y) / (y @ y)
        for (s, y), alpha in zip(history, reversed(alphas)):
            direction = direction + (alpha - y @ direction / (s @ y)) * s
        while (trial := objective(x + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        if trial[0] >= loss:
            break
        history.append((direction, trial[1] - gradient))
        x, (loss, gradient) = x + direction, trial
    return x
