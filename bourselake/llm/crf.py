"""A binary linear-chain conditional random field (CRF) over a batch of concatenated sequences.

With two labels, each forward or backward message is a scalar: the log-odds of label 1. Each step of the
recursion is therefore one vectorized operation over all sequences that are long enough.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from bourselake.llm.text import counts_to_offsets, expand_group_indices


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF. `weights` score an item's features for label 1; `transitions[a, b]` scores label b after a."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute each item's marginal probability of label 1 given its sequence, using forward-backward."""
        forward, backward = self._messages(features @ self.weights, lengths)
        return _sigmoid(forward + backward)

    def loss(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of `labels` and its gradient (weights first, then transitions)."""
        scores = features @ self.weights
        transitions = self.transitions
        forward, backward = self._messages(scores, lengths)
        next_idx = np.flatnonzero(expand_group_indices(lengths)[1])
        last_idx = counts_to_offsets(lengths[lengths > 0])[1:] - 1
        left = forward[next_idx - 1]
        right = scores[next_idx] + backward[next_idx]
        log_partition = (
            np.logaddexp(transitions[0, 0], left + transitions[1, 0]).sum()
            + np.logaddexp(0, forward[last_idx]).sum()
        )

        pair_scores = transitions.reshape(4, 1) + np.stack(
            [np.zeros(len(next_idx)), right, left, left + right]
        )
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        expected_counts = (pair_scores / pair_scores.sum(axis=0)).sum(axis=1)
        observed_counts = np.bincount(
            2 * labels[next_idx - 1] + labels[next_idx], minlength=4
        )
        gradient = np.concatenate(
            [
                (_sigmoid(forward + backward) - labels) @ features,
                expected_counts - observed_counts,
            ]
        )
        return (
            log_partition - scores @ labels - transitions.ravel() @ observed_counts,
            gradient,
        )

    def _messages(
        self, scores: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        _, positions = expand_group_indices(lengths)
        indices_by_step = np.split(
            np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))
        )[1:-1]
        forward = scores.astype(float)
        backward = np.zeros(len(scores))
        for indices in indices_by_step:
            forward[indices] += _propagate_log_odds(
                forward[indices - 1], self.transitions
            )
        for indices in reversed(indices_by_step):
            backward[indices - 1] = _propagate_log_odds(
                scores[indices] + backward[indices], self.transitions.T
            )
        return forward, backward


def fit_crf(
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    prior: LinearChainCRF,
    penalty: float,
) -> LinearChainCRF:
    """Fit the maximum a posteriori (MAP) model under a Gaussian prior with mean `prior` and precision `penalty`."""
    prior_mean = np.concatenate([prior.weights, prior.transitions.ravel()])

    def build_model(parameters: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(parameters[:-4], parameters[-4:].reshape(2, 2))

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        (loss, gradient), deviation = (
            build_model(parameters).loss(features, lengths, labels),
            parameters - prior_mean,
        )
        return (
            loss + penalty * deviation @ deviation / 2,
            gradient + penalty * deviation,
        )

    return build_model(_minimise_lbfgs(objective, prior_mean))


def _propagate_log_odds(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    return np.logaddexp(transitions[0, 1], log_odds + transitions[1, 1]) - np.logaddexp(
        transitions[0, 0], log_odds + transitions[1, 0]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search."""
    (value, gradient), history = objective(point), deque(maxlen=20)
    for _ in range(150):
        if np.linalg.norm(gradient) < 1e-6:
            break
        step = -_lbfgs_direction(gradient, history)
        while (trial := objective(point + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        history.append((step, trial[1] - gradient))
        point, improvement, (value, gradient) = point + step, value - trial[0], trial
        if improvement <= 1e-5 * abs(value):
            break
    return point


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_delta @ direction / (step @ grad_delta))
    return direction
