"""A binary linear-chain conditional random field (CRF), vectorized over a batch of sequences.

The score of a label sequence adds ``coupling`` for each pair of equal adjacent labels and, for each
positive element, a linear function of the features of the current, previous and next elements.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from txwatch.llm.ragged import Ragged


@dataclass(frozen=True)
class ChainField:
    """A CRF model. ``weights`` has one row per feature and columns for the current, previous and next element."""

    weights: np.ndarray
    coupling: float

    @classmethod
    def fit(
        cls, sequences: Ragged, labels: np.ndarray, penalty: float = 1.0
    ) -> "ChainField":
        """Fit by maximum likelihood with L2 regularization. ``sequences`` has one feature row per element."""

        def unpack(params: np.ndarray) -> "ChainField":
            return cls(params[:-1].reshape(-1, 3), params[-1])

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = unpack(params).loss(sequences, labels)
            return loss + penalty * params @ params / 2, gradient + penalty * params

        return unpack(_minimise(objective, np.zeros(3 * sequences.values.shape[1] + 1)))

    def marginals(self, sequences: Ragged) -> np.ndarray:
        """Compute each element's probability of a positive label using the forward-backward algorithm."""
        return _sigmoid(sum(self._log_odds(sequences)))

    def loss(self, sequences: Ragged, labels: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of ``labels`` and its gradient (weights first, then coupling)."""
        unary, forward, backward = self._log_odds(sequences)
        right_idx = np.flatnonzero(sequences.places)
        left = (unary + forward)[right_idx - 1]
        right = (unary + backward)[right_idx]
        last_idx = sequences.offsets[1:][sequences.lengths > 0] - 1
        log_partition = (
            np.logaddexp(left, self.coupling).sum()
            + np.logaddexp((unary + forward)[last_idx], 0).sum()
        )
        n_equal = np.count_nonzero(labels[right_idx - 1] == labels[right_idx])
        expected_equal = _sigmoid(
            self.coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
        ).sum()

        errors = np.zeros((len(unary), 3))
        errors[:, 0] = _sigmoid(unary + forward + backward) - labels
        errors[right_idx - 1, 1], errors[right_idx, 2] = (
            errors[right_idx, 0],
            errors[right_idx - 1, 0],
        )
        gradient = np.append(sequences.values.T @ errors, expected_equal - n_equal)
        return log_partition - unary @ labels - self.coupling * n_equal, gradient

    def _log_odds(self, sequences: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each element's unary score, forward message and backward message as log-odds."""
        unary, prev_scores, next_scores = (sequences.values @ self.weights).T
        right_idx = np.flatnonzero(sequences.places)
        unary[right_idx] += prev_scores[right_idx - 1]
        unary[right_idx - 1] += next_scores[right_idx]
        forward = self._sweep(unary, sequences.offsets[:-1], sequences.lengths, 1)
        return (
            unary,
            forward,
            self._sweep(unary, sequences.offsets[1:] - 1, sequences.lengths, -1),
        )

    def _sweep(
        self, unary: np.ndarray, starts: np.ndarray, lengths: np.ndarray, direction: int
    ) -> np.ndarray:
        """Run message passing on all sequences at once, sorted longest first so the active ones form a prefix."""
        messages = np.zeros(len(unary))
        positions = starts[np.argsort(-lengths)]
        for n_active in len(lengths) - np.cumsum(np.bincount(lengths))[1:-1]:
            logits = unary[positions[:n_active]] + messages[positions[:n_active]]
            positions = positions[:n_active] + direction
            messages[positions] = np.logaddexp(
                logits + self.coupling, 0
            ) - np.logaddexp(logits, self.coupling)
        return messages


def to_singleton_chains(features: np.ndarray) -> Ragged:
    """Wrap each feature row in a sequence of length one, which reduces the CRF to logistic regression."""
    return Ragged(features, np.arange(len(features) + 1))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _minimise(
    objective: Callable,
    params: np.ndarray,
    max_iter: int = 200,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strictly convex objective that returns (value, gradient)."""
    value, gradient = objective(params)
    history = deque(maxlen=20)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= 1 + np.linalg.norm(gradient)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step

        while (trial := objective(params + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction /= 2
        history.append((direction, trial[1] - gradient))
        params, improvement, (value, gradient) = (
            params + direction,
            value - trial[0],
            trial,
        )
        if improvement <= tolerance * max(value, 1):
            break
    return params
