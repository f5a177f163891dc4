"""A linear-chain conditional random field with two tags: clean (0) and toxic (1).

A tag sequence's log weight is the sum of its toxic tokens' scores and a transition score for each
pair of adjacent tags. Sequences are concatenated into one array, with an always-clean gap before,
between and after them. See Lafferty, McCallum and Pereira, "Conditional random fields" (2001).
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable

import numpy as np

GAP = -np.inf
_MAX_SCORE = 50.0


def _forward_odds(emissions: np.ndarray, trans: np.ndarray) -> np.ndarray:
    """Return each token's odds of being toxic, given the preceding tokens.

    Each step is a linear map of the odds in projective form, so a chunk's steps compose into one
    2x2 matrix. This allows the recursion to be vectorized across all chunks of a long sequence.
    """
    size = len(emissions)
    chunk_size = math.isqrt(size) // 2 + 1
    steps = np.pad(emissions, (0, -size % chunk_size)).reshape(-1, chunk_size).T.copy()
    num_chunks = steps.shape[1]

    transfer = np.repeat(np.eye(2)[:, :, None], num_chunks, axis=2)
    for emission in steps:
        transfer[1] *= emission
        transfer = (trans.T @ transfer.reshape(2, -1)).reshape(2, 2, -1)
        transfer /= transfer[0].sum(axis=0)
    initial_odds = [1.0]
    for (a, b), (c, d) in transfer.transpose(2, 0, 1).tolist()[:-1]:
        initial_odds.append((c + d * initial_odds[-1]) / (a + b * initial_odds[-1]))

    odds = np.empty_like(steps)
    current = np.array(initial_odds)
    for step, emission in enumerate(steps):
        odds[step] = current
        current = current * emission
        current = (trans[0, 1] + trans[1, 1] * current) / (
            trans[0, 0] + trans[1, 0] * current
        )
    return odds.T.ravel()[:size]


class ForwardBackward:
    """The posterior over tag sequences, given per-token scores and 2x2 transition scores."""

    def __init__(self, scores: np.ndarray, transitions: np.ndarray) -> None:
        emissions = np.exp(np.minimum(scores, _MAX_SCORE))
        self._moves = np.exp(transitions)
        backward_odds = _forward_odds(emissions[::-1], self._moves.T)[::-1]
        self._forward = _forward_odds(emissions, self._moves) * emissions
        self._backward = backward_odds * emissions
        odds = self._forward * backward_odds
        self.marginals = odds / (1 + odds)

    def log_partition_steps(self) -> np.ndarray:
        """Return each token's contribution to the log partition function."""
        return np.log(self._moves[0, 0] + self._moves[1, 0] * self._forward)

    def both_toxic(self) -> np.ndarray:
        """Return the marginal probability that both tokens of each adjacent pair are toxic."""
        left = self._forward[:-1]
        right = self._backward[1:]
        trans = self._moves
        joint = trans[1, 1] * left * right
        return joint / (trans[0, 0] + trans[1, 0] * left + trans[0, 1] * right + joint)


def build_transition_matrix(cohesion: float) -> np.ndarray:
    """Build the transition matrix, with ``cohesion`` as the toxic-to-toxic score.

    With two tags and clean boundaries, all other transitions are absorbed into the bias.
    """
    return np.array([[0.0, 0.0], [0.0, cohesion]])


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimize a convex function with L-BFGS. ``objective`` returns its value and gradient."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(steps):
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction = direction - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
        else:
            direction /= max(1.0, np.linalg.norm(direction))
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            direction += delta_x * (
                alpha - delta_grad @ direction / (delta_x @ delta_grad)
            )

        for _ in range(30):
            new_value, new_gradient = objective(x + direction)
            if new_value <= value + 1e-4 * (gradient @ direction):
                break
            direction /= 2
        if not value - new_value > 1e-9 * max(1.0, abs(value)):
            break
        history.append((direction, new_gradient - gradient))
        x = x + direction
        value = new_value
        gradient = new_gradient
    return x


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    lengths: np.ndarray,
    weights: np.ndarray,
    ridge: float,
) -> tuple[np.ndarray, float, float]:
    """Fit the feature scores, bias and cohesion by maximizing L2-penalized conditional likelihood.

    ``features`` holds zero-based feature ids, with one row per feature type and one column per
    token. ``lengths`` and ``weights`` give each sequence's token count and sample weight.
    """
    num_features = int(features.max(initial=-1)) + 1
    positions = np.arange(len(tags)) + np.repeat(
        np.arange(1, len(lengths) + 1), lengths
    )
    labels, token_weights = np.zeros((2, len(tags) + len(lengths) + 1))
    labels[positions], token_weights[positions] = tags, np.repeat(weights, lengths)
    toxic_pairs = token_weights[:-1] @ (labels[:-1] * labels[1:])

    def objective(theta: np.ndarray) -> tuple[float, np.ndarray]:
        scores = np.full(len(labels), GAP)
        scores[positions] = np.minimum(
            theta[features].sum(axis=0) + theta[-2], _MAX_SCORE
        )
        posterior = ForwardBackward(scores, build_transition_matrix(theta[-1]))
        observed = (token_weights * labels)[positions] @ scores[positions] + theta[
            -1
        ] * toxic_pairs
        loss = token_weights @ posterior.log_partition_steps() - observed
        errors = (token_weights * (posterior.marginals - labels))[positions]
        feature_grad = sum(np.bincount(row, errors, num_features) for row in features)
        cohesion_grad = token_weights[:-1] @ posterior.both_toxic() - toxic_pairs
        gradient = np.append(feature_grad, [errors.sum(), cohesion_grad])
        return loss + ridge / 2 * theta @ theta, gradient + ridge * theta

    initial_theta = np.zeros(num_features + 2)
    initial_theta[-2] = math.log(
        (token_weights @ labels + 1) / (token_weights.sum() + 2)
    )
    theta = minimize(objective, initial_theta, steps=60)
    return theta[:-2], float(theta[-2]), float(theta[-1])
