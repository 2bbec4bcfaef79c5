"""Exact inference and gradient training for a linear-chain conditional random field (CRF) with binary tags.

With tags y in {0, 1}, any transition matrix reduces to a single `coupling` weight:

    log P(y) = sum(emission[t] * y[t]) + coupling * sum(y[t - 1] * y[t]) - log Z

Sequences are batched by concatenation, with the coupling term omitted at sequence boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

MAX_EMISSION = 40.0


class Marginals(NamedTuple):
    """Unary marginals P(y[t] = 1) and pairwise marginals P(y[t - 1] = y[t] = 1). `pair` is 0 at a sequence start."""

    single: np.ndarray
    pair: np.ndarray


class LabeledSequences(NamedTuple):
    """A batch of labelled sequences.

    `features` has one row of weight indices per feature template. `follows` is false at the start of each sequence.
    """

    features: np.ndarray
    follows: np.ndarray
    tags: np.ndarray


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve x[t] = (a[t] x[t - 1] + b[t]) / (c[t] x[t - 1] + 1) with x[-1] = 0 in O(log n) vectorized steps.

    Two consecutive steps compose into one of the same form, which halves the problem size.
    """
    if len(a) <= 1:
        return b
    a0, b0, c0 = a[:-1:2], b[:-1:2], c[:-1:2]
    a1, b1, c1 = a[1::2], b[1::2], c[1::2]
    scale = 1 / (c1 * b0 + 1)
    x = np.empty_like(a)
    x[0] = b[0]
    x[1::2] = _solve_recurrence(
        (a1 * a0 + b1 * c0) * scale, (a1 * b0 + b1) * scale, (c1 * a0 + c0) * scale
    )
    x[2::2] = (a[2::2] * x[1:-1:2] + b[2::2]) / (c[2::2] * x[1:-1:2] + 1)
    return x


def _compute_forward_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return each token's forward message: the factor by which all earlier tokens multiply its odds of tag 1."""
    prev_odds = np.roll(odds, 1)
    return _solve_recurrence(transitions * prev_odds, np.ones_like(odds), prev_odds)


def forward_backward(
    emissions: np.ndarray, has_prev: np.ndarray, coupling: float
) -> Marginals:
    odds = np.exp(np.clip(emissions, -MAX_EMISSION, MAX_EMISSION), dtype=np.float64)
    transitions = np.where(has_prev, np.exp(coupling, dtype=np.float64), 1.0)
    forward_odds = odds * _compute_forward_messages(odds, transitions)
    posterior_odds = (
        forward_odds
        * _compute_forward_messages(odds[::-1], np.roll(transitions[::-1], 1))[::-1]
    )
    unary = posterior_odds / (1 + posterior_odds)
    conditional_odds = transitions * np.roll(forward_odds, 1)
    return Marginals(
        unary, has_prev * unary * conditional_odds / (1 + conditional_odds)
    )


def fit(
    batches: Sequence[LabeledSequences],
    num_features: int,
    bias: float,
    steps: int,
    lr: float,
) -> tuple[np.ndarray, float]:
    """Fit the emission weights and the coupling with AdaGrad on the conditional likelihood, one batch per step."""
    weights = np.zeros(num_features + 1, np.float32)
    grad_sq_sum = np.full(num_features + 1, 0.1, np.float32)
    unique_features = [
        np.unique(batch.features, return_inverse=True) for batch in batches
    ]
    for step in range(steps):
        (features, has_prev, tags), (ids, inverse) = (
            batches[step % len(batches)],
            unique_features[step % len(batches)],
        )
        marginals = forward_backward(
            weights[features].sum(axis=0) + bias, has_prev, weights[num_features]
        )
        feature_grad = np.bincount(
            inverse.ravel(), np.tile(tags - marginals.single, len(features))
        )
        coupling_grad = (
            has_prev & tags & np.roll(tags, 1)
        ).sum() - marginals.pair.sum()
        active_indices = np.append(ids, num_features)
        gradient = np.append(feature_grad, coupling_grad)
        grad_sq_sum[active_indices] += gradient**2
        weights[active_indices] += lr * gradient / np.sqrt(grad_sq_sum[active_indices])
    return weights[:num_features], float(weights[num_features])
