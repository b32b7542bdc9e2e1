"""Sparse multinomial logistic regression trained with follow-the-regularised-leader."""

from __future__ import annotations

import numpy as np


def softmax(scores: np.ndarray) -> np.ndarray:
    spread = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return spread / spread.sum(axis=-1, keepdims=True)


def train(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    classes: int,
    size: int,
    epochs: int = 3,
    rate: float = 0.5,
    l1: float = 0.02,
    l2: float = 0.5,
    seed: int = 1,
) -> np.ndarray:
    """Weights (``size`` x ``classes``) after ``epochs`` passes over sparse rows (positions, values).

    The elastic-net penalties ``l1`` and ``l2`` act on every weight; most weights stay exactly 0.
    """
    z, squares = np.zeros((size, classes)), np.zeros((size, classes))

    def weights(z: np.ndarray, squares: np.ndarray) -> np.ndarray:
        pull = np.maximum(np.abs(z) - l1, 0) * -np.sign(z)
        return pull / ((1 + np.sqrt(squares)) / rate + l2)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, values = rows[i]
            old, before = weights(z[at], squares[at]), squares[at]
            error = softmax(values @ old)
            error[labels[i]] -= 1
            gradient = np.outer(values, error)
            after = before + gradient**2
            z[at] += gradient - (np.sqrt(after) - np.sqrt(before)) / rate * old
            squares[at] = after
    return weights(z, squares)


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores that makes held-out labels most likely."""
    if not len(labels):
        return 1.0
    steps = np.geomspace(0.25, 20, 50)
    at = np.arange(len(labels))
    loss = [-np.log(np.maximum(softmax(scores / t)[at, labels], 1e-12)).mean() for t in steps]
    return float(steps[int(np.argmin(loss))])
