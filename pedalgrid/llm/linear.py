"""Sparse logistic regression by follow-the-regularised-leader updates."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def train_ftrl(rows: Sequence[tuple[np.ndarray, np.ndarray]], labels: Sequence[int], features: int, epochs: int = 4,
               alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.05, seed: int = 0) -> np.ndarray:
    """Weights of a logistic model of ``labels``; each row is (feature numbers, values).

    A feature's weight stays zero until its gradients add up to more than ``l1``; its
    learning rate falls with the gradients it has seen.
    """
    z, n = np.zeros(features), np.zeros(features)

    def weights(i):
        at, seen = z[i], n[i]
        return np.where(np.abs(at) <= l1, 0.0, (np.sign(at) * l1 - at) / ((beta + np.sqrt(seen)) / alpha + l2))

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            i, x = rows[k]
            w = weights(i)
            g = (sigmoid(w @ x) - labels[k]) * x
            seen = n[i]
            z[i] += g - (np.sqrt(seen + g * g) - np.sqrt(seen)) / alpha * w
            n[i] = seen + g * g
    return weights(slice(None)).astype(np.float32)
