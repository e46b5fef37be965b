"""Numerical utilities and optimizers shared by the lightweight models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class Adam:
    """Adam optimizer that updates parameter arrays in place (Kingma and Ba, 2015)."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._parameters = parameters
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        state = zip(
            self._parameters, gradients, self._means, self._squares, strict=True
        )
        for param, gradient, exp_avg, exp_avg_sq in state:
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient * gradient - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)


class SparseAdam:
    """Adam optimizer for large tables. Each step updates only the given rows, which must be unique."""

    def __init__(self, table: np.ndarray):
        self._table = table
        self._means = np.zeros_like(table)
        self._squares = np.zeros_like(table)
        self._steps = 0

    def step(
        self, rows: np.ndarray, gradient: np.ndarray, learning_rate: float
    ) -> None:
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        exp_avg = self._means.take(rows, axis=0)
        exp_avg_sq = self._squares.take(rows, axis=0)
        exp_avg += 0.1 * (gradient - exp_avg)
        exp_avg_sq += 0.001 * (gradient * gradient - exp_avg_sq)
        values = self._table.take(rows, axis=0) - step_size * exp_avg / (
            np.sqrt(exp_avg_sq) + 1e-8
        )
        # Writing each row as a single void-dtype item is several times faster than 2-D indexing.
        row_dtype = np.dtype((np.void, self._table.strides[0]))
        for table, updated in (
            (self._means, exp_avg),
            (self._squares, exp_avg_sq),
            (self._table, values),
        ):
            table.view(row_dtype).put(
                rows, updated.astype(table.dtype, copy=False).view(row_dtype)
            )
