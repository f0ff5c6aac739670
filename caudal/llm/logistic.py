"""Logistic regression on a sparse matrix of bounded size, fitted with L-BFGS."""

from collections import deque
from typing import NamedTuple

import numpy as np

from caudal.llm.training import sigmoid

MAX_STEPS = 200
REMEMBERED_STEPS = 10
TOLERANCE = 1e-6


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``A @ vector``."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Return the transposed matrix-vector product ``A.T @ vector``."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def beside(self, dense: np.ndarray) -> "SparseMatrix":
        """Return this matrix with the columns of ``dense`` appended."""
        rows, columns = np.indices(dense.shape).reshape(2, -1)
        entries = zip(self[:3], (rows, self.shape[1] + columns, dense.ravel()))
        return SparseMatrix(
            *map(np.concatenate, entries),
            (self.shape[0], self.shape[1] + dense.shape[1])
        )


def fit_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior_stds: np.ndarray,
) -> np.ndarray:
    """Return the MAP coefficients for weighted samples, under Gaussian priors with the given standard deviations."""

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.times(params * prior_stds)
        loss = (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + params @ params / 2
        )
        return (
            loss,
            prior_stds
            * features.transposed_times(sample_weights * (sigmoid(logits) - labels))
            + params,
        )

    params, history = np.zeros(len(prior_stds)), deque(maxlen=REMEMBERED_STEPS)
    loss, grad = loss_and_grad(params)
    for _ in range(MAX_STEPS):
        step = -_lbfgs_direction(grad, history)
        if -(step @ grad) <= TOLERANCE * max(loss, 1):
            break
        new_loss, new_grad = loss_and_grad(params + step)
        while new_loss > loss + 1e-4 * (step @ grad):
            step /= 2
            new_loss, new_grad = loss_and_grad(params + step)
        history.append((step, new_grad - grad))
        params, loss, grad = params + step, new_loss, new_grad
    return params * prior_stds


def _lbfgs_direction(grad: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not history:
        return grad / max(np.linalg.norm(grad), 1)
    direction, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    last_step, last_grad_diff = history[-1]
    direction *= last_step @ last_grad_diff / (last_grad_diff @ last_grad_diff)
    for step, grad_diff in history:
        direction += step * (alphas.pop() - grad_diff @ direction / (step @ grad_diff))
    return direction
