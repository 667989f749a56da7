"""A factorisation machine for two classes, in NumPy.

The score of a row x is w0 + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j. The
pair term is computed in time linear in the row's features, as half the
difference between the square of the sum and the sum of the squares of
v_i x_i.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Row = tuple[np.ndarray, np.ndarray]  # feature numbers and their values


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray  # (features,)
    factors: np.ndarray  # (features, rank)

    def probability(self, places: np.ndarray, values: np.ndarray) -> float:
        """The probability of class 1 for one row, from its non-zero features."""
        scaled = self.factors[places] * values[:, None]
        pairs = 0.5 * float((scaled.sum(axis=0) ** 2 - (scaled ** 2).sum(axis=0)).sum())
        score = self.bias + float(self.weights[places] @ values) + pairs
        return float(1 / (1 + np.exp(-np.clip(score, -30, 30))))


def fit(rows: list[Row], labels: np.ndarray, features: int, rank: int = 8, steps: int = 800, batch: int = 256,
        rate: float = 0.02, decay: float = 1e-5, seed: int = 7) -> FactorisationMachine:
    """Fit by logistic loss with Adam steps on small batches.

    The rows are gone through as often as ``steps`` takes. Without rows, or with rows of one class only, the model gives everything the
    share of ones (one half without rows).
    """
    labels = np.asarray(labels, np.float32)
    share = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3)) if len(labels) else 0.5
    rng = np.random.default_rng(seed)
    theta = np.zeros((features + 1, rank + 1), np.float32)  # column 0: weights; last row: bias
    theta[-1, 0] = np.log(share / (1 - share))
    if len(set(labels.tolist())) < 2:
        return FactorisationMachine(float(theta[-1, 0]), theta[:-1, 0], theta[:-1, 1:])
    theta[:-1, 1:] = rng.normal(0, 0.05, (features, rank))
    mean, square, step = np.zeros_like(theta), np.zeros_like(theta), 0
    epochs = -(-steps // -(-len(rows) // batch))
    for epoch in range(epochs):
        order = rng.permutation(len(rows))
        for start in range(0, len(order), batch):
            some = order[start:start + batch]
            x = np.zeros((len(some), features), np.float32)
            for i, k in enumerate(some):
                x[i, rows[k][0]] = rows[k][1]
            used = np.flatnonzero(x.any(axis=0))
            x = x[:, used]
            w, v = theta[used, 0], theta[used, 1:]
            sums, squares = x @ v, x ** 2
            score = theta[-1, 0] + x @ w + 0.5 * (sums ** 2 - squares @ v ** 2).sum(axis=1)
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[some]) / len(some)
            slope = np.empty((len(used) + 1, rank + 1), np.float32)
            slope[:-1, 0] = x.T @ error
            slope[:-1, 1:] = x.T @ (error[:, None] * sums) - v * (squares.T @ error)[:, None]
            slope[-1] = 0
            slope[-1, 0] = error.sum()
            at = np.append(used, features)
            slope += decay * theta[at]
            step += 1
            mean[at] = 0.9 * mean[at] + 0.1 * slope
            square[at] = 0.99 * square[at] + 0.01 * slope ** 2
            theta[at] -= (rate * (1 - epoch / epochs)
                          * (mean[at] / (1 - 0.9 ** step)) / (np.sqrt(square[at] / (1 - 0.99 ** step)) + 1e-6))
    return FactorisationMachine(float(theta[-1, 0]), theta[:-1, 0].copy(), theta[:-1, 1:].copy())
