"""Linear SVM (hinge loss) for sparse features, with Platt scaling to calibrate margins as probabilities.

The solver follows Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

MAX_EPOCHS = 200
NEWTON_STEPS = 50


class SparseRow(NamedTuple):
    columns: np.ndarray
    values: np.ndarray


def sigmoid(logit: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(logit / 2)


def dual_coordinate_descent(
    rows: Sequence[SparseRow],
    labels: np.ndarray,
    num_features: int,
    cost: float = 1.0,
    tolerance: float = 0.05,
    seed: int = 0,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias on 0/1 labels, minimising half their squared L2 norm plus ``cost`` times total hinge loss.

    Each step solves the dual exactly for one row's multiplier. Between full passes, only the active set (rows with a
    non-zero multiplier) is revisited. Converges when a full pass finds no projected gradient exceeding ``tolerance``.
    """
    weights = np.zeros(num_features)
    bias = 0.0
    alphas = np.zeros(len(rows))
    hessian_diag = [float(row.values @ row.values) + 1 for row in rows]
    rng, full_pass = np.random.default_rng(seed), True
    for _ in range(MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(rows) if full_pass else np.flatnonzero(alphas)):
            (columns, values), sign = rows[i], 1 if labels[i] else -1
            gradient = sign * (weights[columns] @ values + bias) - 1
            step = (
                min(max(alphas[i] - gradient / hessian_diag[i], 0.0), cost) - alphas[i]
            )
            if step:
                alphas[i] += step
                weights[columns] += step * sign * values
                bias += step * sign
                max_violation = max(max_violation, abs(gradient))
        if full_pass and max_violation <= tolerance:
            break
        full_pass = max_violation <= tolerance
    return weights, float(bias)


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map out-of-sample margins to log odds.

    A unit-variance Gaussian prior centred on slope 2 and intercept 0 keeps the fit finite on small or perfectly
    separable samples.
    """
    design = np.column_stack([margins, np.ones(len(margins))])
    prior_mean = np.array([2.0, 0.0])
    coefs = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(design @ coefs)
        hessian = design.T * (probs * (1 - probs)) @ design + np.eye(2)
        coefs -= np.linalg.solve(
            hessian, design.T @ (probs - labels) + coefs - prior_mean
        )
    return float(coefs[0]), float(coefs[1])
