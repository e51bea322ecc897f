"""L1-regularised logistic regression on binary features."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from halfstar.llm.trees import prior_margin, sigmoid


def fit_lasso(
    feature_rows: Sequence[np.ndarray],
    labels: np.ndarray,
    penalty: float,
    tolerance: float = 1e-3,
) -> tuple[float, np.ndarray]:
    """Fit the model and return the intercept and one weight per feature.

    `feature_rows` lists, for each feature, the indices of the rows where it is set.

    The objective is the summed log loss plus `penalty` times the L1 norm of the weights, so most
    weights end up exactly zero. Coordinate descent (Friedman, Hastie and Tibshirani, 2010) runs
    until the relative improvement from one sweep falls below `tolerance`.
    """
    base_margin = prior_margin(labels)
    if len(np.unique(labels)) < 2:
        return base_margin, np.zeros(len(feature_rows))
    columns = [
        (np.arange(len(labels)), 0.0),
        *((rows, penalty) for rows in feature_rows),
    ]
    n_positive = [labels[rows].sum() for rows, _ in columns]
    weights = np.zeros(len(columns))
    margins = np.full(len(labels), base_margin)
    objective = math.inf
    while True:
        for index, (rows, column_penalty) in enumerate(columns):
            probs = sigmoid(margins[rows])
            hessian = probs @ (1 - probs) + 1e-9
            partial_residual = (
                weights[index] * hessian + n_positive[index] - probs.sum()
            )
            target = (
                math.copysign(
                    max(abs(partial_residual) - column_penalty, 0), partial_residual
                )
                / hessian
            )
            # Clip the Newton step: on this loss it can overshoot only if its magnitude exceeds 1.
            step = min(1.0, max(-1.0, target - weights[index]))
            if step:
                weights[index] += step
                margins[rows] += step
        loss = (np.logaddexp(0, margins) - labels * margins).sum()
        prev_objective = objective
        objective = loss + penalty * np.abs(weights[1:]).sum()
        if prev_objective - objective < tolerance * objective:
            return float(base_margin + weights[0]), weights[1:]
