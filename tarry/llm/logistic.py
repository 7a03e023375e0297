"""Logistic regression for a bounded sample with a few dense features."""

import numpy as np

from tarry.llm.arrays import sigmoid

_MAX_ITERATIONS = 100


def fit_logistic(
    design_matrix: np.ndarray,
    labels: np.ndarray,
    prior_mean: np.ndarray,
    prior_precision: float,
) -> np.ndarray:
    """Fit maximum a posteriori (MAP) weights under a Gaussian prior, using the damped Newton method.

    Returns ``prior_mean`` for empty input. The weights stay finite even if only one class is present.
    """

    def loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return np.sum(
            np.logaddexp(0, logits) - labels * logits
        ) + prior_precision / 2 * np.sum((weights - prior_mean) ** 2)

    weights = prior_mean.astype(float)
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(design_matrix @ weights)
        gradient = design_matrix.T @ (probs - labels) + prior_precision * (
            weights - prior_mean
        )
        hessian = design_matrix.T @ (
            design_matrix * (probs * (1 - probs))[:, None]
        ) + prior_precision * np.eye(len(prior_mean))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-9:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights
