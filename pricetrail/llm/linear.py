"""Logistic regression on a bounded sample, with support for soft labels."""

from __future__ import annotations

import numpy as np

_MAX_STEPS = 60
_ROWS_PER_BLOCK = 4096
_SMOOTHING = 1e-4


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray | None = None,
    *,
    ridge: float,
    lasso: float = 0.0,
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept with damped Newton steps, using `counts` as sample weights.

    The L1 penalty is smoothed near zero, so irrelevant weights shrink but do not reach exactly
    zero. Empty input returns all zeros. `features` may have any numeric or boolean dtype.
    """
    num_features = features.shape[1]
    counts = np.ones(len(targets)) if counts is None else counts
    l2_penalties = np.append(np.full(num_features, ridge), 0.01)
    l1_penalties = np.append(np.full(num_features, lasso), 0.0)

    def evaluate_objective(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        smoothed_abs = np.sqrt(weights**2 + _SMOOTHING)
        loss = l2_penalties @ weights**2 / 2 + l1_penalties @ smoothed_abs
        shrinkage = l2_penalties + l1_penalties / smoothed_abs
        gradient = shrinkage * weights
        hessian = np.diag(shrinkage)
        for start in range(0, len(targets), _ROWS_PER_BLOCK):
            rows = slice(start, start + _ROWS_PER_BLOCK)
            block_targets = targets[rows]
            block_counts = counts[rows]
            block = np.column_stack([features[rows], np.ones(len(block_targets))])
            log_odds = block @ weights
            probs = sigmoid(log_odds)
            loss += block_counts @ (
                np.logaddexp(0, log_odds) - block_targets * log_odds
            )
            gradient += (block_counts * (probs - block_targets)) @ block
            block *= np.sqrt(block_counts * probs * (1 - probs))[:, None]
            hessian += block.T @ block
        return loss, gradient, hessian

    weights = np.zeros(num_features + 1)
    loss, gradient, hessian = evaluate_objective(weights)
    step = np.linalg.solve(hessian, gradient)
    for _ in range(_MAX_STEPS):
        if gradient @ step < 1e-3:
            break
        trial = evaluate_objective(weights - step)
        if trial[0] > loss:
            step /= 2
            continue
        weights -= step
        loss, gradient, hessian = trial
        step = np.linalg.solve(hessian, gradient)
    return weights[:-1], float(weights[-1])
