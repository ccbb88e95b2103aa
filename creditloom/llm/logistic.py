"""Regularised logistic regression on a bounded sample with a few dense features and many binary features."""

from typing import NamedTuple

import numpy as np

_SWEEPS = 40
# Between full sweeps, only the active set (features with non-zero weights) is updated.
_FULL_SWEEP_EVERY = 5
# Maximum change in a typical row's log odds per step, to keep Newton's method from overshooting.
_MAX_STEP_SIZE = 1.0


class Weights(NamedTuple):
    intercept: float
    dense: np.ndarray
    flags: np.ndarray


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic(
    dense: np.ndarray,
    packed_flags: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    precisions: np.ndarray | float = 0,
) -> Weights:
    """Minimise the mean log loss by coordinate descent (Friedman, Hastie and Tibshirani, 2010).

    `packed_flags` holds eight binary features per byte, as produced by `np.packbits`. Each standardised weight w
    adds an L2 term of `penalty` * w * w / 4, and binary features also add an L1 term of `penalty` * |w| / 2.
    Dense weights also have Gaussian priors with the given `precisions`, which matter only for small samples.
    """
    means = dense.mean(axis=0)
    scales = np.maximum(dense.std(axis=0), 1e-6)
    design_matrix = np.column_stack((np.ones(len(labels)), (dense - means) / scales))
    reg_strength = penalty * len(labels) / 2
    packed_columns = np.ascontiguousarray(packed_flags.T)
    l2_penalties = np.append(1e-9, np.full(len(means), reg_strength) + precisions)
    scaled_weights = np.zeros(len(l2_penalties))
    flag_weights = np.zeros(8 * len(packed_columns))
    log_odds = np.zeros(len(labels))

    for sweep in range(1, _SWEEPS):
        probs = _sigmoid(log_odds)
        hessian = (design_matrix.T * (probs * (1 - probs))) @ design_matrix + np.diag(
            l2_penalties
        )
        step = np.linalg.solve(
            hessian, design_matrix.T @ (labels - probs) - l2_penalties * scaled_weights
        )
        step /= max(np.abs(design_matrix @ step).mean() / _MAX_STEP_SIZE, 1)
        scaled_weights += step
        log_odds += design_matrix @ step

        for flag in (
            np.flatnonzero(flag_weights).tolist()
            if sweep % _FULL_SWEEP_EVERY
            else range(len(flag_weights))
        ):
            rows = np.flatnonzero(packed_columns[flag // 8] & (0x80 >> flag % 8))
            probs = _sigmoid(log_odds[rows])
            variance = len(rows) / len(labels) * (1 - len(rows) / len(labels))
            hessian = probs @ (1 - probs) + 1e-9
            partial_residual = (labels[rows] - probs).sum() + hessian * flag_weights[
                flag
            ]
            new_weight = (
                np.sign(partial_residual)
                * max(abs(partial_residual) - reg_strength * variance**0.5, 0)
                / (hessian + reg_strength * variance)
            )
            step = min(
                max(new_weight - flag_weights[flag], -_MAX_STEP_SIZE), _MAX_STEP_SIZE
            )
            flag_weights[flag] += step
            log_odds[rows] += step

    dense_weights = scaled_weights[1:] / scales
    return Weights(
        scaled_weights[0] - dense_weights @ means, dense_weights, flag_weights
    )
