"""Calibrated logistic regression over a bounded number of sparse, L2-normalized rows."""

from collections.abc import Sequence

import numpy as np

# A row's distinct feature indices and their values.
SparseRow = tuple[np.ndarray, np.ndarray]

_NUM_FOLDS = 3
_NUM_EPOCHS = 30
_INVERSE_REGULARIZATION = 100.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def compute_margins(
    rows: Sequence[SparseRow], weights: np.ndarray, bias: float
) -> np.ndarray:
    """Compute the log-odds of each row."""
    return (
        np.array([weights.take(indices) @ values for indices, values in rows], float)
        + bias
    )


def _fit(
    rows: Sequence[SparseRow], labels: np.ndarray, size: int
) -> tuple[np.ndarray, float]:
    """Fit L2-regularized weights and bias by dual coordinate ascent, which needs no step size."""
    weights = np.zeros(size, np.float32)
    bias = 0.0
    duals = np.zeros(len(rows))
    shuffle = np.random.default_rng(0).permutation
    for _ in range(_NUM_EPOCHS):
        for i in shuffle(len(rows)):
            indices, values = rows[i]
            active_weights = weights.take(indices)
            error = labels[i] - sigmoid(active_weights @ values + bias)
            step = float(_INVERSE_REGULARIZATION * error - duals[i]) / (
                1 + _INVERSE_REGULARIZATION / 2
            )
            weights.put(indices, active_weights + step * values)
            bias += step
            duals[i] += step
    return weights, bias


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to log-odds (Platt scaling, 1999)."""
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones_like(margins)])
    coefficients = np.zeros(2)
    # The Hessian of the loss is bounded by inputs.T @ inputs / 4, so no step can overshoot.
    scaled_pinv = 4 * np.linalg.pinv(inputs)
    for _ in range(2000):
        coefficients += scaled_pinv @ (targets - sigmoid(inputs @ coefficients))
    return float(coefficients[0]), float(coefficients[1])


def fit_calibrated(
    rows: Sequence[SparseRow], labels: np.ndarray, size: int
) -> tuple[np.ndarray, float]:
    """Average three cross-validation models and calibrate the result on out-of-fold margins.

    The rows must be sorted by label so that the folds are stratified.
    """
    folds = np.arange(len(rows)) % _NUM_FOLDS
    models, held_out_margins = [], np.zeros(len(rows))
    for fold in range(_NUM_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        models.append(
            _fit([rows[i] for i in train_indices], labels[train_indices], size)
        )
        held_out_margins[fold::_NUM_FOLDS] = compute_margins(
            rows[fold::_NUM_FOLDS], *models[-1]
        )
    slope, intercept = calibrate(held_out_margins, labels)
    weights, biases = zip(*models)
    return slope * np.mean(weights, axis=0), slope * float(np.mean(biases)) + intercept
