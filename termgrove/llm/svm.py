"""A linear support vector machine over sparse rows, small enough to train within a single task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from termgrove.llm.network import sigmoid

# The unique indices of a row's non-zero features, and their values.
SparseRow = tuple[np.ndarray, np.ndarray]

_TOLERANCE, _MAX_EPOCHS = 0.05, 50
_MIN_SLOPE, _MAX_SLOPE = 0.5, 20.0


def fit_svm(
    rows: Sequence[SparseRow], labels: Sequence[int], num_features: int, cost: float
) -> np.ndarray:
    """Return the weights that minimise half their squared L2 norm plus ``cost`` times the total squared hinge loss.

    Uses dual coordinate descent (Hsieh et al., ICML 2008) in a fixed pseudo-random order. No intercept is fitted.
    """
    weights = np.zeros(num_features)
    duals = [0.0] * len(rows)
    ridge = 0.5 / cost
    hessian_diag = [float(values @ values) + ridge for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(rows)).tolist():
            indices, values = rows[i]
            active_weights = weights.take(indices)
            gradient = labels[i] * float(active_weights @ values) - 1 + ridge * duals[i]
            step = max(-gradient / hessian_diag[i], -duals[i])
            if step:
                duals[i] += step
                weights[indices] = active_weights + step * labels[i] * values
                max_violation = max(max_violation, abs(step) * hessian_diag[i])
        if max_violation < _TOLERANCE:
            break
    return weights


def platt_slope(margins: np.ndarray) -> float:
    """Fit the slope that maps margins to log-odds, using held-out ``margins`` (positive for correct predictions).

    As in Platt scaling, the target is smoothed below 1 by an amount that shrinks as the number of rows grows.
    """
    target = (len(margins) + 1) / (len(margins) + 2)
    low = _MIN_SLOPE
    high = _MAX_SLOPE
    while high - low > 1e-3:
        slope = (low + high) / 2
        low, high = (
            (slope, high)
            if (target - sigmoid(slope * margins)) @ margins > 0
            else (low, slope)
        )
    return low
