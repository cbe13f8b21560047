"""A two-layer neural network for binary classification, with probabilities calibrated by temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_CALIBRATION_FOLDS = 3
_TEMPERATURES = np.geomspace(0.2, 20, 81)
_STEPS = 1200
_BATCH_ROWS = 128
_LEARNING_RATE = 0.01
# Group lasso penalty on each feature's weights, which drives uninformative features towards zero.
_SPARSITY = 0.002


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * np.asarray(logits, float))


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardised inputs, one ReLU hidden layer and a single output."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        hidden = np.maximum(
            (features - self.centre) / self.scale @ self.hidden_weights
            + self.hidden_bias,
            0,
        )
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int, seed: int
) -> Network:
    """Train a network on all rows and calibrate its temperature on out-of-fold predictions.

    If either class is missing, the network predicts the smoothed positive rate for every input.
    """
    network = _train(features, labels, hidden_units, seed)
    if min(labels.sum(), (1 - labels).sum()) < _CALIBRATION_FOLDS:
        return network
    folds = np.argsort(np.argsort(labels, kind="stable")) % _CALIBRATION_FOLDS
    oof_logits = np.zeros(len(labels))
    for fold in range(_CALIBRATION_FOLDS):
        is_train = folds != fold
        oof_logits[~is_train] = _train(
            features[is_train], labels[is_train], hidden_units, seed
        ).logits(features[~is_train])
    return replace(network, temperature=fit_temperature(oof_logits, labels))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss. Label smoothing keeps it from collapsing to zero."""
    num_positive = labels.sum()
    num_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def _train(
    features: np.ndarray, labels: np.ndarray, hidden_units: int, seed: int
) -> Network:
    """Train with Adam on random mini-batches, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    w1 = rng.normal(0, 0.3 / np.sqrt(num_features), (num_features, hidden_units))
    b1 = np.zeros(hidden_units)
    w2 = np.zeros(hidden_units)
    b2 = np.array(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    params = [w1, b1, w2, b2]
    if len(np.unique(labels)) < 2:
        return Network(np.zeros(num_features), np.ones(num_features), *params)

    centre = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3
    inputs = (features - centre) / scale
    first_moments = [np.zeros_like(p) for p in params]
    second_moments = [np.zeros_like(p) for p in params]
    for step in range(1, _STEPS + 1):
        batch = rng.integers(len(labels), size=_BATCH_ROWS)
        hidden = np.maximum(inputs[batch] @ w1 + b1, 0)
        error = (sigmoid(hidden @ w2 + b2) - labels[batch]) / _BATCH_ROWS
        delta = np.outer(error, w2) * (hidden > 0)
        penalty_grad = (
            _SPARSITY * w1 / (np.linalg.norm(w1, axis=1, keepdims=True) + 1e-6)
        )
        gradients = [
            inputs[batch].T @ delta + penalty_grad,
            delta.sum(axis=0),
            error @ hidden + 1e-4 * w2,
            error.sum(),
        ]
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            params, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return Network(centre, scale, *params)
