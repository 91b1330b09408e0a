"""A two-layer MLP for binary classification, with probabilities calibrated by temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_BATCH_SIZE = 128
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 0.1
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.25, 16, 121)


@dataclass(frozen=True)
class MLPClassifier:
    """Binary classifier with standardised inputs, one ReLU hidden layer and a sigmoid output."""

    mean: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._forward(features)[2]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the mean log loss gradients for the hidden weights, hidden bias, output weights and output bias."""
        inputs, hidden, logits = self._forward(features)
        logit_grad = (_sigmoid(logits) - labels) / len(labels)
        hidden_grad = np.outer(logit_grad, self.output_weights) * (hidden > 0)
        return [
            inputs.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad,
            logit_grad.sum(keepdims=True),
        ]

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.mean) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias


def fit_mlp(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_size: int = 32,
    steps: int = 3000,
    seed: int = 0,
) -> MLPClassifier:
    """Train on 80% of the examples and calibrate on the held-out 20%. The examples must already be shuffled.

    If either class is missing, return a constant model that predicts the smoothed proportion of label 1.
    """
    n_features = features.shape[1]
    if len(np.unique(labels)) < 2:
        odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        return MLPClassifier(
            np.zeros(n_features),
            np.ones(n_features),
            np.zeros((n_features, 1)),
            np.zeros(1),
            np.zeros(1),
            np.log([odds]),
        )
    rng = np.random.default_rng(seed)
    parameters = [
        rng.normal(0, 0.3 / np.sqrt(n_features), (n_features, hidden_size)),
        np.zeros(hidden_size),
        rng.normal(0, 1 / np.sqrt(hidden_size), hidden_size),
        np.zeros(1),
    ]
    model = MLPClassifier(
        features.mean(axis=0, dtype=float), features.std(axis=0) + 0.02, *parameters
    )
    is_holdout = np.arange(len(labels)) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    train_indices = np.flatnonzero(~is_holdout)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    # AdamW (decoupled weight decay), with the learning rate decaying linearly to zero.
    for step in range(1, steps + 1):
        batch = rng.choice(train_indices, _BATCH_SIZE)
        learning_rate = _LEARNING_RATE * (1 - step / steps)
        gradients = model.gradients(features[batch], labels[batch])
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
            param -= learning_rate * (update + _WEIGHT_DECAY * param)
    return replace(
        model,
        temperature=fit_temperature(
            model.logits(features[is_holdout]), labels[is_holdout]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises log loss.

    Platt's soft targets keep the scaled logits finite when every example is classified correctly.
    """
    if not len(labels):
        return 1.0
    n_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
