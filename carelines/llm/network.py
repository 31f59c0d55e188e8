"""A two-layer MLP for binary classification, calibrated by temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
TRAINING_STEPS = 1500
BATCH_SIZE = 256
LEARNING_RATE = 0.003
WEIGHT_DECAY = 0.002

# Every Nth labelled row is held out from training to fit the temperature.
CALIBRATION_STRIDE = 5

_TEMPERATURES = np.geomspace(0.25, 16, 121)


@dataclass(frozen=True)
class MlpClassifier:
    """Binary classifier with one hidden layer.

    Features are standardized using `centre` (mean) and `spread` (standard deviation). `layers` holds the weights and
    biases of the hidden and output layers.
    """

    centre: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, seed: int = 0
    ) -> MlpClassifier:
        """Train with Adam on random mini-batches. If a class is missing, always predict the smoothed positive rate."""
        n_features = features.shape[1]
        holdout_mask = (
            np.arange(len(labels)) % CALIBRATION_STRIDE == CALIBRATION_STRIDE - 1
        )
        x_train = features[~holdout_mask]
        y_train = labels[~holdout_mask]
        prior_logit = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
        if len(np.unique(y_train)) < 2:
            return cls(
                np.zeros(n_features),
                np.ones(n_features),
                (np.zeros((n_features, 1)), np.zeros(1), np.zeros(1), prior_logit),
            )
        rng = np.random.default_rng(seed)
        hidden_weights = rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS))
        layers = (
            hidden_weights,
            np.zeros(HIDDEN_UNITS),
            rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS),
            prior_logit,
        )
        model = cls(
            x_train.mean(axis=0, dtype=np.float64),
            x_train.std(axis=0, dtype=np.float64) + 1e-3,
            layers,
        )
        model._train(x_train, y_train, rng)
        return model._calibrated(features[holdout_mask], labels[holdout_mask])

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self._forward(features)[-1] / self.temperature)

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_biases, output_weights, output_bias = self.layers
        inputs = (features - self.centre) / self.spread
        hidden = np.maximum(inputs @ hidden_weights + hidden_biases, 0)
        return inputs, hidden, hidden @ output_weights + output_bias

    def _train(
        self, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        hidden_weights, _, output_weights, _ = self.layers
        first_moments, second_moments = (
            [np.zeros_like(param) for param in self.layers] for _ in range(2)
        )
        for step in range(1, TRAINING_STEPS + 1):
            batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
            inputs, hidden, logits = self._forward(features[batch_indices])
            grad_logits = (_sigmoid(logits) - labels[batch_indices]) / BATCH_SIZE
            grad_hidden = np.outer(grad_logits, output_weights) * (hidden > 0)
            gradients = (
                inputs.T @ grad_hidden + WEIGHT_DECAY * hidden_weights,
                grad_hidden.sum(axis=0),
                hidden.T @ grad_logits + WEIGHT_DECAY * output_weights,
                grad_logits.sum(),
            )
            for param, m, v, gradient in zip(
                self.layers, first_moments, second_moments, gradients
            ):
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                param -= (
                    LEARNING_RATE
                    * m
                    / (1 - 0.9**step)
                    / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
                )

    def _calibrated(self, features: np.ndarray, labels: np.ndarray) -> MlpClassifier:
        """Return the model with the temperature that minimizes log loss.

        Targets are smoothed (Platt, 1999); otherwise an error-free holdout set would drive the temperature to 0.
        """
        if not len(labels):
            return self
        n_positive = labels.sum()
        targets = np.where(
            labels,
            (n_positive + 1) / (n_positive + 2),
            1 / (len(labels) - n_positive + 2),
        )
        scaled_logits = np.outer(1 / _TEMPERATURES, self._forward(features)[-1])
        losses = (np.logaddexp(0, scaled_logits) - targets * scaled_logits).mean(axis=1)
        return replace(self, temperature=float(_TEMPERATURES[losses.argmin()]))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
