"""Ridge logistic regression and Platt calibration for samples that fit in a single process's memory."""

from typing import NamedTuple

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(values * 0.5)
    result *= 0.5
    result += 0.5
    return result


class LinearModel(NamedTuple):
    """A linear model that maps feature vectors to log-odds."""

    weights: np.ndarray
    bias: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each row."""
        return features @ self.weights + self.bias


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float) -> LinearModel:
    """Fit a ridge logistic regression using Newton's method.

    Labels are smoothed away from 0 and 1 (Platt, 1999), so single-class and empty inputs are supported.
    """
    positives = labels.sum()
    targets = np.where(
        labels == 1,
        (positives + 1) / (positives + 2),
        1 / (len(labels) - positives + 2),
    )
    design = np.column_stack([features, np.ones(len(features), features.dtype)])
    penalty = np.append(np.full(features.shape[1], ridge), 1e-3)
    coefficients = np.zeros(design.shape[1], design.dtype)

    def loss(candidate: np.ndarray) -> float:
        logits = (design @ candidate).astype(float)
        return (
            np.logaddexp(0, logits).sum()
            - targets @ logits
            + penalty @ candidate**2 / 2
        )

    for _ in range(30):
        probabilities = sigmoid(design @ coefficients)
        weighted_design = design * np.sqrt(probabilities * (1 - probabilities))[:, None]
        gradient = (probabilities - targets).astype(
            design.dtype
        ) @ design + penalty * coefficients
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalty), gradient
        ).astype(design.dtype)
        while gradient @ step > 1e-2 and loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients -= step
        if gradient @ step <= 1e-2:
            break
    return LinearModel(coefficients[:-1].astype(float), float(coefficients[-1]))


def calibrate(
    model: LinearModel, features: np.ndarray, labels: np.ndarray
) -> LinearModel:
    """Apply Platt scaling to `model` using held-out data. Return it unchanged unless both classes are present."""
    if not 0 < labels.sum() < len(labels):
        return model
    (slope,), intercept = fit_logistic(
        model.logits(features)[:, None], labels, ridge=1e-2
    )
    return LinearModel(model.weights * slope, model.bias * slope + intercept)
