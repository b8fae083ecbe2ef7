"""A classifier chain of sparse logistic regressions, each using the earlier models' probabilities as features.

A model is overconfident on its own training rows. Later models are therefore trained on
out-of-fold probabilities, which are as uncertain as the ones they will receive at inference time.
"""

from typing import NamedTuple

import numpy as np

_NUM_ITERATIONS = 400


class Features(NamedTuple):
    """A non-negative sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    height: int
    width: int

    def with_column(self, values: np.ndarray) -> "Features":
        """Return the matrix with a dense column appended."""
        new_entries = np.arange(self.height), np.full(self.height, self.width), values
        return Features(
            *(np.concatenate(pair) for pair in zip(self, new_entries)),
            self.height,
            self.width + 1
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * vector[self.column], self.height)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * vector[self.row], self.width)


def fit_chain(
    features: Features, labels: np.ndarray, fold_ids: np.ndarray, penalty: float
) -> list[np.ndarray]:
    """Fit one model per column of ``labels`` and return their weights in order. ``fold_ids`` gives each row's fold."""
    chain = []
    for is_positive in labels.T:
        chain.append(
            _fit_logistic_regression(
                features, is_positive, np.ones(features.height), penalty
            )
        )
        if len(chain) < labels.shape[1]:
            features = features.with_column(
                predict_out_of_fold(features, is_positive, fold_ids, penalty)
            )
    return chain


def predict_chain(features: Features, chain: list[np.ndarray]) -> list[np.ndarray]:
    """Return the predicted probabilities from each model in the chain."""
    probabilities = []
    for weights in chain:
        probabilities.append(_sigmoid(features.times(weights)))
        features = features.with_column(probabilities[-1])
    return probabilities


def predict_out_of_fold(
    features: Features, is_positive: np.ndarray, fold_ids: np.ndarray, penalty: float
) -> np.ndarray:
    """Predict each row's probability with a model fitted on the other folds."""
    probabilities = np.zeros(features.height)
    for held_out in (fold_ids == fold_id for fold_id in np.unique(fold_ids)):
        weights = _fit_logistic_regression(features, is_positive, ~held_out, penalty)
        probabilities[held_out] = _sigmoid(features.times(weights))[held_out]
    return probabilities


def _fit_logistic_regression(
    features: Features,
    is_positive: np.ndarray,
    sample_weight: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit a weighted, L1-regularised logistic regression by accelerated proximal gradient descent.

    When positives are the minority, they are upweighted to match the total weight of the negatives. Each
    coefficient has its own step size, derived from a curvature bound, so rare words converge as fast as common ones.
    """
    num_positives = np.sum(sample_weight * is_positive)
    sample_weight = sample_weight * np.where(
        is_positive,
        max((np.sum(sample_weight) - num_positives) / max(num_positives, 1), 1),
        1,
    )
    curvature = (
        features.transposed_times(
            sample_weight * features.times(np.ones(features.width))
        )
        / 4
    )
    step_size = 1 / np.maximum(curvature, 1e-9)
    weights = lookahead = np.zeros(features.width)
    for iteration in range(_NUM_ITERATIONS):
        error = sample_weight * (_sigmoid(features.times(lookahead)) - is_positive)
        updated = lookahead - step_size * features.transposed_times(error)
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * penalty, 0
        )
        weights, lookahead = thresholded, thresholded + iteration / (iteration + 3) * (
            thresholded - weights
        )
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
