"""Weak supervision: train a classifier from labelers of unknown reliability, without ground-truth labels.

Spark counts the rows for each combination of votes and features. Both the label model and the classifier are
fitted on these counts alone. The aggregate is bounded by the number of combinations, so training can use all
rows at any scale.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 20
# Labelers are assumed to be better than chance; clipping to this range prevents label switching.
_RELIABILITY_RANGE = (0.55, 0.99)
_RIDGE = 0.01
_MAX_STEPS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class WeakClassifier:
    """A logistic regression model with the estimated accuracy of each labeler."""

    reliabilities: Mapping[str, float]
    weights: Mapping[str, float]

    def probability(self) -> Column:
        logit = sum(F.col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-logit))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    return _sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate accuracies by EM (Dawid and Skene, 1979), with one error rate per labeler and equal class priors."""
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    total_votes = counts @ (votes != 0) + _PRIOR_VOTES
    for _ in range(_MAX_STEPS):
        positives = counts * _posteriors(votes, reliabilities)
        correct_votes = (
            positives @ (votes > 0)
            + (counts - positives) @ (votes < 0)
            + _PRIOR_RELIABILITY * _PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = (correct_votes / total_votes).clip(*_RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit L2-regularised logistic regression weights to the soft labels in ``targets`` using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + _RIDGE * weights
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + _RIDGE * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def fit_weak_classifier(
    df: DataFrame, labeler_cols: Sequence[str], feature_cols: Sequence[str]
) -> WeakClassifier:
    """Fit a classifier on ``labeler_cols`` (1 positive, -1 negative, 0 abstain) and ``feature_cols`` (0 or 1).

    Votes are weighted by estimated labeler reliability to give each row a probabilistic label. The classifier
    is trained on those labels using both votes and features, so it can also separate rows where labelers disagree.
    """
    input_cols = [*labeler_cols, *feature_cols]
    count_table = np.array(
        sorted(df.groupBy(*input_cols).count().collect()), float
    ).reshape(-1, len(input_cols) + 1)
    votes = count_table[:, : len(labeler_cols)]
    counts = count_table[:, -1]
    reliabilities = estimate_reliabilities(votes, counts)
    weights = fit_logistic(
        count_table[:, :-1], _posteriors(votes, reliabilities), counts
    )
    return WeakClassifier(
        dict(zip(labeler_cols, reliabilities.tolist())),
        dict(zip(input_cols, weights.tolist())),
    )
