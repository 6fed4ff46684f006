"""Weak supervision models fitted on distinct vote patterns and their counts.

Spark aggregates the pattern counts over the whole corpus. The number of patterns depends only on
the labelers and features, so these fits use all the data at a fixed cost.
"""

import numpy as np

TOLERANCE = 1e-7
# Strength of the prior on a labeler's accuracy, as a pseudo-count of votes.
PRIOR_VOTES = 50.0
# Labelers are assumed to be better than chance but not perfect.
ACCURACY_RANGE = (0.55, 0.99)
L2_PENALTY = 0.01


def fit_labeler_accuracies(
    votes: np.ndarray,
    counts: np.ndarray,
    is_known_positive: np.ndarray,
    priors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy by EM (Dawid and Skene, 1979), assuming balanced classes.

    ``votes`` has one row per pattern, with values 1, -1 or 0 (abstain). ``is_known_positive``
    marks the patterns whose label is fixed as positive. Returns the accuracies and each pattern's
    probability of being positive.
    """
    accuracies = priors
    total_votes = counts @ np.abs(votes)
    while True:
        labels = np.where(
            is_known_positive,
            1.0,
            sigmoid(votes @ np.log(accuracies / (1 - accuracies))),
        )
        correct_votes = (counts * labels) @ (votes > 0) + (counts * (1 - labels)) @ (
            votes < 0
        )
        updated = np.clip(
            (correct_votes + PRIOR_VOTES * priors) / (total_votes + PRIOR_VOTES),
            *ACCURACY_RANGE
        )
        if np.abs(updated - accuracies).max() < TOLERANCE:
            return updated, labels
        accuracies = updated


def fit_classifier(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression to soft ``labels`` by damped Newton steps and return its weights."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        penalty = L2_PENALTY * weights @ weights / 2
        return counts @ (np.logaddexp(0, logits) - labels * logits) + penalty

    weights = np.zeros(features.shape[1])
    while True:
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - labels)) + L2_PENALTY * weights
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + L2_PENALTY * np.eye(len(weights)), gradient)
        previous_loss = loss(weights)
        while loss(weights - step) > previous_loss:
            step /= 2
        weights -= step
        if previous_loss - loss(weights) <= TOLERANCE * previous_loss:
            return weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
