"""Weak supervision from the votes of noisy labeling functions: 1 for positive, -1 for negative, 0 to abstain.

These functions operate on distinct patterns and their counts. Spark computes the counts over the whole corpus,
and the number of patterns is bounded, so no sampling is needed.
"""

from __future__ import annotations

import numpy as np

# Weight of a labeling function's prior accuracy, as a pseudo-count of votes.
_PRIOR_VOTES = 50

# Assume labeling functions are better than chance, which rules out the symmetric solution with flipped labels.
_ACCURACY_RANGE = (0.55, 0.995)

_CONVERGENCE_TOLERANCE = 1e-7
_MAX_ITERATIONS = 2000


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def compute_vote_posteriors(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the probability of a positive label for each row of votes, assuming independent errors."""
    return sigmoid(votes @ np.log(accuracies / (1 - accuracies)))


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate each labeling function's accuracy by expectation-maximization (Dawid and Skene, 1979).

    Abstentions are excluded, and only rows with at least two votes are informative.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    accuracies = priors
    for _ in range(_MAX_ITERATIONS):
        posteriors = compute_vote_posteriors(votes, accuracies)[:, None]
        correct = (
            counts @ ((votes > 0) * posteriors + (votes < 0) * (1 - posteriors))
            + _PRIOR_VOTES * priors
        )
        previous = accuracies
        accuracies = np.clip(
            correct / (counts @ (votes != 0) + _PRIOR_VOTES), *_ACCURACY_RANGE
        )
        if np.abs(accuracies - previous).max() < _CONVERGENCE_TOLERANCE:
            break
    return accuracies


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, l2: float = 0.1
) -> np.ndarray:
    """Fit a logistic regression to soft labels with Newton's method and return its weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + l2 * weights
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + l2 * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            break
    return weights
