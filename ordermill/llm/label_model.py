"""Estimate labeler accuracies from their agreement alone, using expectation-maximisation (EM).

The model assumes that each labeler has its own accuracy when it votes and that labelers make
errors independently (Dawid and Skene, 1979). Votes are 1, -1, or 0 for an abstention.
"""

from __future__ import annotations

import numpy as np

from ordermill.llm.calibration import sigmoid

_MAX_STEPS, _TOLERANCE = 200, 1e-6
# Pseudo-count: the prior accuracies carry the weight of this many observed votes.
_PRIOR_VOTES = 20
# Accuracies must exceed chance, otherwise the model is only identifiable up to a label flip.
_ACCURACY_RANGE = (0.51, 0.995)
_NO_VOTE_PROBABILITY = 0.02


def fit_accuracies(
    votes: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy from the distinct rows of ``votes`` and their ``counts``.

    A single vote carries no information about accuracy, so only rows with two or more are used.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    vote_totals = counts @ (votes != 0)
    accuracies = prior
    for _ in range(_MAX_STEPS):
        posteriors = compute_posteriors(votes, accuracies)[:, None]
        expected_correct = counts @ (
            (votes > 0) * posteriors + (votes < 0) * (1 - posteriors)
        )
        estimates = (
            (expected_correct + _PRIOR_VOTES * prior) / (vote_totals + _PRIOR_VOTES)
        ).clip(*_ACCURACY_RANGE)
        if np.abs(estimates - accuracies).max() < _TOLERANCE:
            break
        accuracies = estimates
    return accuracies


def compute_posteriors(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the posterior probability of a positive label for each row of votes."""
    posteriors = sigmoid(votes @ np.log(accuracies / (1 - accuracies)))
    return np.where(votes.any(axis=1), posteriors, _NO_VOTE_PROBABILITY)
