"""Labeler reliability estimation without ground truth, using expectation-maximisation (Dawid and Skene, 1979)."""

from typing import NamedTuple

import numpy as np

from carrel.llm.logistic import sigmoid

# Prior probabilities that a candidate is positive and that a labeler's vote is correct.
BASE_RATE = 0.3
PRIOR_RELIABILITY = 0.85
# Pseudo-count for the reliability prior. It stabilises estimates for labelers that rarely overlap with others.
PRIOR_VOTES = 20

_MAX_ITERATIONS = 500


class LabelModel(NamedTuple):
    reliabilities: np.ndarray
    posteriors: np.ndarray


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Estimate each labeler's accuracy when it votes and each row's posterior probability of being positive.

    Each row of ``votes`` holds 1, -1 or 0 (abstain) per labeler and represents ``counts`` candidates. A single vote
    carries no information about reliability, so only rows with multiple votes are used for fitting.
    """
    has_vote = votes != 0
    weights = counts * (has_vote.sum(axis=1) > 1)
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)

    def compute_posteriors() -> np.ndarray:
        return sigmoid(
            np.log(BASE_RATE / (1 - BASE_RATE))
            + votes @ np.log(reliabilities / (1 - reliabilities))
        )

    for _ in range(_MAX_ITERATIONS):
        posteriors = compute_posteriors()[:, None]
        expected_correct = weights @ (
            has_vote * np.where(votes > 0, posteriors, 1 - posteriors)
        )
        previous = reliabilities
        # Assume no labeler is worse than chance, which rules out the label-flipped solution.
        reliabilities = np.maximum(
            (expected_correct + PRIOR_VOTES * PRIOR_RELIABILITY)
            / (weights @ has_vote + PRIOR_VOTES),
            0.5,
        )
        if np.abs(reliabilities - previous).max() < 1e-9:
            break
    return LabelModel(reliabilities, compute_posteriors())
