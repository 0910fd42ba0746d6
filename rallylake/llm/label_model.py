"""Estimate labelling function accuracies from their agreement, without ground truth (Dawid and Skene, 1979)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rallylake.errors import RallylakeError
from rallylake.llm.logistic import sigmoid
from rallylake.llm.text_signals import BAD, GOOD

# Priors for each labelling function, and their weight as a pseudo-count of documents. They also break the symmetry
# between the two classes, fixing which one is "good".
_PRIOR_SPECIFICITY = 0.98
_PRIOR_SENSITIVITY = 0.4
_PRIOR_GOOD_RATE = 0.8
_PRIOR_PSEUDO_COUNT = 20

_TOLERANCE = 1e-7
_MAX_ITERATIONS = 100_000


class LabelModel(NamedTuple):
    """Each labelling function's probability of passing a good document and of flagging a bad one, given that it votes."""

    good_share: float
    specificity: np.ndarray
    sensitivity: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the document is good, for each row of votes."""
        log_odds = (
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD) @ np.log(self.specificity / (1 - self.sensitivity))
            + (votes == BAD) @ np.log((1 - self.specificity) / self.sensitivity)
        )
        return sigmoid(log_odds)


def fit_label_model(votes: np.ndarray, doc_counts: np.ndarray) -> LabelModel:
    """Fit the model by expectation-maximisation over distinct rows of ``votes``, weighted by ``doc_counts``."""
    passes, flags = votes == GOOD, votes == BAD
    prob_good = 0.5 ** flags.sum(axis=1)
    for _ in range(_MAX_ITERATIONS):
        good_counts = doc_counts * prob_good
        bad_counts = doc_counts * (1 - prob_good)
        model = LabelModel(
            float(
                _smoothed_rate(good_counts.sum(), doc_counts.sum(), _PRIOR_GOOD_RATE)
            ),
            _smoothed_rate(
                good_counts @ passes, good_counts @ (passes | flags), _PRIOR_SPECIFICITY
            ),
            _smoothed_rate(
                bad_counts @ flags, bad_counts @ (passes | flags), _PRIOR_SENSITIVITY
            ),
        )
        prob_good, prev_prob_good = model.posterior(votes), prob_good
        if np.abs(prob_good - prev_prob_good).max(initial=0) < _TOLERANCE:
            return model
    raise RallylakeError(
        f"The label model did not converge in {_MAX_ITERATIONS} steps."
    )


def _smoothed_rate(successes, trials, prior: float):
    return (successes + prior * _PRIOR_PSEUDO_COUNT) / (trials + _PRIOR_PSEUDO_COUNT)
