"""Positive-unlabelled (PU) learning of a linear classifier.

An unlabelled example is positive with probability equal to the class prior. The loss on negatives can therefore be
estimated without negative examples, as the unlabelled loss minus the prior times the loss on positives. On a finite
sample this estimate can go negative and cause overfitting, so Kiryo, Niu, du Plessis and Sugiyama (2017) clamp it at 0.
"""

from collections.abc import Callable

import numpy as np

from claimlake.llm.arrays import sigmoid
from claimlake.llm.training import Adam

_STEPS, _RATE, _DECAY = 400, 0.1, 1e-4
# Scores within this tolerance are ties, so rounding cannot put identical rows scored separately in different bins.
_TIE_TOLERANCE = 1e-9


def estimate_prior(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    histogram: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> float:
    """Estimate the fraction of positives in ``unlabelled`` using best-bin estimation (Garg et al., 2021).

    A discriminator is trained to separate the two samples, with each of two folds scored by a model fitted on the
    other. Above some score threshold almost all examples are positive, so the ratio of the samples' tail fractions
    gives the prior. The threshold is chosen to minimise an upper confidence bound on that ratio.

    If ``unlabelled`` is sampled from a larger population, ``histogram(models, edges)`` should count the full population
    by `score_bins`, with sample row ``n`` in fold ``n % 2``. The estimate then applies to the population.
    """
    models = np.stack(
        [
            _fit_pu_discriminator(positive[1 - fold :: 2], unlabelled[1 - fold :: 2])
            for fold in (0, 1)
        ]
    )
    edges = (
        np.sort(np.concatenate([positive[fold::2] @ models[fold] for fold in (0, 1)]))
        - _TIE_TOLERANCE
    )

    def count_by_bin(sample: np.ndarray) -> np.ndarray:
        return np.bincount(
            score_bins(sample, np.arange(len(sample)) % 2, models, edges),
            minlength=len(edges) + 1,
        )

    bin_counts = count_by_bin(positive), (
        histogram(models, edges) if histogram else count_by_bin(unlabelled)
    )
    positive_tail, unlabelled_tail = (
        1 - np.cumsum(counts)[:-1] / counts.sum() for counts in bin_counts
    )
    confidence_margin = sum(
        np.sqrt(np.log(40) / (2 * counts.sum())) for counts in bin_counts
    )
    best_bin = np.argmin((unlabelled_tail + confidence_margin) / positive_tail)
    return float(np.clip(unlabelled_tail[best_bin] / positive_tail[best_bin], 0.01, 1))


def score_bins(
    features: np.ndarray, folds: np.ndarray, models: np.ndarray, edges: np.ndarray
) -> np.ndarray:
    """Score each row with its fold's model and return its bin: the number of sorted ``edges`` at or below the score."""
    return np.searchsorted(edges, (features * models[folds]).sum(axis=1), "right")


def fit_non_negative(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Fit weights that minimise the non-negative estimate of the logistic risk.

    When the estimated negative-class risk is below 0, the step does gradient ascent on it instead of minimising the
    total risk.
    """
    weights = np.zeros(positive.shape[1])
    optimiser = Adam([weights], _RATE, _STEPS)
    for _ in range(_STEPS):
        risk, gradient = negative_risk(weights, positive, unlabelled, prior)
        gradient = (
            gradient + prior * _logistic_loss(weights, positive, 1)[1]
            if risk >= 0
            else -gradient
        )
        optimiser.step([gradient + _DECAY * weights])
    return weights


def negative_risk(
    weights: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the unbiased estimate of the negative class's contribution to the risk, and its gradient."""
    unlabelled_loss = _logistic_loss(weights, unlabelled, -1)
    positive_loss = _logistic_loss(weights, positive, -1)
    return (
        unlabelled_loss[0] - prior * positive_loss[0],
        unlabelled_loss[1] - prior * positive_loss[1],
    )


def _fit_pu_discriminator(positive: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    weights = np.zeros(positive.shape[1])
    optimiser = Adam([weights], _RATE, _STEPS)
    for _ in range(_STEPS):
        optimiser.step(
            [
                _logistic_loss(weights, positive, 1)[1]
                + _logistic_loss(weights, unlabelled, -1)[1]
                + 0.01 * weights
            ]
        )
    return weights


def _logistic_loss(
    weights: np.ndarray, features: np.ndarray, label: int
) -> tuple[float, np.ndarray]:
    """Return the mean logistic loss and its gradient, assigning ``label`` (1 or -1) to every row."""
    margins = label * (features @ weights)
    n_rows = max(len(features), 1)
    return (
        np.logaddexp(0, -margins).sum() / n_rows,
        -label * (sigmoid(-margins) @ features) / n_rows,
    )
