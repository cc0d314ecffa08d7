"""Positive-unlabelled (PU) learning of a linear classifier, using the non-negative risk of Kiryo et al. (2017)."""

from typing import NamedTuple

import numpy as np

_STEPS = 400
_LEARNING_RATE = 0.15
_MOMENTUM = 0.9
_SCALE_DECAY = 0.99
# Upper confidence margin on the estimated class prior, in standard errors.
_PRIOR_MARGIN = 2.0


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format with ``count`` rows."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    count: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def negative_risk(scores: np.ndarray, is_positive: np.ndarray, prior: float) -> float:
    """Return an unbiased estimate of the negative-class risk without any labelled negatives.

    Unlabelled examples are a mixture with a fraction ``prior`` of positives, so the negative-class
    risk is the unlabelled risk minus the contribution of those positives. The score itself is used
    as the loss because it is bounded, so a few outliers cannot push the estimate far below zero.
    """
    return scores[~is_positive].mean() - prior * scores[is_positive].mean()


def estimate_prior(scores: np.ndarray, is_positive: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled data by best bin estimation (after Garg et al., 2021).

    The fraction of unlabelled examples above any score threshold equals the prior times the fraction
    of positives above it, plus a contribution from negatives, so their ratio is an upper bound on
    the prior. Returns the smallest upper confidence bound of these ratios, because underestimating
    the prior makes the model miss positives.
    """
    positive_scores = np.sort(scores[is_positive])
    unlabelled_scores = np.sort(scores[~is_positive])
    positive_counts, unlabelled_counts = (
        len(sample) - sample.searchsorted(positive_scores)
        for sample in (positive_scores, unlabelled_scores)
    )
    ratios = (
        (unlabelled_counts + 1)
        / len(unlabelled_scores)
        / (positive_counts / len(positive_scores))
    )
    std_errors = np.sqrt(1 / positive_counts + 1 / (unlabelled_counts + 1))
    return float(min(np.min(ratios * np.exp(_PRIOR_MARGIN * std_errors)), 1))


def risk_gradient(
    features: SparseRows, is_positive: np.ndarray, prior: float, parameters: np.ndarray
) -> np.ndarray:
    """Return the gradient of the training objective with respect to the weights, followed by the bias.

    The objective is the prior-weighted logistic loss on the positives plus :func:`negative_risk`.
    A true risk cannot be negative, so an estimate below zero means the model is overfitting the
    positives. In that case the update only pushes the estimate back up.
    """
    positive_weights = is_positive * (prior / is_positive.sum())
    scores = sigmoid(features.times(parameters) + parameters[-1])
    logit_grads = (
        (~is_positive / (~is_positive).sum() - positive_weights) * scores * (1 - scores)
    )
    logit_grads = (
        logit_grads + positive_weights * (scores - 1)
        if negative_risk(scores, is_positive, prior) >= 0
        else -logit_grads
    )
    weight_grads = np.bincount(
        features.columns,
        features.values * logit_grads[features.rows],
        len(parameters) - 1,
    )
    return np.append(weight_grads, logit_grads.sum())


def fit(
    features: SparseRows,
    is_positive: np.ndarray,
    prior: float,
    l1_penalties: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights with per-feature L1 penalties, and a bias, using :func:`risk_gradient`."""
    parameters = np.append(np.zeros(len(l1_penalties)), np.log(prior / (1 - prior)))
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        gradient = risk_gradient(features, is_positive, prior, parameters) + np.append(
            l1_penalties, 0
        )
        # Adam update (Kingma and Ba, 2015), with the learning rate decaying linearly to zero.
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_DECAY) * (gradient**2 - second_moment)
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - _SCALE_DECAY**step)
            / (1 - _MOMENTUM**step)
        )
        parameters -= step_size * first_moment / (np.sqrt(second_moment) + 1e-12)
        parameters[:-1].clip(min=0, out=parameters[:-1])
    return parameters[:-1], float(parameters[-1])
