"""Logistic regression trained with positive-unlabelled (PU) learning.

Given the class ``prior``, the negative risk is the loss of labelling all rows negative, minus
``prior`` times the loss of labelling the positives negative. This estimator is unbiased, but
overfitting the positives can make it negative, so it is clipped at zero (Kiryo et al., 2017). The
prior is estimated from an initial model's scores, as the minimum ratio between the fractions of
all rows and of positives that score above a threshold (Garg et al., 2021).

Each iteration aggregates losses, gradients and Hessians over all rows on the executors. The driver
collects only these aggregates, whose size depends only on the number of features.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_INITIAL_PRIOR = 0.5
_MAX_PASSES = 25
_TOLERANCE = 2e-4
_SCORE_BINS = 200
_CONFIDENCE_DELTA = 0.1

# The L2 penalty is _PENALTY / number of positives, plus a floor that keeps the weights finite.
_PENALTY, _LEAST_PENALTY = 0.03, 1e-4


class Model(NamedTuple):
    """Model weights (the bias, then one per feature) and the estimated positive class prior."""

    weights: np.ndarray
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return the probability that each row is positive."""
        return sigmoid(self.weights[0] + (features * self.weights[1:]).sum(axis=1))


class _Risk(NamedTuple):
    """A mean loss with its gradient and Hessian with respect to the weights."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray


# Maps weights to three rows of `_compute_loss_stats` output: all rows labelled negative, positives
# labelled negative, and positives labelled positive.
_Evaluator = Callable[[np.ndarray], np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit(examples: DataFrame, n_features: int, prior: float | None = None) -> Model:
    """Train on a materialized table of ``features`` (``n_features`` floats) and ``positive`` flags.

    All rows, including the positives, form the unlabelled sample. If there are no positives, the
    classes cannot be separated and every row scores 1.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("The class prior must lie between 0 and 1")
    return _fit(partial(_compute_distributed_stats, examples), n_features, prior)


def _fit(evaluate: _Evaluator, n_features: int, prior: float | None) -> Model:
    weights = np.zeros(1 + n_features)
    stats = evaluate(weights)
    if not _get_histograms(stats)[1].any():
        return Model(np.append(np.inf, weights[1:]), 1.0)
    if prior is None:
        weights, stats = _minimise(evaluate, weights, stats, _INITIAL_PRIOR)
        prior = _estimate_prior(*_get_histograms(stats)[:2])
    return Model(_minimise(evaluate, weights, stats, prior)[0], prior)


def _minimise(
    evaluate: _Evaluator, weights: np.ndarray, stats: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the clipped risk with Newton's method, halving any step that does not lower it."""
    risk, step, gain = _newton_step(weights, stats, prior)
    for _ in range(_MAX_PASSES):
        if gain < _TOLERANCE:
            break
        trial_stats = evaluate(weights + step)
        trial_result = _newton_step(weights + step, trial_stats, prior)
        if trial_result[0] < risk:
            weights, stats = weights + step, trial_stats
            risk, step, gain = trial_result
        else:
            step, gain = step / 2, gain / 2
    return weights, stats


def _newton_step(
    weights: np.ndarray, stats: np.ndarray, prior: float
) -> tuple[float, np.ndarray, float]:
    """Return the clipped risk, the Newton step and the predicted risk reduction.

    The clipped risk is the maximum of two convex functions: the risk without and with the negative
    class term. Its minimum equals the largest minimum over their convex combinations.
    """
    counts = _get_histograms(stats).sum(axis=1)
    n_weights = len(weights)
    all_as_neg, pos_as_neg, pos_as_pos = stats[:, _SCORE_BINS:] / counts[:, None]
    penalty = _PENALTY / counts[1] + _LEAST_PENALTY

    def combine_risks(alpha: float) -> _Risk:
        terms = prior * pos_as_pos + alpha * (all_as_neg - prior * pos_as_neg)
        return _Risk(
            terms[0] + penalty * (weights @ weights) / 2,
            terms[1 : 1 + n_weights] + penalty * weights,
            terms[1 + n_weights :].reshape(n_weights, n_weights)
            + penalty * np.eye(n_weights),
        )

    risks = [combine_risks(alpha) for alpha in np.linspace(0, 1, 501)]
    steps = [-np.linalg.solve(risk.curvature, risk.gradient) for risk in risks]
    minima = [risk.value + risk.gradient @ step / 2 for risk, step in zip(risks, steps)]
    clipped_risk = max(risks[0].value, risks[-1].value)
    return clipped_risk, steps[np.argmax(minima)], clipped_risk - max(minima)


def _estimate_prior(all_hist: np.ndarray, pos_hist: np.ndarray) -> float:
    """Return the score histograms' tail ratio at the threshold that minimises its upper bound."""
    tail, positive_tail = (
        np.cumsum(hist[::-1]) / hist.sum() for hist in (all_hist, pos_hist)
    )
    error_bound = sum(
        math.sqrt(math.log(4 / _CONFIDENCE_DELTA) / 2 / hist.sum())
        for hist in (all_hist, pos_hist)
    )
    tail = tail[positive_tail > 0]
    positive_tail = positive_tail[positive_tail > 0]
    cutoff = np.argmin((tail + error_bound) / positive_tail)
    return float(min(tail[cutoff] / positive_tail[cutoff], 1))


def _get_histograms(stats: np.ndarray) -> np.ndarray:
    return stats[:, :_SCORE_BINS]


def _compute_loss_stats(
    design_matrix: np.ndarray, weights: np.ndarray, label: int
) -> np.ndarray:
    """Concatenate the score histogram and the logistic loss, gradient and Hessian for ``label``."""
    logits = design_matrix @ weights
    scores = sigmoid(logits)
    histogram, _ = np.histogram(scores, _SCORE_BINS, (0, 1))
    loss = np.sum(np.logaddexp(0, logits) - label * logits)
    hessian = design_matrix.T * (scores * (1 - scores)) @ design_matrix
    return np.concatenate(
        [histogram, [loss], (scores - label) @ design_matrix, hessian.ravel()]
    )


def _compute_local_stats(
    features: np.ndarray, is_positive: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    design_matrix = np.column_stack([np.ones(len(features)), features])
    cases = (
        (design_matrix, 0),
        (design_matrix[is_positive], 0),
        (design_matrix[is_positive], 1),
    )
    return np.array(
        [_compute_loss_stats(subset, weights, label) for subset, label in cases]
    )


def _compute_distributed_stats(examples: DataFrame, weights: np.ndarray) -> np.ndarray:
    n_features = len(weights) - 1
    zero_stats = _compute_local_stats(
        np.empty((0, n_features)), np.empty(0, bool), weights
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats = zero_stats
        for batch in batches:
            features = batch["features"].flatten().to_numpy().reshape(-1, n_features)
            is_positive = batch["positive"].to_numpy(zero_copy_only=False)
            stats = stats + _compute_local_stats(features, is_positive, weights)
        yield pa.record_batch({"place": np.arange(stats.size), "value": stats.ravel()})

    partial_stats = examples.select("features", "positive").mapInArrow(
        aggregate_partition, "place long, value double"
    )
    stats = np.zeros_like(zero_stats)
    for index, value in partial_stats.groupBy("place").sum("value").collect():
        stats.flat[index] = value
    return stats
