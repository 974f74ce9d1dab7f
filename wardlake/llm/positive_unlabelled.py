"""Positive-unlabelled (PU) logistic regression, trained without negative labels.

Unlabelled rows are a mixture of both classes. Given the class prior (the fraction of positives), the negative risk is
the risk on the mixture minus the prior-weighted risk on the positives. This estimator is unbiased but can become
negative, so it is clipped at zero (Kiryo et al., 2017). Each iteration aggregates over all rows in Spark.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.tasks import tree_sum

_MAX_PASSES = 40
_SCORE_BINS = 1024

# Stop when the loss improves by less than this. The model used to estimate the prior only needs to rank rows.
_TOLERANCE, _RANKING_TOLERANCE = 1e-4, 1e-3

# L2 penalty, divided by the number of trusted rows. Prevents the ranking model from overfitting a small trusted set,
# which would underestimate the prior.
_RANKING_PENALTY = 0.3


class PUModel(NamedTuple):
    """Feature weights and the estimated fraction of positives among the unlabelled rows."""

    weights: tuple[float, ...]
    prior: float

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for a feature array."""
        margin = sum(
            (weight * features[i] for i, weight in enumerate(self.weights)), F.lit(0.0)
        )
        return 1 / (1 + F.exp(-margin))


def fit(df: DataFrame, n_features: int, penalty: float = 1e-4) -> PUModel:
    """Fit a model on `features`, an array of length `n_features`, and `trusted`, which flags known positives.

    All rows, including trusted ones, form the unlabelled sample. The input is scanned once per iteration, so it should
    be materialized. With no trusted rows, the returned model always predicts 0.5.
    """
    n_trusted, n_rows = df.agg(F.count_if("trusted"), F.count("*")).first()
    if not n_trusted:
        return PUModel((0.0,) * n_features, 0.5)

    def compute_mean_losses(weights: np.ndarray) -> np.ndarray:
        sums = tree_sum(
            df, partial(_loss_sums, weights), (3, n_features + 2, n_features)
        )
        return sums / np.array([n_trusted, n_trusted, n_rows])[:, None, None]

    def compute_ranking_risks(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        trusted_as_positive, _, all_as_negative = compute_mean_losses(weights)
        return trusted_as_positive, all_as_negative

    ranking_penalty = max(penalty, _RANKING_PENALTY / n_trusted)
    ranking_weights = _minimise(
        compute_ranking_risks, np.zeros(n_features), ranking_penalty, _RANKING_TOLERANCE
    )
    prior = estimate_prior(
        *tree_sum(df, partial(_score_histograms, ranking_weights), (2, _SCORE_BINS))
    )

    def compute_unbiased_risks(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        trusted_as_positive, trusted_as_negative, all_as_negative = compute_mean_losses(
            weights
        )
        return (
            prior * trusted_as_positive,
            all_as_negative - prior * trusted_as_negative,
        )

    return PUModel(
        tuple(
            _minimise(
                compute_unbiased_risks, ranking_weights, penalty, _TOLERANCE
            ).tolist()
        ),
        prior,
    )


def estimate_prior(trusted_counts: np.ndarray, all_counts: np.ndarray) -> float:
    """Estimate the class prior from the score histograms of a trusted-versus-unlabelled classifier.

    Above a high enough threshold only positives remain, so the ratio of the two tail fractions equals the prior. The
    threshold with the lowest upper confidence bound is used (Garg et al., 2021). The estimate is biased slightly low,
    because overestimating the prior causes false positives.
    """
    trusted_tail, mixture_tail = (
        np.cumsum(counts[::-1]) / counts.sum()
        for counts in (trusted_counts, all_counts)
    )
    trusted_tail, mixture_tail = (
        trusted_tail[trusted_tail > 0],
        mixture_tail[trusted_tail > 0],
    )
    ratios = mixture_tail / trusted_tail
    errors = 1 / np.sqrt(trusted_counts.sum()) / trusted_tail
    best = np.argmin(ratios + 2 * errors)
    return float(
        np.clip(
            ratios[best] * (1 - errors[best] / 4),
            trusted_counts.sum() / all_counts.sum(),
            1,
        )
    )


def _minimise(
    risk_fn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    weights: np.ndarray,
    penalty: float,
    tolerance: float,
) -> np.ndarray:
    """Minimise `pos_risk + max(0, neg_risk)` plus an L2 penalty using Newton's method with step halving.

    Each risk is a matrix in the format of `_loss_with_derivatives`. The negative risk is scaled by a `multiplier`
    between 0 and 1: it is 1 while that risk stays positive, and otherwise chosen so that the step brings it to zero.
    """
    best_loss = np.inf
    step = np.zeros_like(weights)
    multiplier = 1.0
    for _ in range(_MAX_PASSES):
        candidate = weights + step
        pos_risk, neg_risk = risk_fn(candidate)
        loss = (
            pos_risk[0, 0]
            + max(0.0, neg_risk[0, 0])
            + penalty / 2 * candidate @ candidate
        )
        if loss > best_loss:
            step /= 2
            continue
        weights = candidate
        improvement = best_loss - loss
        best_loss = loss
        if improvement < tolerance:
            break
        hessian = (
            pos_risk[2:] + multiplier * neg_risk[2:] + penalty * np.eye(len(weights))
        )
        base_step, correction = np.linalg.solve(
            hessian, -np.array([pos_risk[1] + penalty * weights, neg_risk[1]]).T
        ).T
        multiplier = np.clip(
            (neg_risk[0, 0] + neg_risk[1] @ base_step)
            / max(-neg_risk[1] @ correction, 1e-12),
            0,
            1,
        )
        step = base_step + multiplier * correction
    return weights


def _unpack_batch(
    batch: pa.RecordBatch, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    features = (
        batch["features"]
        .flatten()
        .to_numpy()
        .reshape(-1, n_features)
        .astype(np.float64)
    )
    return features, batch["trusted"].to_numpy(zero_copy_only=False)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _loss_with_derivatives(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the logistic loss for negative labels (row 0), its gradient (row 1) and its Hessian (remaining rows)."""
    margins = features @ weights
    probs = _sigmoid(margins)
    loss = np.full(len(weights), np.logaddexp(0, margins).sum())
    return np.vstack(
        [loss, probs @ features, (features.T * (probs * (1 - probs))) @ features]
    )


def _loss_sums(weights: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    features, is_trusted = _unpack_batch(batch, len(weights))
    return np.array(
        [
            _loss_with_derivatives(rows, weights)
            for rows in (-features[is_trusted], features[is_trusted], features)
        ]
    )


def _score_histograms(weights: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    features, is_trusted = _unpack_batch(batch, len(weights))
    bins = (_sigmoid(features @ weights) * (_SCORE_BINS - 1)).astype(np.int64)
    return np.array(
        [
            np.bincount(bin_ids, minlength=_SCORE_BINS)
            for bin_ids in (bins[is_trusted], bins)
        ]
    )
