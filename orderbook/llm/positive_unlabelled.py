"""Positive-unlabelled (PU) learning: train a classifier from trusted positives and unlabelled rows.

The full dataset is a mixture of positives, with class prior ``prior``, and negatives. The loss on
negatives can therefore be estimated without negative labels, as the loss on all rows minus ``prior``
times the loss on positives. A flexible model overfits by driving this unbiased estimate below zero, so it is
clamped at zero (Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator", 2017)::

    risk = prior * E_trusted[loss(+g)] + max(0, E_all[loss(-g)] - prior * E_trusted[loss(-g)])

The loss is logistic, so ``g`` is the log odds, modelled as a sum of one piecewise linear function per
feature. The trusted rows are assumed to be a random sample of the positives.

Training does not subsample. Each step is one Spark job over all rows, whose tasks return fixed-size partial sums.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from math import log, prod, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, xxhash64

from orderbook.llm.batches import ship_package

# Number of linear segments per feature over its range [0, 1].
PIECES = 8
# L2 regularisation strength is PENALTY divided by the number of trusted rows, floored at MIN_PENALTY.
PENALTY = 5.0
MIN_PENALTY = 1e-3
# Regularisation multiplier for the ranking model used to estimate the prior, which needs no calibration.
RANKING_PENALTY_FACTOR = 20
MAX_PASSES = 24
RISK_TOLERANCE = 1e-4
SCORE_BINS = 200
# Failure probability of the confidence bound that selects the threshold for prior estimation.
BOUND_FAILURE_PROBABILITY = 0.1


@dataclass(frozen=True)
class Classifier:
    """Fitted weights for the ``expand_basis`` columns, and the class prior used to fit them."""

    weights: np.ndarray
    prior: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of features."""
        return _sigmoid((expand_basis(features) * self.weights).sum(axis=1))


@dataclass(frozen=True)
class Risk:
    """The positive and negative risk terms at given weights, with their gradients and combined Hessian."""

    on_positives: float
    on_negatives: float
    positive_slope: np.ndarray
    negative_slope: np.ndarray
    curvature: np.ndarray

    @property
    def value(self) -> float:
        """The non-negative risk."""
        return self.on_positives + max(0.0, self.on_negatives)

    def newton_step(self) -> tuple[np.ndarray, float, float]:
        """Return the Newton step, its expected decrease in risk, and the scale applied to the negative term.

        The scale is in [0, 1]: because of the clamp, the negative term is only minimised until it reaches zero.
        """
        pos_step, neg_step = np.linalg.solve(
            self.curvature, -np.column_stack([self.positive_slope, self.negative_slope])
        ).T
        zero_crossing = (self.on_negatives + self.negative_slope @ pos_step) / max(
            -self.negative_slope @ neg_step, 1e-300
        )
        neg_scale = float(np.clip(zero_crossing, 0, 1))
        step = pos_step + neg_scale * neg_step
        neg_risk = max(0.0, self.on_negatives + self.negative_slope @ step)
        return (
            step,
            self.value - (self.on_positives + self.positive_slope @ step + neg_risk),
            neg_scale,
        )


def expand_basis(features: np.ndarray) -> np.ndarray:
    """Build the design matrix: an intercept, plus a ramp from 0 to 1 over each segment of each feature."""
    ramps = np.clip(features[:, :, None] * PIECES - np.arange(PIECES), 0, 1)
    return np.column_stack([np.ones(len(features)), ramps.reshape(len(features), -1)])


class TrainingSet:
    """Materialised training rows with ``features`` (``n_features`` values in [0, 1]) and a ``trusted`` flag."""

    def __init__(self, df: DataFrame, n_features: int) -> None:
        ship_package(df.sparkSession)
        # Split by feature hash so that duplicates share a fold, which prevents leakage between folds.
        self._rows = df.select(
            "features", "trusted", (xxhash64("features") < 0).alias("half")
        )
        self._n_weights = 1 + n_features * PIECES
        self._n_rows, self._n_trusted = df.agg(count("*"), count_if("trusted")).first()
        self._ridge = np.diag(
            [1e-6]
            + [max(PENALTY / max(self._n_trusted, 1), MIN_PENALTY)]
            * (self._n_weights - 1)
        )

    def fit(self, prior: float | None = None) -> Classifier:
        """Minimise the risk, estimating the prior if not given. With no trusted rows, the model predicts 0.5."""
        if prior is not None and not 0 < prior < 1:
            raise ValueError("the prior must lie between 0 and 1")
        weights = np.zeros(self._n_weights)
        if not self._n_trusted:
            return Classifier(weights, 0.5)
        prior = prior or self.estimate_prior()
        risk = self.risk(weights, prior)
        step, expected_decrease, neg_scale = risk.newton_step()
        for _ in range(MAX_PASSES):
            if expected_decrease < RISK_TOLERANCE:
                break
            trial_risk = self.risk(weights + step, prior, neg_scale)
            if trial_risk.value < risk.value:
                weights, risk = weights + step, trial_risk
                step, expected_decrease, neg_scale = risk.newton_step()
            else:
                step = step / 2
                expected_decrease = expected_decrease / 2
        return Classifier(weights.round(6), prior)

    def risk(self, weights: np.ndarray, prior: float, neg_scale: float = 1.0) -> Risk:
        """Compute the risk over all rows.

        The positive term includes the L2 penalty. ``neg_scale`` weights the negative term in the Hessian.
        """
        row_weight = 1 / self._n_rows
        trusted_weight = prior / self._n_trusted
        dim = self._n_weights

        def compute_terms(
            design: np.ndarray, trusted: np.ndarray, _fold_mask: np.ndarray
        ) -> Sequence:
            log_odds = design @ weights
            pos_weight = trusted_weight * trusted
            prob = _sigmoid(log_odds)
            neg_weight = row_weight - pos_weight
            losses = pos_weight @ np.logaddexp(0, -log_odds), neg_weight @ np.logaddexp(
                0, log_odds
            )
            gradients = (pos_weight * (prob - 1)) @ design, (neg_weight * prob) @ design
            return (
                *losses,
                *gradients,
                (design.T * ((pos_weight + neg_scale * neg_weight) * prob * (1 - prob)))
                @ design,
            )

        pos_risk, neg_risk, pos_grad, neg_grad, hessian = self._sums(
            compute_terms, (), (), (dim,), (dim,), (dim, dim)
        )
        penalty_grad = self._ridge @ weights
        penalised_risk = float(pos_risk + penalty_grad @ weights / 2)
        return Risk(
            penalised_risk,
            float(neg_risk),
            pos_grad + penalty_grad,
            neg_grad,
            hessian + self._ridge,
        )

    def estimate_prior(self) -> float:
        """Estimate the fraction of positives using best bin estimation (Garg et al., 2021).

        Rows are ranked by a least-squares estimate of the density ratio of trusted rows to all rows.
        Above a high threshold all rows are positive, so the prior is the fraction of all rows above it divided
        by the fraction of trusted rows above it. The threshold minimises the upper confidence bound on this ratio.
        Each of the two folds is ranked by the model fitted to the other, since overfitting underestimates the prior.
        """
        row_weight = 2 / self._n_rows
        trusted_weight = 2 / self._n_trusted
        dim = self._n_weights

        def compute_moments(
            design: np.ndarray, trusted: np.ndarray, fold_mask: np.ndarray
        ) -> Sequence:
            gram_matrices = [
                row_weight * design[mask].T @ design[mask]
                for mask in (fold_mask, ~fold_mask)
            ]
            return gram_matrices, [
                trusted_weight * design[mask & trusted].sum(axis=0)
                for mask in (fold_mask, ~fold_mask)
            ]

        gram_matrices, means = self._sums(compute_moments, (2, dim, dim), (2, dim, 1))
        weights_a, weights_b = np.linalg.solve(
            gram_matrices + RANKING_PENALTY_FACTOR * self._ridge, means
        )[:, :, 0]

        def compute_histograms(
            design: np.ndarray, trusted: np.ndarray, fold_mask: np.ndarray
        ) -> Sequence:
            density_ratio = np.maximum(
                np.where(fold_mask, design @ weights_b, design @ weights_a), 0
            )
            descending_bins = ((SCORE_BINS - 1) / (1 + density_ratio)).astype(int)
            return [
                np.bincount(bins, minlength=SCORE_BINS)
                for bins in (descending_bins, descending_bins[trusted])
            ]

        n_rows, n_trusted = map(
            np.cumsum, self._sums(compute_histograms, (SCORE_BINS,), (SCORE_BINS,))
        )
        row_frac = n_rows[n_trusted > 0] / self._n_rows
        trusted_frac = n_trusted[n_trusted > 0] / self._n_trusted
        margin = sum(
            sqrt(log(4 / BOUND_FAILURE_PROBABILITY) / (2 * n))
            for n in (self._n_rows, self._n_trusted)
        )
        best_bin = np.argmin((row_frac + margin) / trusted_frac)
        return min(
            float(row_frac[best_bin] / trusted_frac[best_bin]), 1 - 0.5 / self._n_rows
        )

    def _sums(
        self, batch_fn: Callable[..., Sequence], *shapes: tuple[int, ...]
    ) -> list[np.ndarray]:
        """Sum the arrays returned by ``batch_fn`` across all batches. ``shapes`` gives the shape of each array."""
        offsets = np.cumsum(list(map(prod, shapes)))

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(offsets[-1])
            for batch in batches:
                design = expand_basis(
                    batch["features"].flatten().to_numpy().reshape(len(batch), -1)
                )
                flags = (
                    batch[name].to_numpy(zero_copy_only=False)
                    for name in ("trusted", "half")
                )
                sums += np.concatenate(list(map(np.ravel, batch_fn(design, *flags))))
            yield pa.record_batch(
                {"cell": np.flatnonzero(sums), "part": sums[sums != 0]}
            )

        partial_sums = self._rows.mapInArrow(sum_partition, "cell long, part double")
        indices, sums = partial_sums.groupBy("cell").sum("part").toArrow().columns
        totals = np.bincount(indices.to_numpy(), sums.to_numpy(), offsets[-1])
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(totals, offsets[:-1]), shapes, strict=True)
        ]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
