"""Gaussian mixture model with full covariances, fitted by expectation maximisation (EM).

Initialisation depends only on the points and the seed, and each iteration is a single pass that
sums the moments of each component. The result is therefore independent of partitioning and row
order.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.passes import ArrowBlocks
from wardline.workspace import scratch_scope

INIT_SAMPLE_SIZE = 2000
INIT_DIRECTIONS = 64
# Fraction of the overall variance added to each variance to prevent singular covariances.
COVARIANCE_FLOOR = 1e-6
# Stop early when an iteration improves the mean log likelihood by less than this.
TOLERANCE = 1e-3


def _weighted_moments(points: np.ndarray, memberships: np.ndarray) -> np.ndarray:
    """Return the weighted sum of the outer products of ``(1, point)`` for each component."""
    augmented = np.column_stack([np.ones(len(points)), points])
    return np.array([(augmented.T * weights) @ augmented for weights in memberships.T])


@dataclass(frozen=True, eq=False)
class Mixture:
    """Gaussian mixture parameters: component weights, means and covariances."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def from_moments(cls, moments: np.ndarray) -> "Mixture":
        def estimate_parameters(
            sums: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            sizes = np.maximum(sums[:, 0, 0], np.finfo(float).tiny)
            means = sums[:, 0, 1:] / sizes[:, None]
            second_moments = sums[:, 1:, 1:] / sizes[:, None, None]
            return (
                sizes / sizes.sum(),
                means,
                second_moments - means[:, :, None] * means[:, None, :],
            )

        weights, means, covariances = estimate_parameters(moments)
        _, _, (overall_cov,) = estimate_parameters(moments.sum(axis=0, keepdims=True))
        floor = COVARIANCE_FLOOR * max(overall_cov.diagonal().mean(), COVARIANCE_FLOOR)
        return cls(weights, means, covariances + floor * np.eye(len(overall_cov)))

    def posteriors(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's membership probabilities and log likelihood (up to a constant)."""
        log_probs = np.empty((len(points), len(self.weights)))
        for component, cholesky_factor in enumerate(
            np.linalg.cholesky(self.covariances)
        ):
            whitened = (points - self.means[component]) @ np.linalg.inv(
                cholesky_factor
            ).T
            log_scale = (
                np.log(self.weights[component])
                - np.log(cholesky_factor.diagonal()).sum()
            )
            log_probs[:, component] = log_scale - (whitened**2).sum(axis=1) / 2
        log_likelihoods = np.logaddexp.reduce(log_probs, axis=1)
        return np.exp(log_probs - log_likelihoods[:, None]), log_likelihoods

    def with_memberships(self, points: DataFrame) -> DataFrame:
        """Add ``memberships``, the posterior probability of each component."""

        @F.arrow_udf("array<double>")
        def predict_memberships(batch: pa.Array) -> pa.Array:
            probabilities, _ = self.posteriors(_matrix(batch))
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * probabilities.shape[1]
            return pa.ListArray.from_arrays(offsets, probabilities.ravel())

        return points.withColumn("memberships", predict_memberships("point"))


def _matrix(points: pa.Array) -> np.ndarray:
    return points.flatten().to_numpy().reshape(len(points), -1)


def _expectation_step(mixture: Mixture, batch: pa.RecordBatch) -> np.ndarray:
    points = _matrix(batch["point"])
    memberships, log_likelihoods = mixture.posteriors(points)
    return np.append(_weighted_moments(points, memberships), log_likelihoods.sum())


def _start(sample: np.ndarray, k: int, seed: int) -> Mixture:
    """Return the candidate initial mixture with the highest likelihood.

    Each candidate splits the sample into ``k`` equal-frequency bins along a random direction.
    """

    def init_from_projection(direction: np.ndarray) -> Mixture:
        assignments = np.argsort(np.argsort(sample @ direction)) * k // len(sample)
        return Mixture.from_moments(_weighted_moments(sample, np.eye(k)[assignments]))

    directions = np.random.default_rng(seed).standard_normal(
        (INIT_DIRECTIONS, sample.shape[1])
    )
    return max(
        map(init_from_projection, directions),
        key=lambda model: model.posteriors(sample)[1].sum().round(6),
    )


def _sample_by_hash(
    points: DataFrame, key: str, row_count: int, seed: int
) -> np.ndarray:
    """Sample up to ``INIT_SAMPLE_SIZE`` of the ``row_count`` points by key hash.

    A pre-filter on the hash limits the sort to about twice the sample size.
    """
    key_hash = F.xxhash64(F.lit(seed), key)
    max_hash = min(2 * INIT_SAMPLE_SIZE * 2**64 // row_count, 2**64 - 1) - 2**63
    sample = (
        points.filter(key_hash <= max_hash)
        .orderBy(key_hash, "point")
        .limit(INIT_SAMPLE_SIZE)
    )
    return _matrix(sample.select("point").toArrow()["point"].combine_chunks())


def fit_mixture(
    points: DataFrame, key: str, k: int, max_iter: int, seed: int
) -> Mixture | None:
    """Fit ``k`` components in at most ``max_iter`` iterations, or return None for empty input.

    Every iteration uses all points. Only initialisation uses a sample: the ``INIT_SAMPLE_SIZE``
    rows with the lowest hash of ``key``. The key must be unique.
    """
    with scratch_scope(points.sparkSession):
        blocks = ArrowBlocks(points.select("point"))
        if not blocks.count:
            return None
        sample = _sample_by_hash(points, key, blocks.count, seed)
        mixture, prev_log_likelihood = _start(sample, k, seed), -np.inf
        for _ in range(max_iter):
            sums = blocks.sum(partial(_expectation_step, mixture))
            mixture = Mixture.from_moments(
                sums[:-1].reshape(k, mixture.means.shape[1] + 1, -1)
            )
            if sums[-1] - prev_log_likelihood < TOLERANCE * blocks.count:
                break
            prev_log_likelihood = sums[-1]
    return mixture
