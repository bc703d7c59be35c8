"""Principal component analysis (PCA) of standardised clinical features.

Explicit centring would make every patient's vector dense. Instead, fitting applies a mean
correction to the aggregated products, and projection subtracts one constant offset per component.

The components are computed by block Lanczos iteration. Each iteration sends a block of direction
vectors to the tasks and aggregates their products with the covariance matrix. Fewer features allow
a wider block, so a thousand features need only one iteration.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.clinical_features import (
    FEATURE_KEY,
    count_patients,
    feature_moments,
)
from wardline.operators.features import collect_sparse
from wardline.operators.joins import join_codes
from wardline.operators.passes import ArrowBlocks, SparseRows
from wardline.workspace import create_dataframe_from_columns, scratch_scope

COMPONENTS = 10
# Number of values in a block of direction vectors (8 MiB of float64).
BLOCK_VALUES = 2**20

_OVERSAMPLING_DIRECTIONS = 6
_RETAINED_DIRECTIONS = 96
_DENSE_CHUNK_ROWS = 128
_TOLERANCE = 1e-9


@dataclass(frozen=True, eq=False)
class PCAModel:
    """Fitted scaling parameters and components. ``loadings`` has shape (features, components)."""

    kinds: list[str]
    terms: list[str]
    means: np.ndarray
    deviations: np.ndarray
    loadings: np.ndarray
    variances: np.ndarray

    @property
    def dimensions(self) -> int:
        return len(self.variances)

    def project(self, features_df: DataFrame) -> DataFrame:
        """Project each patient onto the components and return ``patient_id, point``.

        Features that were constant or unseen during fitting are ignored.
        """
        weights = (
            self.loadings
            / np.where(self.deviations > 0, self.deviations, np.inf)[:, None]
        )
        weights_df = create_dataframe_from_columns(
            features_df.sparkSession,
            {"kind": self.kinds, "term": self.terms, "weights": weights.tolist()},
            "kind string, term string, weights array<double>",
        )
        coordinates = [
            F.zeroifnull(F.sum(F.col("feature_value") * F.col("weights")[axis]))
            - offset
            for axis, offset in enumerate((self.means @ weights).tolist())
        ]
        return (
            join_codes(features_df, weights_df, FEATURE_KEY, "left")
            .groupBy("patient_id")
            .agg(F.array(*coordinates).cast("array<double>").alias("point"))
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per component and feature, with its ``loading`` and explained variance."""
        components, features = (
            axis.ravel() for axis in np.indices(self.loadings.T.shape)
        )
        total_variance = max(np.count_nonzero(self.deviations), 1)
        columns = {
            "component": components + 1,
            "kind": [self.kinds[feature] for feature in features],
            "term": [self.terms[feature] for feature in features],
            "loading": self.loadings[features, components],
            "variance": self.variances[components],
            "variance_share": self.variances[components] / total_variance,
        }
        schema = (
            "component int, kind string, term string, loading double, variance double, "
            "variance_share double"
        )
        return create_dataframe_from_columns(spark, columns, schema)


@dataclass(frozen=True, eq=False)
class _Standardized:
    """The standardised matrix, represented as sparse ``rows`` minus a dense ``offsets`` vector."""

    rows: ArrowBlocks
    offsets: np.ndarray
    patients: int

    @classmethod
    def of(
        cls, features_df: DataFrame, moments: pa.Table, num_patients: int
    ) -> "_Standardized":
        means = moments["mean"].to_numpy()
        deviations = moments["deviation"].to_numpy()
        # A mean far larger than its standard deviation causes catastrophic cancellation. This only
        # happens when every patient has the feature, so centring it up front adds no entries.
        shifts = np.where(
            np.abs(means) > deviations * np.sqrt(num_patients), means, 0.0
        )
        columns = moments.select([*FEATURE_KEY, "deviation"]).to_pydict()
        scaling_df = create_dataframe_from_columns(
            features_df.sparkSession,
            columns | {"shift": shifts, "idx": np.arange(len(means))},
            "kind string, term string, deviation double, shift double, idx int",
        )
        scaled_df = join_codes(features_df, scaling_df, FEATURE_KEY).withColumn(
            "feature_value",
            (F.col("feature_value") - F.col("shift")) / F.col("deviation"),
        )
        rows = ArrowBlocks(collect_sparse(scaled_df).select("features"))
        return cls(rows, (means - shifts) / deviations, num_patients)

    def leading_components(
        self, k: int, block_values: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` eigenvalues of the covariance matrix and their eigenvectors."""
        width = len(self.offsets)
        block_size = min(
            width, max(k + _OVERSAMPLING_DIRECTIONS, block_values // width)
        )
        basis = cov_products = np.empty((width, 0))
        residuals = np.random.default_rng(0).standard_normal((width, block_size))
        while True:
            new_directions = np.linalg.qr(np.hstack([basis, residuals]))[0][
                :, basis.shape[1] :
            ]
            basis = np.hstack([basis, new_directions])
            cov_products = np.hstack(
                [cov_products, self._covariance_times(new_directions)]
            )
            eigenvalues, rotation = _eigh_descending(basis.T @ cov_products)
            rotation = rotation[:, : block_size + _RETAINED_DIRECTIONS]
            basis = basis @ rotation
            cov_products = cov_products @ rotation
            residuals = (
                cov_products[:, :block_size]
                - basis[:, :block_size] * eigenvalues[:block_size]
            )
            if not np.linalg.norm(residuals[:, :k]) > _TOLERANCE * eigenvalues[0]:
                return eigenvalues[:k], basis[:, :k]

    def _covariance_times(self, directions: np.ndarray) -> np.ndarray:
        products = self.rows.sum(partial(_multiply_gram, directions)).reshape(
            directions.shape
        )
        mean_correction = self.patients * np.outer(
            self.offsets, self.offsets @ directions
        )
        return (products - mean_correction) / (self.patients - 1)


def _multiply_gram(directions: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Compute ``X'X @ directions`` in row chunks, densifying only the features each chunk uses."""
    products = np.zeros(directions.shape)
    for start in range(0, len(batch), _DENSE_CHUNK_ROWS):
        x = SparseRows.of(batch["features"][start : start + _DENSE_CHUNK_ROWS])
        active_features, col_indices = np.unique(x.positions, return_inverse=True)
        dense = np.zeros((x.count, len(active_features)))
        dense[x.rows, col_indices] = x.values
        products[active_features] += dense.T @ (dense @ directions[active_features])
    return products


def _eigh_descending(symmetric_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    return eigenvalues[::-1], eigenvectors[:, ::-1]


def _normalize_signs(vectors: np.ndarray) -> np.ndarray:
    """Flip signs so each column's largest-magnitude entry (the first, if tied) is positive."""
    magnitudes = np.abs(vectors)
    max_indices = (magnitudes >= magnitudes.max(axis=0) - _TOLERANCE).argmax(axis=0)
    return vectors * np.sign(vectors[max_indices, np.arange(vectors.shape[1])])


def fit_pca(
    features_df: DataFrame, k: int = COMPONENTS, block_values: int = BLOCK_VALUES
) -> PCAModel:
    """Fit the top ``k`` components, each signed so that its largest-magnitude loading is positive.

    Components beyond the number of non-constant features are all zero. The model is held on the
    driver, with one row per feature. ``features_df`` is read several times, so materialise it first.
    """
    num_patients = count_patients(features_df)
    moments = feature_moments(features_df, num_patients).toArrow()
    moments = moments.sort_by([("term", "ascending"), ("kind", "ascending")])
    deviations = moments["deviation"].to_numpy()
    nonconstant_indices = np.flatnonzero(deviations)

    k = min(k, moments.num_rows)
    loadings = np.zeros((moments.num_rows, k))
    variances = np.zeros(k)
    if effective_k := min(k, len(nonconstant_indices)):
        with scratch_scope(features_df.sparkSession):
            matrix = _Standardized.of(
                features_df, moments.take(nonconstant_indices), num_patients
            )
            eigenvalues, eigenvectors = matrix.leading_components(
                effective_k, block_values
            )
        loadings[nonconstant_indices, :effective_k] = _normalize_signs(eigenvectors)
        variances[:effective_k] = eigenvalues.clip(min=0)

    kinds = moments["kind"].to_pylist()
    terms = moments["term"].to_pylist()
    return PCAModel(
        kinds, terms, moments["mean"].to_numpy(), deviations, loadings, variances
    )


def explode_coordinates(points: DataFrame) -> DataFrame:
    """Explode points to long format: ``patient_id, component, coordinate`` (1-based components)."""
    exploded_df = points.select(
        "patient_id", F.posexplode("point").alias("axis", "coordinate")
    )
    return exploded_df.select(
        "patient_id", (F.col("axis") + 1).alias("component"), "coordinate"
    )
