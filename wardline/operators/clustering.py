"""Clustering for DataFrames with a ``point`` column. Cluster IDs are 0-based.

Fitting scans the points repeatedly, so materialize them first.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.numeric import array_literal, array_index_of
from wardline.operators import phenotype
from wardline.operators.metrics import with_purity
from wardline.operators.mixture import fit_mixture
from wardline.operators.pca import COMPONENTS, PCAModel, fit_pca
from wardline.workspace import run_concurrently, materialize

CLUSTERS = 3
CLUSTER_SEED = 6250
ITERATIONS = 20
INITIAL_WEIGHT = 0.5


def project_onto_principal_components(
    tuples: DataFrame, num_components: int = COMPONENTS
) -> tuple[DataFrame, int]:
    """Fit PCA and return the materialized patient projections and the number of components."""
    tuples = materialize(tuples)
    pca = fit_pca(tuples, num_components)
    return materialize(pca.project(tuples)), pca.dimensions


def assign_clusters(points: DataFrame, centers: np.ndarray) -> DataFrame:
    """Add the nearest ``cluster`` and its ``squared_distance``, breaking ties by lowest ID."""

    def squared_distance(center: Column) -> Column:
        diffs = F.zip_with("point", center, lambda x, c: x - c)
        return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)

    distances = F.col("_distances")
    min_distance = F.array_min(distances)
    return points.withColumn(
        "_distances", F.transform(array_literal(centers), squared_distance)
    ).select(
        *points.columns,
        array_index_of(distances, min_distance).alias("cluster"),
        min_distance.alias("squared_distance"),
    )


def fit_kmeans(
    points: DataFrame,
    k: int = CLUSTERS,
    iterations: int = ITERATIONS,
    seed: int = CLUSTER_SEED,
) -> np.ndarray:
    """Fit k-means and return ``k`` centers, or fewer only if there are fewer distinct points."""
    if points.isEmpty():
        return np.empty((0, 0))
    vectors = points.select(array_to_vector("point").alias("features"))
    # Spark's block solver fails when there are fewer distinct points than clusters.
    estimator = KMeans(k=k, maxIter=iterations, seed=seed, solver="row")
    centers = np.array(estimator.fit(vectors).clusterCenters())
    # Spark can return too few centers or an empty cluster. Reseed from the farthest point.
    for _ in range(k):
        nonempty_clusters, max_distance, farthest_point = (
            assign_clusters(points, centers)
            .agg(
                F.collect_set("cluster"),
                F.max("squared_distance"),
                F.max_by("point", "squared_distance"),
            )
            .first()
        )
        centers = centers[sorted(nonempty_clusters)]
        if len(nonempty_clusters) == k or max_distance == 0:
            break
        centers = np.vstack([centers, farthest_point])
    return centers


def gaussian_mixture(
    points: DataFrame,
    k: int = CLUSTERS,
    iterations: int = ITERATIONS,
    seed: int = CLUSTER_SEED,
) -> DataFrame:
    """Fit a full-covariance GMM and add the most likely ``cluster`` and the ``memberships``."""
    if mixture := fit_mixture(points, "patient_id", k, iterations, seed):
        soft_assignments = mixture.with_memberships(points)
    else:
        soft_assignments = points.withColumn("memberships", array_literal([1 / k] * k))
    cluster = array_index_of(F.col("memberships"), F.array_max("memberships")).alias(
        "cluster"
    )
    return soft_assignments.select(*points.columns, cluster, "memberships")


@dataclass(frozen=True, eq=False)
class OnlineKMeans:
    """Streaming k-means with weighted centers. ``gained`` holds the last batch's cluster sizes."""

    centers: np.ndarray
    weights: np.ndarray
    gained: np.ndarray

    @classmethod
    def random(
        cls,
        dimensions: int = COMPONENTS,
        k: int = CLUSTERS,
        weight: float = INITIAL_WEIGHT,
        seed: int = CLUSTER_SEED,
    ) -> "OnlineKMeans":
        """Initialize centers with independent standard normal coordinates and equal weights."""
        centers = np.random.default_rng(seed).standard_normal((k, dimensions))
        return cls(centers, np.full(k, weight), np.zeros(k, dtype=np.int64))

    def update(
        self, points: DataFrame, decay: float = 1.0, time_unit: str = "points"
    ) -> "OnlineKMeans":
        """Update each center to the weighted mean of its current value and its assigned points.

        Existing weights are first multiplied by ``decay`` per point or per batch, depending on
        ``time_unit``. An empty batch leaves the centers and weights unchanged.
        """
        if time_unit not in ("points", "batches"):
            raise ValueError("time_unit must be 'points' or 'batches'")
        sum_exprs = [
            F.sum(F.col("point")[axis]) for axis in range(self.centers.shape[1])
        ]
        by_cluster = assign_clusters(points, self.centers).groupBy("cluster")
        counts = np.zeros_like(self.gained)
        sums = np.zeros_like(self.centers)
        for cluster, count, total in by_cluster.agg(
            F.count("*"), F.array(*sum_exprs)
        ).collect():
            counts[cluster], sums[cluster] = count, total

        decayed = self.weights * decay ** (
            counts.sum() if time_unit == "points" else counts.any()
        )
        weights = decayed + counts
        centers = np.divide(
            decayed[:, None] * self.centers + sums,
            weights[:, None],
            out=self.centers.copy(),
            where=counts[:, None] > 0,
        )
        return OnlineKMeans(centers, weights, counts)


def label_clusters(assignments: DataFrame, labels: DataFrame) -> DataFrame:
    """Join cluster assignments to phenotype labels, dropping unlabelled patients."""
    return assignments.join(labels.select("patient_id", "phenotype"), "patient_id")


@dataclass(frozen=True, eq=False)
class NamedClusters:
    """K-means centers in PCA space, each labelled with its cluster's most frequent phenotype."""

    space: PCAModel
    centers: np.ndarray
    phenotypes: list[int]

    @classmethod
    def fit(
        cls,
        tuples: DataFrame,
        labels: DataFrame,
        k: int = CLUSTERS,
        seed: int = CLUSTER_SEED,
    ) -> "NamedClusters":
        """Fit on materialized tuples. Labels only name the clusters; ties use the lowest label."""
        pca = fit_pca(tuples)
        points = materialize(pca.project(tuples))
        centers = fit_kmeans(points, k, seed=seed)
        labelled = label_clusters(assign_clusters(points, centers), labels)
        modes = dict(
            labelled.groupBy("cluster").agg(F.mode("phenotype", True)).collect()
        )
        return cls(
            pca, centers, [modes.get(cluster) for cluster in range(len(centers))]
        )

    def assign(self, tuples: DataFrame) -> DataFrame:
        """Return each patient's nearest ``cluster``, its ``center`` and ``cluster_phenotype``."""
        return assign_clusters(self.space.project(tuples), self.centers).select(
            "patient_id",
            "cluster",
            F.get(array_literal(self.centers), "cluster").alias("center"),
            F.get(array_literal(self.phenotypes, "int"), "cluster").alias(
                "cluster_phenotype"
            ),
        )


def cluster_purity(
    assignments: DataFrame, labels: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``cases, controls, others, cluster_share, purity`` for each cluster in each group."""
    labelled = label_clusters(assignments, labels)
    counts = labelled.groupBy(*group_by, "cluster").agg(*phenotype.class_counts())
    return with_purity(counts, list(phenotype.CLASS_NAMES.values()), group_by)


def sweep_cluster_counts(
    points: DataFrame, labels: DataFrame, k_values: Sequence[int] = (2, 3, 5, 10)
) -> DataFrame:
    """Fit k-means for each ``k``; report center, phenotype counts, cost and purity by cluster."""
    spark = points.sparkSession
    fitted_centers = run_concurrently(
        spark, [partial(fit_kmeans, points, k) for k in k_values]
    )
    labelled = materialize(label_clusters(points, labels))
    reports = [
        assign_clusters(labelled, centers)
        .groupBy("cluster")
        .agg(*phenotype.class_counts(), F.sum("squared_distance").alias("cost"))
        .withColumns(
            {"k": F.lit(k), "center": F.get(array_literal(centers), "cluster")}
        )
        for k, centers in zip(k_values, fitted_centers)
    ]
    class_cols = list(phenotype.CLASS_NAMES.values())
    return with_purity(
        reduce(DataFrame.unionByName, reports), class_cols, ["k"]
    ).select("k", "cluster", "center", *class_cols, "cost", "purity")
