"""PCA and clustering queries for clinic patients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.numeric import array_literal
from wardline.operators import clinical_features, clustering, pca, phenotype
from wardline.operators.clustering import NamedClusters, OnlineKMeans
from wardline.queries.clinic import (
    all_feature_tuples,
    candidate_feature_tuples,
    load_clinical_tables,
)
from wardline.sources import model_store
from wardline.workspace import materialize, materialize_all, create_scratch_dir

ENROLLED_FROM = "2020-01-01"


def patient_points(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """Return each clinic patient's PCA projection as ``point``, and the number of components."""
    return clustering.project_onto_principal_components(
        all_feature_tuples(spark, folder)
    )


def principal_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loadings and explained variance of the top ten principal components."""
    return pca.fit_pca(materialize(all_feature_tuples(spark, folder))).describe(spark)


def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project each clinic patient onto the top ten principal components."""
    feature_tuples = materialize(all_feature_tuples(spark, folder))
    return pca.explode_coordinates(pca.fit_pca(feature_tuples).project(feature_tuples))


def _load_tuples_with_enrolment(
    spark: SparkSession, folder: str, enrolled_from: str
) -> DataFrame:
    feature_tuples = candidate_feature_tuples(spark, folder)
    records = load_clinical_tables(spark, folder)
    return clinical_features.with_enrolment(feature_tuples, records, enrolled_from)


def project_new_patients(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    enrolled_from: str = ENROLLED_FROM,
) -> DataFrame:
    """Fit and save a PCA model on established patients, then project new patients with it.

    A patient is established if they have any record from before ``enrolled_from``.
    """
    feature_tuples = materialize(
        _load_tuples_with_enrolment(spark, folder, enrolled_from)
    )
    path = f"{output or create_scratch_dir(spark)}/principal_space"
    model = pca.fit_pca(feature_tuples.filter(~F.col("is_new")))
    model_store.save_pca_model(spark, model, path)
    loaded_model = model_store.load_pca_model(spark, path)
    return pca.explode_coordinates(
        loaded_model.project(feature_tuples.filter("is_new"))
    )


def phenotype_new_patients(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    enrolled_from: str = ENROLLED_FROM,
) -> DataFrame:
    """Fit and save clusters on established patients, then assign all patients to them.

    Each row has the patient's own ``phenotype`` and the most common phenotype among the established
    patients in their cluster. The result is empty if there are no established patients to cluster.
    """
    feature_tuples, labels = materialize_all(
        _load_tuples_with_enrolment(spark, folder, enrolled_from),
        phenotype.phenotype_labels(load_clinical_tables(spark, folder)),
    )
    path = f"{output or create_scratch_dir(spark)}/named_clusters"
    model = NamedClusters.fit(feature_tuples.filter(~F.col("is_new")), labels)
    model_store.save_named_clusters(spark, model, path)
    assignments = (
        model_store.load_named_clusters(spark, path)
        .assign(feature_tuples)
        .dropna(subset="cluster")
    )
    return (
        clustering.label_clusters(assignments, labels)
        .join(feature_tuples.select("patient_id", "is_new").distinct(), "patient_id")
        .select(
            "patient_id",
            "is_new",
            "cluster",
            "center",
            "phenotype",
            "cluster_phenotype",
        )
    )


def kmeans_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Run k-means (k=3) and return each patient's cluster, centroid and squared distance."""
    points, _ = patient_points(spark, folder)
    centers = clustering.fit_kmeans(points)
    center = F.get(array_literal(centers), "cluster").alias("center")
    assignments = clustering.assign_clusters(points, centers)
    return assignments.select("patient_id", "cluster", center, "squared_distance")


def gaussian_mixture_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patient's soft and hard assignments in a three-component Gaussian mixture."""
    points, _ = patient_points(spark, folder)
    return clustering.gaussian_mixture(points).drop("point")


def online_kmeans_update(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return three randomly initialized centroids before and after one online k-means update.

    The update uses all patients. The new centroids and resulting cluster assignments are saved.
    """
    output = output or create_scratch_dir(spark)
    points, num_dimensions = patient_points(spark, folder)
    initial_model = OnlineKMeans.random(num_dimensions)
    updated_model = initial_model.update(points)
    model_store.save_centers(spark, updated_model, f"{output}/centers")
    assignments = clustering.assign_clusters(points, updated_model.centers).select(
        "patient_id", "cluster"
    )
    assignments.write.parquet(f"{output}/members", mode="overwrite")

    saved_assignments = spark.read.schema(assignments.schema).parquet(
        f"{output}/members"
    )
    cluster_sizes = saved_assignments.groupBy("cluster").count()
    return (
        model_store.centers_to_table(spark, updated_model)
        .join(cluster_sizes, "cluster", "left")
        .select(
            "cluster",
            F.get(array_literal(initial_model.centers), "cluster").alias(
                "start_center"
            ),
            "gained",
            "weight",
            "center",
            F.zeroifnull("count").alias("assigned"),
        )
    )


def cluster_count_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare k-means cost and phenotype purity for k = 2, 3, 5 and 10."""
    points, _ = patient_points(spark, folder)
    labels = phenotype.phenotype_labels(load_clinical_tables(spark, folder))
    return clustering.sweep_cluster_counts(points, labels)
