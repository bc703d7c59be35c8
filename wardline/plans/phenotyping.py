"""Cluster clinic patients and compare the clusters with rule-based diabetes labels."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import schemas
from wardline.operators import clinical_features, clustering, phenotype
from wardline.operators.clustering import NamedClusters, OnlineKMeans, assign_clusters
from wardline.operators.pca import COMPONENTS
from wardline.sources import clinic, model_store
from wardline.sources.delimited import read_delimited
from wardline.workspace import run_concurrently, materialize_all

EXPORT_FILES = {
    "diagnoses.csv": schemas.DIAGNOSES,
    "lab_results.csv": schemas.LAB_RESULTS,
    "medication_orders.csv": schemas.MEDICATION_ORDERS,
}
CANDIDATE_FILES = {kind: f"{kind}_candidates.txt" for kind in clinic.KINDS}


def cluster_three_ways(
    tuples: DataFrame, k: int, components: int, seed: int
) -> dict[str, DataFrame]:
    """Assign each patient a ``cluster`` by k-means, Gaussian mixture and one online k-means step."""
    points, dimensions = clustering.project_onto_principal_components(
        tuples, components
    )
    initial_model = OnlineKMeans.random(dimensions, k, seed=seed)
    methods = {
        "kmeans": lambda: assign_clusters(
            points, clustering.fit_kmeans(points, k, seed=seed)
        ),
        "gaussian_mixture": lambda: clustering.gaussian_mixture(points, k, seed=seed),
        "online_kmeans": lambda: assign_clusters(
            points, initial_model.update(points).centers
        ),
    }
    return dict(zip(methods, run_concurrently(tuples.sparkSession, methods.values())))


def _agreement_aggregates(k: int) -> list[Column]:
    """Build aggregate expressions that compare ``cluster`` with ``phenotype``."""
    class_filters = [F.col("phenotype") == label for label in phenotype.CLASS_NAMES]
    crosstab = [
        [F.count_if((F.col("cluster") == i) & cond) for cond in class_filters]
        for i in range(k)
    ]
    patient_count = F.count("*")
    return [
        patient_count.alias("patients"),
        F.try_divide(F.greatest(*map(F.count_if, class_filters)), patient_count).alias(
            "majority_share"
        ),
        F.array(*[count for row in crosstab for count in row]).alias("counts"),
        F.try_divide(sum(F.greatest(*row) for row in crosstab), patient_count).alias(
            "purity"
        ),
    ]


def compare_clusterings(
    records: DataFrame,
    candidates: DataFrame,
    k: int = clustering.CLUSTERS,
    components: int = COMPONENTS,
    seed: int = clustering.CLUSTER_SEED,
) -> DataFrame:
    """Compute the ``purity`` of three clustering methods on all features and on candidate features.

    ``counts`` lists the case, control and other counts for each cluster in order. ``majority_share``
    is the baseline purity of a single cluster. Labels are not used for fitting.
    """
    spark = records.sparkSession
    tuples, labels = materialize_all(
        clinical_features.feature_tuples(records), phenotype.phenotype_labels(records)
    )
    feature_sets = {
        "all": tuples,
        "filtered": clinical_features.filter_terms(tuples, candidates),
    }
    fit_tasks = [
        partial(cluster_three_ways, df, k, components, seed)
        for df in feature_sets.values()
    ]

    agg_exprs = _agreement_aggregates(k)
    reports = [
        clustering.label_clusters(assignments, labels).agg(
            F.lit(feature_set).alias("feature_set"),
            F.lit(method).alias("method"),
            *agg_exprs,
        )
        for feature_set, clusterings in zip(
            feature_sets, run_concurrently(spark, fit_tasks)
        )
        for method, assignments in clusterings.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def _load_records_and_candidates(
    spark: SparkSession, data_folder: str, multiline: bool
) -> list[DataFrame]:
    candidate_paths = {
        kind: f"{data_folder}/{name}" for kind, name in CANDIDATE_FILES.items()
    }
    read_csv = partial(
        read_delimited, spark, header=True, multiline=multiline, drop_malformed=True
    )
    exports = [
        read_csv(f"{data_folder}/{name}", schema)
        for name, schema in EXPORT_FILES.items()
    ]
    records = clinic.load_clinical_tables(*exports).records()
    return materialize_all(records, clinic.read_code_sets(spark, candidate_paths))


def phenotype_clustering_report(
    spark: SparkSession,
    data_folder: str,
    clusters: int = clustering.CLUSTERS,
    components: int = COMPONENTS,
    seed: int = clustering.CLUSTER_SEED,
    multiline: bool = False,
) -> DataFrame:
    """Report how well three clustering methods agree with the diabetes labels.

    ``data_folder`` contains ``diagnoses.csv``, ``lab_results.csv`` and ``medication_orders.csv``
    with headers, and ``<kind>_candidates.txt`` for ``diagnosis``, ``lab`` and ``medication``.
    """
    records, candidates = _load_records_and_candidates(spark, data_folder, multiline)
    return compare_clusterings(records, candidates, clusters, components, seed)


def fit_phenotype_clusters(
    spark: SparkSession,
    data_folder: str,
    model_path: str,
    clusters: int = clustering.CLUSTERS,
    seed: int = clustering.CLUSTER_SEED,
    multiline: bool = False,
) -> DataFrame:
    """Cluster patients on candidate features, label each cluster by phenotype and save the model.

    ``data_folder`` has the same layout as for ``phenotype-clustering-report``. Returns each
    patient's cluster.
    """
    records, candidates = _load_records_and_candidates(spark, data_folder, multiline)
    tuples, labels = materialize_all(
        clinical_features.feature_tuples(records, candidates),
        phenotype.phenotype_labels(records),
    )
    model = NamedClusters.fit(tuples, labels, clusters, seed)
    model_store.save_named_clusters(spark, model, model_path)
    return model.assign(tuples)


def assign_phenotype_clusters(
    spark: SparkSession,
    model_path: str,
    data_folder: str,
    output: str,
    multiline: bool = False,
) -> DataFrame:
    """Assign patients who have a candidate feature to the saved clusters, without refitting.

    ``data_folder`` has the same layout as for fitting. Writes to ``assignments`` under ``output``.
    """
    records, candidates = _load_records_and_candidates(spark, data_folder, multiline)
    tuples = clinical_features.feature_tuples(records, candidates)
    assignments = model_store.load_named_clusters(spark, model_path).assign(tuples)
    assignments.write.parquet(f"{output}/assignments", mode="overwrite")
    return spark.read.schema(assignments.schema).parquet(f"{output}/assignments")
