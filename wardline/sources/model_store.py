"""Save and load fitted model state. Every ``save_*`` replaces the previous state at its path."""

import uuid

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardline import schemas
from wardline.operators import classifiers
from wardline.operators.clustering import NamedClusters, OnlineKMeans
from wardline.operators.linear import matrix_to_weight_table
from wardline.operators.pca import PCAModel
from wardline.operators.tree import Node
from wardline.sources import files
from wardline.workspace import create_dataframe_from_columns

CENTERS_SCHEMA = "cluster int, gained bigint, center array<double>, weight double"
_MOMENTS_SCHEMA = "kind string, term string, mean double, deviation double"
_PCA_FEATURES_SCHEMA = f"idx int, {_MOMENTS_SCHEMA}, loadings array<double>"


def _read_manifest(spark: SparkSession, path: str) -> dict:
    manifest = files.read_json(spark, f"{path}/_manifest.json")
    if not manifest:
        raise FileNotFoundError(f"No completely saved model at {path}")
    return manifest


def save_weights(weights: DataFrame, path: str) -> None:
    """Save linear model or ensemble weights. The directory must not contain unrelated files."""
    existing_paths = files.glob(weights.sparkSession, f"{path}/[^_.]*")
    if not all(
        name.endswith(".parquet") and "/part-" in name for name in existing_paths
    ):
        raise FileExistsError(
            f"{path} holds more than an earlier model, so it is not replaced"
        )
    keys = [F.col(name).cast("bigint") for name in ("model_id", "idx")]
    weights.select(*keys, "weight").write.parquet(path, mode="overwrite")


def load_weights(spark: SparkSession, path: str) -> DataFrame:
    """Load ``model_id, idx, weight`` for all models in a directory, ignoring marker files."""
    return spark.read.schema(schemas.MODEL_WEIGHTS).parquet(path)


def weight_vector(weights: DataFrame, width: int) -> np.ndarray:
    """Collect a single model's weight table into a matrix of shape ``(1, width)``."""
    table = weights.select("idx", "weight").limit(width + 1).toArrow()
    if table.num_rows > width:
        raise ValueError(f"Expected one model of at most {width} weights")
    matrix = np.zeros((1, width))
    matrix[0, table["idx"].to_numpy()] = table["weight"].to_numpy()
    return matrix


def save_vocabulary(vocabulary: DataFrame, path: str) -> None:
    """Save each event code's feature index and maximum count for later scoring runs."""
    vocabulary.withColumn("idx", F.col("idx").cast("int")).write.parquet(
        path, mode="overwrite"
    )


def load_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Load the vocabulary as ``event_id, idx, max_count, patients``."""
    return spark.read.schema(schemas.VOCABULARY).parquet(path)


def save_moments(moments: DataFrame, path: str) -> None:
    """Save clinic feature means and standard deviations for standardising new patients."""
    moments.write.parquet(path, mode="overwrite")


def load_moments(spark: SparkSession, path: str) -> DataFrame:
    """Load the feature statistics as ``kind, term, mean, deviation``."""
    return spark.read.schema(_MOMENTS_SCHEMA).parquet(path)


def save_classifier(
    spark: SparkSession, classifier: classifiers.Classifier, path: str
) -> None:
    """Save a classifier as a new version, which becomes current once fully written."""
    version = f"version={uuid.uuid4().hex}"
    manifest = {"kind": classifier.kind, "version": version}
    model_dir = f"{path}/{version}"
    if isinstance(classifier, classifiers.LinearClassifier):
        save_weights(matrix_to_weight_table(spark, classifier.weights[None]), model_dir)
        manifest |= {
            "width": len(classifier.weights),
            "intercept": classifier.intercept,
        }
    elif isinstance(classifier, classifiers.TreeClassifier):
        nodes = [[node_id, *node] for node_id, node in classifier.nodes.items()]
        files.write_json(spark, f"{model_dir}/nodes.json", nodes)
        manifest |= {"width": classifier.width}
    else:
        files.copy_folder(spark, classifier.path, model_dir)
        manifest |= {"groves": classifier.groves, "width": classifier.width}
    files.write_json(spark, f"{path}/_manifest.json", manifest)


def _load_spark_ml_tree(
    spark: SparkSession, model_dir: str
) -> classifiers.TreeClassifier:
    """Load a decision tree in the ``pyspark.ml`` format used by earlier releases."""
    rows_by_id = {
        row.id: row for row in spark.read.parquet(f"{model_dir}/data").collect()
    }

    def build_subtree(node_id: int, row: Row) -> dict[int, Node]:
        positive_rate = row.impurityStats[1] / sum(row.impurityStats)
        if row.leftChild < 0:
            return {node_id: Node(positive_rate)}
        node = Node(
            positive_rate, row.split.featureIndex, *row.split.leftCategoriesOrThreshold
        )
        left = rows_by_id[row.leftChild]
        right = rows_by_id[row.rightChild]
        return (
            {node_id: node}
            | build_subtree(2 * node_id, left)
            | build_subtree(2 * node_id + 1, right)
        )

    width = spark.read.json(f"{model_dir}/metadata").first().numFeatures
    return classifiers.TreeClassifier(build_subtree(1, rows_by_id[0]), width)


def load_classifier(spark: SparkSession, path: str) -> classifiers.Classifier:
    """Load the most recently saved classifier, regardless of its type."""
    manifest = _read_manifest(spark, path)
    kind = manifest["kind"]
    model_dir = f"{path}/{manifest['version']}"
    if kind == classifiers.TreeClassifier.kind:
        if "width" not in manifest:
            return _load_spark_ml_tree(spark, model_dir)
        node_records = files.read_json(spark, f"{model_dir}/nodes.json")
        nodes = {node_id: Node(*node) for node_id, *node in node_records}
        return classifiers.TreeClassifier(nodes, manifest["width"])
    if kind == classifiers.ForestClassifier.kind:
        return classifiers.ForestClassifier(
            model_dir, manifest["groves"], manifest["width"]
        )
    classifier_cls = {
        subclass.kind: subclass
        for subclass in classifiers.LinearClassifier.__subclasses__()
    }[kind]
    (weights,) = weight_vector(load_weights(spark, model_dir), manifest["width"])
    return classifier_cls(weights, manifest["intercept"])


def save_pca_model(spark: SparkSession, pca_model: PCAModel, path: str) -> None:
    """Save the feature index, scaling statistics and principal components."""
    columns = {
        "idx": np.arange(len(pca_model.terms)),
        "kind": pca_model.kinds,
        "term": pca_model.terms,
        "mean": pca_model.means,
        "deviation": pca_model.deviations,
        "loadings": pca_model.loadings.tolist(),
    }
    create_dataframe_from_columns(spark, columns, _PCA_FEATURES_SCHEMA).write.parquet(
        path, mode="overwrite"
    )
    files.write_json(
        spark, f"{path}/_manifest.json", {"variances": pca_model.variances.tolist()}
    )


def load_pca_model(spark: SparkSession, path: str) -> PCAModel:
    """Load a PCA model for projecting new patients."""
    variances = np.array(_read_manifest(spark, path)["variances"])
    table = (
        spark.read.schema(_PCA_FEATURES_SCHEMA).parquet(path).toArrow().sort_by("idx")
    )
    return PCAModel(
        kinds=table["kind"].to_pylist(),
        terms=table["term"].to_pylist(),
        means=table["mean"].to_numpy(),
        deviations=table["deviation"].to_numpy(),
        loadings=np.reshape(
            table["loadings"].to_pylist(), (table.num_rows, len(variances))
        ),
        variances=variances,
    )


def save_named_clusters(
    spark: SparkSession, clusters: NamedClusters, path: str
) -> None:
    """Save the PCA model, the cluster centres and each cluster's phenotype."""
    files.write_json(spark, f"{path}/_manifest.json", {})
    save_pca_model(spark, clusters.space, f"{path}/principal_space")
    manifest = {"centers": clusters.centers.tolist(), "phenotypes": clusters.phenotypes}
    files.write_json(spark, f"{path}/_manifest.json", manifest)


def load_named_clusters(spark: SparkSession, path: str) -> NamedClusters:
    """Load phenotype-labelled clusters for assigning new patients."""
    manifest = _read_manifest(spark, path)
    pca_model = load_pca_model(spark, f"{path}/principal_space")
    centers = np.reshape(
        manifest["centers"], (len(manifest["centers"]), pca_model.dimensions)
    )
    return NamedClusters(pca_model, centers, manifest["phenotypes"])


def centers_to_table(spark: SparkSession, state: OnlineKMeans) -> DataFrame:
    """Convert online k-means state to a DataFrame with one row per cluster."""
    columns = {
        "cluster": np.arange(len(state.weights)),
        "gained": state.gained,
        "center": state.centers.tolist(),
        "weight": state.weights,
    }
    return create_dataframe_from_columns(spark, columns, CENTERS_SCHEMA)


def centers_from_table(df: DataFrame) -> OnlineKMeans:
    """Restore online k-means state from the output of ``centers_to_table``."""
    rows = sorted(df.select("cluster", "center", "weight", "gained").collect())
    _, centers, weights, assigned_counts = map(np.array, zip(*rows))
    return OnlineKMeans(centers, weights, assigned_counts)


def save_centers(spark: SparkSession, state: OnlineKMeans, path: str) -> None:
    """Save cluster centres and weights so that a later batch can resume from them."""
    centers_to_table(spark, state).write.parquet(path, mode="overwrite")


def load_centers(spark: SparkSession, path: str) -> OnlineKMeans:
    """Load saved cluster centres and weights."""
    return centers_from_table(spark.read.schema(CENTERS_SCHEMA).parquet(path))
