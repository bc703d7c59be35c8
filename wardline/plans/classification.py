"""Jobs that compare and validate classifiers on sample files and score new patients.

Sample directories written by this library include width and layout metadata. For other files, pass
``feature_count`` if it is not the default, and ``with_ids`` if each line starts with a patient id.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import schemas
from wardline.operators import classifiers, features, linear, sampling, validation
from wardline.plans.sample_files import write_scoring_features
from wardline.sources import model_store
from wardline.sources.delimited import DatasetFolder, read_delimited, write_predictions
from wardline.sources.svmlight import SampleFiles
from wardline.workspace import run_concurrently, materialize

LEARNERS = {
    **validation.STANDARD_LEARNERS,
    "random_forest": classifiers.fit_random_forest,
}


def compare_classifiers(
    spark: SparkSession,
    train_path: str,
    validation_path: str | None = None,
    feature_count: int | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Report metrics for logistic regression, a linear SVM and a decision tree.

    Each model is evaluated on the training file and, if provided, on the validation file.
    """
    train_files = SampleFiles.open(spark, train_path, feature_count, with_ids)
    readers = {"train": train_files.read}
    if validation_path:
        validation_files = SampleFiles.open(
            spark, validation_path, feature_count, with_ids
        )
        readers["validate"] = partial(
            validation_files.read, min_width=train_files.width
        )
    sample_sets = dict(zip(readers, run_concurrently(spark, readers.values())))
    return validation.compare_classifiers(
        sample_sets["train"], sample_sets, train_files.width
    )


def cross_validation_report(
    spark: SparkSession,
    samples_path: str,
    folds: int = sampling.FOLDS,
    trials: int = sampling.TRIALS,
    test_share: float = sampling.TEST_SHARE,
    feature_count: int | None = None,
    seed: int = sampling.SHUFFLE_SEED,
    with_ids: bool = False,
) -> DataFrame:
    """Estimate logistic regression accuracy and AUC using unshuffled k-fold and random splits."""
    source = SampleFiles.open(spark, samples_path, feature_count, with_ids)
    samples = source.read(numbered=True)
    splitters = {
        "kfold": partial(sampling.kfold_tests, samples, "line_id", folds),
        "randomized": partial(
            sampling.shuffle_tests, samples, "line_id", trials, test_share, seed
        ),
    }
    schemes = dict(zip(splitters, run_concurrently(spark, splitters.values())))
    return validation.cross_validate(samples, schemes, source.width)


def _build_new_patient_samples(
    source: DatasetFolder, vocabulary_path: str | None
) -> DataFrame:
    counts = features.count_features(source.events())
    if vocabulary_path is None:
        return features.build_samples(counts, source.feature_map())[0]
    vocabulary = model_store.load_vocabulary(source.spark, vocabulary_path)
    return features.collect_sparse(features.encode_features(counts, vocabulary))


def publish_predictions(scored: DataFrame, path: str) -> DataFrame:
    """Write each patient's ``prediction`` as ``label`` and return the materialized rows."""
    predictions = scored.withColumn("label", F.col("prediction").cast("double")).drop(
        "prediction"
    )
    predictions = materialize(predictions)
    write_predictions(predictions, path)
    return predictions


def predict_new_patients(
    spark: SparkSession,
    dataset: str,
    train_path: str,
    output: str,
    vocabulary_path: str | None = None,
    trees: int = classifiers.FOREST_TREES,
    feature_count: int | None = None,
    multiline: bool = False,
    with_ids: bool = False,
) -> DataFrame:
    """Train a random forest on sample files and predict outcomes for new patients.

    ``dataset`` contains their ``events.csv``, already filtered to the observation windows, and
    ``event_feature_map.csv``. Counts are scaled by the new patients' own maxima unless
    ``vocabulary_path`` points to the training run's ``fitted_vocabulary``, which is recommended.
    Returns ``patient_id, probability, label``.
    """
    samples = _build_new_patient_samples(
        DatasetFolder(spark, dataset, multiline), vocabulary_path
    )
    samples = write_scoring_features(samples, output).select("patient_id", "features")
    train_files = SampleFiles.open(spark, train_path, feature_count, with_ids)
    forest = classifiers.fit_random_forest(train_files.read(), train_files.width, trees)
    return publish_predictions(forest.predict(samples), f"{output}/predictions")


def score_new_patients(
    spark: SparkSession,
    dataset: str,
    model_path: str,
    output: str,
    vocabulary_path: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Predict outcomes for new patients with a saved ensemble, without retraining.

    Inputs and scaling are the same as in ``predict_new_patients``.
    """
    samples = _build_new_patient_samples(
        DatasetFolder(spark, dataset, multiline), vocabulary_path
    )
    scored = linear.score_ensemble(samples, model_store.load_weights(spark, model_path))
    return publish_predictions(scored, f"{output}/predictions")


def score_scaled_events(
    events: DataFrame,
    feature_map: DataFrame,
    maxima: DataFrame,
    weights: DataFrame,
    output: str,
) -> DataFrame:
    """Scale windowed event counts by the given maxima, score them and write ``predictions``.

    Only codes with both a feature index and a maximum are used. ``features`` is the patient's
    feature count, and ``above_max`` counts values above the training maximum, which are not clipped.
    """
    vocabulary = materialize(features.map_features(maxima.drop("idx"), feature_map))
    encoded = features.encode_features(features.count_features(events), vocabulary)
    samples = features.collect_sparse(encoded).withColumns(
        {
            "entries": F.size("features"),
            "above_max": F.size(F.filter("features", lambda entry: entry.value > 1)),
        }
    )
    scored = linear.score_ensemble(samples, weights).withColumnRenamed(
        "entries", "features"
    )
    return publish_predictions(scored, f"{output}/predictions")


def score_with_training_maxima(
    spark: SparkSession,
    events_path: str,
    feature_map_path: str,
    maxima_path: str,
    model_path: str,
    output: str,
    multiline: bool = False,
) -> DataFrame:
    """Score new patients with a saved ensemble, scaling by the saved training maxima.

    The events and feature map are CSV files with headers, and the maxima are a
    ``fitted_vocabulary``. Each patient is scored independently of the others.
    """
    read_csv = partial(read_delimited, spark, header=True, multiline=multiline)
    return score_scaled_events(
        read_csv(events_path, schemas.EVENTS),
        read_csv(feature_map_path, schemas.FEATURE_MAP),
        model_store.load_vocabulary(spark, maxima_path),
        model_store.load_weights(spark, model_path),
        output,
    )


def train_classifier(
    spark: SparkSession,
    kind: str,
    train_path: str,
    model_path: str,
    feature_count: int | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Fit and save a logistic_regression, svm, decision_tree or random_forest on sample files."""
    return train_classifiers(
        spark, train_path, {kind: model_path}, feature_count, with_ids
    )


def train_classifiers(
    spark: SparkSession,
    train_path: str,
    model_paths: Mapping[str, str],
    feature_count: int | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Fit and save each classifier in ``model_paths`` concurrently, parsing the files only once."""
    if not model_paths.keys() <= LEARNERS.keys():
        raise ValueError(f"The kind must be one of {', '.join(LEARNERS)}")
    train_files = SampleFiles.open(spark, train_path, feature_count, with_ids)
    samples = train_files.read()

    def fit_and_save(kind: str) -> None:
        model = LEARNERS[kind](samples, train_files.width)
        model_store.save_classifier(spark, model, model_paths[kind])

    run_concurrently(spark, [partial(fit_and_save, kind) for kind in model_paths])
    return samples.agg(F.count("*").alias("samples"), F.sum("label").alias("positives"))


def score_with_saved_classifier(
    spark: SparkSession,
    model_path: str,
    samples_path: str,
    output: str,
    feature_count: int | None = None,
) -> DataFrame:
    """Score sample lines that start with a patient id, using a saved model of any kind.

    Returns ``classifier, patient_id, score, label``. For an SVM, the score is the margin.
    """
    model = model_store.load_classifier(spark, model_path)
    source = SampleFiles.open(spark, samples_path, feature_count, labelled=False)
    scored = model.predict(source.read(min_width=model.width)).select(
        F.lit(model.kind).alias("classifier"),
        "patient_id",
        F.col(model.score).alias("score"),
        "prediction",
    )
    return publish_predictions(scored, f"{output}/predictions")
