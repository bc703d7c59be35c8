"""Queries for training, tuning and validating mortality models."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import classifiers, features, validation
from wardline.operators.classifiers import Classifier
from wardline.operators.minibatch import Hyperparameters
from wardline.plans import studies
from wardline.plans.linear_models import train_minibatch_epochs, train_per_learning_rate
from wardline.plans.sample_files import write_labelled_samples
from wardline.queries.features import event_count_features
from wardline.queries.samples import samples
from wardline.sources.model_store import (
    load_classifier,
    load_vocabulary,
    save_classifier,
)
from wardline.sources.svmlight import SampleFiles
from wardline.sources.warehouse import read_hospital_tables, read_table
from wardline.workspace import (
    create_dataframe_from_columns,
    materialize,
    create_scratch_dir,
)


def _fit_and_save(
    spark: SparkSession, folder: str, output: str | None, learner: validation.Learner
) -> Classifier:
    """Fit a model on the training set, save it and return the reloaded copy."""
    model = learner(samples(spark, folder, "train"))
    path = f"{output or create_scratch_dir(spark)}/{model.kind}"
    save_classifier(spark, model, path)
    return load_classifier(spark, path)


def logistic_regression_weights(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit and save a logistic regression; return its weights by code (intercept at index -1)."""
    model = _fit_and_save(spark, folder, output, classifiers.fit_logistic_regression)
    columns = {
        "idx": range(-1, len(model.weights)),
        "weight": [model.intercept, *model.weights],
    }
    weights = create_dataframe_from_columns(spark, columns, "idx int, weight double")
    weights_with_codes = weights.join(
        read_table(spark, folder, "event_feature_map"), "idx", "left"
    )
    return weights_with_codes.select("idx", "event_id", "weight")


def linear_svm_predictions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit and save a linear SVM; return the margin for each training and validation sample."""
    model = _fit_and_save(spark, folder, output, classifiers.fit_linear_svm)
    return model.predict(samples(spark, folder, "train", "validate"))


def decision_tree_predictions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit and save a depth-5 decision tree; return each training and validation sample's leaf."""
    model = _fit_and_save(spark, folder, output, classifiers.fit_decision_tree)
    return model.predict(samples(spark, folder, "train", "validate"))


def random_forest_predictions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit and save a 600-tree random forest; return its predictions on the validation set."""
    model = _fit_and_save(spark, folder, output, classifiers.fit_random_forest)
    return model.predict(samples(spark, folder, "validate").drop("sample_set"))


def forest_leaf_size_search(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Tune the minimum leaf size by validation ROC AUC and save the best random forest."""
    validation_df = materialize(samples(spark, folder, "validate"))
    report, best_model = validation.search_leaf_size(
        samples(spark, folder, "train"), validation_df
    )
    save_classifier(
        spark, best_model, f"{output or create_scratch_dir(spark)}/{best_model.kind}"
    )
    return report


def minibatch_logistic_descent(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run two resumable epochs of mini-batch gradient descent and return the weights."""
    train_df = samples(spark, folder, "train")
    return train_minibatch_epochs(
        train_df,
        output or create_scratch_dir(spark),
        2,
        Hyperparameters(eta=1.0, mu=0.001),
    )


def train_on_own_samples(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train and save three single-epoch models from raw events, sized to the fitted vocabulary.

    Return each code's weight per learning rate, and the number of samples containing the code.
    """
    output = output or create_scratch_dir(spark)
    write_labelled_samples(*read_hospital_tables(spark, folder), output)
    sample_files = SampleFiles.open(spark, f"{output}/samples_with_ids")
    weights = train_per_learning_rate(
        sample_files, f"{output}/models", etas=(0.01, 0.05, 0.1)
    )
    weights_with_codes = weights.join(
        load_vocabulary(spark, f"{output}/fitted_vocabulary"), "idx"
    )
    return weights_with_codes.select("eta", "idx", "event_id", "samples", "weight")


def sgd_parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute validation loss and ROC AUC over a 3x3 learning rate and regularization grid."""
    param_grid = [
        Hyperparameters(*params)
        for params in product((0.01, 0.1, 1.0), (0.0, 0.01, 0.1))
    ]
    train_df = samples(spark, folder, "train")
    validation_df = samples(spark, folder, "validate")
    return validation.sweep_hyperparameters(
        train_df, validation_df, "line_id", param_grid
    )


def out_of_fold_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hospital patient's out-of-fold mortality probability."""
    feature_map = read_table(spark, folder, "event_feature_map")
    patient_samples, _ = features.build_samples(
        event_count_features(spark, folder), feature_map
    )
    predictions = validation.out_of_fold(materialize(patient_samples), "patient_id")
    return predictions.select(
        "patient_id", "fold", "label", "probability", "prediction"
    )


def ensemble_mortality_study(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train a bagged ensemble from raw events and report holdout ROC AUC; resume from ``output``."""
    return studies.ensemble_study(
        *read_hospital_tables(spark, folder), output or create_scratch_dir(spark)
    )
