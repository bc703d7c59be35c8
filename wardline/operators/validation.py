"""Model comparison, cross-validation and hyperparameter tuning.

Samples are scanned many times, so materialize them first to avoid recomputing a long lazy plan.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.numeric import array_mean, log_loss, sigmoid
from wardline.operators import classifiers, linear, minibatch, sampling
from wardline.operators.classifiers import Classifier, ForestClassifier
from wardline.operators.metrics import classification_metrics, roc_auc, round_score
from wardline.schemas import FEATURE_COUNT
from wardline.workspace import (
    run_concurrently,
    create_dataframe_from_columns,
    materialize,
)

Learner = Callable[[DataFrame, int], Classifier]
SubsetLearner = Callable[[DataFrame, Sequence[Column], int], Sequence[Classifier]]

STANDARD_LEARNERS: Mapping[str, Learner] = {
    "logistic_regression": classifiers.fit_logistic_regression,
    "svm": classifiers.fit_linear_svm,
    "decision_tree": classifiers.fit_decision_tree,
}
LEAF_SIZES = (1, 5, 10, 50, 200, 500)


def _with_placeholder_row(predictions: DataFrame) -> DataFrame:
    """Append a null-label row so that a group with no samples still appears in the metrics."""
    null_row = create_dataframe_from_columns(
        predictions.sparkSession, {"label": [None]}, "label int"
    )
    return predictions.select("label", "prediction").unionByName(
        null_row, allowMissingColumns=True
    )


def compare_classifiers(
    train: DataFrame,
    sample_sets: Mapping[str, DataFrame],
    width: int = FEATURE_COUNT,
    learners: Mapping[str, Learner] = STANDARD_LEARNERS,
) -> DataFrame:
    """Fit each learner on ``train`` and report its metrics on each named sample set."""
    fit_tasks = [partial(learner, train, width) for learner in learners.values()]
    predictions = [
        _with_placeholder_row(model.predict(samples)).withColumns(
            {"classifier": F.lit(name), "sample_set": F.lit(sample_set)}
        )
        for name, model in zip(
            learners, run_concurrently(train.sparkSession, fit_tasks)
        )
        for sample_set, samples in sample_sets.items()
    ]
    keys = ["classifier", "sample_set"]
    return classification_metrics(
        reduce(DataFrame.unionByName, predictions), keys
    ).select(
        *keys,
        (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias("lines"),
        (F.col("tp") + F.col("fn")).alias("positives"),
        *["tp", "fp", "accuracy", "auc", "precision", "recall", "f1"],
    )


def fit_separately(
    learner: Learner, samples: DataFrame, subsets: Sequence[Column], width: int
) -> list[Classifier]:
    """Fit one model per subset, for learners that cannot share passes over the data.

    Bind ``learner`` with ``partial`` to get a ``SubsetLearner``.
    """
    fit_tasks = [partial(learner, samples.filter(subset), width) for subset in subsets]
    return run_concurrently(samples.sparkSession, fit_tasks)


def held_out_predictions(
    samples: DataFrame,
    test_filters: Sequence[Column],
    width: int = FEATURE_COUNT,
    learner: SubsetLearner = classifiers.fit_logistic_regressions,
) -> DataFrame:
    """For each test filter, score the matching samples with a model trained on the rest.

    The filters come from ``sampling.kfold_tests`` or ``sampling.shuffle_tests``, and are
    numbered from 1 in ``trial``.
    """
    models = learner(samples, [~test_filter for test_filter in test_filters], width)
    return models[0].predict_trials(models, samples, test_filters)


def out_of_fold(
    samples: DataFrame,
    key: str,
    folds: int = sampling.FOLDS,
    width: int = FEATURE_COUNT,
    learner: SubsetLearner = classifiers.fit_logistic_regressions,
) -> DataFrame:
    """Return each sample with its ``fold`` and its out-of-fold prediction."""
    test_filters = sampling.kfold_tests(samples, key, folds)
    return held_out_predictions(
        samples, test_filters, width, learner
    ).withColumnRenamed("trial", "fold")


def cross_validate(
    samples: DataFrame,
    schemes: Mapping[str, Sequence[Column]],
    width: int = FEATURE_COUNT,
    learner: SubsetLearner = classifiers.fit_logistic_regressions,
) -> DataFrame:
    """Compute ``test_lines, accuracy, auc`` for each trial of each named scheme of test filters.

    Trial 0 is the scheme's summary row, with total test lines and unweighted mean metrics.
    """
    trials = {
        (scheme, trial): test_filter
        for scheme, test_filters in schemes.items()
        for trial, test_filter in enumerate(test_filters, start=1)
    }
    held_out = held_out_predictions(samples, list(trials.values()), width, learner)
    # A null-label row keeps each trial in the output, even if its test set is empty.
    placeholders = create_dataframe_from_columns(
        samples.sparkSession, {"trial": range(1, len(trials) + 1)}, "trial int"
    )
    scheme, trial_number = (
        F.element_at(F.lit(list(values)), F.col("trial")) for values in zip(*trials)
    )
    return (
        classification_metrics(
            held_out.unionByName(placeholders, allowMissingColumns=True), ["trial"]
        )
        .withColumn("scheme", scheme)
        .withColumn("trial", F.explode(F.array(trial_number, F.lit(0))))
        .groupBy("scheme", "trial")
        .agg(
            F.sum(F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias(
                "test_lines"
            ),
            F.avg("accuracy").alias("accuracy"),
            F.avg("auc").alias("auc"),
        )
    )


def search_leaf_size(
    train: DataFrame,
    validation: DataFrame,
    leaf_sizes: Sequence[int] = LEAF_SIZES,
    trees: int = 100,
    width: int = FEATURE_COUNT,
) -> tuple[DataFrame, ForestClassifier]:
    """Return the validation ROC AUC for each minimum leaf size, along with the best forest.

    Ties go to the larger leaf size, which gives the simpler forest.
    """
    spark = train.sparkSession
    train = materialize(train)

    def compute_auc(forest: ForestClassifier) -> float | None:
        return roc_auc(forest.predict(validation), F.col("probability")).first().auc

    # A fitted forest holds only its directory path. Prediction loads groups of its trees into
    # memory, so limit concurrency to three forests.
    forests = classifiers.fit_random_forests(train, leaf_sizes, width, trees)
    aucs = run_concurrently(
        spark, [partial(compute_auc, forest) for forest in forests], at_once=3
    )
    best_index = max(range(len(aucs)), key=lambda i: (aucs[i] or 0.0, leaf_sizes[i]))
    report = create_dataframe_from_columns(
        spark, {"min_leaf": leaf_sizes, "auc": aucs}, "min_leaf int, auc double"
    )
    return (
        report.select(
            "min_leaf",
            F.lit(train.count()).cast("bigint").alias("train_lines"),
            F.lit(validation.count()).cast("bigint").alias("validate_lines"),
            "auc",
            (F.col("min_leaf") == leaf_sizes[best_index]).alias("best"),
        ),
        forests[best_index],
    )


def sweep_hyperparameters(
    train: DataFrame,
    validation: DataFrame,
    key: str,
    settings: Sequence[minibatch.Hyperparameters],
    width: int = FEATURE_COUNT,
) -> DataFrame:
    """Train all settings in one shared mini-batch pass and report log loss and ROC AUC for each."""
    initial_weights = np.zeros((len(settings), width))
    weights = minibatch.run_epoch(
        minibatch.split_batches(train, key), initial_weights, settings
    )

    scored = materialize(
        linear.with_matrix_margins(validation, weights)
        .select("label", F.posexplode_outer("margins").alias("row", "margin"))
        .select((F.col("row") + 1).alias("setting"), "label", "margin")
    )
    losses = scored.groupBy("setting").agg(
        F.avg(log_loss(F.col("margin"), F.col("label"))).alias("log_loss")
    )
    aucs = roc_auc(scored, round_score(sigmoid(F.col("margin"))), ["setting"])
    report_columns = {
        "setting": range(1, len(settings) + 1),
        "eta": [float(setting.eta) for setting in settings],
        "mu": [float(setting.mu) for setting in settings],
        "weight_norm": np.linalg.norm(weights, axis=1),
    }
    schema = "setting int, eta double, mu double, weight_norm double"
    report = create_dataframe_from_columns(train.sparkSession, report_columns, schema)
    return report.join(losses, "setting", "left").join(aucs, "setting", "left")


def auc_by_ensemble_size(samples: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute the ROC AUC of each model and of the cumulative mean ensemble, in model id order."""
    scored, model_ids = linear.with_probabilities(
        samples.select("label", "features"), weights
    )

    def build_scores(prob: Column, index: Column) -> Column:
        mean_prob = array_mean(F.slice("probabilities", 1, index + 1))
        return F.struct(
            (index + 1).alias("members"), prob.alias("own"), mean_prob.alias("mean")
        )

    scores = scored.select(
        "label", F.inline(F.transform("probabilities", build_scores))
    )
    curves = scores.unpivot(
        ["label", "members"], ["own", "mean"], "curve", "probability"
    )
    aucs = (
        roc_auc(curves, round_score(), ["members", "curve"])
        .groupBy("members")
        .agg(
            F.max(F.when(F.col("curve") == "own", F.col("auc"))).alias("member_auc"),
            F.max(F.when(F.col("curve") == "mean", F.col("auc"))).alias("ensemble_auc"),
        )
    )
    model_columns = {"model_id": model_ids, "members": range(1, len(model_ids) + 1)}
    models = create_dataframe_from_columns(
        samples.sparkSession, model_columns, "model_id bigint, members int"
    )
    return models.join(aucs, "members", "left").select(
        *model_columns, "member_auc", "ensemble_auc"
    )
