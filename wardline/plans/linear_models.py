"""Train and evaluate gradient descent logistic regression models on sample files.

Sample folders written by this library record their feature count and layout. For other files, pass
``feature_count`` if it is not the default, and ``with_ids`` if each line starts with a patient id.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.numeric import array_literal
from wardline.operators import calibration, linear, metrics, minibatch, sampling, sgd
from wardline.plans.resume import ResumableRun, input_fingerprint
from wardline.schemas import FEATURE_COUNT
from wardline.sources.delimited import read_delimited, write_delimited
from wardline.sources.model_store import load_weights, save_weights, weight_vector
from wardline.sources.svmlight import SampleFiles
from wardline.sources.text import read_lines
from wardline.workspace import materialize

_ROC_CURVE_SCHEMA = (
    "point bigint, threshold double, true_positives bigint, false_positives bigint, tpr double, "
    "fpr double, auc double"
)


def train_sgd_model(
    spark: SparkSession,
    samples_path: str,
    model_path: str,
    eta: float = sgd.DEFAULT_LEARNING_RATE,
    mu: float = sgd.DEFAULT_REG_PARAM,
    feature_count: int | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Train a logistic regression model with one SGD pass over sample files and save it."""
    source = SampleFiles.open(spark, samples_path, feature_count, with_ids)
    samples = source.read(numbered=True)
    save_weights(sgd.train_sgd(samples, "line_id", eta, mu, source.width), model_path)
    return load_weights(spark, model_path).select(F.col("idx").cast("int"), "weight")


def train_bagged_ensemble(
    spark: SparkSession,
    samples_path: str,
    model_path: str,
    models: int = sampling.ENSEMBLE_SIZE,
    ratio: float = sampling.ENSEMBLE_RATIO,
    eta: float = sgd.DEFAULT_LEARNING_RATE,
    mu: float = sgd.DEFAULT_REG_PARAM,
    feature_count: int | None = None,
    seed: int = sampling.SAMPLING_SEED,
    with_ids: bool = False,
) -> DataFrame:
    """Train logistic regression models on random subsets of the samples and save the ensemble."""
    source = SampleFiles.open(spark, samples_path, feature_count, with_ids)
    samples = source.read(numbered=True)
    ensemble = sgd.train_ensemble(
        samples, "line_id", models, ratio, eta, mu, source.width, seed
    )
    save_weights(ensemble, model_path)
    return ensemble


def train_per_learning_rate(
    source: SampleFiles,
    output: str,
    etas: Sequence[float],
    mu: float = sgd.DEFAULT_REG_PARAM,
) -> DataFrame:
    """Train one model per learning rate in a single pass, and save each to ``eta=<rate>``.

    Returns ``eta, idx, weight`` and the number of ``samples`` that contain the feature.
    """
    samples = source.read(numbered=True)
    param_grid = [minibatch.Hyperparameters(eta, mu) for eta in etas]
    weights = sgd.train_single_pass(samples, "line_id", param_grid, source.width)
    for model_id, eta in enumerate(etas, start=1):
        save_weights(
            weights.filter(F.col("model_id") == model_id), f"{output}/eta={eta}"
        )
    sample_counts = (
        samples.select(F.explode("features.idx").alias("idx")).groupBy("idx").count()
    )
    return weights.join(sample_counts, "idx", "left").select(
        F.element_at(array_literal(etas), F.col("model_id").cast("int")).alias("eta"),
        F.col("idx").cast("int"),
        "weight",
        F.zeroifnull("count").alias("samples"),
    )


def train_minibatch_epochs(
    samples: DataFrame,
    output: str,
    passes: int,
    hyperparams: minibatch.Hyperparameters,
    batches: int = minibatch.BATCHES,
    width: int = FEATURE_COUNT,
    fingerprint: str | None = None,
) -> DataFrame:
    """Run mini-batch gradient descent, checkpointing to ``pass=<n>`` after each epoch.

    ``samples`` must have a ``line_id`` column. A rerun with the same settings and input
    ``fingerprint`` resumes from the last checkpoint. Returns ``idx, weight``.
    """
    if passes < 1:
        raise ValueError("At least one pass is needed")
    spark = samples.sparkSession
    input_hash = fingerprint or input_fingerprint(samples)
    minibatches = minibatch.split_batches(samples, "line_id", batches)

    def load_checkpoint(epoch: int) -> DataFrame:
        return load_weights(spark, f"{output}/pass={epoch}")

    def train_epoch(epoch: int) -> None:
        initial_weights = (
            weight_vector(load_checkpoint(epoch - 1), width)
            if epoch > 1
            else np.zeros((1, width))
        )
        weights = minibatch.run_epoch(minibatches, initial_weights, [hyperparams])
        save_weights(
            linear.matrix_to_weight_table(spark, weights), f"{output}/pass={epoch}"
        )

    run = ResumableRun(spark, output)
    settings = hyperparams._asdict() | {
        "inputs": input_hash,
        "batches": batches,
        "width": width,
    }
    for epoch in range(1, passes + 1):
        run.stage(
            f"pass_{epoch}", partial(train_epoch, epoch), [f"pass={epoch}"], **settings
        )
    return load_checkpoint(passes).select(F.col("idx").cast("int"), "weight")


def train_minibatch_model(
    spark: SparkSession,
    samples_path: str,
    output: str,
    passes: int = 2,
    eta: float = 1.0,
    mu: float = 0.001,
    batches: int = minibatch.BATCHES,
    feature_count: int | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Train logistic regression on sample files with resumable mini-batch gradient descent."""
    source = SampleFiles.open(spark, samples_path, feature_count, with_ids)
    samples = source.read(numbered=True)
    fingerprint = input_fingerprint(read_lines(spark, samples_path))
    hyperparams = minibatch.Hyperparameters(eta, mu)
    return train_minibatch_epochs(
        samples, output, passes, hyperparams, batches, source.width, fingerprint
    )


def write_roc_curve(scored: DataFrame, score: Column, output: str) -> DataFrame:
    """Write the ordered ROC points to ``roc``, with the AUC on every row, and return them."""
    curve = metrics.roc_curve(scored, score)
    write_delimited(curve, f"{output}/roc", header=True, order_by=["point"])
    return curve


def read_roc_auc(spark: SparkSession, output: str) -> float | None:
    """Read the AUC written by ``write_roc_curve``."""
    return (
        read_delimited(spark, f"{output}/roc", _ROC_CURVE_SCHEMA, header=True)
        .first()
        .auc
    )


def _score_source(weights: DataFrame, source: SampleFiles) -> DataFrame:
    max_index = weights.agg(F.max("idx")).first()[0]
    if max_index is None:
        raise ValueError("The model folder holds no weights")
    return linear.score_ensemble(source.read(min_width=max_index + 1), weights)


def evaluate_saved_model(
    spark: SparkSession,
    model_path: str,
    samples_path: str,
    output: str,
    feature_count: int | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Write the exact ROC curve of a saved model, using the first if the folder has several."""
    weights = load_weights(spark, model_path)
    first_model = weights.filter(
        F.col("model_id") == weights.agg(F.min("model_id")).first()[0]
    )
    scored = _score_source(
        first_model, SampleFiles.open(spark, samples_path, feature_count, with_ids)
    )
    return write_roc_curve(scored, metrics.round_score(), output)


def evaluate_saved_ensemble(
    spark: SparkSession,
    model_path: str,
    samples_path: str,
    output: str,
    feature_count: int | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Write the exact ROC curve of a saved ensemble's mean probability."""
    source = SampleFiles.open(spark, samples_path, feature_count, with_ids)
    scored = _score_source(load_weights(spark, model_path), source)
    return write_roc_curve(scored, metrics.round_score(), output)


def risk_calibration_report(
    spark: SparkSession,
    model_path: str,
    samples_path: str,
    output: str,
    groups: int = calibration.RISK_GROUPS,
    feature_count: int | None = None,
) -> DataFrame:
    """Compare a saved ensemble's predictions with observed mortality by descending risk group.

    Sample lines must start with patient id and label. Writes each patient's risk and group to
    ``patients``.
    """
    source = SampleFiles.open(spark, samples_path, feature_count, with_ids=True)
    scored = _score_source(load_weights(spark, model_path), source)
    risks = materialize(
        scored.select("patient_id", "label", metrics.round_score().alias("risk"))
    )
    grouped = calibration.with_risk_groups(risks, groups)
    write_delimited(grouped, f"{output}/patients", header=True)
    return calibration.calibration_table(grouped)
