"""Mini-batch gradient descent for logistic regression models without an intercept.

Each step is one Spark job that sums the batch gradient by feature index. The driver holds only that
sum and the weights, both the size of the model, so the query plan does not grow across steps.
Multiple hyperparameter settings are trained in the same job, as rows of one weight matrix.
"""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.numeric import log_loss, predicted_label, sigmoid
from wardline.operators.linear import with_matrix_margins
from wardline.workspace import materialize, scratch_scope

BATCHES = 10


class Hyperparameters(NamedTuple):
    """Learning rate (``eta``) and L2 regularization strength (``mu``)."""

    eta: float
    mu: float


class StepResult(NamedTuple):
    """Updated weights, with each model's sample count and pre-update metrics on the batch."""

    weights: np.ndarray
    samples: np.ndarray
    correct: np.ndarray
    log_loss: np.ndarray


def batch_number(key: str, num_batches: int = BATCHES) -> Column:
    """Return a sample's batch index: its integer key modulo ``num_batches``."""
    return F.pmod(key, F.lit(num_batches)).cast("int").alias("batch")


def split_batches(
    samples_df: DataFrame, key: str, num_batches: int = BATCHES
) -> list[DataFrame]:
    """Materialize the samples partitioned by batch, so each step reads only its own files."""
    batched_df = samples_df.select("label", "features", batch_number(key, num_batches))
    materialized_df = materialize(batched_df, partition_by=["batch"])
    return [
        materialized_df.filter(F.col("batch") == batch) for batch in range(num_batches)
    ]


@cache
def _step_columns() -> tuple[list[Column], Column, list[Column], list[Column]]:
    """Build a step's per-sample columns, exploded features, grouping keys and aggregations.

    Cached because they never change, and rebuilding them takes as long as running a small step.
    """
    label, margin = F.col("label"), F.col("margin")
    sample_columns = [
        F.col("model"),
        F.col("features"),
        (label - sigmoid(margin)).alias("residual"),
        (predicted_label(sigmoid(margin)) == label).alias("right"),
        log_loss(margin, label).alias("loss"),
    ]
    entries = F.posexplode_outer("features").alias("position", "entry")
    group_keys = [F.col("model"), F.zeroifnull("entry.idx").alias("idx")]
    is_first_entry = F.zeroifnull("position") == 0
    aggregations = [
        F.zeroifnull(F.sum(F.col("residual") * F.col("entry.value"))).alias("gradient"),
        F.count_if(is_first_entry).alias("samples"),
        F.count_if(is_first_entry & F.col("right")).alias("correct"),
        F.sum(F.when(is_first_entry, F.col("loss")).otherwise(0.0)).alias("loss"),
    ]
    return sample_columns, entries, group_keys, aggregations


def gradient_step(
    batch_df: DataFrame, weights: np.ndarray, hyperparams: Sequence[Hyperparameters]
) -> StepResult:
    """Add ``eta`` times the batch's mean gradient, then apply a weight decay of ``2 * eta * mu``.

    If the batch has a ``model_ids`` column (1-based), each sample contributes only to those models.
    Models with no samples in the batch are left unchanged.
    """
    margins_df = with_matrix_margins(batch_df, weights).select(
        "*", F.posexplode_outer("margins").alias("model", "margin")
    )
    if "model_ids" in batch_df.columns:
        margins_df = margins_df.filter("array_contains(model_ids, model + 1)")
    sample_columns, entries, group_keys, aggregations = _step_columns()
    exploded_df = margins_df.select(*sample_columns).select("*", entries)
    sums = exploded_df.groupBy(*group_keys).agg(*aggregations).toArrow()

    def to_matrix(name: str) -> np.ndarray:
        matrix = np.zeros_like(weights)
        matrix[sums["model"].to_numpy(), sums["idx"].to_numpy()] = sums[name].to_numpy()
        return matrix

    num_samples, num_correct, loss = (
        to_matrix(name).sum(axis=1) for name in ("samples", "correct", "loss")
    )
    batch_sizes = np.maximum(num_samples, 1)
    eta, mu = np.array(hyperparams, dtype=float).T[:, :, None]
    new_weights = (weights + eta * to_matrix("gradient") / batch_sizes[:, None]) * (
        1 - 2 * eta * mu
    )
    new_weights = np.where(num_samples[:, None] > 0, new_weights, weights)
    return StepResult(
        new_weights,
        num_samples.astype(np.int64),
        num_correct.astype(np.int64),
        loss / batch_sizes,
    )


def run_epoch(
    batches: Sequence[DataFrame],
    weights: np.ndarray,
    hyperparams: Sequence[Hyperparameters],
) -> np.ndarray:
    """Run one gradient step per batch, in order, and return the updated weights."""
    for batch_df in batches:
        with scratch_scope(batch_df.sparkSession):
            weights = gradient_step(batch_df, weights, hyperparams).weights
    return weights
