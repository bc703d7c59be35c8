"""Single-pass SGD for logistic regression without an intercept, as one model or a bagged ensemble.

The samples are split in key order into ``STEPS`` consecutive mini-batches. Each model starts from
zero weights and takes one ``minibatch.gradient_step`` per batch. Every sample is used exactly once,
and the algorithm is the same regardless of data size or partitioning.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.numeric import array_literal
from wardline.operators import minibatch, sampling
from wardline.operators.linear import matrix_to_weight_table
from wardline.operators.minibatch import Hyperparameters
from wardline.schemas import FEATURE_COUNT
from wardline.workspace import materialize, scratch_scope

DEFAULT_LEARNING_RATE = 0.01
DEFAULT_REG_PARAM = 0.0
STEPS = 20


def train_single_pass(
    samples: DataFrame,
    key: str,
    settings: Sequence[Hyperparameters],
    width: int,
    steps: int = STEPS,
) -> DataFrame:
    """Train one model per hyperparameter set and return ``model_id, idx, weight``.

    Model IDs start at 1.
    """
    spark = samples.sparkSession
    with scratch_scope(spark):
        folds_df = materialize(
            sampling.kfold_assign(samples, key, steps), partition_by=["fold"]
        )
        batches = [
            folds_df.filter(F.col("fold") == fold) for fold in range(1, steps + 1)
        ]
        nonempty_batches = batches[: folds_df.count()]
        weights = minibatch.run_epoch(
            nonempty_batches, np.zeros((len(settings), width)), settings
        )
    return matrix_to_weight_table(spark, weights)


def train_sgd(
    samples: DataFrame,
    key: str,
    eta: float = DEFAULT_LEARNING_RATE,
    mu: float = DEFAULT_REG_PARAM,
    width: int = FEATURE_COUNT,
    steps: int = STEPS,
) -> DataFrame:
    """Train a single model (``model_id`` 1) on all samples."""
    return train_single_pass(samples, key, [Hyperparameters(eta, mu)], width, steps)


def train_ensemble(
    samples: DataFrame,
    key: str,
    models: int = sampling.ENSEMBLE_SIZE,
    ratio: float = sampling.ENSEMBLE_RATIO,
    eta: float = DEFAULT_LEARNING_RATE,
    mu: float = DEFAULT_REG_PARAM,
    width: int = FEATURE_COUNT,
    seed: int = sampling.SAMPLING_SEED,
    steps: int = STEPS,
) -> DataFrame:
    """Train each model on its own random subsample and report its row count as ``sample_size``."""
    assigned_df = samples.withColumn(
        "model_ids", sampling.sample_model_ids(key, models, ratio, seed)
    )
    counts = dict(
        assigned_df.select(F.explode("model_ids").alias("id"))
        .groupBy("id")
        .count()
        .collect()
    )
    sample_sizes = array_literal(
        [counts.get(model, 0) for model in range(1, models + 1)], "bigint"
    )
    model_id = F.col("model_id").cast("int")
    return train_single_pass(
        assigned_df, key, [Hyperparameters(eta, mu)] * models, width, steps
    ).select(
        model_id,
        F.col("idx").cast("int"),
        "weight",
        F.element_at(sample_sizes, model_id).alias("sample_size"),
    )
