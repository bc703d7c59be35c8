"""Scoring for logistic regression models without an intercept.

Models are stored as a table of ``model_id, idx, weight``; missing indices have weight 0. Samples
are any rows with a sparse ``features`` column. Their other columns are passed through.
"""

from collections.abc import Callable
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import sparse
from wardline.functions.numeric import (
    array_literal,
    array_mean,
    predicted_label,
    sigmoid,
)
from wardline.schemas import MODEL_WEIGHTS
from wardline.workspace import create_dataframe_from_columns, materialize

# Maximum number of weights sent with the tasks at once (32 MB).
MAX_INLINE_WEIGHTS = 4_000_000


def matrix_to_weight_table(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Convert a models-by-features matrix to a weight table with 1-based model ids."""
    model_indices, feature_indices = np.indices(matrix.shape)
    columns = {
        "model_id": model_indices.ravel() + 1,
        "idx": feature_indices.ravel(),
        "weight": matrix.ravel(),
    }
    return create_dataframe_from_columns(spark, columns, MODEL_WEIGHTS)


@cache
def _chunk_dot_products(start: int) -> Column:
    """Build the dot-product expression for the weight chunk beginning at ``start``.

    Cached because iterative training scores with new weights at every step.
    """
    return F.transform("_matrix", lambda row: sparse.dot(F.col("features"), row, start))


def _with_chunked_margins(
    samples_df: DataFrame,
    load_chunk: Callable[[int, int], np.ndarray],
    shape: tuple[int, int],
    max_inline: int,
) -> DataFrame:
    """Add ``margins`` for a weight matrix read in feature ranges by ``load_chunk(start, stop)``.

    Weights are sent to the executors, at most ``max_inline`` at a time, to avoid a shuffle.
    """
    num_models, num_features = shape
    chunk_size = max(1, max_inline // max(1, num_models))
    scored_df = samples_df
    for start in range(0, max(1, num_features), chunk_size):
        # As a literal, the chunk would be printed in every plan and serialized element by element.
        chunk_data = {
            "rows": [list(load_chunk(start, min(num_features, start + chunk_size)))]
        }
        chunk_df = create_dataframe_from_columns(
            samples_df.sparkSession, chunk_data, "rows array<array<double>>"
        )
        margins = _chunk_dot_products(start)
        if start:
            scored_df = materialize(scored_df)
            margins = F.zip_with("margins", margins, lambda a, b: a + b)
        scored_df = scored_df.withColumn("_matrix", chunk_df.scalar())
        scored_df = scored_df.select(*samples_df.columns, margins.alias("margins"))
    return scored_df


def with_matrix_margins(
    samples_df: DataFrame, matrix: np.ndarray, max_inline: int = MAX_INLINE_WEIGHTS
) -> DataFrame:
    """Add ``margins``: the dot product of ``features`` with each row of a local matrix."""
    return _with_chunked_margins(
        samples_df, lambda start, stop: matrix[:, start:stop], matrix.shape, max_inline
    )


def with_margins(
    samples_df: DataFrame, weights_df: DataFrame, max_inline: int = MAX_INLINE_WEIGHTS
) -> tuple[DataFrame, list[int]]:
    """Add ``margins``, one per model in a weight table, and also return the sorted model ids.

    At most ``max_inline`` weights are collected to the driver at a time.
    """
    model_ids, num_features = weights_df.agg(
        F.sort_array(F.collect_set("model_id")), F.greatest(F.max("idx") + 1, F.lit(0))
    ).first()

    def load_chunk(start: int, stop: int) -> np.ndarray:
        chunk_df = weights_df.select("model_id", "idx", "weight").filter(
            f"idx >= {start} AND idx < {stop}"
        )
        chunk_model_ids, feature_indices, values = (
            column.to_numpy() for column in chunk_df.toArrow().columns
        )
        matrix = np.zeros((len(model_ids), stop - start))
        matrix[np.searchsorted(model_ids, chunk_model_ids), feature_indices - start] = (
            values
        )
        return matrix

    return (
        _with_chunked_margins(
            samples_df, load_chunk, (len(model_ids), num_features), max_inline
        ),
        model_ids,
    )


def weights_by_position(weights_df: DataFrame) -> tuple[DataFrame, list[int]]:
    """Pivot to ``idx, weights`` with one weight per model, and also return the sorted model ids."""
    model_ids = sorted(
        row.model_id for row in weights_df.select("model_id").distinct().collect()
    )
    weight_exprs = [
        F.zeroifnull(F.max(F.when(F.col("model_id") == model_id, F.col("weight"))))
        for model_id in model_ids
    ]
    return (
        weights_df.groupBy("idx").agg(F.array(*weight_exprs).alias("weights")),
        model_ids,
    )


def with_probabilities(
    samples_df: DataFrame, weights_df: DataFrame
) -> tuple[DataFrame, list[int]]:
    """Replace ``features`` with per-model ``probabilities``, and also return the model ids."""
    scored_df, model_ids = with_margins(samples_df, weights_df)
    scored_df = scored_df.withColumn("probabilities", F.transform("margins", sigmoid))
    return scored_df.drop("features", "margins"), model_ids


def _with_prediction(scored_df: DataFrame) -> DataFrame:
    return scored_df.drop("probabilities").withColumn(
        "prediction", predicted_label(F.col("probability"))
    )


def score_linear(samples_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Return one row per sample and model, with ``model_id, probability, prediction``."""
    scored_df, model_ids = with_probabilities(samples_df, weights_df)
    model_scores = F.inline(
        F.arrays_zip(array_literal(model_ids, "bigint"), "probabilities")
    )
    return _with_prediction(
        scored_df.select("*", model_scores.alias("model_id", "probability"))
    )


def score_ensemble(samples_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Return one row per sample, with the mean ``probability`` over models and its ``prediction``."""
    scored_df, _ = with_probabilities(samples_df, weights_df)
    return _with_prediction(
        scored_df.withColumn("probability", array_mean(F.col("probabilities")))
    )


def score_members_and_ensemble(
    samples_df: DataFrame, weights_df: DataFrame
) -> DataFrame:
    """Return one row per sample and ``scorer``, which is either a model id or ``ensemble``."""
    scored_df, model_ids = with_probabilities(samples_df, weights_df)
    scorer_names = array_literal([*map(str, model_ids), "ensemble"], "string")
    probabilities = F.concat(
        "probabilities", F.array(array_mean(F.col("probabilities")))
    )
    scores = F.inline(F.arrays_zip(scorer_names, probabilities))
    return _with_prediction(
        scored_df.select("*", scores.alias("scorer", "probability"))
    )
