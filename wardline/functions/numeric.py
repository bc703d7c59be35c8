"""Numeric column expressions shared by features, models and sampling."""

import json

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql import functions as F

# 13 hexadecimal digits are 52 bits, which a double can represent exactly.
_HASH_HEX_DIGITS = 13


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that missing values have a single representation."""
    return F.when(~F.isnan(value), value)


def array_literal(values: ArrayLike, element_type: str = "double") -> Column:
    """Build an array literal of any depth, sent to the JVM in one call regardless of size."""
    array = np.asarray(values)
    data_type = "array<" * array.ndim + element_type + ">" * array.ndim
    return F.from_json(F.lit(json.dumps(array.tolist())), data_type)


def array_sum(values: Column) -> Column:
    """Sum the elements of an array from left to right."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    """Return the mean of an array, or null if it is empty."""
    return F.try_divide(array_sum(values), F.size(values))


def array_index_of(values: Column, value: Column) -> Column:
    """Return the zero-based index of the first occurrence of a value in an array."""
    return (F.array_position(values, value) - 1).cast("int")


def sigmoid(margin: Column) -> Column:
    """Apply the logistic function. Extreme margins saturate to exactly 0 or 1."""
    return 1 / (1 + F.exp(-margin))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute the negative log-likelihood of the true label from a margin without overflow."""
    neg_signed_margin = F.when(label == 1, -margin).otherwise(margin)
    return F.greatest(neg_signed_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(neg_signed_margin))
    )


def predicted_label(probability: Column) -> Column:
    """Return 1 if the probability is strictly greater than 0.5, otherwise 0."""
    return (probability > 0.5).cast("int")


def deterministic_uniform(
    key: Column, seed: int, stream_id: Column | int = 0
) -> Column:
    """Hash the key, seed and random stream ID to a uniform value in [0, 1).

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    stream_id = F.lit(stream_id).cast("string")
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), stream_id, key.cast("string")))
    return (
        F.conv(F.substring(digest, 1, _HASH_HEX_DIGITS), 16, 10).cast("bigint")
        / 16**_HASH_HEX_DIGITS
    )
