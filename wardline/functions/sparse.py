"""Sparse features: an ``array<struct<idx: int, value: double>>`` in ascending index order."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def entry(idx: Column, value: Column) -> Column:
    """One element of a sparse feature array."""
    return F.struct(idx.cast("int").alias("idx"), value.cast("double").alias("value"))


def collect_entries(idx: Column, value: Column) -> Column:
    """The aggregate that makes sparse features of a group's rows, skipping null indices."""
    return F.sort_array(F.collect_list(F.when(idx.isNotNull(), entry(idx, value))))


def dot(features: Column, weights: Column, start: int = 0) -> Column:
    """The dot product with a dense array that begins at position ``start``. Others weigh 0."""

    def add(total: Column, pair: Column) -> Column:
        return (
            total
            + F.coalesce(F.get(weights, pair.idx - start), F.lit(0.0)) * pair.value
        )

    return F.aggregate(features, F.lit(0.0), add)


def as_lists(features: Column) -> list[Column]:
    """The columns ``indices`` and ``feature_values``, for consumers without nested types."""
    return [features["idx"].alias("indices"), features["value"].alias("feature_values")]


def to_vector(features: Column, width: int) -> Column:
    """A ``pyspark.ml`` sparse vector.

    No cast leads from a struct to the vector type, but ``from_json`` reads its storage layout,
    which keeps the conversion out of Python.
    """
    layout = F.struct(
        F.lit(0).alias("type"),
        F.lit(width).alias("size"),
        features["idx"].alias("indices"),
        features["value"].alias("values"),
    )
    document = F.to_json(F.struct(layout.alias("vector")))
    return F.from_json(document, StructType().add("vector", VectorUDT()))["vector"]
