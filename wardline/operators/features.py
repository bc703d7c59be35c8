"""Build scaled sparse feature vectors from observed events.

Features stay in long format, one row per patient and code, until ``collect_sparse`` aggregates them
by patient. Each group is bounded by the vocabulary size, regardless of the patient's event count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import sparse
from wardline.operators.joins import join_codes
from wardline.operators.ordering import with_row_numbers
from wardline.operators.windows import (
    OBSERVATION_DAYS,
    PREDICTION_DAYS,
    drop_missing,
    observed_events,
)
from wardline.workspace import materialize


class UnmappedCodeError(ValueError):
    """Raised when observed event codes have no index in the feature map."""


def _patient_columns(rows: DataFrame) -> list[str]:
    return [name for name in ("patient_id", "label") if name in rows.columns]


def count_features(events: DataFrame) -> DataFrame:
    """Compute ``event_count`` per patient and code, keeping any label. Values are not summed."""
    return (
        drop_missing(events)
        .groupBy(*_patient_columns(events), "event_id")
        .agg(F.count("*").alias("event_count"))
    )


def windowed_counts(
    events: DataFrame,
    mortality: DataFrame,
    prediction_days: int = PREDICTION_DAYS,
    observation_days: int = OBSERVATION_DAYS,
) -> DataFrame:
    """``patient_id, label, event_id, event_count`` over the observation windows."""
    return count_features(
        observed_events(events, mortality, prediction_days, observation_days)
    )


def patient_labels(labelled: DataFrame) -> DataFrame:
    """Return the distinct ``patient_id, label`` pairs from labelled events or features."""
    return labelled.select("patient_id", "label").distinct()


def feature_maxima(counts: DataFrame) -> DataFrame:
    """Compute each code's maximum per-patient count (``max_count``) and number of ``patients``."""
    return counts.groupBy("event_id").agg(
        F.max("event_count").alias("max_count"), F.count("*").alias("patients")
    )


def build_vocabulary(counts: DataFrame) -> DataFrame:
    """Return the feature maxima with a 0-based ``idx`` assigned to codes in code point order."""
    indexed = with_row_numbers(feature_maxima(counts), ["event_id"], "idx", start=0)
    return indexed.select("event_id", F.col("idx").cast("int"), "max_count", "patients")


def map_features(features: DataFrame, feature_map: DataFrame) -> DataFrame:
    """Add each code's ``idx`` from ``feature_map``, or null if the code is unmapped."""
    return join_codes(
        features, feature_map.select("event_id", "idx"), ["event_id"], "left"
    )


def mapped_vocabulary(
    counts: DataFrame, feature_map: DataFrame, strict: bool = False
) -> DataFrame:
    """Return the feature maxima with each code's ``idx`` from ``feature_map``, null if unmapped.

    If ``strict`` is set, an unmapped code raises ``UnmappedCodeError`` instead.
    """
    vocabulary = materialize(map_features(feature_maxima(counts), feature_map))
    if strict:
        unmapped = vocabulary.filter(F.isnull("idx"))
        count, example = unmapped.agg(F.count("*"), F.min("event_id")).first()
        if count:
            raise UnmappedCodeError(
                f"{count} codes are not in the feature map, e.g. {example!r}"
            )
    return vocabulary


def encode_features(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``idx`` and ``feature_value``, the event count divided by the code's ``max_count``.

    Out-of-vocabulary codes are dropped. If the vocabulary was fitted on other patients, values can
    exceed 1 and are not clipped.
    """
    lookup = vocabulary.select("event_id", "idx", "max_count")
    scaled = F.try_divide("event_count", "max_count").alias("feature_value")
    return join_codes(counts, lookup, ["event_id"]).select(
        *counts.columns, "idx", scaled
    )


def collect_sparse(encoded: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Collect each patient's entries with a non-null ``idx`` into ``features``, sorted by ``idx``.

    Patients with no such entries are dropped unless ``keep_empty`` is set.
    """
    if not keep_empty:
        encoded = encoded.filter(F.isnotnull("idx"))
    entries = sparse.collect_entries(F.col("idx"), F.col("feature_value"))
    return encoded.groupBy(*_patient_columns(encoded)).agg(entries.alias("features"))


def build_samples(
    counts: DataFrame, feature_map: DataFrame | None = None, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Scale counts by their per-code maxima and return the samples and the fitted vocabulary.

    Feature indices come from ``feature_map`` if provided, otherwise from the observed codes.
    """
    counts = materialize(counts)
    if feature_map is None:
        vocabulary = build_vocabulary(counts)
    else:
        vocabulary = mapped_vocabulary(counts, feature_map, strict)
    return collect_sparse(encode_features(counts, vocabulary)), vocabulary
