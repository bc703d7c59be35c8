"""Estimates from mergeable sketches, for profiling logs when exact aggregation is too expensive."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.cohorts import (
    FAMILIES,
    code_family,
    cohort_name,
    filter_family,
    drop_null_patient_ids,
)

PERCENTILES = (25, 50, 75, 95)


def measure_quantiles(
    measures: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate percentiles of ``value`` per cohort and measure.

    The relative rank error is at most ``rank_error``.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles_df = measures.groupBy("cohort", "measure").agg(
        F.count("*").alias("patients"),
        F.percentile_approx("value", probabilities, ceil(1 / rank_error)).alias(
            "estimate"
        ),
    )
    pairs = F.arrays_zip(F.lit(list(percentiles)).alias("percentile"), "estimate")
    return quantiles_df.select("cohort", "measure", "patients", F.inline(pairs)).select(
        "cohort", "measure", "percentile", "patients", "estimate"
    )


def approx_patients_per_code(events: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Return each code's exact event count and a HyperLogLog estimate of its distinct patients.

    The standard error is about ``2 ** (-precision_bits / 2)``; rare codes are counted exactly.
    """
    approx_patients = F.hll_sketch_estimate(
        F.hll_sketch_agg("patient_id", precision_bits)
    )
    return (
        drop_null_patient_ids(events)
        .filter(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.count("*").alias("events"), approx_patients.alias("approx_patients"))
    )


def frequent_codes(labelled_events: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return codes that make up at least ``min_support`` of the events in their cohort and family.

    No code below half of ``min_support`` is reported. The fixed-size frequent-items sketch has an
    error below a tenth of ``min_support``, so a threshold of ``0.75 * min_support`` satisfies both
    guarantees.
    """
    threshold = 0.75 * min_support
    top_codes = F.call_function(
        "approx_top_k",
        F.col("event_id"),
        F.lit(ceil(2 / min_support)),
        F.lit(ceil(30 / min_support)),
    )
    return (
        filter_family(labelled_events, *FAMILIES)
        .groupBy(cohort_name(), code_family())
        .agg(F.count("*").alias("family_events"), top_codes.alias("frequent"))
        .select("*", F.inline("frequent").alias("event_id", "approx_events"))
        .filter(F.col("approx_events") >= threshold * F.col("family_events"))
        .select("cohort", "event_id", "family", "family_events", "approx_events")
    )
