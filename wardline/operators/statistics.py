"""Exact descriptive statistics of the event log, per patient and per cohort."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.cohorts import (
    COHORTS,
    FAMILIES,
    code_family,
    cohort_name,
    deaths,
    filter_family,
    drop_null_patient_ids,
    with_cohort,
)
from wardline.workspace import create_dataframe_from_columns

MEASURES = ("event_count", "encounter_count", "record_length")
TOP_CODES = 5


def record_length() -> Column:
    """Return the number of days from ``first_date`` to ``last_date``."""
    return F.datediff("last_date", "first_date").alias("record_length")


def patient_activity(events: DataFrame) -> DataFrame:
    """Compute each patient's total and per-family event counts, encounters and record length.

    An encounter is a day with events. Pre-aggregating by day gives an exact encounter count and
    limits skew, since each patient is reduced to one row per day.
    """
    count_exprs = {"event_count": F.count("event_id")} | {
        f"{family.lower()}_events": F.count_if(F.col("event_id").startswith(family))
        for family in sorted(FAMILIES)
    }
    daily_counts = (
        drop_null_patient_ids(events)
        .groupBy("patient_id", "event_date")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    return (
        daily_counts.groupBy("patient_id")
        .agg(
            *[F.sum(name).alias(name) for name in count_exprs],
            F.count("event_date").alias("encounter_count"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
        .select("*", record_length())
    )


def patient_measures(events: DataFrame, mortality: DataFrame) -> DataFrame:
    """Return ``cohort, measure, value`` for each non-null measure of each patient with events."""
    patients = with_cohort(patient_activity(events), mortality)
    return patients.unpivot("cohort", list(MEASURES), "measure", "value").dropna(
        subset="value"
    )


def cohort_statistics(events: DataFrame, mortality: DataFrame) -> DataFrame:
    """Compute ``avg, median, min, max`` per cohort and measure, over patients with events.

    The median is computed only for record length. It is exact but cheap, since the aggregate keeps
    one counter per distinct number of days.
    """
    record_days = F.when(F.col("measure") == "record_length", F.col("value"))
    return (
        patient_measures(events, mortality)
        .groupBy("cohort", "measure")
        .agg(
            F.avg("value").alias("avg"),
            F.median(record_days).alias("median"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
    )


def registry_statistics(events: DataFrame, mortality: DataFrame) -> DataFrame:
    """Aggregate each measure per cohort, averaging the dead cohort over all registered deaths.

    Deceased patients without events lower the average but not the minimum. Always returns six rows.
    """
    patients = patient_activity(events).join(deaths(mortality), "patient_id", "full")
    measure_values = patients.select(cohort_name(), "patient_id", *MEASURES).unpivot(
        ["cohort", "patient_id"], list(MEASURES), "measure", "value"
    )
    cohorts, measures = zip(*product(COHORTS, MEASURES))
    placeholders = create_dataframe_from_columns(
        events.sparkSession,
        {"cohort": cohorts, "measure": measures},
        "cohort string, measure string",
    )
    return (
        measure_values.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("cohort", "measure")
        .agg(
            F.count("patient_id").alias("patients"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.try_divide(F.zeroifnull(F.sum("value")), F.count("patient_id")).alias(
                "avg_value"
            ),
        )
    )


def code_counts(labelled_events: DataFrame) -> DataFrame:
    """Count labelled diagnosis, lab and drug events, returning ``cohort, event_id, events``."""
    coded_events = filter_family(labelled_events, *FAMILIES)
    return coded_events.groupBy(cohort_name(), "event_id").agg(
        F.count("*").alias("events")
    )


def top_codes(counts: DataFrame, k: int = TOP_CODES) -> DataFrame:
    """Return the top ``k`` codes by count per cohort and family, with ties by descending code."""
    rank_window = Window.partitionBy("cohort", "family").orderBy(
        F.desc("events"), F.desc("event_id")
    )
    return (
        counts.select("*", code_family())
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= k)
        .select("cohort", "family", "place", "event_id", "events")
    )
