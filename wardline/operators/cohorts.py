"""Assign patients and their events to the dead or alive cohort.

A patient is dead if any of their mortality rows has label 1; the earliest date among those rows is
the death date. All other patients are alive. Rows with a null ``patient_id`` are excluded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.numeric import nan_to_null
from wardline.operators.joins import skew_join, with_key_counts

COHORTS = ("alive", "dead")

# Event code prefixes for diagnoses, lab tests and drugs.
FAMILIES = ("DIAG", "LAB", "DRUG")


def cohort_name() -> Column:
    """Return the ``cohort`` column: ``dead`` for label 1, otherwise ``alive``."""
    return F.when(F.col("label") == 1, "dead").otherwise("alive").alias("cohort")


def code_family() -> Column:
    """Return the family matching the ``event_id`` prefix (case-sensitive), or null."""
    code = F.col("event_id")
    return F.coalesce(
        *[F.when(code.startswith(name), name) for name in FAMILIES]
    ).alias("family")


def filter_family(events: DataFrame, *prefixes: str) -> DataFrame:
    """Filter to events whose code starts with any of the prefixes."""
    matches_prefix = F.lit(False)
    for prefix in prefixes:
        matches_prefix |= F.col("event_id").startswith(prefix)
    return events.filter(matches_prefix)


def drop_null_patient_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``patient_id``."""
    return df.filter(F.col("patient_id").isNotNull())


def conform_events(events: DataFrame) -> DataFrame:
    """Drop free text and events with a null ``patient_id``, and convert NaN values to null."""
    value = nan_to_null(F.col("event_value")).alias("event_value")
    return drop_null_patient_ids(events).select(
        "patient_id", "event_id", "event_date", value
    )


def death_records(mortality: DataFrame) -> DataFrame:
    """Return the mortality rows that record a patient's death."""
    return drop_null_patient_ids(mortality).filter(F.col("label") == 1)


def deaths(mortality: DataFrame) -> DataFrame:
    """Return one ``patient_id, death_date, label`` row per dead patient. The date can be null."""
    return (
        death_records(mortality)
        .groupBy("patient_id")
        .agg(F.min("death_date").alias("death_date"), F.lit(1).alias("label"))
    )


def with_cohort(patients: DataFrame, mortality: DataFrame) -> DataFrame:
    """Add ``cohort`` to a table that has one row per patient."""
    labels = deaths(mortality).select("patient_id", "label")
    return patients.join(labels, "patient_id", "left").select(
        *patients.columns, cohort_name()
    )


def join_patient_attributes(events: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join per-patient ``attributes`` to events, handling skew on ``patient_id``."""
    return skew_join(events, attributes, "patient_id", scatter_by=["event_id"])


def attach_outcome(events: DataFrame, mortality: DataFrame) -> DataFrame:
    """Add ``label`` (1 for dead, 0 for alive), dropping events with a null ``patient_id``."""
    events = drop_null_patient_ids(events)
    labels = with_key_counts(
        deaths(mortality).select("patient_id", "label"), events, "patient_id"
    )
    return join_patient_attributes(events, labels.fillna({"label": 0}))


def dead_events(labelled_events: DataFrame) -> DataFrame:
    """Filter labelled events to the dead cohort."""
    return labelled_events.filter(F.col("label") == 1)


def alive_events(labelled_events: DataFrame) -> DataFrame:
    """Filter labelled events to the alive cohort."""
    return labelled_events.filter(F.col("label") == 0)
