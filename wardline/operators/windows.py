"""Index dates and the observation windows that end on them.

The index date is the day on which a prediction would be made: ``prediction_days`` before death, or
a living patient's last event date. The window looks back ``observation_days``, both ends inclusive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.cohorts import (
    conform_events,
    death_records,
    drop_null_patient_ids,
    join_patient_attributes,
)
from wardline.operators.joins import with_key_counts

PREDICTION_DAYS = 30
OBSERVATION_DAYS = 2000
ANCHORED_COLUMNS = ("patient_id", "event_id", "event_value", "label", "time_difference")


def merge_timelines(partial_timelines: DataFrame) -> DataFrame:
    """Merge timelines into one row per patient. The merge is associative and commutative."""
    return partial_timelines.groupBy("patient_id").agg(
        F.max("label").alias("label"),
        F.max("last_date").alias("last_date"),
        F.min("death_date").alias("death_date"),
        F.sum("key_rows").alias("key_rows"),
    )


def timelines(events: DataFrame, mortality: DataFrame) -> DataFrame:
    """Return ``label, last_date, death_date`` and the event row count (``key_rows``) per patient.

    Deceased patients without events are included. Events with a null code or value still count
    toward ``last_date``.
    """
    event_rows = drop_null_patient_ids(events).select(
        "patient_id",
        F.lit(0).alias("label"),
        F.col("event_date").alias("last_date"),
        F.lit(1).alias("key_rows"),
    )
    death_rows = death_records(mortality).select(
        "patient_id", "label", "death_date", F.lit(0).alias("key_rows")
    )
    return merge_timelines(event_rows.unionByName(death_rows, allowMissingColumns=True))


def index_date(prediction_days: int = PREDICTION_DAYS) -> Column:
    """Return the index date of a timeline row, or null if its source date is null."""
    before_death = F.date_sub("death_date", prediction_days)
    is_deceased = F.col("label") == 1
    return (
        F.when(is_deceased, before_death)
        .otherwise(F.col("last_date"))
        .alias("index_date")
    )


def index_dates(
    events: DataFrame, mortality: DataFrame, prediction_days: int = PREDICTION_DAYS
) -> DataFrame:
    """``patient_id, label, index_date`` for everyone who has events or is dead."""
    return timelines(events, mortality).select(
        "patient_id", "label", index_date(prediction_days)
    )


def anchor_to_timelines(
    rows: DataFrame,
    patients: DataFrame,
    prediction_days: int = PREDICTION_DAYS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Add ``label, index_date`` and ``time_difference`` (days before the index date).

    ``carried`` lists additional columns to join from ``patients``.
    """
    index_date_col = index_date(prediction_days)
    attributes = patients.select(
        "patient_id", "label", index_date_col, *carried, "key_rows"
    )
    return join_patient_attributes(rows, attributes).withColumn(
        "time_difference", F.datediff("index_date", "event_date")
    )


def anchor_events(
    events: DataFrame, mortality: DataFrame, prediction_days: int = PREDICTION_DAYS
) -> DataFrame:
    """Return each event that has a patient id, with its label and ``time_difference``.

    ``time_difference`` is negative for events after the index date.
    """
    anchored = anchor_to_timelines(
        conform_events(events), timelines(events, mortality), prediction_days
    )
    return anchored.select(*ANCHORED_COLUMNS)


def in_window(time_difference: Column, days: int = OBSERVATION_DAYS) -> Column:
    """Check whether ``time_difference`` (days before the index date) is within the window."""
    return time_difference.between(0, days)


def observation_window(anchored: DataFrame, days: int = OBSERVATION_DAYS) -> DataFrame:
    """Filter anchored events to those 0 to ``days`` days before the index date."""
    return anchored.filter(in_window(F.col("time_difference"), days))


def drop_missing(
    events: DataFrame, subset: Sequence[str] = ("patient_id", "event_id", "event_value")
) -> DataFrame:
    """Drop events with a null or NaN in any of the ``subset`` columns."""
    return events.dropna(subset=list(subset))


def observed_events(
    events: DataFrame,
    mortality: DataFrame,
    prediction_days: int = PREDICTION_DAYS,
    observation_days: int = OBSERVATION_DAYS,
) -> DataFrame:
    """Return the anchored events used for features: those in the window with a code and a value."""
    valid_events = conform_events(drop_missing(events))
    anchored = anchor_to_timelines(
        valid_events, timelines(events, mortality), prediction_days
    )
    return observation_window(anchored, observation_days).select(*ANCHORED_COLUMNS)


def events_in_window(
    events: DataFrame, patients: DataFrame, days: int = OBSERVATION_DAYS
) -> DataFrame:
    """Return the events 0 to ``days`` days before a supplied ``index_date`` (one per patient)."""
    events = conform_events(events)
    attributes = with_key_counts(
        patients.select("patient_id", "index_date"), events, "patient_id"
    )
    return (
        join_patient_attributes(events, attributes)
        .filter(F.datediff("index_date", "event_date").between(0, days))
        .select("patient_id", "event_id", "event_value")
    )
