"""Audits of the events an observation window retains or drops, for use before building features."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.numeric import nan_to_null
from wardline.operators.features import map_features
from wardline.operators.windows import (
    OBSERVATION_DAYS,
    PREDICTION_DAYS,
    anchor_to_timelines,
    observed_events,
    timelines,
)


def event_attrition(
    events: DataFrame,
    mortality: DataFrame,
    feature_map: DataFrame,
    prediction_days: int = PREDICTION_DAYS,
    observation_days: int = OBSERVATION_DAYS,
) -> DataFrame:
    """Count events and patients by label and ``fate`` (the first exclusion reason, or ``kept``).

    Every event is counted once. Events with a null ``patient_id`` get label -1.
    """
    anchored = anchor_to_timelines(
        events.select("patient_id", "event_id", "event_date", "event_value"),
        timelines(events, mortality),
        prediction_days,
    )
    status = (
        F.when(F.isnull("patient_id"), "no_patient")
        .when(F.isnull("index_date"), "no_index_date")
        .when(F.isnull("event_date"), "no_date")
        .when(F.col("time_difference") < 0, "after_index")
        .when(F.col("time_difference") > observation_days, "before_window")
        .when(F.isnull("event_id"), "no_code")
        .when(nan_to_null(F.col("event_value")).isNull(), "no_value")
        .when(F.isnull("idx"), "unmapped")
        .otherwise("kept")
    )
    return (
        map_features(anchored, feature_map)
        .groupBy(F.coalesce("label", F.lit(-1)).alias("label"), status.alias("fate"))
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("patient_id").alias("patients"),
        )
    )


def window_sweep(
    events: DataFrame,
    mortality: DataFrame,
    prediction_days: Sequence[int] = (0, 30, 90),
    observation_days: Sequence[int] = (365, 1000, 2000),
) -> DataFrame:
    """Report training set size and class balance for each prediction gap and window length pair.

    Events are anchored once and each setting is a column, to avoid duplicating rows per setting.
    """
    settings = {
        f"window_{gap}_{days}": (gap, days)
        for gap, days in product(prediction_days, observation_days)
    }
    max_lookback_days = max(prediction_days) + max(observation_days)

    def in_window(gap: int, days: int) -> Column:
        return (F.col("time_difference") - F.col("label") * gap).between(0, days)

    event_counts = (
        observed_events(events, mortality, 0, max_lookback_days)
        .groupBy("patient_id", "label", "event_id")
        .agg(
            *[
                F.count_if(in_window(*setting)).alias(name)
                for name, setting in settings.items()
            ]
        )
    )
    subtotals = event_counts.groupingSets(
        [["patient_id", "label"], ["event_id"]], "patient_id", "label", "event_id"
    ).agg(
        *[
            F.struct(
                F.sum(name).alias("events"),
                F.count_if(F.col(name) > 0).alias("entries"),
            ).alias(name)
            for name in settings
        ]
    )

    def summarize_window(name: str, gap: int, days: int) -> Column:
        is_code_row = F.col("event_id").isNotNull()
        has_events = F.col(f"{name}.events") > 0
        return F.struct(
            F.lit(gap).alias("prediction_days"),
            F.lit(days).alias("observation_days"),
            F.zeroifnull(F.sum(F.when(is_code_row, F.col(f"{name}.events")))).alias(
                "events"
            ),
            F.count_if(has_events & ~is_code_row).alias("samples"),
            F.count_if(has_events & (F.col("label") == 1)).alias("dead_samples"),
            F.count_if(has_events & is_code_row).alias("features"),
            F.zeroifnull(F.sum(F.when(is_code_row, F.col(f"{name}.entries")))).alias(
                "entries"
            ),
        )

    summaries = F.array(
        *[summarize_window(name, *setting) for name, setting in settings.items()]
    )
    return subtotals.agg(summaries.alias("summaries")).select(F.inline("summaries"))
