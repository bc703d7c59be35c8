"""Tests for cohorts, observation windows and count features against hand-computed results."""

from datetime import date

import pytest

from tests.odd_tables import NAN, date_from_offset
from tests.support import assert_rows_equal
from wardline import schemas
from wardline.operators import cohorts, features, statistics, windows


@pytest.fixture
def tables(spark):
    def build_tables(events, mortality=()):
        rows = [
            (patient_id, code, None, event_date, value)
            for patient_id, code, event_date, value in events
        ]
        return (
            spark.createDataFrame(rows, schemas.EVENTS),
            spark.createDataFrame(list(mortality), schemas.MORTALITY),
        )

    return build_tables


@pytest.fixture
def counts(spark):
    rows = [(1, "DIAG9", 2), (2, "DIAG9", 4), (2, "DIAG10", 1), (3, "diag1", 5)]
    return spark.createDataFrame(
        rows, "patient_id bigint, event_id string, event_count bigint"
    )


def test_attach_outcome_marks_only_label_one_as_dead_without_duplicating_events(tables):
    labelled_df = cohorts.attach_outcome(
        *tables(
            [
                (patient_id, "LAB1", date_from_offset(0), 1.0)
                for patient_id in (1, 2, 3, None)
            ],
            [
                (1, date_from_offset(1), 1),
                (1, None, 1),
                (2, date_from_offset(1), 0),
                (3, date_from_offset(1), None),
            ],
        )
    )
    assert_rows_equal(cohorts.dead_events(labelled_df).select("patient_id"), [(1,)])
    assert_rows_equal(
        cohorts.alive_events(labelled_df).select("patient_id"), [(2,), (3,)]
    )


def test_registry_statistics_include_dead_patients_without_events(tables):
    inputs = tables(
        [(1, "LAB1", date_from_offset(0), None)] * 4,
        [(1, date_from_offset(1), 1), (2, date_from_offset(1), 1)],
    )
    predicate = "cohort = 'dead' AND measure = 'event_count'"
    registry_df = statistics.registry_statistics(*inputs)

    assert statistics.cohort_statistics(*inputs).filter(predicate).first().avg == 4
    assert_rows_equal(
        registry_df.filter(predicate), [("dead", "event_count", 2, 4, 4, 2.0)]
    )
    alive_stats_df = registry_df.filter("cohort = 'alive'").drop("cohort", "measure")
    assert_rows_equal(alive_stats_df, [(0, None, None, None)] * 3)


def test_median_is_interpolated(tables):
    inputs = tables(
        [
            (1, "A", date_from_offset(0), 1.0),
            (2, "A", date_from_offset(0), 1.0),
            (2, "A", date_from_offset(5), 1.0),
        ]
    )
    lengths_df = statistics.cohort_statistics(*inputs).filter(
        "measure = 'record_length'"
    )
    assert lengths_df.first()["median"] == 2.5


def test_index_dates(tables):
    inputs = tables(
        [
            (1, "A", date_from_offset(0), 1.0),
            (2, "A", date_from_offset(0), 1.0),
            (2, None, date_from_offset(9), None),
            (3, "A", None, 1.0),
        ],
        [(1, date(2000, 1, 30), 1), (1, date(2001, 1, 1), 1), (4, None, 1)],
    )
    expected = [
        (1, 1, date(1999, 12, 31)),
        (2, 0, date_from_offset(9)),
        (3, 0, None),
        (4, 1, None),
    ]
    assert_rows_equal(windows.index_dates(*inputs), expected)


def test_window_bounds_are_inclusive(tables):
    events_df, mortality_df = tables(
        [
            (1, f"DIAG{days_before}", date_from_offset(-days_before), 1.0)
            for days_before in (-1, 0, 2000, 2001)
        ],
        [(1, date_from_offset(30), 1)],
    )
    by_anchor_df = windows.observed_events(events_df, mortality_df)
    by_date_df = windows.events_in_window(
        events_df, windows.index_dates(events_df, mortality_df)
    )
    for windowed_df in (by_anchor_df, by_date_df):
        assert_rows_equal(windowed_df.select("event_id"), [("DIAG0",), ("DIAG2000",)])


def test_values_are_counted_not_summed(tables):
    inputs = tables(
        [
            (1, "LAB1", date_from_offset(0), value)
            for value in (7.0, 7.0, 0.0, -1.0, None, NAN)
        ]
    )
    assert_rows_equal(features.windowed_counts(*inputs), [(1, 0, "LAB1", 4)])


def test_features_are_indexed_in_code_point_order_and_scaled_by_max(counts):
    samples_df, vocabulary_df = features.build_samples(counts)
    assert_rows_equal(
        vocabulary_df, [("DIAG10", 0, 1, 1), ("DIAG9", 1, 4, 2), ("diag1", 2, 5, 1)]
    )
    assert_rows_equal(
        samples_df, [(1, [(1, 0.5)]), (2, [(0, 1.0), (1, 1.0)]), (3, [(2, 1.0)])]
    )


def test_unmapped_codes_are_dropped_or_raise_in_strict_mode(spark, counts):
    feature_map_df = spark.createDataFrame(
        [(7, "DIAG9"), (8, "DIAG1")], schemas.FEATURE_MAP
    )
    samples_df, _ = features.build_samples(counts, feature_map_df)
    assert_rows_equal(samples_df, [(1, [(7, 0.5)]), (2, [(7, 1.0)])])
    with pytest.raises(features.UnmappedCodeError, match="2 codes"):
        features.build_samples(counts, feature_map_df, strict=True)


def test_supports_string_patient_ids(tables):
    inputs = tables(
        [(1, "A", date_from_offset(0), 1.0), (2, "A", date_from_offset(0), 1.0)],
        [(1, date_from_offset(40), 1)],
    )
    string_id_inputs = [
        df.withColumn("patient_id", df.patient_id.cast("string")) for df in inputs
    ]
    samples_df, _ = features.build_samples(features.windowed_counts(*string_id_inputs))
    assert_rows_equal(samples_df, [("1", 1, [(0, 1.0)]), ("2", 0, [(0, 1.0)])])
