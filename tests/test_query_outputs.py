"""Tests for the side outputs that queries write alongside their results."""

from collections import Counter

from pyspark.sql import functions as F

from tests.support import assert_rows_equal, read_output_lines, run_sql
from wardline.operators import clinical_features
from wardline.queries import clinic, cohorts, features, samples, scoring
from wardline.sources import model_store, svmlight


def sample_texts(folder: str) -> dict[int, str]:
    lines = run_sql("FROM sample_lines", folder).to_pydict()
    return dict(zip(lines["line_id"], lines["line_text"]))


def test_each_cohort_partition_is_readable_after_rerun(spark, odd_folder, tmp_path):
    for _ in range(2):
        result = cohorts.split_events_by_cohort(spark, odd_folder, str(tmp_path))
    expected = run_sql(cohorts.SPLIT_EVENTS_BY_COHORT_SQL, odd_folder)[
        "cohort"
    ].to_pylist()
    for cohort, event_count in Counter(expected).items():
        assert (
            spark.read.parquet(f"{tmp_path}/events_by_cohort/cohort={cohort}").count()
            == event_count
        )
    assert result.count() == len(expected)


def test_train_test_split_writes_each_valid_line_once_unchanged(
    spark, odd_folder, tmp_path
):
    texts = sample_texts(odd_folder)
    result = samples.train_test_split(spark, odd_folder, str(tmp_path)).collect()
    for split in ("training", "testing"):
        expected = [texts[row.line_id] for row in result if row.split == split]
        assert sorted(read_output_lines(tmp_path / split)) == sorted(expected)


def test_invalid_lines_are_quarantined_unchanged(spark, odd_folder, tmp_path):
    texts = sample_texts(odd_folder)
    invalid = samples.parse_svmlight_samples(spark, odd_folder, str(tmp_path)).filter(
        "NOT valid"
    )
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "line_id", "line_text"
    )
    assert_rows_equal(
        quarantine, [(row.line_id, texts[row.line_id]) for row in invalid.collect()]
    )
    assert quarantine.count() == 32


def test_scoring_features_are_sorted_by_patient_and_round_trip(
    spark, odd_folder, tmp_path
):
    result = sorted(
        features.export_scoring_features(spark, odd_folder, str(tmp_path)).collect()
    )
    assert read_output_lines(tmp_path / "features_with_ids") == [
        row.line for row in result
    ]
    assert read_output_lines(tmp_path / "features_with_dummy_label") == [
        row.dummy_line for row in result
    ]

    reloaded = svmlight.read_svmlight(
        spark, f"{tmp_path}/features_with_ids", svmlight.UNLABELLED_LAYOUT
    )
    assert_rows_equal(
        reloaded.select(svmlight.format_sample_line("patient_id")),
        [(row.line,) for row in result],
    )


def test_prediction_file_is_sorted_by_patient(spark, odd_folder, tmp_path):
    result = sorted(
        scoring.score_new_patients_ensemble(spark, odd_folder, str(tmp_path)).collect()
    )
    expected = [f"{row.patient_id},{row.label}" for row in result]
    assert read_output_lines(tmp_path / "predictions") == [
        "patient_id,label",
        *expected,
    ]


def test_labels_and_tuples_are_written_tab_separated(spark, odd_folder, tmp_path):
    clinic.t2dm_phenotype(spark, odd_folder, str(tmp_path))
    clinic.clinical_feature_tuples(spark, odd_folder, str(tmp_path))
    assert {"by zone\t1", "same day\t3"} <= set(
        read_output_lines(tmp_path / "phenotypes")
    )
    assert "zero\tlab\tsérique\t0.0" in read_output_lines(tmp_path / "feature_tuples")


def test_saved_moments_standardize_single_patient(spark, odd_folder, tmp_path):
    patient_filter = F.col("patient_id") == "by zone"
    expected = (
        clinic.standardize_features(spark, odd_folder, str(tmp_path))
        .filter(patient_filter)
        .collect()
    )
    moments = model_store.load_moments(spark, f"{tmp_path}/feature_moments")
    tuples = clinic.candidate_feature_tuples(spark, odd_folder).filter(patient_filter)
    assert expected
    assert_rows_equal(
        clinical_features.standardize(tuples, moments), [tuple(row) for row in expected]
    )
