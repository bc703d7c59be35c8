"""End-to-end tests for file-based jobs. All patient records and malformed lines are synthetic."""

import gzip
import logging
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    assert_rows_equal,
    read_output_lines,
    settings,
)
from wardline import schemas
from wardline.operators import features, sgd
from wardline.plans import (
    classification,
    cohort_reports,
    deliveries,
    linear_models,
    phenotyping,
    sample_files,
    studies,
)
from wardline.plans.feature_store import FeatureStore
from wardline.plans.resume import ResumableRun, input_fingerprint
from wardline.queries import deliveries as delivery_queries
from wardline.queries import features as feature_queries
from wardline.sources import deliveries as feeds
from wardline.sources.batch_tables import BatchLog
from wardline.sources.model_store import load_weights, save_weights
from wardline.sources.warehouse import read_hospital_tables, read_table

EVENTS = """\
10,DIAG1,"fever, mild",2020-01-01,1
10,DIAG1,,2020-01-03,1
10,LAB1,,2020-01-11,
9,DIAG1,,2020-01-01,1
9,DRUG1,,2020-01-01,1
9,DRUG1,,2020-02-15,1
"""
MORTALITY = "9,2020-02-15,1\n"
SAMPLE_TEXT = "1 0:1\n0 1:1\n" * 10 + "broken\n"


class SimulatedCrash(Exception):
    """Raised to simulate a job failing mid-run."""


def stop(*_):
    raise SimulatedCrash


@pytest.fixture
def files(tmp_path):
    contents = {
        "events": EVENTS,
        "mortality": MORTALITY,
        "samples": SAMPLE_TEXT,
        "events.csv": f"patient_id,event_id,event_description,timestamp,value\n{EVENTS}",
        "mortality_events.csv": f"patient_id,timestamp,label\n{MORTALITY}",
        "event_feature_map.csv": "idx,event_id\n1,DIAG1\n0,DRUG1\n",
    }
    for name, text in contents.items():
        (tmp_path / name).write_text(text)
    return {name: str(tmp_path / name) for name in contents} | {
        "dataset": str(tmp_path)
    }


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


def read_text_outputs(output_dir: str) -> dict[str, list[str]]:
    text_dirs = [
        path for path in Path(output_dir).iterdir() if not list(path.glob("*.parquet"))
    ]
    return {path.name: read_output_lines(path) for path in text_dirs}


def test_cohort_report_writes_all_outputs_and_registers_views(spark, files, out):
    cohort_reports.cohort_statistics_report(
        spark, files["events"], files["mortality"], out
    )
    assert read_text_outputs(out) == {
        "event_count_alive": ["3.0,3,3"],
        "event_count_dead": ["3.0,3,3"],
        "encounter_count_alive": ["3.0,3,3"],
        "encounter_count_dead": ["2.0,2,2"],
        "record_length_alive": ["10.0,10.0,10,10"],
        "record_length_dead": ["45.0,45.0,45,45"],
        "common_diag_alive": ["DIAG1,2"],
        "common_diag_dead": ["DIAG1,1"],
        "common_lab_alive": ["LAB1,1"],
        "common_lab_dead": [],
        "common_med_alive": [],
        "common_med_dead": ["DRUG1,2"],
    }
    views = ["hospital_events", "hospital_mortality", "alive_events", "dead_events"]
    assert [spark.table(view).count() for view in views] == [6, 1, 3, 3]


def test_stage_compression_preserves_content_and_order(spark, files, out):
    inputs = files["events"], files["mortality"]
    sample_files.build_training_sets(spark, *inputs, f"{out}/plain")
    sample_files.build_training_sets(
        spark, *inputs, f"{out}/packed", stage_compression="gzip"
    )
    for name, lines in read_text_outputs(f"{out}/plain").items():
        output_dir = Path(out, "packed", name)
        if name in ("samples", "training", "testing", "vocabulary"):
            assert read_output_lines(output_dir) == lines
        else:
            parts = [
                gzip.decompress(part.read_bytes())
                for part in sorted(output_dir.glob("part-*"))
            ]
            assert b"".join(parts).decode().splitlines() == lines != []


def test_build_training_sets_overwrites_partial_output(spark, files, out):
    Path(out, "samples").mkdir(parents=True)
    Path(out, "samples", "part-99999").write_text("left by a stopped run\n")
    sample_files.build_training_sets(spark, files["events"], files["mortality"], out)

    outputs = read_text_outputs(out)
    assert sorted(outputs.pop("training") + outputs.pop("testing")) == sorted(
        outputs["samples"]
    )
    assert outputs == {
        "alive_events": ["10,DIAG1,1.0,0,8", "10,DIAG1,1.0,0,10", "10,LAB1,,0,0"],
        "dead_events": ["9,DIAG1,1.0,1,15", "9,DRUG1,1.0,1,-30", "9,DRUG1,1.0,1,15"],
        "windowed_events": [
            "9,DIAG1,1.0,1,15",
            "9,DRUG1,1.0,1,15",
            "10,DIAG1,1.0,0,8",
            "10,DIAG1,1.0,0,10",
        ],
        "counts": ["9,DIAG1,1", "9,DRUG1,1", "10,DIAG1,2"],
        "indexed_counts": ["9,0,1", "9,1,1", "10,0,2"],
        "scaled_values": ["9,0,0.5", "9,1,1.0", "10,0,1.0"],
        "vocabulary": ["0 DIAG1", "1 DRUG1"],
        "samples": ["1 0:0.500000 1:1.000000", "0 0:1.000000"],
    }


def test_builds_mapped_samples_and_scores_in_same_feature_space(
    spark, files, out, tmp_path
):
    sample_files.build_mapped_samples(
        spark, files["dataset"], out, fail_on_unmapped=True
    )
    outputs = read_text_outputs(out)
    assert outputs["samples"] == ["1 0:1.000000 1:0.500000", "0 1:1.000000"]
    assert outputs["samples_with_ids"] == [
        "9 1 0:1.000000 1:0.500000",
        "10 0 1:1.000000",
    ]
    assert set(outputs["index_dates"]) == {
        "patient_id,index_date",
        "9,2020-01-16",
        "10,2020-01-11",
    }
    assert outputs["scaled_features"][0] == "patient_id,idx,feature_value"

    model_path = str(tmp_path / "model")
    scores_path = str(tmp_path / "scores")
    save_weights(
        spark.createDataFrame([(1, 0, 1.0), (1, 1, -3.0)], schemas.MODEL_WEIGHTS),
        model_path,
    )
    classification.score_new_patients(spark, files["dataset"], model_path, scores_path)
    assert read_text_outputs(scores_path) == {
        "predictions": ["patient_id,label", "9,0.0", "10,0.0"]
    }
    vocabulary_path = f"{out}/fitted_vocabulary"
    classification.score_new_patients(
        spark, files["dataset"], model_path, scores_path, vocabulary_path
    )
    assert read_text_outputs(scores_path) == {
        "predictions": ["patient_id,label", "9,1.0", "10,0.0"]
    }
    inputs = (
        files["events.csv"],
        files["event_feature_map.csv"],
        vocabulary_path,
        model_path,
    )
    scored_df = classification.score_with_training_maxima(spark, *inputs, scores_path)
    assert_rows_equal(scored_df.drop("probability"), [(9, 2, 1, 1.0), (10, 1, 0, 0.0)])


def test_exported_lines_are_ordered_by_row_number(spark, odd_folder, out):
    with settings(spark, LARGE_SCALE_CONF):
        numbered_df = feature_queries.ordered_window_export(spark, odd_folder, out)
    records = [line.split(",") for line in read_output_lines(f"{out}/windowed_events")]
    expected = [
        (row.patient_id, row.time_difference) for row in sorted(numbered_df.collect())
    ]
    assert [(int(record[0]), int(record[-1])) for record in records] == expected


def test_training_overwrites_saved_models_and_evaluation_loads_them(spark, files, out):
    model_path = f"{out}/model"
    ensemble_df = linear_models.train_bagged_ensemble(
        spark, files["samples"], model_path, feature_count=2
    )
    assert_rows_equal(
        load_weights(spark, model_path),
        [tuple(row[:3]) for row in ensemble_df.collect()],
    )
    roc_df = linear_models.evaluate_saved_ensemble(
        spark, model_path, files["samples"], out
    )
    assert roc_df.first().auc == 1

    linear_models.train_sgd_model(spark, files["samples"], model_path, feature_count=2)
    assert load_weights(spark, model_path).count() == 2
    linear_models.evaluate_saved_model(spark, model_path, files["samples"], out)
    header, origin, *points = read_output_lines(f"{out}/roc")
    assert header == "point,threshold,true_positives,false_positives,tpr,fpr,auc"
    assert origin == "0,,0,0,0.0,0.0,1.0"
    assert [point.split(",")[2:4] for point in points] == [["10", "0"], ["10", "10"]]


def test_samples_exceeding_default_feature_count_are_not_skipped(
    spark, files, out, caplog
):
    num_features = schemas.FEATURE_COUNT + 60
    Path(files["events"]).write_text(
        "".join(
            f"{code % 4 + 7},DIAG{code},,2020-01-01,1\n" for code in range(num_features)
        )
    )
    sample_files.build_training_sets(spark, files["events"], files["mortality"], out)
    with caplog.at_level(logging.INFO, "wardline"):
        weights_df = linear_models.train_sgd_model(
            spark, f"{out}/samples", f"{out}/model"
        )
    assert "Skipped 0 invalid sample lines of 4 read" in caplog.text
    assert weights_df.filter("weight != 0").count() == num_features


def test_training_scoring_and_calibration_accept_samples_with_ids(
    spark, files, out, tmp_path
):
    Path(files["samples"]).write_text("7 1 0:1\n8 0 1:1\n9 1 0:1\n")
    (tmp_path / "new").write_text("21 1:1 3000:9\n20 0:1\n")
    classification.train_classifier(
        spark, "svm", files["samples"], f"{out}/svm", 2, with_ids=True
    )
    classification.score_with_saved_classifier(
        spark, f"{out}/svm", str(tmp_path / "new"), out
    )
    assert read_output_lines(f"{out}/predictions") == [
        "patient_id,label",
        "20,1.0",
        "21,0.0",
    ]

    linear_models.train_sgd_model(
        spark, files["samples"], f"{out}/model", with_ids=True
    )
    report_df = linear_models.risk_calibration_report(
        spark, f"{out}/model", files["samples"], out
    )
    expected = [(1, 1, 0.5), (2, 1, 1.0), (3, 0, 1.0)]
    assert_rows_equal(report_df.select("risk_group", "deaths", "captured"), expected)
    patients_df = spark.read.csv(f"{out}/patients", header=True).select(
        "patient_id", "risk_group"
    )
    assert_rows_equal(patients_df, [("7", "1"), ("9", "2"), ("8", "3")])


def test_training_does_not_overwrite_non_model_directory(spark, files):
    with pytest.raises(FileExistsError):
        linear_models.train_sgd_model(
            spark, files["samples"], files["dataset"], feature_count=2
        )
    assert Path(files["events"]).read_text() == EVENTS


def test_minibatch_training_resumes_from_last_checkpoint(spark, files, out, caplog):
    def train(run_name: str, passes: int) -> list:
        weights_df = linear_models.train_minibatch_model(
            spark,
            files["samples"],
            f"{out}/{run_name}",
            passes,
            batches=3,
            feature_count=2,
        )
        return [tuple(row) for row in weights_df.collect()]

    train("stopped", 1)
    with caplog.at_level(logging.INFO, "wardline"):
        resumed_weights = train("stopped", 2)
    assert "pass_1 is already finished" in caplog.text
    assert_rows_equal(resumed_weights, train("straight", 2))


def test_classifier_reports(spark, files):
    comparison_df = classification.compare_classifiers(
        spark, files["samples"], feature_count=2
    )
    expected_metrics = ("train", 20, 10, 10, 0, 1.0, 1.0, 1.0, 1.0, 1.0)
    model_names = ("logistic_regression", "svm", "decision_tree")
    assert_rows_equal(
        comparison_df, [(name, *expected_metrics) for name in model_names]
    )

    cv_report_df = classification.cross_validation_report(
        spark, files["samples"], 3, 1, 0.25, 2
    )
    sizes = [("kfold", 0, 20), ("kfold", 1, 7), ("kfold", 2, 7), ("kfold", 3, 6)]
    sizes += [("randomized", 0, 5), ("randomized", 1, 5)]
    assert_rows_equal(cv_report_df.drop("auc"), [(*size, 1.0) for size in sizes])


def test_predict_new_patients_writes_features_and_predictions(spark, files, out):
    Path(files["samples"]).write_text("1 0:1 1:1\n0 1:1\n1 0:1 1:0.5\n" * 10)
    classification.predict_new_patients(
        spark, files["dataset"], files["samples"], out, trees=10, feature_count=2
    )
    assert read_text_outputs(out) == {
        "features_with_ids": ["9 0:1.000000 1:0.500000", "10 1:1.000000"],
        "features_with_dummy_label": ["1 0:1.000000 1:0.500000", "1 1:1.000000"],
        "predictions": ["patient_id,label", "9,1.0", "10,0.0"],
    }


def test_clustering_report_from_data_directory(spark, tmp_path):
    exports = {
        "diagnoses.csv": [f"case{i},,250.00" for i in range(8)] + ["malformed,250.00"],
        "lab_results.csv": [f"control{i},,Glucose,{90 + i}" for i in range(7)]
        + ["x,,Glucose,NaN"],
        "medication_orders.csv": [f"other{i},,Aspirin" for i in range(5)],
    }
    for name, lines in exports.items():
        (tmp_path / name).write_text("\n".join(["header", *lines]))
    for kind, terms in {
        "diagnosis": "250.00",
        "lab": "GLUCOSE ",
        "medication": "none",
    }.items():
        (tmp_path / phenotyping.CANDIDATE_FILES[kind]).write_text(terms)

    report = phenotyping.phenotype_clustering_report(spark, str(tmp_path)).collect()

    assert len(report) == 6
    for row in report:
        class_counts = [8, 7, 5] if row.feature_set == "all" else [8, 7, 0]
        assert [sum(row.counts[label::3]) for label in range(3)] == class_counts
        assert (row.patients, row.majority_share) == (
            sum(class_counts),
            8 / sum(class_counts),
        )
        assert (
            row.purity
            == sum(max(row.counts[i : i + 3]) for i in (0, 3, 6)) / row.patients
        )
        assert row.purity == 1 or row.method != "kmeans"

    data_dir = str(tmp_path)
    model_path = str(tmp_path / "model")
    phenotyping.fit_phenotype_clusters(spark, data_dir, model_path)
    assignments_df = phenotyping.assign_phenotype_clusters(
        spark, model_path, data_dir, data_dir
    )
    counts_df = assignments_df.groupBy(
        F.substring("patient_id", 1, 4), "cluster_phenotype"
    ).count()
    assert_rows_equal(counts_df, [("case", 1, 8), ("cont", 2, 7)])


def test_stage_reruns_after_failure_missing_output_or_parameter_change(spark, tmp_path):
    def run_stages(size: int, before_second=lambda: None) -> list[str]:
        executed_stages = []
        pipeline = ResumableRun(spark, str(tmp_path))

        def write(name: str) -> None:
            (tmp_path / name).mkdir(exist_ok=True)
            (tmp_path / name / "part").write_text(name)
            executed_stages.append(name)

        pipeline.stage("first", lambda: write("first"), ["first"], size=size)
        pipeline.stage("second", lambda: (before_second(), write("second")), ["second"])
        return executed_stages

    with pytest.raises(SimulatedCrash):
        run_stages(1, stop)
    assert [run_stages(1), run_stages(1), run_stages(2)] == [
        ["second"],
        [],
        ["first", "second"],
    ]
    (tmp_path / "second" / "part").unlink()
    assert run_stages(2) == ["second"]


def test_rewriting_input_file_changes_fingerprint(spark, tmp_path):
    def compute_fingerprint() -> str:
        return input_fingerprint(spark.read.text(str(tmp_path)))

    input_file = tmp_path / "week [1] 100%.csv"
    input_file.write_text("one line")
    original_fingerprint = compute_fingerprint()
    assert compute_fingerprint() == original_fingerprint
    input_file.write_text("another line")
    assert compute_fingerprint() != original_fingerprint


def test_ensemble_study_resumes_without_rebuilding_samples(
    spark, files, out, monkeypatch
):
    args = spark, files["events"], files["mortality"], out
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(sgd, "train_ensemble", stop)
        studies.ensemble_mortality_study(*args)
    monkeypatch.setattr(features, "build_samples", stop)
    result_df = studies.ensemble_mortality_study(*args)
    assert_rows_equal(result_df.select("patient_id", "label"), [(9, 1), (10, 0)])


def test_classifier_study_resumes_without_rebuilding_samples(
    spark, files, out, monkeypatch
):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        studies.classifier_mortality_study(
            spark, files["dataset"], f"{out}/absent", out, 2
        )
    monkeypatch.setattr(features, "build_samples", stop)
    report_df = studies.classifier_mortality_study(
        spark, files["dataset"], files["samples"], out, 2
    )
    assert_rows_equal(
        report_df.select("train_samples", "train_positives", "lines"), [(2, 1, 20)] * 3
    )


def test_ingestion_loads_or_quarantines_every_line(spark, files, out):
    for _ in range(2):
        deliveries.ingest_event_files(spark, files["events"], out, "ingested")
    assert spark.table("ingested").count() == 5
    quarantined_df = spark.read.parquet(f"{out}/quarantine").drop("file_name")
    assert_rows_equal(quarantined_df, [(1, EVENTS.splitlines()[0])])


def test_merge_mortality_notices_is_idempotent(spark, odd_folder, out):
    delivery_queries.merge_mortality_notices(spark, odd_folder, out)
    rerun_df = delivery_queries.merge_mortality_notices(spark, odd_folder, out)
    assert_matches_sql(
        rerun_df, delivery_queries.MERGE_MORTALITY_NOTICES_SQL, odd_folder
    )
    quarantined_df = (
        deliveries.DeathRegistry(spark, out).quarantine.read().select("line_text")
    )
    assert_rows_equal(
        quarantined_df, [("9,,1",), ("",), ("8,2024-01-01,0",), ("8,2024-01-01,1 ",)]
    )


def test_retried_incremental_refresh_matches_full_rebuild(
    spark, odd_folder, out, monkeypatch
):
    events_df, mortality_df = read_hospital_tables(spark, odd_folder)
    lines_df = read_table(spark, odd_folder, "export_lines")
    first_week_df = lines_df.filter(F.day("delivered_on") == 8)
    deliveries.refresh_feature_store(events_df, mortality_df, first_week_df, out)

    def fail_on_ledger_write(log, batch, df, original_write=BatchLog.write):
        (stop if "ledger" in log.path else original_write)(log, batch, df)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(BatchLog, "write", fail_on_ledger_write)
        deliveries.refresh_feature_store(events_df, mortality_df, lines_df, out)
    for _ in range(2):
        deliveries.refresh_feature_store(events_df, mortality_df, lines_df, out)

    def append_accepted_rows(base_df, parser, feed):
        accepted_df = parser(feeds.filter_by_feed(lines_df, feed)).filter("accepted")
        return base_df.unionByName(accepted_df.select(*base_df.columns))

    rebuilt_df = features.windowed_counts(
        append_accepted_rows(events_df, feeds.parse_event_lines, "events"),
        append_accepted_rows(mortality_df, feeds.parse_death_notices, "mortality"),
    )
    stored_df = FeatureStore(spark, out).read().select(*rebuilt_df.columns)
    assert_rows_equal(stored_df, [tuple(row) for row in rebuilt_df.collect()])
