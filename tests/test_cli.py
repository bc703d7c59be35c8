"""Tests for the command-line interface. All patients and malformed lines are synthetic."""

import shutil

import pytest

from wardline import cli, schemas
from wardline.plans import linear_models


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns the printed table rows."""

    def run_command(command: str) -> list[list[str]]:
        cli.main(command.replace("@", f"{tmp_path}/").split())
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [
            [cell.strip() for cell in line.strip("|").split("|")] for line in lines[1:]
        ]

    return run_command


@pytest.fixture
def inboxes(odd_folder, tmp_path):
    for table in schemas.WAREHOUSE_TABLES:
        (tmp_path / table).mkdir()
        shutil.copy(f"{odd_folder}/{table}.parquet", tmp_path / table)


def test_cli_options_match_job_parameters():
    argv = ["train-sgd-model", "in", "model", "--eta", "0.5", "--feature-count", "9"]
    assert vars(cli.build_parser().parse_args(argv)) == {
        "show": 50,
        "job": linear_models.train_sgd_model,
        "samples_path": "in",
        "model_path": "model",
        "eta": 0.5,
        "mu": 0.0,
        "feature_count": 9,
        "with_ids": False,
    }


def test_deliveries_update_stored_tables(run, tmp_path):
    contents = {
        "events": "1,DIAG1,,2020-01-01,1\n2,DIAG1,,2020-01-01,1\n",
        "mortality": "3,2020-05-05,1\n",
        "new_events": "1,DIAG1,,2020-02-01,1\n",
        "notices": "2,2020-01-15,1\n",
    }
    for name, text in contents.items():
        (tmp_path / name).write_text(text)

    registry = run("merge-mortality-notices @mortality @notices @registry")
    assert sorted(registry) == [
        ["2", "2020-01-15", "inserted"],
        ["3", "2020-05-05", "unchanged"],
    ]
    for _ in range(2):
        changes = run(
            "refresh-count-features @events @mortality @new_events @notices @store"
        )
        assert sorted(changes) == [
            ["1", "DIAG1", "1", "2", "updated"],
            ["2", "DIAG1", "1", "0", "deleted"],
        ]


@pytest.mark.parametrize(
    "command, rows",
    [
        ("stream-patient-summaries @patient_events @store", 50),
        ("stream-top-codes @patient_events @mortality @store", 30),
        ("stream-window-features @patient_events @mortality @store", 50),
        (
            "stream-phenotype-labels @diagnoses @lab_results @medication_orders @store",
            50,
        ),
    ],
)
def test_streaming_commands_process_input_files(run, inboxes, command, rows):
    assert len(run(command)) == rows


def test_raw_event_files_are_ingested_incrementally(spark, run, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name, text in {
        "a.csv": "1,LAB1,,2020-01-01,\nbroken\n",
        "b.csv": "stray header\n",
    }.items():
        (tmp_path / "inbox" / name).write_text(text)
        audit = run("stream-event-ingest @inbox @store")

    assert sorted(row[1:5] for row in audit) == [
        ["0", "1", "0", "0"],
        ["1", "1", "1", "1"],
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/store/quarantine").select(
        "line_text", "line_no"
    )
    assert dict(rejected_df.collect()) == {"broken": 2, "stray header": 1}


def test_online_training_takes_one_step_per_file(run, tmp_path, caplog):
    (tmp_path / "inbox").mkdir()
    for name in "ab":
        (tmp_path / "inbox" / name).write_text("1 0:1\n0 1:1\nbroken\n")
    progress = run("stream-logistic-training @inbox @store --files-per-batch 1")
    assert sorted(row[:3] for row in progress) == [["0", "2", "1"], ["1", "2", "2"]]
    assert caplog.text.count("Skipped 1 invalid sample lines of 3 read") == 2


def test_streaming_job_reads_saved_query_result(run, inboxes, odd_folder):
    assert run(f"run-query features.feature_vocabulary {odd_folder} @fit")
    assert run(
        "stream-risk-scores @scoring_events @fit/fitted_vocabulary @model_weights @store"
    )


def test_streaming_kmeans_reports_every_batch(spark, run, tmp_path):
    spark.createDataFrame([("p", [1.0])], schemas.POINTS).write.parquet(
        f"{tmp_path}/points"
    )
    assert len(run("stream-kmeans @points @store --clusters 2 --dimensions 1")) == 4
