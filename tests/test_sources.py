"""Tests for readers, writers and persisted tables. The malformed lines are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_SCALE_CONF,
    assert_rows_equal,
    read_output_lines,
    settings,
)
from wardline import schemas
from wardline.sources import clinic, delimited, svmlight
from wardline.sources.batch_tables import BatchLog, KeyedTable
from wardline.sources.text import read_numbered_lines
from wardline.workspace import create_dataframe_from_columns

SAMPLE_SCHEMA = (
    "patient_id bigint, label int, features array<struct<idx: int, value: double>>"
)


@pytest.mark.parametrize("header", [True, False])
def test_delimited_round_trip_preserves_values(spark, tmp_path, header):
    rows = [
        (2**40, "LAB1 ", 'a, "b" \\', date(2020, 2, 29), -0.1),
        (1, "", "two\nlines", None, 1e-300),
        (None, None, " ünï", None, None),
    ]
    events = spark.createDataFrame(rows, schemas.EVENTS)
    delimited.write_delimited(events, str(tmp_path), header=header)
    reloaded = delimited.read_delimited(
        spark, str(tmp_path), schemas.EVENTS, header, multiline=True
    )
    assert_rows_equal(reloaded, rows)


def test_unparseable_fields_become_null(spark, tmp_path):
    (tmp_path / "deaths.csv").write_text(
        "1,2000-01-30,1\nx,2000-01-31,yes\n3,never,1\n4\n"
    )
    assert_rows_equal(
        delimited.read_delimited(spark, str(tmp_path), schemas.MORTALITY),
        [
            (1, date(2000, 1, 30), 1),
            (None, date(2000, 1, 31), None),
            (3, None, 1),
            (4, None, None),
        ],
    )


def test_sorted_output_is_ordered_across_part_files(spark, tmp_path):
    with settings(spark, LARGE_SCALE_CONF):
        delimited.write_delimited(
            spark.range(500).repartition(3), str(tmp_path), order_by=["id"]
        )
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert read_output_lines(tmp_path) == [str(i) for i in range(500)]


def test_malformed_lines_are_dropped_regardless_of_column_pruning(spark, tmp_path):
    path = tmp_path / "lab-export_2.csv"
    path.write_text('id,lab.name,value\n1,"a, ""b""",\n2,short\n3,too,long,\n\n')
    delimited.load_csv_as_table(spark, str(path))
    view = spark.table("export_2")

    assert_rows_equal(view, [("1", 'a, "b"', None)])
    assert_rows_equal(view.select("id"), [("1",)])
    assert view.count() == 1


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    lines_by_file = {
        "a.txt": [f"line {i}" if i % 9 else "" for i in range(1, 401)],
        "b.txt": ["x", "x"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")

    with settings(spark, {"files.maxPartitionBytes": 512, "files.openCostInBytes": 1}):
        numbered = (
            read_numbered_lines(spark, str(tmp_path)).orderBy("line_id").collect()
        )

    assert [row.line_id for row in numbered] == list(range(1, 403))
    assert [(row.file_name[-5:], row.line_no, row.line_text) for row in numbered] == [
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, start=1)
    ]


@pytest.mark.parametrize(
    "layout",
    [
        svmlight.LABELLED_LAYOUT,
        svmlight.PATIENT_LABEL_LAYOUT,
        svmlight.UNLABELLED_LAYOUT,
    ],
)
def test_sample_round_trip_in_every_layout(spark, tmp_path, layout):
    samples = spark.createDataFrame(
        [(-7, 1, [(0, 0.5), (3189, -12.25)]), (2**40, 0, [])], SAMPLE_SCHEMA
    )
    svmlight.write_svmlight(samples, str(tmp_path), layout)
    reloaded = svmlight.read_svmlight(spark, str(tmp_path), layout)
    assert sorted(reloaded.collect()) == sorted(
        samples.select(*layout, "features").collect()
    )


def test_sample_values_round_half_up_to_six_decimals(spark):
    tie = (2 * F.col("id") + 1) / 2_000_000
    ties = spark.range(999_999).withColumn(
        "features", F.array(F.struct(F.lit(0).alias("idx"), tie.alias("value")))
    )
    expected = F.concat(F.lit("0:0."), F.lpad((F.col("id") + 1).cast("string"), 6, "0"))
    assert ties.filter(svmlight.format_sample_line() != expected).count() == 0


def test_skipped_sample_line_count_is_logged(spark, tmp_path, caplog):
    (tmp_path / "samples").write_text("1 1:1 3:2\n1 0:1\n0 4:1\n\n")
    samples = svmlight.read_svmlight(spark, str(tmp_path), width=3, index_base=1)
    assert_rows_equal(samples, [(1, [(0, 1.0), (2, 2.0)])])
    assert "Skipped 3 invalid" in caplog.text


def test_long_sample_line_is_fully_parsed(spark):
    text = " ".join(["1", *(f"{idx}:0.5" for idx in reversed(range(50_000)))])
    lines = create_dataframe_from_columns(
        spark, {"line_text": [text]}, "line_text string"
    )
    parsed = svmlight.parse_svmlight(lines, width=50_000)
    assert parsed.select("features.idx").first()[0] == list(range(50_000))


def test_clinic_exports_support_custom_column_names(spark):
    labs = spark.createDataFrame(
        [
            ("p", "2020-01-01T23:00:00-05", " Glucose", value)
            for value in ("", "NaN", "1,200")
        ],
        "Member string, Date_Resulted string, Test string, Result string",
    )
    tables = clinic.load_clinical_tables(
        spark.createDataFrame([], schemas.DIAGNOSES),
        labs,
        spark.createDataFrame([], schemas.MEDICATION_ORDERS),
        {
            clinic.LAB: clinic.ExportColumns(
                "Date_Resulted", "Test", "Result", patient="Member"
            )
        },
    )
    assert_rows_equal(tables.labs, [("lab", "p", date(2020, 1, 2), "glucose", 1200.0)])


def test_code_sets_are_normalized(spark, tmp_path):
    (tmp_path / "drugs.txt").write_text("Lantus \n\nLANTUS\nActos\n")
    terms = clinic.read_code_sets(spark, {"medication": str(tmp_path / "drugs.txt")})
    assert_rows_equal(terms, [("medication", "lantus"), ("medication", "actos")])


def test_batch_log_ignores_uncommitted_batch(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    assert log.read().count() == 0
    log.write(0, spark.range(2))
    log.write(1, spark.range(5))
    (tmp_path / "batch=1" / "_SUCCESS").unlink()
    assert (log.batches(), log.read().count()) == ([0], 2)


def test_keyed_table_matches_reference_dict_across_replays_and_snapshots(
    spark, tmp_path
):
    schema = "key string, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], snapshot_every=2)
    tombstone = -1
    batches = [
        {"a": 1, "b": 2},
        {"a": None, "c": 3},
        {"b": tombstone},
        {"c": tombstone},
        {"b": 5},
    ]
    expected = {}
    for batch_id, changes in enumerate(batches):
        df = create_dataframe_from_columns(
            spark, {"key": list(changes), "value": list(changes.values())}, schema
        )
        for _ in range(2):
            table.merge(batch_id, df, deleted=F.col("value").eqNullSafe(tombstone))
        assert dict(table.read(before=batch_id).collect()) == expected
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value != tombstone
        }
        assert dict(table.read().collect()) == expected
    assert sorted(path.name for path in tmp_path.glob("snapshots/*")) == [
        "batch=1",
        "batch=3",
    ]
