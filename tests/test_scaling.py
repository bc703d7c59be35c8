"""Scalability tests for key skew, global ordering and physical plans."""

import shutil
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.odd_tables import date_from_offset
from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    settings,
)
from wardline import schemas, workspace
from wardline.operators import joins, ordering, passes, windows
from wardline.plans import feature_store
from wardline.queries import clinic, cohorts, features, samples, scoring
from wardline.sources.warehouse import read_table


@pytest.fixture(autouse=True)
def as_at_scale(spark):
    with settings(spark, LARGE_SCALE_CONF | {"shuffle.partitions": 12}):
        yield


def largest_partition_share(df) -> float:
    partitions = df.select(
        F.spark_partition_id().alias("part"), F.xxhash64("*")
    ).toPandas()
    return partitions.part.value_counts(normalize=True).max()


@pytest.mark.parametrize("hot_key", [3, None])
def test_skew_join_distributes_hot_key_and_matches_left_join(spark, hot_key):
    key = F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(F.col("id") % 997)
    df = spark.range(12_000, numPartitions=48).select("id", key.alias("key"))
    lookup = spark.range(900).select(
        F.col("id").alias("key"), (F.col("id") * 10).alias("fact")
    )

    joined = joins.skew_join(
        df, joins.with_key_counts(lookup, df, "key"), "key", min_hot_rows=100
    )

    baseline = df.join(lookup, "key", "left").select("id", "key", "fact")
    assert_rows_equal(joined, [tuple(row) for row in baseline.collect()])
    assert (
        largest_partition_share(joined) < 0.2 < 0.5 < largest_partition_share(baseline)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_codes_above_broadcast_limit_matches_plain_join(spark, how):
    df = spark.range(60).selectExpr("id", "nullif(id % 7, 0) AS term", "id % 2 AS kind")
    codes = df.where("id < 9").select(
        "kind", "term", F.nullif("id", F.lit(3)).alias("idx")
    )
    baseline = df.join(codes, ["kind", "term"], how).select(*df.columns, "idx")
    joined = joins.join_codes(df, codes, ["kind", "term"], how, max_broadcast=1)
    assert_rows_equal(joined, [tuple(row) for row in baseline.collect()])


def create_hot_key_events(spark):
    """Create enough distinct events to make patient 999 a hot key."""
    return spark.range(joins.MIN_HOT_KEY_ROWS + 1000).select(
        F.lit(999).cast("bigint").alias("patient_id"),
        F.concat(F.lit("LAB"), F.col("id") % 499).alias("event_id"),
        F.date_add(F.lit(date_from_offset(0)), (F.col("id") % 2500).cast("int")).alias(
            "event_date"
        ),
        F.lit(1.0).alias("event_value"),
    )


def test_queries_handle_hot_key_end_to_end(spark, odd_folder, tmp_path):
    folder = str(shutil.copytree(odd_folder, tmp_path / "hot"))
    events = read_table(spark, odd_folder, "patient_events").unionByName(
        create_hot_key_events(spark), True
    )
    pq.write_table(events.toArrow(), f"{folder}/patient_events.parquet")
    assert largest_partition_share(features.anchor_events(spark, folder)) < 0.2
    assert_matches_sql(
        features.sparse_samples(spark, folder), features.SPARSE_SAMPLES_SQL, folder
    )


@pytest.mark.parametrize("shares_bucket", [False, True])
def test_single_patient_refresh_is_not_skewed_by_unchanged_hot_key(
    spark, tmp_path, monkeypatch, shares_bucket
):
    bucket = F.pmod(F.xxhash64("id"), F.lit(feature_store.NUM_BUCKETS))
    hot_bucket = spark.range(999, 1000).select(bucket).first()[0]
    patient_id = (
        spark.range(1000, 10**6)
        .where((bucket == hot_bucket) == shares_bucket)
        .first()
        .id
    )
    visit = spark.createDataFrame(
        [(patient_id, "DIAG1", None, date_from_offset(5), 1.0)], schemas.EVENTS
    )
    empty_mortality = spark.createDataFrame([], schemas.MORTALITY)
    store = feature_store.FeatureStore(spark, str(tmp_path))
    store.apply(
        0, visit.unionByName(create_hot_key_events(spark), True), empty_mortality
    )

    anchor_results = []
    original_anchor = windows.anchor_to_timelines

    def spy_anchor(*args):
        anchor_results.append(original_anchor(*args))
        return anchor_results[-1]

    monkeypatch.setattr(windows, "anchor_to_timelines", spy_anchor)
    store.apply(1, visit, empty_mortality)
    assert_rows_equal(store.changes(1), [(patient_id, "DIAG1", 1, 2, "updated")])
    (shuffled,) = anchor_results
    assert (
        largest_partition_share(shuffled) < 0.2
        if shares_bucket
        else shuffled.count() == 2
    )


def test_compaction_and_replays_count_every_event_once(spark, tmp_path):
    visit = spark.createDataFrame(
        [(1, "DIAG1", None, date_from_offset(5), 1.0)], schemas.EVENTS
    )
    visit, empty_mortality = workspace.materialize_all(
        visit, spark.createDataFrame([], schemas.MORTALITY)
    )
    store = feature_store.FeatureStore(spark, str(tmp_path), compact_every=2)
    for batch_id in (0, 1, 1, 2):
        store.apply(batch_id, visit, empty_mortality)
    assert_rows_equal(store.read(), [(1, "DIAG1", 0, date_from_offset(5), 3)])
    assert [path.name for path in tmp_path.glob("compacted_counts/*")] == ["batch=1"]


def test_batch_computes_changes_without_reading_stored_features(
    spark, tmp_path, monkeypatch
):
    def create_events(*rows):
        events = [
            (patient_id, code, None, date_from_offset(days), 1.0)
            for patient_id, code, days in rows
        ]
        return workspace.materialize(spark.createDataFrame(events, schemas.EVENTS))

    def create_deaths(*rows):
        return spark.createDataFrame(list(rows), schemas.MORTALITY)

    store = feature_store.FeatureStore(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(store._features, "read", None)
        store.apply(
            0, create_events((1, "A", 0), (1, "B", 9), (2, "A", 0)), create_deaths()
        )
        store.apply(
            1,
            create_events((1, "C", 2001)),
            create_deaths((2, date_from_offset(30), 1)),
        )
    assert_rows_equal(
        store.changes(1), [(1, "A", 1, 0, "deleted"), (1, "C", 0, 1, "inserted")]
    )
    expected = [
        (1, "B", 0, date_from_offset(2001), 1),
        (1, "C", 0, date_from_offset(2001), 1),
        (2, "A", 1, date_from_offset(0), 1),
    ]
    assert_rows_equal(store.read(), expected)


def test_tree_aggregation_combines_partial_sums(spark, monkeypatch):
    monkeypatch.setattr(passes, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(passes, "SUMS_PER_TASK", 2)
    blocks = passes.ArrowBlocks(spark.range(90, numPartitions=9))
    total = blocks.sum(
        lambda batch: np.array([len(batch), batch["id"].to_numpy().sum()])
    )
    assert total.tolist() == [90, 4005]


def test_top_codes_pushes_down_family_filter(spark, odd_folder):
    assert "StringStartsWith(event_id,DIAG)" in get_physical_plan(
        cohorts.top_codes(spark, odd_folder)
    )


def test_only_small_tables_are_broadcast(spark):
    df, lookup = spark.range(100), spark.range(10)
    assert "Broadcast" in get_physical_plan(
        df.join(joins.broadcast_if_small(lookup, 10), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        df.join(joins.broadcast_if_small(lookup, 9), "id")
    )


def test_row_numbering_distributes_duplicates_across_partitions(spark):
    value = F.when(F.col("id") % 2 == 0, 500).otherwise(F.col("id") * 7919 % 1000)
    df = spark.range(6000, numPartitions=24).select(value.alias("value"))

    numbered = ordering.with_row_numbers(df, ["value"])

    expected = sorted(row.value for row in df.collect())
    assert [tuple(row) for row in numbered.collect()] == list(
        zip(expected, range(1, 6001))
    )
    assert largest_partition_share(numbered) < 0.2


def test_row_numbering_handles_empty_input(spark):
    assert ordering.with_row_numbers(spark.range(0), ["id"]).collect() == []


def test_running_totals_restart_in_each_group(spark):
    groups = {"a": range(300), "b": range(2), None: range(40)}
    rows = [(group, i, i % 7) for group, positions in groups.items() for i in positions]
    df = spark.createDataFrame(rows, "group string, place int, amount int")

    result = ordering.with_running_totals(df, F.desc("place"), ["amount"], ["group"])

    expected = []
    for group in groups:
        group_rows = [row for row in reversed(rows) if row[0] == group]
        running_totals = list(accumulate(row[2] for row in group_rows))
        expected += [
            (*row, total, running_totals[-1])
            for row, total in zip(group_rows, running_totals)
        ]
    assert_rows_equal(result, expected)


@pytest.mark.parametrize(
    "query, sql",
    [
        (cohorts.top_codes, cohorts.TOP_CODES_SQL),
        (features.event_attrition_report, features.EVENT_ATTRITION_REPORT_SQL),
        (features.ordered_window_export, features.ORDERED_WINDOW_EXPORT_SQL),
        (features.sparse_samples, features.SPARSE_SAMPLES_SQL),
        (samples.kfold_assignment, samples.KFOLD_ASSIGNMENT_SQL),
        (scoring.ensemble_size_auc, scoring.ENSEMBLE_SIZE_AUC_SQL),
        (clinic.standardize_features, clinic.STANDARDIZE_FEATURES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_match_sql_with_shuffle_joins_and_many_partitions(
    spark, odd_folder, query, sql
):
    result = query(spark, odd_folder)
    plan = get_physical_plan(result)
    assert not [
        node for node in ("Cartesian", "NestedLoop", "EvalPython") if node in plan
    ]
    assert_matches_sql(result, sql, odd_folder)


def test_event_scans_prune_description_column(spark, odd_folder):
    for query in (cohorts.patient_record_summary, features.event_count_features):
        assert "event_description" not in get_physical_plan(query(spark, odd_folder))


def test_phenotype_rules_need_one_shuffle(spark, odd_folder):
    assert (
        get_physical_plan(clinic.t2dm_cases(spark, odd_folder)).count(
            "hashpartitioning"
        )
        == 1
    )


def test_sample_lines_are_parsed_once_with_filter_pushdown(spark, odd_folder):
    plan = get_physical_plan(samples.samples(spark, odd_folder, "train"))
    assert plan.count("RLIKE") == 1
    assert "EqualTo(sample_set,train)" in plan


def test_scoring_avoids_shuffle_and_per_row_weight_copies(spark, odd_folder):
    plan = get_physical_plan(scoring.score_linear_models(spark, odd_folder))
    assert "hashpartitioning" not in plan and "_matrix" not in plan


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized = workspace.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized.inputFiles()
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    def create_scratch_file() -> Path:
        return Path(
            urlparse(workspace.materialize(spark.range(3)).inputFiles()[0]).path
        )

    unscoped_file = create_scratch_file()
    with workspace.scratch_scope(spark):
        (scoped_file,) = workspace.run_concurrently(spark, [create_scratch_file])
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()


def test_scratch_scope_cleans_up_checkpoints(spark, odd_folder):
    def list_checkpoint_files() -> set[Path]:
        return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("part-*"))

    files_before = list_checkpoint_files()
    with workspace.scratch_scope(spark):
        features.sparse_samples(spark, odd_folder).collect()
        assert any(
            "rdd-" in str(path) for path in list_checkpoint_files() - files_before
        )
    assert list_checkpoint_files() == files_before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
