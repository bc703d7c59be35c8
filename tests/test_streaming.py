"""Tests that streaming jobs match their batch equivalents, even when a micro-batch is replayed."""

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import brute_force as exact
from tests.odd_tables import date_from_offset
from tests.support import assert_matches_sql, assert_rows_equal
from wardline import schemas
from wardline.operators import features, linear, phenotype
from wardline.operators.clustering import OnlineKMeans
from wardline.queries import cohorts, deliveries
from wardline.queries import features as feature_queries
from wardline.queries.samples import samples
from wardline.sources.clinic import load_clinical_tables
from wardline.sources.deliveries import filter_by_feed
from wardline.sources.model_store import weight_vector
from wardline.sources.warehouse import (
    read_clinic_exports,
    read_hospital_tables,
    read_table,
)
from wardline.streaming.events import (
    EventIngestJob,
    PatientSummaryJob,
    TopCodesJob,
    WindowFeaturesJob,
)
from wardline.streaming.job import read_file_stream
from wardline.streaming.learning import OnlineLogisticRegression, StreamingKMeans
from wardline.streaming.patients import PhenotypeRegistryJob, RiskScoringJob


def split_into_three_batches(*tables):
    """Split the tables by row hash into three batches, each with about a third of every table."""
    return [
        [t.filter(F.pmod(F.xxhash64("*"), F.lit(3)) == i) for t in tables]
        for i in range(3)
    ]


def ingest_batch(job, start_query, *tables):
    """Append the tables to their input directories and run the job until they are processed."""
    streams = []
    for i, table in enumerate(tables):
        input_dir = f"{job.folder}/inbox{i}"
        table.write.parquet(input_dir, mode="append")
        streams.append(read_file_stream(job.spark, input_dir, table.schema.toDDL()))
    start_query(*streams).awaitTermination()


def run_with_crash_before_commit(job, start_query, batches):
    """Ingest the batches, crashing after the second is written but before Spark commits it."""
    first, second, *rest = batches
    ingest_batch(job, start_query, *first)
    original_store_batch = job.store_batch

    def store_and_fail(df, batch_id):
        original_store_batch(df, batch_id)
        raise RuntimeError("stopped for the test")

    job.store_batch = store_and_fail
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        ingest_batch(job, start_query, *second)
    job.store_batch = original_store_batch
    for tables in rest:
        ingest_batch(job, start_query, *tables)


def collect_rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def test_ingest_stores_each_line_once(spark, odd_folder, tmp_path):
    lines = filter_by_feed(read_table(spark, odd_folder, "export_lines"), "events")
    job = EventIngestJob(spark, str(tmp_path))
    run_with_crash_before_commit(job, job.start, split_into_three_batches(lines))

    parsed = deliveries.ingest_event_files(spark, odd_folder)
    accepted = parsed.filter("accepted").drop("accepted")
    assert_rows_equal(
        job.events.read().select(*accepted.columns), collect_rows(accepted)
    )
    assert job.quarantine.read().count() == 8
    assert_rows_equal(
        job.read().drop("first_date", "last_date"),
        [
            ("events 8.csv", 4, 3, 1, 1),
            ("events 15.csv", 2, 4, 1, 1),
            ("events 22.csv", 0, 1, 0, 0),
        ],
    )


def test_patient_summaries(spark, odd_folder, tmp_path):
    job = PatientSummaryJob(spark, str(tmp_path))
    run_with_crash_before_commit(
        job,
        job.start,
        split_into_three_batches(read_table(spark, odd_folder, "patient_events")),
    )
    expected = cohorts.patient_record_summary(spark, odd_folder).select(
        *job.read().columns
    )
    assert_rows_equal(job.read(), collect_rows(expected))


def test_top_codes(spark, odd_folder, tmp_path):
    events, mortality = read_hospital_tables(spark, odd_folder)
    job = TopCodesJob(spark, str(tmp_path), mortality)
    run_with_crash_before_commit(job, job.start, split_into_three_batches(events))
    assert_matches_sql(job.read(), cohorts.TOP_CODES_SQL, odd_folder)


def test_window_features(spark, odd_folder, tmp_path):
    job = WindowFeaturesJob(spark, str(tmp_path))
    run_with_crash_before_commit(
        job,
        job.start,
        split_into_three_batches(*read_hospital_tables(spark, odd_folder)),
    )
    result = job.read().drop("index_date")
    assert_matches_sql(result, feature_queries.EVENT_COUNT_FEATURES_SQL, odd_folder)


def test_late_arriving_death_record_restores_expired_events(spark, tmp_path):
    job = WindowFeaturesJob(spark, str(tmp_path))

    def run_batch(events=(), deaths=()) -> list[tuple]:
        tables = (events, schemas.EVENTS), (deaths, schemas.MORTALITY)
        ingest_batch(
            job,
            job.start,
            *[spark.createDataFrame(list(rows), ddl) for rows, ddl in tables],
        )
        return collect_rows(job.read())

    assert run_batch([(1, "OLD", None, date_from_offset(0), 1.0)]) == [
        (1, "OLD", 0, date_from_offset(0), 1)
    ]
    assert run_batch([(1, "NEW", None, date_from_offset(2001), 1.0)]) == [
        (1, "NEW", 0, date_from_offset(2001), 1)
    ]
    assert run_batch(deaths=[(1, date_from_offset(100), 1)]) == [
        (1, "OLD", 1, date_from_offset(70), 1)
    ]


def test_risk_scores_match_batch_scoring(spark, odd_folder, tmp_path):
    events, feature_map, weights = (
        read_table(spark, odd_folder, name)
        for name in ("scoring_events", "event_feature_map", "model_weights")
    )
    maxima = feature_queries.feature_vocabulary(spark, odd_folder).drop("idx")
    vocabulary = features.map_features(maxima, feature_map)
    job = RiskScoringJob(spark, str(tmp_path))
    run_with_crash_before_commit(
        job,
        lambda stream: job.start(stream, vocabulary, weights),
        split_into_three_batches(events),
    )

    encoded = features.encode_features(features.count_features(events), vocabulary)
    expected = linear.score_ensemble(features.collect_sparse(encoded), weights)
    assert_rows_equal(job.read().drop("events"), collect_rows(expected))


def test_phenotype_registry(spark, odd_folder, tmp_path):
    exports = read_clinic_exports(spark, odd_folder)
    job = PhenotypeRegistryJob(spark, str(tmp_path))
    run_with_crash_before_commit(
        job,
        lambda *streams: job.start(load_clinical_tables(*streams)),
        split_into_three_batches(*exports),
    )
    evidence = phenotype.diabetes_evidence(load_clinical_tables(*exports).records())
    assert_rows_equal(job.read(), collect_rows(phenotype.t2dm_phenotype(evidence)))
    ingest_batch(
        job, lambda *streams: job.start(load_clinical_tables(*streams)), *exports
    )
    assert job.changes(3).collect() == []


def test_streaming_kmeans_matches_sequential_updates(spark, tmp_path):
    batches = [
        spark.createDataFrame(
            [("p", point) for point in points.tolist()], schemas.POINTS
        )
        for points in np.random.default_rng(2).normal(size=(3, 15, 2))
    ]
    expected = OnlineKMeans.random(dimensions=2)
    job = StreamingKMeans(spark, str(tmp_path), expected, decay=0.9)
    run_with_crash_before_commit(job, job.start, [[batch] for batch in batches])

    for batch in batches:
        expected = expected.update(batch, decay=0.9)
    np.testing.assert_allclose(job.model().centers, expected.centers)
    np.testing.assert_allclose(job.model().weights, expected.weights)
    batch_sizes = job.read().select("batch", "batch_points").distinct()
    assert_rows_equal(batch_sizes, [(0, 0), (1, 15), (2, 15), (3, 15)])


def test_online_logistic_evaluates_each_batch_before_training(
    spark, odd_folder, tmp_path
):
    train = samples(spark, odd_folder, "train")
    job = OnlineLogisticRegression(spark, str(tmp_path))
    run_with_crash_before_commit(
        job, job.start, [[train.filter(F.col("line_id") % 10 == i)] for i in range(3)]
    )

    reference_samples = exact.load_samples(odd_folder, "train")
    assert_rows_equal(job.read(), exact.online_training_metrics(reference_samples)[:3])
    *_, expected = list(exact.minibatch_steps(reference_samples, 1.0, 0.0))[2]
    np.testing.assert_allclose(
        weight_vector(job.model(), schemas.FEATURE_COUNT)[0], expected
    )
