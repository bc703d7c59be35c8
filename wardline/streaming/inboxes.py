"""Entry points that run the streaming jobs on files arriving in inbox directories.

Raw event lines and sample lines arrive as text, everything else as Parquet.

Each job writes its tables and checkpoint under ``store`` and resumes from that checkpoint.
Without an ``interval`` it processes all available files, stops and returns the current result.
"""

from pyspark.sql import DataFrame, SparkSession

from wardline import schemas
from wardline.operators import clustering, pca
from wardline.sources.clinic import load_clinical_tables
from wardline.sources.model_store import load_vocabulary, load_weights
from wardline.sources.svmlight import SampleFiles, parse_svmlight
from wardline.streaming.events import (
    EventFileIngestJob,
    PatientSummaryJob,
    TopCodesJob,
    WindowFeaturesJob,
)
from wardline.streaming.job import read_file_stream, read_text_stream
from wardline.streaming.learning import OnlineLogisticRegression, StreamingKMeans
from wardline.streaming.patients import PhenotypeRegistryJob, RiskScoringJob


def stream_event_ingest(
    spark: SparkSession, inbox: str, store: str, interval: str | None = None
) -> DataFrame:
    """Ingest each event line exactly once, parsed or quarantined, with an audit row per file."""
    return EventFileIngestJob(spark, store, interval).run(
        read_text_stream(spark, inbox)
    )


def stream_patient_summaries(
    spark: SparkSession, inbox: str, store: str, interval: str | None = None
) -> DataFrame:
    """Maintain each patient's event count, encounter count and record length."""
    events = read_file_stream(spark, inbox, schemas.EVENTS)
    return PatientSummaryJob(spark, store, interval).run(events)


def stream_top_codes(
    spark: SparkSession,
    inbox: str,
    mortality_path: str,
    store: str,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the most frequent diagnoses, labs and drugs for deceased and living patients."""
    mortality = spark.read.schema(schemas.MORTALITY).parquet(mortality_path)
    events = read_file_stream(spark, inbox, schemas.EVENTS)
    return TopCodesJob(spark, store, mortality, interval=interval).run(events)


def stream_window_features(
    spark: SparkSession,
    events_inbox: str,
    mortality_inbox: str,
    store: str,
    interval: str | None = None,
) -> DataFrame:
    """Maintain windowed count features as new events and deaths shift the index dates."""
    return WindowFeaturesJob(spark, store, interval=interval).run(
        read_file_stream(spark, events_inbox, schemas.EVENTS),
        read_file_stream(spark, mortality_inbox, schemas.MORTALITY),
    )


def stream_risk_scores(
    spark: SparkSession,
    inbox: str,
    vocabulary_path: str,
    model_path: str,
    store: str,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a mortality risk score per patient, using a saved vocabulary and ensemble."""
    return RiskScoringJob(spark, store, interval).run(
        read_file_stream(spark, inbox, schemas.EVENTS),
        load_vocabulary(spark, vocabulary_path),
        load_weights(spark, model_path),
    )


def stream_phenotype_labels(
    spark: SparkSession,
    diagnoses_inbox: str,
    labs_inbox: str,
    medications_inbox: str,
    store: str,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a diabetes registry as diagnoses, lab results and medication orders arrive."""
    tables = load_clinical_tables(
        read_file_stream(spark, diagnoses_inbox, schemas.DIAGNOSES),
        read_file_stream(spark, labs_inbox, schemas.LAB_RESULTS),
        read_file_stream(spark, medications_inbox, schemas.MEDICATION_ORDERS),
    )
    return PhenotypeRegistryJob(spark, store, interval).run(tables)


def stream_kmeans(
    spark: SparkSession,
    inbox: str,
    store: str,
    clusters: int = clustering.CLUSTERS,
    dimensions: int = pca.COMPONENTS,
    decay: float = 1.0,
    time_unit: str = "points",
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update k-means cluster centers with each micro-batch of patient feature vectors.

    Older points are down-weighted by ``decay`` per ``time_unit``: ``"points"`` or ``"batches"``.
    """
    points = read_file_stream(spark, inbox, schemas.POINTS, files_per_batch)
    initial_model = clustering.OnlineKMeans.random(dimensions, clusters)
    return StreamingKMeans(spark, store, initial_model, decay, time_unit, interval).run(
        points
    )


def stream_logistic_training(
    spark: SparkSession,
    inbox: str,
    store: str,
    eta: float = 1.0,
    mu: float = 0.0,
    feature_count: int | None = None,
    with_ids: bool = False,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Train logistic regression on an SVMlight stream, evaluating on each batch before training."""
    lines = read_text_stream(spark, inbox, files_per_batch)
    source = SampleFiles.open(spark, inbox, feature_count, with_ids)
    samples = parse_svmlight(lines, source.layout, source.width)
    return OnlineLogisticRegression(spark, store, eta, mu, source.width, interval).run(
        samples
    )
