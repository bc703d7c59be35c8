"""Streaming jobs over the hospital event log: ingestion, summaries, rankings and features."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline import schemas
from wardline.operators import cohorts, statistics, windows
from wardline.plans.feature_store import FeatureStore
from wardline.sources import deliveries
from wardline.sources.batch_tables import BatchLog, KeyedTable
from wardline.sources.text import number_lines
from wardline.streaming.job import StreamingJob
from wardline.workspace import run_concurrently, materialize

LATE_EVENT_THRESHOLD_DAYS = 7


class EventIngestJob(StreamingJob):
    """Writes each delivered event line exactly once, to either ``events`` or ``quarantine``."""

    _COUNTERS = ("accepted", "rejected", "missing_values", "late_events")

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        super().__init__(spark, folder, interval)
        lineage_schema = "file_name string, line_no bigint, delivered_on date"
        counter_schema = ", ".join(f"{name} bigint" for name in self._COUNTERS)
        self.events = BatchLog(
            spark, f"{folder}/events", f"{schemas.EVENTS}, {lineage_schema}"
        )
        self.quarantine = BatchLog(
            spark, f"{folder}/quarantine", deliveries.QUARANTINE_SCHEMA
        )
        audit_schema = (
            f"file_name string, {counter_schema}, first_date date, last_date date"
        )
        self._audit = BatchLog(spark, f"{folder}/audit", audit_schema)

    def start(self, lines: DataFrame) -> StreamingQuery:
        """Start the query on a stream of ``file_name, line_no, delivered_on, line_text``."""
        return self._start(deliveries.parse_event_lines(lines))

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_accepted = F.col("accepted")
        event_date = F.when(is_accepted, F.col("event_date"))
        batch_df.persist()
        audit_df = batch_df.groupBy("file_name").agg(
            F.count_if(is_accepted).alias("accepted"),
            F.count_if(~is_accepted).alias("rejected"),
            F.count_if(is_accepted & F.isnull("event_value")).alias("missing_values"),
            F.count_if(
                F.datediff("delivered_on", event_date) > LATE_EVENT_THRESHOLD_DAYS
            ).alias("late_events"),
            F.min(event_date).alias("first_date"),
            F.max(event_date).alias("last_date"),
        )
        writers = [
            partial(self.events.write, batch_id, batch_df.filter(is_accepted)),
            partial(
                self.quarantine.write, batch_id, deliveries.rejected_lines(batch_df)
            ),
        ]
        try:
            run_concurrently(self.spark, writers)
            self._audit.write(batch_id, audit_df)
        finally:
            batch_df.unpersist()

    def read(self) -> DataFrame:
        """Return one audit row per file, aggregated across all batches that contain its lines."""
        return (
            self._audit.read()
            .groupBy("file_name")
            .agg(
                *[F.sum(name).alias(name) for name in self._COUNTERS],
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
            )
        )


class EventFileIngestJob(EventIngestJob):
    """Ingests raw event files, assigning line numbers in each micro-batch."""

    def start(self, lines: DataFrame) -> StreamingQuery:
        """Start the query on a stream from ``read_text_stream``."""
        return self._start(lines)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store_batch(
            number_lines(batch_df, deliveries.parse_event_lines), batch_id
        )


class PatientSummaryJob(StreamingJob):
    """Maintains each patient's event count, encounter count and record length."""

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        super().__init__(spark, folder, interval)
        schema = (
            "patient_id bigint, event_count bigint, encounter_count bigint, first_date date, "
            "last_date date, record_length int"
        )
        self._summaries = KeyedTable(
            spark, f"{folder}/summaries", schema, ["patient_id"]
        )

    def start(self, events: DataFrame) -> StreamingQuery:
        """Start the query on an event stream. State holds at most one entry per patient per day."""
        summaries = (
            cohorts.drop_null_patient_ids(events)
            .groupBy("patient_id")
            .agg(
                F.count("event_id").alias("event_count"),
                F.size(F.collect_set("event_date"))
                .cast("bigint")
                .alias("encounter_count"),
                F.min("event_date").alias("first_date"),
                F.max("event_date").alias("last_date"),
            )
        )
        return self._start(summaries.select("*", statistics.record_length()), "update")

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._summaries.merge(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self._summaries.read()


class TopCodesJob(StreamingJob):
    """Maintains the most frequent codes per cohort, using a static mortality table."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        mortality: DataFrame,
        k: int = statistics.TOP_CODES,
        interval: str | None = None,
    ):
        super().__init__(spark, folder, interval)
        self._mortality = materialize(cohorts.deaths(mortality))
        self._k = k
        count_schema = "event_id string, events bigint"
        self._totals = BatchLog(
            spark, f"{folder}/totals", f"cohort string, {count_schema}"
        )
        self._ranking = BatchLog(
            spark,
            f"{folder}/ranking",
            f"cohort string, family string, place int, {count_schema}",
        )

    def start(self, events: DataFrame) -> StreamingQuery:
        """Start the query on an event stream.

        Outcomes are joined per batch to avoid skew: a stream-static join would send all events of
        a high-volume patient to one task.
        """
        coded_events = cohorts.filter_family(events, *cohorts.FAMILIES)
        return self._start(coded_events.select("patient_id", "event_id"))

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = statistics.code_counts(
            cohorts.attach_outcome(batch_df, self._mortality)
        )
        combined_counts = self._totals.latest(before=batch_id).unionByName(batch_counts)
        totals = combined_counts.groupBy("cohort", "event_id").agg(
            F.sum("events").alias("events")
        )
        self._totals.write(batch_id, totals)
        self._ranking.write(
            batch_id, statistics.top_codes(self._totals.read([batch_id]), self._k)
        )

    def read(self) -> DataFrame:
        return self._ranking.latest()


class WindowFeaturesJob(StreamingJob):
    """Maintains windowed count features as new events and deaths shift the index dates."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        prediction_days: int = windows.PREDICTION_DAYS,
        observation_days: int = windows.OBSERVATION_DAYS,
        interval: str | None = None,
    ):
        super().__init__(spark, folder, interval)
        self._store = FeatureStore(spark, folder, prediction_days, observation_days)

    def start(self, events: DataFrame, mortality: DataFrame) -> StreamingQuery:
        """Start one query over both streams, so that the feature store has a single writer."""
        deaths = cohorts.death_records(mortality).select(
            "patient_id", "death_date", "label"
        )
        combined_df = cohorts.conform_events(events).unionByName(
            deaths, allowMissingColumns=True
        )
        return self._start(combined_df)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_event = F.isnull("label")
        self._store.apply(
            batch_id, batch_df.filter(is_event), batch_df.filter(~is_event)
        )

    def read(self) -> DataFrame:
        return self._store.read()
