"""Ingest weekly deliveries of events and death notices into persistent tables.

Input lines are rows of ``file_name, line_no, line_text``. Files are assumed to be immutable once
delivered.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import schemas
from wardline.operators.cohorts import deaths
from wardline.operators.joins import broadcast_if_small
from wardline.plans.feature_store import FeatureStore
from wardline.sources import deliveries
from wardline.sources.batch_tables import BatchLog, KeyedTable
from wardline.sources.delimited import read_delimited, read_hospital_files
from wardline.sources.deliveries import EVENT_FIELDS, LINE_KEY, QUARANTINE_SCHEMA
from wardline.workspace import run_concurrently, materialize


def ingest_event_lines(lines: DataFrame, table: str, output: str) -> DataFrame:
    """Overwrite a catalog table with the accepted events and quarantine the rejected lines.

    Returns all lines parsed into typed columns, with an ``accepted`` flag.
    """
    parsed = materialize(
        deliveries.parse_event_lines(lines.select(*LINE_KEY, "line_text"))
    )
    events = parsed.filter("accepted").select(*EVENT_FIELDS)
    rejected = deliveries.rejected_lines(parsed)
    writers = [
        lambda: events.write.saveAsTable(
            table, "parquet", "overwrite", path=f"{output}/accepted"
        ),
        lambda: rejected.write.parquet(f"{output}/quarantine", mode="overwrite"),
    ]
    run_concurrently(lines.sparkSession, writers)
    return parsed.drop("line_text")


def ingest_event_files(
    spark: SparkSession, events_path: str, output: str, table: str = "delivered_events"
) -> DataFrame:
    """Load headerless, unquoted event files into a typed table, quarantining invalid lines."""
    return ingest_event_lines(
        deliveries.read_delivery(spark, events_path, "events"), table, output
    )


class DeathRegistry:
    """A persistent table with one row per deceased patient and the earliest reported death date."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark,
            f"{path}/registry",
            "patient_id bigint, death_date date",
            ["patient_id"],
        )
        self.quarantine = KeyedTable(
            spark, f"{path}/quarantine", QUARANTINE_SCHEMA, LINE_KEY
        )

    def initialize(self, mortality: DataFrame) -> None:
        """Write the initial registry snapshot if none exists."""
        if self.table.next_batch() == 0:
            self.table.merge(0, deaths(mortality))

    def merge(self, lines: DataFrame) -> None:
        """Upsert a delivery of death notices. Only changes are written, so this is idempotent."""
        parsed = deliveries.parse_death_notices(lines)
        notices = deaths(parsed.filter("accepted"))
        existing = self.table.read(only=notices.select("patient_id")).select(
            "patient_id", F.col("death_date").alias("known_date")
        )
        upserts = notices.join(existing, "patient_id", "left").filter(
            F.isnull("known_date") | (F.col("death_date") < F.col("known_date"))
        )
        rejected = deliveries.rejected_lines(parsed)
        writers = [
            lambda: self.table.merge(self.table.next_batch(), upserts),
            lambda: self.quarantine.merge(self.quarantine.next_batch(), rejected),
        ]
        run_concurrently(lines.sparkSession, writers)

    def merge_deliveries(self, lines: DataFrame) -> None:
        """Merge the lines for each ``delivered_on`` date in chronological order."""
        lines = materialize(lines, partition_by=["delivered_on"])
        for (delivery_date,) in sorted(
            lines.select("delivered_on").distinct().collect()
        ):
            self.merge(lines.filter(F.col("delivered_on") == delivery_date))

    def compared_with_start(self) -> DataFrame:
        """Compare the registry with its initial snapshot.

        Each row's ``action`` is inserted, updated or unchanged.
        """
        initial = self.table.read(before=1).select(
            "patient_id", F.struct("death_date").alias("start")
        )
        action = (
            F.when(F.isnull("start"), "inserted")
            .when(
                F.col("start.death_date").eqNullSafe(F.col("death_date")), "unchanged"
            )
            .otherwise("updated")
        )
        current = self.table.read().join(initial, "patient_id", "left")
        return current.select("patient_id", "death_date", action.alias("action"))


def merge_mortality_notices(
    spark: SparkSession, mortality_path: str, notices_path: str, store: str
) -> DataFrame:
    """Upsert death notice files into the registry at ``store``.

    The first run initializes the registry from the headerless CSV at ``mortality_path``.
    """
    registry = DeathRegistry(spark, store)
    registry.initialize(read_delimited(spark, mortality_path, schemas.MORTALITY))
    registry.merge(deliveries.read_delivery(spark, notices_path, "mortality"))
    return registry.compared_with_start()


def refresh_feature_store(
    events: DataFrame, mortality: DataFrame, lines: DataFrame, path: str
) -> DataFrame:
    """Incrementally update the feature store at ``path`` from the events and mortality feeds.

    The first call stores the counts from ``events`` and ``mortality`` as batch 0. Each call then
    ingests the files not yet in the ledger as a single batch. The ledger is written last, so an
    interrupted batch is overwritten on retry and no line is double-counted.

    Returns the changes made by the latest delivery batch.
    """
    spark = lines.sparkSession
    store = FeatureStore(spark, path)
    ledger = BatchLog(spark, f"{path}/ledger", "file_name string")
    if not ledger.batches():
        store.apply(0, events, mortality)
        ledger.write(0, ledger.read())

    new_lines = lines.filter(F.col("feed").isin("events", "mortality")).join(
        broadcast_if_small(ledger.read()), "file_name", "left_anti"
    )
    if not new_lines.isEmpty():
        batch_id = ledger.batches()[-1] + 1
        new_events = deliveries.parse_event_lines(
            deliveries.filter_by_feed(new_lines, "events")
        )
        notices = deliveries.parse_death_notices(
            deliveries.filter_by_feed(new_lines, "mortality")
        )
        accepted = (
            new_events.filter("accepted")
            .select(*EVENT_FIELDS)
            .drop("event_description")
        )
        store.apply(batch_id, materialize(accepted), notices.filter("accepted"))
        ledger.write(batch_id, new_lines.select("file_name").distinct())
    latest_batch_id = ledger.batches()[-1]
    return store.changes(latest_batch_id).filter(F.lit(latest_batch_id > 0))


def refresh_count_features(
    spark: SparkSession,
    events_path: str,
    mortality_path: str,
    new_events_path: str,
    notices_path: str,
    store: str,
    multiline: bool = False,
) -> DataFrame:
    """Update the count features at ``store`` from delivered files and return the changes.

    The first run initializes the store from the headerless CSV at ``events_path`` and
    ``mortality_path``. Previously ingested files are skipped, so they can remain in the delivery
    directories.
    """
    lines = deliveries.read_delivery(spark, new_events_path, "events").unionByName(
        deliveries.read_delivery(spark, notices_path, "mortality")
    )
    initial_data = read_hospital_files(spark, events_path, mortality_path, multiline)
    return refresh_feature_store(*initial_data, lines, store)
