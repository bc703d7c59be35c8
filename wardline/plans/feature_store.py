"""Incrementally maintained windowed count features."""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import joins, windows
from wardline.sources.batch_tables import SNAPSHOT_INTERVAL, BatchLog, KeyedTable
from wardline.workspace import run_concurrently, materialize

NUM_BUCKETS = 4096
MAX_PUSHDOWN_BUCKETS = 128

_KEY_COLUMNS = ["patient_id", "event_id"]


def _bucket_id() -> Column:
    return F.pmod(F.xxhash64("patient_id"), F.lit(NUM_BUCKETS)).cast("int")


def _in_buckets(bucket_col: Column, buckets: list[int]) -> Column:
    """Build a bucket filter: pushed down to Parquet, or a mask if the list is too long to prune."""
    if len(buckets) <= MAX_PUSHDOWN_BUCKETS:
        return bucket_col.isin(buckets)
    mask = np.isin(np.arange(NUM_BUCKETS), buckets).tobytes()
    return F.substring(F.lit(mask), bucket_col + 1, 1) == F.lit(b"\x01")


def _cluster_by_bucket(counts: DataFrame) -> DataFrame:
    """Add ``bucket`` and sort each partition by it to enable Parquet data skipping."""
    return counts.withColumn("bucket", _bucket_id()).sortWithinPartitions("bucket")


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    """Aggregate counts to one row per patient, event code and day."""
    return _cluster_by_bucket(
        counts.groupBy(*_KEY_COLUMNS, "event_date").agg(F.sum("events").alias("events"))
    )


class FeatureStore:
    """Windowed counts per patient and event code, updated as event and mortality records arrive.

    A late-arriving death record can shift a window back over expired events, so daily counts are
    retained indefinitely. Each batch recomputes the affected patients and writes only the changed
    features. The previous and current windows are counted in a single pass, which avoids reading
    the stored features. As a result, ``prediction_days`` and ``observation_days`` must not change
    for an existing store.

    Each event is stored with a count of one, sorted by patient hash bucket, and compacted into
    daily totals every ``compact_every`` batches. A batch filters to its patients' buckets at scan
    time, before any shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        prediction_days: int = windows.PREDICTION_DAYS,
        observation_days: int = windows.OBSERVATION_DAYS,
        compact_every: int = SNAPSHOT_INTERVAL,
    ):
        self._compact_every = compact_every
        self._prediction_days = prediction_days
        self._observation_days = observation_days
        daily_schema = "bucket int, patient_id bigint, event_id string, event_date date, events bigint"
        self._daily = BatchLog(spark, f"{folder}/daily_counts", daily_schema)
        self._compacted = BatchLog(spark, f"{folder}/compacted_counts", daily_schema)
        self._patients = KeyedTable(
            spark,
            f"{folder}/patients",
            "patient_id bigint, label int, last_date date, death_date date, key_rows bigint",
            ["patient_id"],
        )
        self._features = KeyedTable(
            spark,
            f"{folder}/features",
            "patient_id bigint, event_id string, label int, index_date date, event_count bigint, "
            "old_count bigint",
            _KEY_COLUMNS,
        )

    def apply(self, batch_id: int, events: DataFrame, mortality: DataFrame) -> None:
        """Ingest a batch. Idempotent, since it depends only on state from earlier batches."""
        event_counts = windows.drop_missing(events).filter(F.isnotnull("event_date"))
        event_counts = _cluster_by_bucket(
            event_counts.withColumn("events", F.lit(1).cast("bigint"))
        )
        incoming, _ = run_concurrently(
            events.sparkSession,
            [
                partial(materialize, windows.timelines(events, mortality)),
                partial(self._daily.write, batch_id, event_counts),
            ],
        )
        buckets = incoming.agg(F.collect_set(_bucket_id())).first()[0]
        bucket_filter = _in_buckets(_bucket_id(), buckets)
        existing = self._patients.read(
            batch_id, incoming.select("patient_id"), bucket_filter
        )
        self._patients.merge(
            batch_id, windows.merge_timelines(incoming.unionByName(existing))
        )
        if len(self._history_parts(batch_id)[1]) >= self._compact_every:
            self._compacted.write(batch_id, _sum_daily_counts(self._history(batch_id)))

        index_date = windows.index_date(self._prediction_days)
        previous = existing.select(
            "patient_id", F.struct("label", index_date).alias("old")
        )
        affected = self._patients.changes(batch_id).join(previous, "patient_id", "left")
        anchor_changed = ~F.struct("label", index_date).eqNullSafe(F.col("old"))
        affected = affected.withColumns(
            {"moved": anchor_changed, "old_index_date": F.col("old.index_date")}
        )
        changed_features = self._recount(
            batch_id, affected.drop("old"), buckets
        ).filter(F.col("moved") | ~F.col("event_count").eqNullSafe(F.col("old_count")))
        self._features.merge(
            batch_id, changed_features, deleted=F.isnull("event_count")
        )

    def read(self) -> DataFrame:
        """Return the current ``patient_id, event_id, label, index_date, event_count`` rows."""
        return self._features.read().drop("old_count")

    def changes(self, batch_id: int) -> DataFrame:
        """Return ``old_count, new_count, action`` for each count changed by the given batch."""
        action = (
            F.when(F.col("old_count") == 0, "inserted")
            .when(F.col("new_count") == 0, "deleted")
            .otherwise("updated")
        )
        return (
            self._features.changes(batch_id)
            .select(
                *_KEY_COLUMNS,
                "old_count",
                F.zeroifnull("event_count").alias("new_count"),
            )
            .filter(F.col("old_count") != F.col("new_count"))
            .withColumn("action", action)
        )

    def _history_parts(self, batch_id: int) -> tuple[list[int], list[int]]:
        """Return the ids of the last prior compaction and of later batches through ``batch_id``."""
        compacted_ids = self._compacted.batches(before=batch_id)[-1:]
        last_compacted = max(compacted_ids, default=-1)
        return compacted_ids, [
            i for i in self._daily.batches(batch_id + 1) if i > last_compacted
        ]

    def _history(self, batch_id: int) -> DataFrame:
        """Read the counts of a stored batch plus those of prior batches, flagged ``earlier``."""
        compacted_ids, recent_ids = self._history_parts(batch_id)
        history = self._daily.read([batch_id]).withColumn("earlier", F.lit(False))
        for log, batch_ids in (self._daily, recent_ids[:-1]), (
            self._compacted,
            compacted_ids,
        ):
            if batch_ids:
                history = history.unionByName(
                    log.read(batch_ids).withColumn("earlier", F.lit(True))
                )
        return history

    def _recount(
        self, batch_id: int, affected: DataFrame, buckets: list[int]
    ) -> DataFrame:
        history = self._history(batch_id).filter(_in_buckets(F.col("bucket"), buckets))
        # An unaffected hot-key patient may share a bucket with affected ones. Include them with null
        # dates so their rows get the same skew handling as any hot key, then match no window.
        hot_keys = self._patients.read(
            batch_id, where=F.col("key_rows") >= joins.MIN_HOT_KEY_ROWS
        )
        unaffected = hot_keys.select("patient_id", "key_rows").join(
            affected, "patient_id", "left_anti"
        )
        patients = affected.unionByName(unaffected, allowMissingColumns=True)
        extra_cols = ["moved", "old_index_date"]
        anchored = windows.anchor_to_timelines(
            history, patients, self._prediction_days, extra_cols
        )

        in_new_window = windows.in_window(
            F.col("time_difference"), self._observation_days
        )
        old_difference = F.datediff("old_index_date", "event_date")
        in_old_window = F.col("earlier") & windows.in_window(
            old_difference, self._observation_days
        )
        return (
            anchored.filter(in_new_window | in_old_window)
            .groupBy(*_KEY_COLUMNS, "label", "index_date", "moved")
            .agg(
                F.sum(F.when(in_new_window, F.col("events"))).alias("event_count"),
                F.zeroifnull(F.sum(F.when(in_old_window, F.col("events")))).alias(
                    "old_count"
                ),
            )
        )
