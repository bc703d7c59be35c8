"""Parquet tables written incrementally in numbered batches.

Each batch has its own directory and is committed only once fully written. Rewriting a batch
overwrites it, so replays after a restart are idempotent. Concurrent writers are not supported.
"""

import re
from collections.abc import Sequence
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardline.sources import files
from wardline.workspace import create_dataframe_from_columns

SNAPSHOT_INTERVAL = 16


class BatchLog:
    """An append-only table."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Write one batch, overwriting any previous attempt."""
        writer = rows.select(*self.columns).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            self._folder(batch_id), mode="overwrite"
        )

    def batches(self, before: float = inf) -> list[int]:
        """Return the committed batch IDs less than ``before``, in ascending order."""
        markers = files.glob(self.spark, f"{self.path}/batch=*/_SUCCESS")
        batch_ids = [
            int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        ]
        return sorted(batch_id for batch_id in batch_ids if batch_id < before)

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batches = self.batches() if batches is None else batches
        if not batches:
            return create_dataframe_from_columns(
                self.spark, {name: [] for name in self.columns}, self.schema
            )
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, batches))

    def latest(self, before: float = inf) -> DataFrame:
        """Read the latest committed batch, for logs where each batch is a full snapshot."""
        return self.read(self.batches(before)[-1:])

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


class KeyedTable:
    """A merge-on-read table with one row per key, stored as per-batch upserts and deletes.

    Write cost is proportional to the changed rows. A full snapshot is also written every
    ``snapshot_every`` batches, so readers merge at most that many versions of a key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ):
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names
        self._snapshot_every = snapshot_every
        storage_schema = f"{schema}, _deleted boolean, _batch bigint"
        self._changes = BatchLog(spark, f"{path}/changes", storage_schema)
        self._snapshots = BatchLog(spark, f"{path}/snapshots", storage_schema)

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 if there is none."""
        return max(self._changes.batches(), default=-1) + 1

    def merge(
        self, batch_id: int, rows: DataFrame, deleted: Column | bool = False
    ) -> None:
        """Upsert rows, or delete their keys where ``deleted`` is true. Keys must be unique."""
        self._changes.write(batch_id, self._stamped(rows, batch_id, deleted))
        _, delta_ids = self._parts(batch_id)
        if len(delta_ids) + 1 >= self._snapshot_every:
            snapshot = self._current(
                self._versions(batch_id).unionByName(self._changes.read([batch_id]))
            )
            self._snapshots.write(batch_id, self._stamped(snapshot, batch_id, False))

    def read(
        self,
        before: float = inf,
        only: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the table state prior to batch ``before``, or the current state by default.

        ``only`` contains a subset of the key columns and restricts the result with a semi join.
        ``where`` is applied at scan time, before deduplication, so once it is true for a key it
        must also be true for all later versions of that key.
        """
        versions = self._versions(before)
        if where is not None:
            versions = versions.filter(where)
        if only is not None:
            versions = versions.join(only, only.columns, "left_semi")
        return self._current(versions)

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows upserted or deleted by one batch."""
        return self._changes.read([batch_id]).select(*self.columns)

    def _parts(self, before: float) -> tuple[list[int], list[int]]:
        snapshot_ids = self._snapshots.batches(before)[-1:]
        last_snapshot_id = max(snapshot_ids, default=-1)
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.batches(before)
            if batch_id > last_snapshot_id
        ]

    def _versions(self, before: float) -> DataFrame:
        snapshot_ids, delta_ids = self._parts(before)
        changes = self._changes.read(delta_ids)
        return (
            changes.unionByName(self._snapshots.read(snapshot_ids))
            if snapshot_ids
            else changes
        )

    def _current(self, versions: DataFrame) -> DataFrame:
        value_columns = [
            name for name in (*self.columns, "_deleted") if name not in self.keys
        ]
        latest = versions.groupBy(*self.keys).agg(
            *[F.max_by(name, "_batch").alias(name) for name in value_columns]
        )
        return latest.filter(~F.col("_deleted")).select(*self.columns)

    @staticmethod
    def _stamped(rows: DataFrame, batch_id: int, deleted: Column | bool) -> DataFrame:
        return rows.withColumns(
            {"_deleted": F.lit(deleted), "_batch": F.lit(batch_id).cast("bigint")}
        )
