"""Repeated passes over checkpointed rows, each aggregating to one model-sized array.

Iterative fits send their current state to the tasks, which process whole Arrow batches. Input rows
are never shuffled: only partial sums are transferred, and they are combined by tree aggregation.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from io import BytesIO
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame

import wardline
from wardline.workspace import checkpoint

# Pickle task code by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(wardline)

# A fit makes dozens of passes, so keep tasks large enough to amortise scheduling overhead.
ROWS_PER_TASK = 50_000
MIN_TASKS = 2
SUMS_PER_TASK = 16


def _sum_to_record_batch(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    if isinstance(total := sum(arrays), np.ndarray):
        yield pa.record_batch({"bytes": [total.astype(float).tobytes()]})


def _deserialize_partial_sums(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(payload.as_buffer())
        for batch in batches
        for payload in batch["bytes"]
    )


def _deserialize_batch(stream: bytes | pa.Buffer) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(stream, options=options).read_next_batch()


class ArrowBlocks:
    """A DataFrame checkpointed as Arrow batches to avoid converting its rows on every pass.

    The batches are compressed because every pass transfers all of them from storage to Python.
    """

    def __init__(self, rows: DataFrame):
        def serialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
            for batch in batches:
                stream = BytesIO()
                with pa.ipc.new_stream(stream, batch.schema, options=options) as writer:
                    writer.write_batch(batch)
                yield pa.record_batch(
                    {"rows": [len(batch)], "bytes": [stream.getvalue()]}
                )

        self.spark = rows.sparkSession
        self._packed = checkpoint(
            rows.mapInArrow(serialize_batches, "rows long, bytes binary")
        )
        self.count = self._packed.groupBy().sum("rows").first()[0] or 0

    def numbered(self) -> RDD:
        """Return an RDD of ``(batch, unique_id)`` pairs, for fits that keep per-batch state."""
        return self._packed.rdd.map(
            lambda row: _deserialize_batch(row.bytes)
        ).zipWithUniqueId()

    def sum(self, batch_fn: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
        """Return the flattened sum of ``batch_fn`` over all batches. Requires at least one row."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            streams = (
                block.as_buffer() for batch in batches for block in batch["bytes"]
            )
            return _sum_to_record_batch(
                batch_fn(_deserialize_batch(stream)) for stream in streams
            )

        def merge_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _sum_to_record_batch(_deserialize_partial_sums(batches))

        num_tasks = max(MIN_TASKS, ceil(self.count / ROWS_PER_TASK))
        sums_df = self._packed.coalesce(num_tasks).mapInArrow(
            sum_partition, "bytes binary"
        )
        while num_tasks > SUMS_PER_TASK:
            num_tasks = ceil(num_tasks / SUMS_PER_TASK)
            sums_df = sums_df.repartition(num_tasks).mapInArrow(
                merge_partial_sums, "bytes binary"
            )
        return sum(_deserialize_partial_sums(sums_df.toArrow().to_batches()))


@dataclass(frozen=True)
class SparseRows:
    """A batch's sparse ``features`` in coordinate (COO) format: row, feature index and value."""

    count: int
    rows: np.ndarray
    positions: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, features: pa.Array) -> "SparseRows":
        col_indices, values = (
            field.to_numpy() for field in features.flatten().flatten()
        )
        row_indices = np.repeat(
            np.arange(len(features)), features.value_lengths().to_numpy()
        )
        return cls(len(features), row_indices, col_indices.astype(np.intp), values)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.positions], self.count)

    def weighted_sum(
        self, row_weights: np.ndarray, width: int, power: int = 1
    ) -> np.ndarray:
        """Return the weighted sum of the rows, with values raised element-wise to ``power``."""
        return np.bincount(
            self.positions, self.values**power * row_weights[self.rows], width
        )
