"""Shared vector index utilities: validation, sharding, query batching and top-k search.

An index is a DataFrame with one row of arrays per shard, so it can be written and read like any
table. Each search task loads a bounded group of shards and streams the query blocks, so a shard is
shuffled once, a query is shuffled once per group, and each task emits only its local top-k results.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.batches import flatten_lists, list_array, concat_ranges, runs

SHARD_ROWS = 4096
BLOCK_ROWS = 512
# Approximate per-task memory budget in 8-byte values; a row costs its dimension plus ROW_OVERHEAD.
GROUP_VALUES = 1 << 24
ROW_OVERHEAD = 128

Arrays = dict[str, np.ndarray]
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]
Search = Callable[[Arrays, np.ndarray, np.ndarray], Hits]


def finite_vectors(
    embeddings: DataFrame, is_valid: Callable[[Column], Column]
) -> DataFrame:
    """Return ``vec_id`` and ``vector`` (doubles) for valid, finite embeddings with a non-null ID.

    Deduplicates by ID, keeping the lexicographically smallest valid vector.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return (
        embeddings.filter(F.col("vec_id").isNotNull() & is_finite & is_valid(vector))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("vector"))
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padding shorter ones."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    """Pad or truncate rows to ``width``, preserving inner products with vectors of that width."""
    return np.pad(matrix[:, :width], ((0, 0), (0, max(0, width - matrix.shape[1]))))


def _partition_by_id(
    vectors: DataFrame, num_partitions: int, col_name: str
) -> DataFrame:
    """Hash-partition vectors by ``vec_id``, storing the partition ID in ``col_name``."""
    partition_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")
    return vectors.withColumn(col_name, partition_id).repartitionById(
        num_partitions, col_name
    )


def _top_k_hits(shard_hits: Sequence[Hits], k: int) -> pa.RecordBatch:
    query_ids, ids, scores = map(np.concatenate, zip(*shard_hits))
    order = np.lexsort((ids, -scores, query_ids))
    starts, lengths = runs(query_ids[order])
    top_idx = order[concat_ranges(starts, np.minimum(lengths, k))]
    return pa.record_batch(
        {"query_id": query_ids, "vec_id": ids, "score": scores}
    ).take(top_idx)


def _search_partition(
    search: Search, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search one partition. All shard ``arrays`` rows must precede the ``queries`` blocks."""
    shards = []
    for batch in batches:
        for arrays in batch["arrays"].drop_null():
            shards.append(
                {name: array.values.to_numpy() for name, array in arrays.items()}
            )
        for block in batch["queries"].drop_null() if shards else ():
            query_ids, vectors = block.values.flatten()
            query_ids, query_matrix = query_ids.to_numpy(), as_matrix(vectors)
            yield _top_k_hits(
                [search(shard, query_ids, query_matrix) for shard in shards], k
            )


@dataclass(frozen=True)
class Shards:
    """A sharded index. ``rows`` holds each ``shard`` ID, in ``[0, count)``, and its arrays.

    Each search task loads at most ``per_task`` shards.
    """

    rows: DataFrame
    count: int
    per_task: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        build_arrays: Callable[[np.ndarray, np.ndarray], Arrays],
        schema: str,
        shard_rows: int,
    ) -> "Shards":
        """Shard by ID to spread duplicates evenly; call ``build_arrays(ids, matrix)`` per shard."""
        num_rows, width = vectors.agg(
            F.count("*"), F.zeroifnull(F.max(F.size("vector")))
        ).first()
        num_shards = max(1, math.ceil(num_rows / shard_rows))
        per_task = max(1, GROUP_VALUES // (shard_rows * (width + ROW_OVERHEAD)))

        def build_shard(table: pa.Table) -> pa.Table:
            table = table.sort_by("vec_id")
            arrays = build_arrays(
                table["vec_id"].to_numpy(), as_matrix(table["vector"])
            )
            columns = {
                k: list_array(v.ravel(), np.array([0, v.size]))
                for k, v in arrays.items()
            }
            return pa.table({"shard": table["shard"][:1], **columns})

        grouped = _partition_by_id(vectors, num_shards, "shard").groupBy("shard")
        return cls(
            grouped.applyInArrow(build_shard, f"shard int, {schema}"),
            num_shards,
            per_task,
        )

    def top_k(
        self, queries: DataFrame, search: Search, score_type: str, k: int
    ) -> DataFrame:
        """Run ``search(shard, query_ids, query_matrix)`` per shard; return top ``k`` per query."""
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        num_groups = max(
            min(self.count, parallelism), math.ceil(self.count / self.per_task)
        )
        shards = self.rows.select(
            (F.col("shard") % num_groups).alias("group"),
            F.struct(*self.rows.drop("shard").columns).alias("arrays"),
        )
        num_blocks = max(1, math.ceil(queries.count() / BLOCK_ROWS))
        query_blocks = (
            _partition_by_id(queries, num_blocks, "block")
            .groupBy("block")
            .agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
            .select(
                F.explode(F.sequence(F.lit(0), F.lit(num_groups - 1))).alias("group"),
                "queries",
            )
        )
        schema = f"query_id long, vec_id long, score {score_type}"
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (
            shards.unionByName(query_blocks, allowMissingColumns=True)
            .repartitionById(num_groups, "group")
            .sortWithinPartitions(F.isnull("arrays"))
            .mapInArrow(partial(_search_partition, search, k), schema)
            .withColumn("rank", F.row_number().over(rank_window))
            .filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score")
        )
