"""Approximate nearest neighbour search by cosine similarity, using a permutation index.

A vector is represented by its nearest pivots, in order, and added to each pivot's posting list with
that pivot's position. A query reads the posting lists of its own nearest pivots, ranks candidates
by Spearman's footrule, and reranks the best by exact cosine similarity (Amato and Savino, 2008).

Shards are bounded in size and reranked independently, so recall does not drop as the table grows.
Reranking continues while it finds new neighbours, up to a full shard scan if the footrule ranking
is uninformative.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.batches import lengths_to_offsets, concat_ranges
from wardline.llm.vector_search import (
    SHARD_ROWS,
    Arrays,
    Hits,
    Shards,
    as_matrix,
    finite_vectors,
    pad_or_truncate,
)
from wardline.workspace import materialize

SHARD_SCHEMA = (
    "ids array<long>, units array<double>, "
    "file_offsets array<long>, members array<int>, positions array<short>"
)
# Near-duplicate threshold, as a fraction of the sample's mean cosine distance.
NEAR_DUPLICATE_RATIO = 0.1
# Rerank down to this multiple of the deepest footrule rank among the current top k.
LOOKAHEAD = 4


def _nonzero_vectors(embeddings: DataFrame) -> DataFrame:
    return materialize(
        finite_vectors(embeddings, lambda v: F.exists(v, lambda x: x != 0))
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding overflow and underflow on extreme components."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def select_diverse_pivots(unit_vectors: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select the first ``max_pivots`` rows that are not near duplicates of an earlier pivot.

    Near-duplicate pivots would fill entire prefixes without adding information.
    """
    centroid = unit_vectors.sum(axis=0) / max(1, len(unit_vectors))
    min_distance = NEAR_DUPLICATE_RATIO * (1 - centroid @ centroid)
    pivots = np.empty_like(unit_vectors[:max_pivots])
    num_selected = 0
    for vector in unit_vectors:
        if (
            num_selected < max_pivots
            and (1 - pivots[:num_selected] @ vector > min_distance).all()
        ):
            pivots[num_selected] = vector
            num_selected += 1
    return pivots[:num_selected]


def nearest_pivots(
    unit_vectors: np.ndarray, pivots: np.ndarray, prefix: int
) -> np.ndarray:
    """Return the indices of each row's ``prefix`` nearest pivots, nearest first."""
    similarities = pad_or_truncate(unit_vectors, pivots.shape[1]) @ pivots.T
    return np.argsort(-similarities, axis=1)[:, :prefix]


def inverted_files(
    pivots: np.ndarray, prefix: int, ids: np.ndarray, matrix: np.ndarray
) -> Arrays:
    """Build each pivot's posting list: the rows whose prefix contains it, and at which position."""
    unit_vectors = normalize_rows(matrix)
    pivot_ids = nearest_pivots(unit_vectors, pivots, prefix).ravel()
    members, positions = np.divmod(np.argsort(pivot_ids, kind="stable"), prefix)
    return {
        "ids": ids,
        "units": unit_vectors,
        "file_offsets": lengths_to_offsets(
            np.bincount(pivot_ids, minlength=len(pivots))
        ),
        "members": members.astype(np.int32),
        "positions": positions.astype(np.int16),
    }


def footrule_distances(shard: Arrays, permutation: np.ndarray) -> np.ndarray:
    """Compute the Spearman footrule distance between ``permutation`` and each row's prefix.

    A missing pivot is ranked just past the end of the prefix, so disjoint prefixes have distance
    ``prefix * (prefix + 1)``. Each shared pivot reduces this by twice the distance from the later
    of its two positions to the end.
    """
    prefix = len(permutation)
    starts = shard["file_offsets"][permutation]
    lengths = shard["file_offsets"][permutation + 1] - starts
    postings = concat_ranges(starts, lengths)
    query_positions = np.repeat(np.arange(prefix, dtype=np.int16), lengths)
    reductions = prefix - np.maximum(shard["positions"][postings], query_positions)
    total_reductions = np.bincount(
        shard["members"][postings], reductions, len(shard["ids"])
    )
    return prefix * (prefix + 1) - 2 * total_reductions.astype(np.int64)


def _rerank_candidates(
    unit_vectors: np.ndarray,
    query: np.ndarray,
    rows: np.ndarray,
    footrule: np.ndarray,
    k: int,
    depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Rerank at least ``depth`` of ``rows`` and return the top ``k`` with cosine similarities.

    Rows are scored in order of ``footrule`` distance, and tied rows are always scored together.
    """
    order = np.argsort(footrule)
    rows, footrule = rows[order], footrule[order]
    scores, top_k = np.empty(0), np.empty(0, np.int64)
    while len(scores) < min(depth, len(rows)):
        end = footrule.searchsorted(footrule[:depth][-1], "right")
        scores = np.append(
            scores, (unit_vectors[rows[len(scores) : end]] * query).sum(axis=1)
        )
        top_k = np.lexsort((rows[:end], -scores))[:k]
        depth = LOOKAHEAD * footrule.searchsorted(footrule[top_k], "right").max(
            initial=0
        )
    return rows[top_k], scores[top_k]


def _search_shard(
    pivots: np.ndarray,
    prefix: int,
    k: int,
    rerank: int,
    shard: Arrays,
    query_ids: np.ndarray,
    queries: np.ndarray,
) -> Hits:
    ids = shard["ids"]
    unit_vectors = shard["units"].reshape(len(ids), -1)
    queries = normalize_rows(queries)
    permutations = nearest_pivots(queries, pivots, prefix)
    hits = []
    for query_id, query, permutation in zip(
        query_ids, pad_or_truncate(queries, unit_vectors.shape[1]), permutations
    ):
        candidates = np.flatnonzero(ids != query_id)
        footrule = footrule_distances(shard, permutation)[candidates]
        top_rows, scores = _rerank_candidates(
            unit_vectors, query, candidates, footrule, k, rerank
        )
        hits.append((np.full(len(top_rows), query_id), ids[top_rows], scores))
    return tuple(np.concatenate(column) for column in zip(*hits))


@dataclass(frozen=True)
class PermutationIndex:
    """A sharded permutation index over ``vec_id`` and ``embedding``; other columns are ignored.

    Rows are excluded from both indexing and querying if the id is null, or if the vector is null,
    empty, all zeros or has a null or non-finite component. Rows are deduplicated by id, keeping
    the vector that sorts first. Shorter vectors are zero-padded.
    """

    pivots: np.ndarray
    prefix: int
    shards: Shards

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        pivot_count: int = 1024,
        prefix: int = 128,
        shard_rows: int = SHARD_ROWS,
    ) -> "PermutationIndex":
        """Index every row. Sampling is used only to select up to ``pivot_count`` pivots."""
        vectors = _nonzero_vectors(embeddings)
        # Downsample first so that partitions don't each send ``pivot_count`` rows to a single task.
        sample_interval = max(1, vectors.count() // (2 * pivot_count))
        downsampled = vectors.filter(
            F.pmod(F.xxhash64(F.lit("pivot"), "vec_id"), F.lit(sample_interval)) == 0
        )
        sample = downsampled.select("vector").distinct().orderBy(F.xxhash64("vector"))
        unit_vectors = normalize_rows(
            as_matrix(sample.limit(2 * pivot_count).toArrow()["vector"])
        )
        pivots = select_diverse_pivots(unit_vectors, pivot_count)
        prefix = min(prefix, len(pivots))
        build_fn = partial(inverted_files, pivots, prefix)
        return cls(
            pivots, prefix, Shards.build(vectors, build_fn, SHARD_SCHEMA, shard_rows)
        )

    def search(self, queries: DataFrame, k: int = 5, rerank: int = 192) -> DataFrame:
        """Return each query's ``k`` approximate nearest neighbours by cosine similarity.

        The output columns are ``query_id, rank, vec_id, score``. At least ``rerank`` rows per shard
        are scored exactly, and more while neighbours keep appearing late in the candidate list. A
        query's own id is excluded, ties go to the smaller id, and an empty index returns no rows.
        """
        search_fn = partial(_search_shard, self.pivots, self.prefix, k, max(k, rerank))
        return self.shards.top_k(_nonzero_vectors(queries), search_fn, "double", k)
