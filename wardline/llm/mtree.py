"""Exact top-k inner product search over integer vectors, using best-first traversal of M-trees.

The inner product is not a metric, so each vector is augmented with a coordinate that places it on
a common sphere, and each query with a zero. Euclidean distance then decreases monotonically as the
inner product increases (Bachrach et al., 2014).

Each shard holds one tree of pages (Ciaccia, Patella and Zezula, 1997). An entry stores an object,
its distance to the page's parent routing object and, if it routes to a child page, the covering
radius of that subtree. Each query in a block has its own priority queue, but all advance in
lockstep so that the arithmetic is vectorized.
"""

from collections import deque
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.batches import lengths_to_offsets, concat_ranges
from wardline.llm.vector_search import (
    SHARD_ROWS,
    Arrays,
    Hits,
    Shards,
    finite_vectors,
    pad_or_truncate,
)
from wardline.workspace import materialize

SHARD_SCHEMA = (
    "ids array<long>, vectors array<long>, page_offsets array<long>, objects array<long>, "
    "parent_distances array<double>, radii array<double>, children array<long>"
)
NO_CHILD = -1
NO_SCORE = np.iinfo(np.int64).min + 1

# Vectors up to this squared norm have inner products that fit in 64 bits.
MAX_SQUARED_NORM = 2.0**62
# Relax bounds by this fraction of the maximum distance so that rounding never prunes a true hit.
ROUNDING_MARGIN = 1e-6


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each component x quantized to ``floor(scale * x)``."""

    def within_norm_limit(vector: Column) -> Column:
        squared_norm = F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)
        return squared_norm * scale**2 <= MAX_SQUARED_NORM

    vectors = finite_vectors(embeddings, within_norm_limit)
    return vectors.withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale))
    )


def _cluster_farthest_first(
    points: np.ndarray, max_clusters: int
) -> list[tuple[int, np.ndarray]]:
    """Pick up to ``max_clusters`` routing objects farthest-first, each with its nearest points.

    If all points are identical, split them evenly instead.
    """
    centres = [0]
    assignments = np.zeros(len(points), int)
    min_distances = np.linalg.norm(points - points[0], axis=1)
    if not min_distances.any():
        return [
            (members[0], members)
            for members in np.array_split(np.arange(len(points)), max_clusters)
        ]
    while len(centres) < max_clusters and min_distances.any():
        centres.append(int(min_distances.argmax()))
        distances = np.linalg.norm(points - points[centres[-1]], axis=1)
        assignments[distances < min_distances] = len(centres) - 1
        min_distances = np.minimum(min_distances, distances)
    return [
        (centre, np.flatnonzero(assignments == i)) for i, centre in enumerate(centres)
    ]


def bulk_load(capacity: int, ids: np.ndarray, vectors: np.ndarray) -> Arrays:
    """Build an M-tree top-down with at most ``capacity`` entries per page. Page 0 is the root."""
    squared_norms = (vectors * vectors).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])

    def compute_distances(rows: np.ndarray, origin: int) -> np.ndarray:
        return np.linalg.norm(points[rows] - points[origin], axis=1)

    pages = []
    pending = deque([(0, np.arange(len(ids)))])
    while pending:
        parent, rows = pending.popleft()
        objects = rows
        radii = np.zeros(len(rows))
        children = np.full(len(rows), NO_CHILD)
        if len(rows) > capacity:
            fanout = min(capacity, 2 * len(rows) // capacity)
            subtrees = [
                (rows[centre], rows[members])
                for centre, members in _cluster_farthest_first(points[rows], fanout)
            ]
            objects = np.array([centre for centre, _ in subtrees])
            radii = np.array(
                [
                    compute_distances(members, centre).max()
                    for centre, members in subtrees
                ]
            )
            children = len(pages) + len(pending) + 1 + np.arange(len(subtrees))
            pending.extend(subtrees)
        pages.append((objects, compute_distances(objects, parent), radii, children))

    field_names = ["objects", "parent_distances", "radii", "children"]
    return {
        "ids": ids,
        "vectors": vectors,
        "page_offsets": lengths_to_offsets([len(page[0]) for page in pages]),
        **{
            name: np.concatenate(column)
            for name, column in zip(field_names, zip(*pages))
        },
    }


class BestFirstSearch:
    """Priority queues and running top-k results for a block of queries against one tree."""

    def __init__(
        self, tree: Arrays, query_ids: np.ndarray, queries: np.ndarray, k: int
    ):
        self.tree, self.query_ids = tree, query_ids
        self.vectors = tree["vectors"].reshape(len(tree["ids"]), -1)
        self.queries = pad_or_truncate(queries, self.vectors.shape[1])
        squared_radius = float((self.vectors * self.vectors).sum(axis=1).max())
        self.squares = (self.queries * self.queries).sum(axis=1) + squared_radius
        self.margins = ROUNDING_MARGIN * np.sqrt(2 * self.squares)
        self.computed = 0

        shape = (len(queries), len(tree["page_offsets"]) - 1)
        self.queue = np.full(shape, np.inf)
        self.router_distances = np.zeros(shape)
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.rows = np.zeros((len(queries), k), np.int64)

    def run(self) -> Hits:
        """Visit each query's nearest queued page until no page can improve its top k."""
        active = np.arange(len(self.queries))
        self.queue[:, 0] = 0
        root_scores = self._inner_products(active, np.zeros_like(active))
        self.router_distances[:, 0] = self._distances(active, root_scores)
        while len(active):
            pages = self.queue[active].argmin(axis=1)
            within_radius = self.queue[active, pages] <= self._reach(active)
            active = active[within_radius]
            pages = pages[within_radius]
            self.queue[active, pages] = np.inf
            self._open(active, pages)
        query_idx, ranks = np.nonzero(self.scores != NO_SCORE)
        neighbour_ids = self.tree["ids"][self.rows[query_idx, ranks]]
        return self.query_ids[query_idx], neighbour_ids, self.scores[query_idx, ranks]

    def _inner_products(self, query_idx: np.ndarray, rows: np.ndarray) -> np.ndarray:
        self.computed += len(rows)
        return np.einsum("ij,ij->i", self.queries[query_idx], self.vectors[rows])

    def _distances(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.squares[query_idx] - 2.0 * scores, 0))

    def _reach(self, query_idx: np.ndarray) -> np.ndarray:
        """Return the search radius: the k-th best distance, covering all rows until k are found."""
        return (
            self._distances(query_idx, self.scores[query_idx, -1])
            + self.margins[query_idx]
        )

    def _open(self, active: np.ndarray, pages: np.ndarray) -> None:
        tree = self.tree
        starts = tree["page_offsets"][pages]
        sizes = tree["page_offsets"][pages + 1] - starts
        entries = concat_ranges(starts, sizes)
        query_idx = np.repeat(active, sizes)

        # Prune entries by the triangle inequality, using only stored distances.
        query_to_parent = np.repeat(self.router_distances[active, pages], sizes)
        lower_bounds = (
            np.abs(query_to_parent - tree["parent_distances"][entries])
            - tree["radii"][entries]
        )
        within_radius = lower_bounds <= np.repeat(self._reach(active), sizes)
        entries = entries[within_radius]
        query_idx = query_idx[within_radius]

        rows = tree["objects"][entries]
        children = tree["children"][entries]
        scores = self._inner_products(query_idx, rows)
        is_routing = children != NO_CHILD
        distances = self._distances(query_idx[is_routing], scores[is_routing])
        child_bounds = np.maximum(distances - tree["radii"][entries[is_routing]], 0)
        self.queue[query_idx[is_routing], children[is_routing]] = child_bounds
        self.router_distances[query_idx[is_routing], children[is_routing]] = distances

        not_self = tree["ids"][rows] != self.query_ids[query_idx]
        is_candidate = ~is_routing & not_self & (scores >= self.scores[query_idx, -1])
        self._admit(query_idx[is_candidate], rows[is_candidate], scores[is_candidate])

    def _admit(
        self, query_idx: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidates into each query's top k. Rows are sorted by id, which breaks ties."""
        k = self.scores.shape[1]
        affected = np.unique(query_idx)
        query_idx = np.concatenate([np.repeat(affected, k), query_idx])
        rows = np.concatenate([self.rows[affected].ravel(), rows])
        scores = np.concatenate([self.scores[affected].ravel(), scores])
        order = np.lexsort((rows, -scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], affected)[:, None] + np.arange(k)
        ]
        self.rows[affected], self.scores[affected] = rows[top_k], scores[top_k]


def _search_shard(
    k: int, tree: Arrays, query_ids: np.ndarray, queries: np.ndarray
) -> Hits:
    return BestFirstSearch(tree, query_ids, queries, k).run()


@dataclass(frozen=True)
class MTreeIndex:
    """A sharded M-tree index over ``vec_id`` and ``embedding``; other columns are ignored.

    Rows are excluded from both indexing and querying if the id is null, or if the vector is null,
    has a null or non-finite component, or has a norm so large that a score could overflow 64 bits.
    Rows are deduplicated by id, keeping the vector that sorts first. Shorter vectors, including
    empty ones, are zero-padded.
    """

    scale: int
    shards: Shards

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        scale: int = 256,
        page_capacity: int = 64,
        shard_rows: int = SHARD_ROWS,
    ) -> "MTreeIndex":
        """Index every row, quantizing each component x to ``floor(scale * x)``."""
        if page_capacity < 2:
            raise ValueError("A page must hold at least two entries")
        vectors = materialize(quantize_embeddings(embeddings, scale))
        build_fn = partial(bulk_load, page_capacity)
        return cls(scale, Shards.build(vectors, build_fn, SHARD_SCHEMA, shard_rows))

    def search(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Return each query's top ``k`` rows by integer inner product.

        The output columns are ``query_id, rank, vec_id, score``. A query's own id is excluded, ties
        go to the smaller id, and an empty index returns no rows.
        """
        vectors = materialize(quantize_embeddings(queries, self.scale))
        return self.shards.top_k(vectors, partial(_search_shard, k), "long", k)
