"""Level-wise random forest training on sparse samples, with one Spark job per level of all trees.

Samples stay in their partitions, which track the open node each sample has reached in each tree.
At each level, partitions build label histograms by node, candidate feature and value; histograms
are shuffled by node range; and the best splits are found per range (Panda et al., "PLANET", 2009).
Only reached nodes and stored entries are counted, so a task's input scales with the number of
bootstrap draws rather than the table size. Completed levels are written to Parquet, so no process
holds the whole forest in memory.

Trees are trained in groups, identified by ``grove``. Each level numbers its open nodes from 0, with
one root per tree. The children of the n-th split node are nodes 2n and 2n + 1 of the next level.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, pairwise
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wardline.operators.passes import ArrowBlocks, SparseRows

LEVEL_SCHEMA = "grove int, depth int, feature array<long>, threshold array<double>, share array<double>"
LEAF = -1
BYTES_PER_WRITE = 1 << 22
# A tree group's open nodes are partitioned into ranges of about this many bootstrap draws.
DRAWS_PER_RANGE = 1_000_000
RANGES_PER_TASK = 8
# Larger blocks pre-aggregate more before the shuffle, but need more memory and feature chunks.
ROWS_PER_BLOCK = 50_000
SLOTS_PER_BLOCK = 1 << 28
# Working arrays of these sizes fit in the CPU cache.
DRAWS_AT_ONCE = 1 << 18
PLACES_AT_ONCE = 1 << 17
PLACES_PER_SLAB = 1 << 21
VALUES_AT_ONCE = 1 << 18


class TreeLevel(NamedTuple):
    """Each node's split feature (or ``LEAF``), threshold and fraction of positive labels."""

    feature: np.ndarray
    threshold: np.ndarray
    share: np.ndarray


class Drawn(NamedTuple):
    """Assignments of a block's bootstrap draws to the open nodes of one tree group.

    ``rows`` holds one row index per draw, grouped by node. The reached ``nodes`` are unordered, and
    the draws of the n-th are ``rows[bounds[n]:bounds[n + 1]]``.
    """

    nodes: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray

    def part(self, start: int, stop: int) -> "Drawn":
        """Return the assignments for ``nodes[start:stop]``."""
        bounds = self.bounds[start : stop + 1]
        return Drawn(
            self.nodes[start:stop],
            bounds - bounds[0],
            self.rows[bounds[0] : bounds[-1]],
        )

    def take(self, indices: np.ndarray) -> "Drawn":
        """Return the assignments for ``nodes[indices]``, in that order."""
        return Drawn(self.nodes[indices], *_take_runs(self.bounds, self.rows, indices))


class SampleBlock(NamedTuple):
    """One task's samples. Each entry bit-packs its row, cell and label, from high bits to low.

    The entries of ``features[n]`` are ``entries[bounds[n]:bounds[n + 1]]``. A cell is an index into
    the sorted distinct pairs of ``positions`` and ``values``. ``forests`` holds the node
    assignments for each tree group of each forest.
    """

    labels: np.ndarray
    features: np.ndarray
    bounds: np.ndarray
    entries: np.ndarray
    positions: np.ndarray
    values: np.ndarray
    forests: list[list[Drawn]]

    @property
    def cell_bits(self) -> int:
        return len(self.values).bit_length()


class NodeHistograms(NamedTuple):
    """A block's total and positive draw counts for a range of ``size`` nodes.

    ``totals`` are per reached node in ``nodes``, and ``counts`` per column and stored value, both
    in ascending order. A column is ``node * width + feature``, and ``codes`` index into ``values``.
    """

    size: int
    nodes: np.ndarray
    totals: np.ndarray
    columns: np.ndarray
    codes: np.ndarray
    values: np.ndarray
    counts: np.ndarray


def _downcast(numbers: np.ndarray, least: type = np.uint8) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that fits, no narrower than ``least``."""
    dtype = np.promote_types(np.min_scalar_type(numbers.max(initial=0)), least)
    return numbers.astype(np.int64 if dtype == np.uint64 else dtype)


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return cumulative sums along the last axis, with a leading 0."""
    sums = np.zeros((*values.shape[:-1], values.shape[-1] + 1), np.int64)
    np.cumsum(values, axis=-1, dtype=np.int64, out=sums[..., 1:])
    return sums


def _segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(_prefix_sums(values).take(bounds, axis=-1))


def _segment_true_counts(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(mask).searchsorted(bounds))


def _run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their summed counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    bounds = _run_bounds(keys)
    return keys[bounds[:-1]], _segment_sums(counts.take(order, axis=1), bounds)


def _take_runs(
    bounds: np.ndarray, items: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Gather the runs at ``indices`` and return their new bounds and concatenated items."""
    buffers = [None, pa.py_buffer(bounds * items.itemsize), pa.py_buffer(items)]
    runs = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
    _, offsets, data = runs.take(indices).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(indices) + 1) // items.itemsize
    return bounds, np.frombuffer(data, items.dtype, bounds[-1])


def _order(numbers: np.ndarray) -> np.ndarray:
    return np.argsort(_downcast(numbers), kind="stable")


def _candidate_feature_entries(
    block: SampleBlock,
    assignments: Drawn,
    subset_by_feature: np.ndarray,
    subset_by_node: np.ndarray,
) -> np.ndarray:
    """Return each draw's entries in its node's feature subset, as sorted (node, cell, label) keys.

    Keys are bit-packed. Draws are joined to entries through one slot per subset and row, a few
    subsets at a time. Unmatched entries are filtered out before sorting; the larger the table, the
    more of them this removes.
    """
    num_rows = len(block.labels)
    bits = block.cell_bits + 1
    chunk_size = max(1, PLACES_AT_ONCE // max(1, num_rows))
    mask = (1 << bits) - 1
    chunk_by_feature, offset_by_feature = np.divmod(
        subset_by_feature[block.features], chunk_size
    )
    assignments = assignments.take(_order(subset_by_node[assignments.nodes]))
    dtype = _downcast(np.array(len(subset_by_node) << bits), np.uint32).dtype

    def join_entries(part: Drawn) -> np.ndarray:
        subset_chunks, subset_offsets = np.divmod(
            subset_by_node[part.nodes], chunk_size
        )
        sizes = np.diff(part.bounds)
        draw_slots = np.repeat(subset_offsets * num_rows, sizes) + part.rows
        has_draw = np.zeros(chunk_size * num_rows, bool)
        has_draw[draw_slots] = True

        features = np.flatnonzero(chunk_by_feature == subset_chunks[0])
        bounds, entries = _take_runs(block.bounds, block.entries, features)
        slots = np.repeat(offset_by_feature[features] * num_rows, np.diff(bounds))
        slots += entries >> bits
        matched_entries = np.flatnonzero(has_draw.take(slots))
        entries = np.sort(
            slots.take(matched_entries) << bits | entries.take(matched_entries) & mask
        )

        slots = entries >> bits
        bounds = _run_bounds(slots)
        run_by_slot = np.full(len(has_draw), -1, np.int32)
        run_by_slot[slots.take(bounds[:-1])] = np.arange(
            len(bounds) - 1, dtype=np.int32
        )
        runs = run_by_slot.take(draw_slots)
        matched_draws = np.flatnonzero(runs >= 0)
        bounds, entries = _take_runs(
            bounds, (entries & mask).astype(dtype), runs.take(matched_draws)
        )
        sizes = np.diff(bounds[matched_draws.searchsorted(part.bounds)])
        return np.repeat((part.nodes << bits).astype(dtype), sizes) | entries

    subset_chunks = subset_by_node[assignments.nodes] // chunk_size
    draw_chunks = assignments.bounds[:-1] // DRAWS_AT_ONCE
    spans = pairwise(_run_bounds(subset_chunks + draw_chunks))
    keys = np.concatenate(
        [np.empty(0, dtype), *(join_entries(assignments.part(*span)) for span in spans)]
    )
    keys.sort()
    return keys


def _build_histograms(
    block: SampleBlock,
    assignments: Drawn,
    entries: np.ndarray,
    range_bounds: np.ndarray,
    width: int,
) -> Iterator[NodeHistograms]:
    """Yield histograms of ``_candidate_feature_entries`` for each node range in ``range_bounds``."""
    order = np.argsort(assignments.nodes)
    bits = block.cell_bits
    totals = np.array(
        [
            np.diff(assignments.bounds),
            _segment_true_counts(
                block.labels.take(assignments.rows), assignments.bounds
            ),
        ]
    )
    nodes = assignments.nodes[order]
    totals = totals.take(order, axis=1)
    entries_by_range = np.split(
        entries,
        entries.searchsorted((range_bounds << (bits + 1)).astype(entries.dtype)),
    )
    for (start, stop), keys in zip(
        pairwise(range_bounds.tolist()), entries_by_range[1:]
    ):
        bounds = _run_bounds(keys >> 1)
        counts = np.array([np.diff(bounds), _segment_sums(keys & 1, bounds)])

        keys = keys[bounds[:-1]].astype(np.int64) >> 1
        cells = keys & ((1 << bits) - 1)
        columns = ((keys >> bits) - start) * width + block.positions[cells]
        encoded = pa.array(block.values[cells]).dictionary_encode()
        node_slice = slice(*nodes.searchsorted([start, stop]))
        int_fields = (
            nodes[node_slice] - start,
            totals[:, node_slice],
            columns,
            encoded.indices.to_numpy(),
        )
        values = encoded.dictionary.to_numpy()
        yield NodeHistograms(
            stop - start, *map(_downcast, int_fields), values, _downcast(counts)
        )


def _gini(counts: np.ndarray) -> np.ndarray:
    return counts[1] * (counts[0] - counts[1]) / np.maximum(counts[0], 1)


def _find_best_splits(
    width: int, min_leaf: float, histograms: Iterable[NodeHistograms]
) -> TreeLevel:
    """Find the best split for each node in a range, inferring zero-value counts from node totals."""
    sizes, reached_nodes, totals, columns, codes, dictionaries, counts = zip(
        *histograms
    )
    reached_nodes = np.concatenate(reached_nodes)
    totals = np.array(
        [np.bincount(reached_nodes, row, sizes[0]) for row in np.hstack(totals)],
        np.int64,
    )
    values = np.unique(np.concatenate([*dictionaries, [0.0]]))
    ranks = np.concatenate(
        [
            values.searchsorted(dictionary)[code]
            for dictionary, code in zip(dictionaries, codes)
        ]
    )
    bits = len(values).bit_length()
    keys = np.concatenate(columns, dtype=np.int64) << bits | ranks
    keys, counts = _sum_by_key(keys, np.hstack(counts))

    bounds = _run_bounds(keys >> bits)
    unique_columns = keys[bounds[:-1]] >> bits
    zero_counts = totals.take(unique_columns // width, axis=1) - _segment_sums(
        counts, bounds
    )
    unique_columns = unique_columns[zero_counts[0] > 0]
    zero_counts = zero_counts.compress(zero_counts[0] > 0, axis=1)
    keys = np.append(keys, unique_columns << bits | values.searchsorted(0.0))
    keys, counts = _sum_by_key(keys, np.hstack([counts, zero_counts]))

    columns = keys >> bits
    cumulative = _prefix_sums(counts)
    nodes = columns // width
    bounds = _run_bounds(columns)
    left = cumulative[:, 1:] - cumulative.take(
        np.repeat(bounds[:-1], np.diff(bounds)), axis=1
    )
    right = totals.take(nodes, axis=1) - left
    gains = _gini(totals)[nodes] - _gini(left) - _gini(right)
    gains[np.minimum(left[0], right[0]) < min_leaf] = 0
    best_gains = np.full(totals.shape[1], 1e-9)
    np.maximum.at(best_gains, nodes, gains)
    best_splits = np.flatnonzero(gains == best_gains[nodes])
    split_nodes, first_indices = np.unique(nodes[best_splits], return_index=True)
    best_splits = best_splits[first_indices]

    feature = np.full(len(best_gains), LEAF)
    threshold = np.zeros(len(best_gains))
    feature[split_nodes] = columns[best_splits] % width
    low, high = values[keys[[best_splits, best_splits + 1]] & ((1 << bits) - 1)]
    threshold[split_nodes] = np.minimum(low / 2 + high / 2, np.nextafter(high, low))
    return TreeLevel(
        feature, threshold, totals[1] / np.where(totals[0] > 0, totals[0], np.nan)
    )


def _bootstrap_batch(
    sizes: Sequence[int], rate: float, seed: int, number: int, batch: pa.RecordBatch
) -> tuple[pa.RecordBatch, list[np.ndarray]]:
    """Poisson-bootstrap a batch, dropping rows no tree samples so later levels never read them."""
    rng = np.random.default_rng([seed, number])
    draw_counts = [
        rng.poisson(rate, (len(batch), num_trees)).astype(np.int16)
        for num_trees in sizes
    ]
    is_sampled = np.any(
        [group_counts.any(axis=1) for group_counts in draw_counts], axis=0
    )
    return batch.filter(pa.array(is_sampled)), [
        group_counts[is_sampled] for group_counts in draw_counts
    ]


def _init_root_assignments(draw_counts: np.ndarray) -> Drawn:
    """Assign draws to root nodes, given a rows-by-trees matrix of bootstrap counts."""
    trees, rows = np.nonzero(draw_counts.T > 0)
    sizes = draw_counts.sum(axis=0)
    rows = np.repeat(_downcast(rows), draw_counts[rows, trees])
    return Drawn(np.flatnonzero(sizes), _prefix_sums(sizes[sizes > 0]), rows)


def _build_block(
    bootstrap: Callable, forests: int, numbered: Iterable[tuple[int, pa.RecordBatch]]
) -> Iterator[SampleBlock]:
    """Bootstrap a partition's batches and combine them into a single block."""
    if not (sampled := [bootstrap(*pair) for pair in numbered]):
        return
    batches, draw_counts = zip(*sampled)
    x = SparseRows.of(pa.concat_arrays([batch["features"] for batch in batches]))
    labels = np.concatenate([batch["label"].to_numpy() == 1 for batch in batches])
    values = np.unique(x.values)
    pairs = x.positions * len(values) + values.searchsorted(x.values)
    pairs, cells = np.unique(pairs, return_inverse=True)
    positions, ranks = np.divmod(pairs, len(values))
    entries = (x.rows << len(pairs).bit_length() | cells) << 1 | labels[x.rows]
    entries = _downcast(entries, np.uint32)[_order(x.positions)]
    runs = _run_bounds(positions)
    features = positions[runs[:-1]]
    bounds = _prefix_sums(np.bincount(cells))[runs]
    assignments = [
        _init_root_assignments(np.vstack(group_counts))
        for group_counts in zip(*draw_counts)
    ]
    yield SampleBlock(
        labels,
        features,
        bounds,
        entries,
        positions,
        values[ranks],
        [assignments] * forests,
    )


def _histograms_by_node_range(
    open_nodes: np.ndarray,
    ranges: np.ndarray,
    width: int,
    seed: Sequence[int],
    block: SampleBlock,
) -> Iterator[tuple[int, tuple]]:
    """Yield a block's histograms, keyed by node range.

    Features are randomly partitioned into subsets of about ``sqrt(width)``; each node evaluates one.
    """
    num_subsets = isqrt(width)
    ranges_per_group = ranges.shape[-1]
    for group, node_counts in enumerate(open_nodes.T):
        rng = np.random.default_rng([*seed, group])
        subset_by_feature = rng.permutation(width) % num_subsets
        subset_by_node = rng.integers(num_subsets, size=node_counts.max())
        for forest, num_nodes in enumerate(node_counts):
            assignments = block.forests[forest][group]
            entries = _candidate_feature_entries(
                block, assignments, subset_by_feature, subset_by_node
            )
            histograms = _build_histograms(
                block,
                assignments,
                entries,
                num_nodes * np.arange(ranges_per_group + 1) // ranges_per_group,
                width,
            )
            yield from zip(ranges[forest, group].tolist(), map(tuple, histograms))


def _find_splits_for_range(
    width: int, min_leaves: np.ndarray, counted: tuple
) -> tuple[int, tuple]:
    range_id, histograms = counted
    return range_id, tuple(_find_best_splits(width, min_leaves[range_id], histograms))


def _concat_parts(parts: Iterable[tuple]) -> tuple:
    """Concatenate tuples of arrays field by field."""
    return tuple(map(np.concatenate, zip(*parts)))


def _iter_feature_chunks(
    block: SampleBlock, sorted_values: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield each feature range with a dense, feature-major array of every row's value ranks.

    All chunks share one buffer, so consume each before requesting the next.
    """
    num_rows = len(block.labels)
    bits = block.cell_bits
    chunk_size = max(1, PLACES_PER_SLAB // max(1, num_rows))
    ranks = _downcast(sorted_values.searchsorted(np.append(block.values, 0.0)))
    chunk = np.full(chunk_size * num_rows, ranks[-1])
    for start, stop in pairwise(_run_bounds(block.features // chunk_size)):
        features = block.features[start:stop]
        bounds = block.bounds[start : stop + 1]
        entries = block.entries[bounds[0] : bounds[-1]] >> 1
        slots = np.repeat(features % chunk_size * num_rows, np.diff(bounds)) + (
            entries >> bits
        )
        chunk[slots[::-1]] = ranks.take(entries & ((1 << bits) - 1))[::-1]
        first_feature = features[0] // chunk_size * chunk_size
        yield first_feature, first_feature + chunk_size, chunk
        chunk[slots] = ranks[-1]


class SplitRouter:
    """Routes the draws at one tree group's split nodes left or right, in split feature order."""

    def __init__(
        self,
        count: int,
        sorted_values: np.ndarray,
        splits: tuple[np.ndarray, np.ndarray],
        assignments: Drawn,
    ):
        feature, threshold = splits
        split_indices = np.flatnonzero(feature[assignments.nodes] != LEAF)
        self.count = count
        self.drawn = assignments.take(
            split_indices[_order(feature[assignments.nodes[split_indices]])]
        )
        nodes = self.drawn.nodes
        self.sizes = np.diff(self.drawn.bounds)
        self.features = feature[nodes]
        self.children = 2 * _prefix_sums(feature != LEAF)[nodes]
        self.least_above = _downcast(
            sorted_values.searchsorted(threshold[nodes], "right")
        )
        # Features not covered by any chunk are zero throughout the block.
        self.right = np.repeat(threshold[nodes] < 0, self.sizes)

    def decide(self, start: int, stop: int, chunk: np.ndarray) -> None:
        """Evaluate the splits whose feature is in the given chunk from ``_iter_feature_chunks``."""
        nodes = slice(*self.features.searchsorted([start, stop]))
        draws = slice(self.drawn.bounds[nodes.start], self.drawn.bounds[nodes.stop])
        slots = ((self.features[nodes] - start) * self.count).repeat(self.sizes[nodes])
        slots += self.drawn.rows[draws]
        self.right[draws] = chunk.take(slots) >= self.least_above[nodes].repeat(
            self.sizes[nodes]
        )

    def next_level(self) -> Drawn:
        right_counts = _segment_true_counts(self.right, self.drawn.bounds)
        sizes = np.append(self.sizes - right_counts, right_counts)
        nodes = np.append(self.children, self.children + 1)
        rows = np.append(
            self.drawn.rows[~self.right], self.drawn.rows.compress(self.right)
        )
        return Drawn(nodes[sizes > 0], _prefix_sums(sizes[sizes > 0]), rows)


def _route_to_next_level(splits: Broadcast, block: SampleBlock) -> SampleBlock:
    """Route the draws at split nodes to their child nodes."""
    sorted_values = np.unique(np.append(block.values, 0.0))
    make_router = partial(SplitRouter, len(block.labels), sorted_values)
    routers_by_forest = [
        list(map(make_router, *args)) for args in zip(splits.value, block.forests)
    ]
    for chunk in _iter_feature_chunks(block, sorted_values):
        for router in chain(*routers_by_forest):
            router.decide(*chunk)
    return block._replace(
        forests=[
            list(map(SplitRouter.next_level, routers)) for routers in routers_by_forest
        ]
    )


def _kept(state: RDD) -> RDD:
    """Persist blocks with cloudpickle so executors can deserialize them without this package."""
    return state.map(cloudpickle.dumps).persist(StorageLevel.MEMORY_AND_DISK)


def _round_up_to_core_multiple(num_tasks: float, num_cores: int) -> int:
    return ceil(num_tasks / num_cores) * num_cores


def _partition_batches_by_block(blocks: ArrowBlocks, width: int) -> RDD:
    """Return an RDD of ``(index, batch)`` pairs with one partition per sample block."""
    batches = blocks.numbered().map(lambda pair: pair[::-1])
    min_partitions = blocks.count / min(ROWS_PER_BLOCK, SLOTS_PER_BLOCK / width)
    target_partitions = _round_up_to_core_multiple(
        min_partitions, batches.context.defaultParallelism
    )
    keep_partitioning = (
        min_partitions <= batches.getNumPartitions() <= target_partitions
    )
    return batches if keep_partitioning else batches.partitionBy(target_partitions)


def train_forest(
    blocks: ArrowBlocks,
    path: str,
    group_sizes: Sequence[int],
    width: int,
    depth: int,
    min_leaf: int,
    rate: float,
    seed: int,
    draws_per_range: int = DRAWS_PER_RANGE,
) -> None:
    """Train a forest and write its levels to ``path`` with ``LEVEL_SCHEMA``.

    Each tree draws every sample ``rate`` times on average.
    """
    train_forests(
        blocks, {path: min_leaf}, group_sizes, width, depth, rate, seed, draws_per_range
    )


def train_forests(
    blocks: ArrowBlocks,
    min_leaves: Mapping[str, int],
    group_sizes: Sequence[int],
    width: int,
    depth: int,
    rate: float,
    seed: int,
    draws_per_range: int = DRAWS_PER_RANGE,
) -> None:
    """Like ``train_forest``, for each path and its minimum leaf size, sharing passes over the data.

    A lost partition is recomputed from its checkpointed samples and the splits found so far.
    """
    build_block = partial(
        _build_block,
        partial(_bootstrap_batch, group_sizes, rate, seed),
        len(min_leaves),
    )
    state = _kept(_partition_batches_by_block(blocks, width).mapPartitions(build_block))
    previous_state = None
    open_nodes = np.tile(group_sizes, (len(min_leaves), 1))
    write_buffers = {path: [] for path in min_leaves}
    ranges_per_group = ceil(max(group_sizes) * blocks.count * rate / draws_per_range)
    ranges = np.arange(open_nodes.size * ranges_per_group).reshape(
        *open_nodes.shape, ranges_per_group
    )
    num_tasks = _round_up_to_core_multiple(
        ranges.size / RANGES_PER_TASK, state.context.defaultParallelism
    )
    for current_depth in range(depth + 1):
        min_leaf_sizes = [
            size if current_depth < depth else np.inf for size in min_leaves.values()
        ]
        build_histograms = partial(
            _histograms_by_node_range,
            open_nodes.copy(),
            ranges,
            width,
            [seed, 1 + current_depth],
        )
        find_splits = partial(
            _find_splits_for_range, width, np.repeat(min_leaf_sizes, ranges[0].size)
        )
        histograms = (
            state.map(cloudpickle.loads)
            .flatMap(build_histograms)
            .groupByKey(min(num_tasks, ranges.size))
        )
        splits_by_range = histograms.map(find_splits).collectAsMap()
        if previous_state:
            previous_state.unpersist()

        splits = []
        for forest, (path, rows) in enumerate(write_buffers.items()):
            levels = [
                TreeLevel(*_concat_parts(map(splits_by_range.pop, range_ids)))
                for range_ids in ranges[forest]
            ]
            splits.append([(level.feature, level.threshold) for level in levels])
            if not open_nodes[forest].any():
                continue
            rows += [
                _level_to_arrow(group, current_depth, level)
                for group, level in enumerate(levels)
            ]
            open_nodes[forest] = [
                2 * np.count_nonzero(level.feature != LEAF) for level in levels
            ]
            if (
                not open_nodes[forest].any()
                or sum(row.nbytes for row in rows) >= BYTES_PER_WRITE
            ):
                levels_df = blocks.spark.createDataFrame(
                    pa.concat_tables(rows), LEVEL_SCHEMA
                )
                levels_df.write.parquet(path, mode="append")
                rows.clear()
        if not open_nodes.any():
            break
        route_block = partial(_route_to_next_level, state.context.broadcast(splits))
        previous_state = state
        state = _kept(state.map(cloudpickle.loads).map(route_block))
    state.unpersist()


def _level_to_arrow(grove: int, depth: int, level: tuple) -> pa.Table:
    arrays = {name: [values] for name, values in zip(TreeLevel._fields, level)}
    return pa.table({"grove": [grove], "depth": [depth]} | arrays)


class TreeGroup:
    """A group of trees with all levels flattened into node arrays. Each leaf points to itself."""

    def __init__(self, levels: Sequence[TreeLevel]):
        feature, threshold, self.share = _concat_parts(levels)
        is_split = feature != LEAF
        children = len(levels[0].feature) + 2 * _prefix_sums(is_split)[:-1]
        self.left = np.where(is_split, children, np.arange(len(is_split)))
        self.threshold = np.where(is_split, threshold, np.inf)
        self.features = np.unique(feature)
        self.column = _downcast(self.features.searchsorted(feature))
        self.roots = np.flatnonzero(~np.isnan(levels[0].share))
        self.depth = len(levels) - 1

    def votes(self, x: SparseRows) -> np.ndarray:
        """Sum each row's positive-class probability over the trees, densifying rows in chunks."""
        width = len(self.features) + 1
        num_trees = len(self.roots)
        # Features that no split uses share the last column, which is never read.
        column_by_feature = np.full(self.features[-1] + 3, width - 1)
        column_by_feature[self.features] = np.arange(width - 1)
        slots = (
            x.rows * width
            + column_by_feature[np.minimum(x.positions, self.features[-1] + 1)]
        )

        chunk_size = max(1, VALUES_AT_ONCE // (width + num_trees))
        vote_sums = np.empty(x.count)
        for start in range(0, x.count, chunk_size):
            num_rows = min(chunk_size, x.count - start)
            entries = slice(*x.rows.searchsorted([start, start + num_rows]))
            dense = np.zeros(num_rows * width)
            dense[slots[entries][::-1] - start * width] = x.values[entries][::-1]
            row_offsets = np.tile(np.arange(num_rows) * width, num_trees)
            nodes = np.repeat(self.roots, num_rows)
            for _ in range(self.depth):
                goes_right = dense.take(
                    row_offsets + self.column.take(nodes)
                ) > self.threshold.take(nodes)
                nodes = self.left.take(nodes) + goes_right
            # Sum in node order so that identical rows get exactly the same floating-point result.
            probabilities = self.share[
                np.sort(nodes.reshape(num_trees, num_rows).T)
            ].ravel()
            row_indices = np.repeat(np.arange(num_rows), num_trees)
            vote_sums[start : start + num_rows] = np.bincount(
                row_indices, probabilities, num_rows
            )
        return vote_sums


def tree_group_votes(spark: SparkSession, path: str, grove: int) -> tuple[Column, int]:
    """Return a tree group's soft-vote column for ``features`` and its number of voting trees.

    The column sums positive-class probabilities. Trees with an empty bootstrap sample do not vote.
    """
    table = (
        spark.read.schema(LEVEL_SCHEMA)
        .parquet(path)
        .filter(F.col("grove") == grove)
        .toArrow()
    )
    levels = zip(*table.sort_by("depth").select(TreeLevel._fields).columns)
    trees = TreeGroup(
        [TreeLevel(*(array.values.to_numpy() for array in level)) for level in levels]
    )

    @F.arrow_udf("double")
    def votes(features: pa.Array) -> pa.Array:
        return pa.array(trees.votes(SparseRows.of(features)))

    return votes("features"), len(trees.roots)
