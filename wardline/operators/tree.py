"""Train a decision tree on sparse samples using Gini impurity, one level per pass.

Thresholds, tie-breaking and pruning follow Spark's ``DecisionTreeClassifier``. Spark caches a dense
value for every sample and feature, whereas each pass here reads only the sparse entries and derives
each feature's zero count from the node total.
"""

from collections.abc import Mapping
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.forest import LEAF
from wardline.operators.passes import ArrowBlocks, SparseRows

MAX_BINS = 128
# Approximate sample size for finding candidate thresholds. Split selection still uses all samples.
THRESHOLD_SAMPLES = MAX_BINS**2
COUNTS_PER_PASS = 2_000_000


class Node(NamedTuple):
    """A tree node, holding its fraction of positive samples (``share``) and its split."""

    share: float
    feature: int = LEAF
    threshold: float = 0.0


# The root is node 1. Node n routes values above its threshold to 2n + 1, and all others to 2n.
Tree = Mapping[int, Node]


def _compute_thresholds(sample_size: float, value_counts: pa.Table) -> pa.Table:
    """Return midpoints between a feature's values, thinned to even quantiles if too many."""
    values = value_counts["value"].to_numpy()
    counts = value_counts["count"].to_numpy()
    if (zero_count := sample_size - counts.sum()) > 0:
        values = np.append(values, 0.0)
        counts = np.append(counts, zero_count)
    order = np.argsort(values)
    midpoints = values[order[:-1]] / 2 + values[order[1:]] / 2
    cum_counts = counts[order].cumsum()
    if len(midpoints) >= MAX_BINS:
        selected = []
        for i in range(len(midpoints)):
            target = (len(selected) + 1) * sample_size / MAX_BINS
            if abs(cum_counts[i] - target) < abs(cum_counts[i + 1] - target):
                selected.append(i)
        midpoints = midpoints[selected]
    return pa.table(
        {
            "idx": pa.repeat(value_counts["idx"][0], len(midpoints)),
            "threshold": midpoints,
        }
    )


class Bins:
    """Globally indexed histogram bins for all features. Each feature's last bin is unbounded."""

    def __init__(self, thresholds: pa.Table, width: int):
        features = np.append(thresholds["idx"].to_numpy(), np.arange(width))
        edges = np.append(thresholds["threshold"].to_numpy(), np.full(width, np.inf))
        order = np.lexsort((edges, features))
        self.features = features[order]
        self.tops = edges[order]
        self._ranked = np.unique(edges)
        self._keys = self._key(self.features, self.tops)
        self.firsts = self.features.searchsorted(np.arange(width))
        self.zeros = self.of(np.arange(width), np.zeros(width))

    def __len__(self) -> int:
        return len(self.tops)

    def _key(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        return features * len(self._ranked) + self._ranked.searchsorted(values)

    def of(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        return self._keys.searchsorted(self._key(features, values))


def _fit_bins(samples: DataFrame, num_samples: int, width: int, seed: int) -> Bins:
    sample_size = min(num_samples, THRESHOLD_SAMPLES)
    entries = samples.sample(fraction=sample_size / num_samples, seed=seed).select(
        F.inline("features")
    )
    grouped = entries.filter((F.col("idx") < width) & (F.col("value") != 0)).groupBy(
        "idx", "value"
    )

    def find_thresholds(value_counts: pa.Table) -> pa.Table:
        return _compute_thresholds(sample_size, value_counts)

    thresholds = (
        grouped.count()
        .groupBy("idx")
        .applyInArrow(find_thresholds, "idx int, threshold double")
    )
    return Bins(thresholds.toArrow(), width)


def _compute_histograms(
    bins: Bins, tree: Tree, nodes: list[int], batch: pa.RecordBatch
) -> np.ndarray:
    """Return sparse entry counts per bin, followed by the sample count, for each node and label."""
    x = SparseRows.of(batch["features"])
    row_nodes = np.ones(len(batch), np.int64)
    for node_id, node in sorted(tree.items()):
        if node.feature != LEAF:
            values = np.zeros(x.count)
            entry_indices = np.flatnonzero(x.positions == node.feature)
            values[x.rows[entry_indices]] = x.values[entry_indices]
            row_nodes = np.where(
                row_nodes == node_id, 2 * node_id + (values > node.threshold), row_nodes
            )

    row_mask = np.isin(row_nodes, nodes)
    labels = batch["label"].to_numpy() == 1
    offsets = (2 * np.searchsorted(nodes, row_nodes) + labels) * (len(bins) + 1)
    entry_mask = row_mask[x.rows] & (x.positions < len(bins.firsts))
    indices = offsets[x.rows[entry_mask]] + bins.of(
        x.positions[entry_mask], x.values[entry_mask]
    )
    indices = np.append(indices, offsets[row_mask] + len(bins))
    return np.bincount(indices, minlength=2 * len(nodes) * (len(bins) + 1))


def _gini_impurity(counts: np.ndarray) -> np.ndarray:
    proportions = counts / np.maximum(counts.sum(axis=0), 1)
    return 1 - proportions[0] ** 2 - proportions[1] ** 2


def _find_best_split(
    bins: Bins, histogram: np.ndarray, totals: np.ndarray
) -> tuple | None:
    """Return the best split's last left bin and left label counts, or None if there is no gain."""
    histogram = histogram.copy()
    totals = totals[:, None]
    histogram[:, bins.zeros] += totals - np.add.reduceat(histogram, bins.firsts, axis=1)
    left_counts = histogram.cumsum(axis=1) - totals * bins.features
    gains = _gini_impurity(totals)
    for child_counts in (left_counts, totals - left_counts):
        gains = gains - child_counts.sum(axis=0) / totals.sum() * _gini_impurity(
            child_counts
        )
    return (
        (gains.argmax(), left_counts[:, gains.argmax()]) if (gains > 0).any() else None
    )


def _prune_tree(tree: Tree) -> Tree:
    """Return a copy of the tree, collapsing splits whose two leaves predict the same label."""
    tree = dict(tree)
    for node_id in sorted(tree, reverse=True):
        if tree[node_id].feature != LEAF:
            left = tree[2 * node_id]
            right = tree[2 * node_id + 1]
            if left.feature == right.feature == LEAF and (left.share > 0.5) == (
                right.share > 0.5
            ):
                tree[node_id] = Node(tree[node_id].share)
                del tree[2 * node_id], tree[2 * node_id + 1]
    return tree


def train_tree(samples: DataFrame, width: int, max_depth: int, seed: int) -> Tree:
    """Train a decision tree on materialized samples with ``label`` and sparse ``features``."""
    blocks = ArrowBlocks(samples)
    if blocks.count == 0:
        raise ValueError("There are no samples to fit a classifier on")
    bins = _fit_bins(samples, blocks.count, width, seed)
    nodes_per_pass = max(1, COUNTS_PER_PASS // (2 * len(bins) + 2))
    tree, queue = {}, [1]
    while queue:
        nodes = queue[:nodes_per_pass]
        queue = queue[nodes_per_pass:]
        histograms = blocks.sum(
            partial(_compute_histograms, bins, tree, nodes)
        ).reshape(len(nodes), 2, -1)
        for node_id, counts in zip(nodes, histograms):
            totals = counts[:, -1]
            tree[node_id] = Node(positive_rate := float(totals[1] / totals.sum()))
            if node_id >= 2 ** max_depth or not (
                split := _find_best_split(bins, counts[:, :-1], totals)
            ):
                continue
            split_bin, left_counts = split
            tree[node_id] = Node(
                positive_rate,
                int(bins.features[split_bin]),
                float(bins.tops[split_bin]),
            )
            for child_id, label_counts in enumerate(
                (left_counts, totals - left_counts), start=2 * node_id
            ):
                tree[child_id] = Node(float(label_counts[1] / label_counts.sum()))
                if child_id < 2 ** max_depth and label_counts.all():
                    queue.append(child_id)
    return _prune_tree(tree)


def predict_leaf(tree: Tree) -> Column:
    """Map ``features`` to a struct of ``leaf`` index (left to right) and ``probability``."""
    leaf_ids = count()

    def build_expr(node_id: int) -> Column:
        prob, feature, threshold = tree[node_id]
        if feature == LEAF:
            return F.struct(
                F.lit(next(leaf_ids)).alias("leaf"), F.lit(prob).alias("probability")
            )
        entry_index = F.array_position("features.idx", feature).cast("int") - 1
        value = F.zeroifnull(F.get("features.value", entry_index))
        return F.when(value <= threshold, build_expr(2 * node_id)).otherwise(
            build_expr(2 * node_id + 1)
        )

    return build_expr(1)
