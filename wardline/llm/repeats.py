"""Exact substring deduplication across a corpus using suffix arrays.

A *window* is the substring of ``width`` bytes that starts at a given position.

1. Each window is keyed by its *anchor* (minimizer), the minimum hash of the n-grams it contains.
   Equal windows have equal anchors, and adjacent windows usually share one, so anchors are cheap
   to count. Windows whose anchor occurs only once cannot be duplicates and are never sorted.
2. The remaining windows are partitioned into small shards, with similar texts co-located. Each
   shard's suffix array and longest common prefix (LCP) array identify the duplicates within it.
3. If an anchor also occurs outside the shard, the shard emits that part of its suffix array as a
   sorted *run*. Runs are shuffled by anchor and merged by binary search to find cross-shard
   duplicates. Skewed anchors are salted with the hashes of their windows.

Hashes only determine which windows are compared. Equality is always checked on the actual bytes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.batches import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    runs,
    slice_by_bytes,
)
from wardline.llm.suffix_arrays import (
    POSITION_MASK,
    lcp_array,
    ngram_hashes,
    sliding_view,
    sliding_minimum,
    suffix_array,
    window_hashes,
)
from wardline.llm.tables import ROW_KEY, row_key, unwrap_row, join_on_row_key
from wardline.operators.joins import skew_join
from wardline.workspace import materialize, materialize_steps

MIN_WIDTH, MAX_WIDTH = 16, 1 << 16
# Long texts are split into overlapping pieces of this many windows.
PIECE_WINDOWS = 1 << 18
SCAN_BYTES = 1 << 16
SHARD_BYTES = 1 << 18
TASK_WINDOWS = 1 << 23
MERGE_WINDOWS = 1 << 18
MAX_COLOCATED_DUPLICATES = 64

KEY_SCHEMA = "doc_key long, text_hash long"
SPAN_SCHEMA = f"{KEY_SCHEMA}, start long, end long"
RUN_SCHEMA = "merge long, bytes binary, suffixes array<int>, origins array<long>"
SEGMENT_SCHEMA = f"{KEY_SCHEMA}, start int, windows int, anchor long, occurrences int"


def _text_bytes(text: Column) -> Column:
    return F.coalesce(text.cast("binary"), F.lit(b""))


def _split_into_segments(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split pieces of text into *segments*: consecutive windows that share an anchor."""
    anchor_bytes = 8 << max(0, (width // 16).bit_length() - 1)

    def split_pieces(pieces: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flatten_bytes(pieces["bytes"])
        hashes = ngram_hashes(data, anchor_bytes).view(np.int64)
        indexed_hashes = hashes & ~POSITION_MASK | np.arange(len(hashes))
        minimizers = sliding_minimum(indexed_hashes, width - anchor_bytes + 1)
        is_start = run_start_mask(minimizers)
        is_start[offsets[1:-1]] = is_start[offsets[1:-1] - width + 1] = True
        starts = np.flatnonzero(is_start)
        window_counts = np.diff(starts, append=len(minimizers))
        rows = offsets.searchsorted(starts, "right") - 1
        in_bounds = starts + width <= offsets[rows + 1]
        starts, window_counts, rows = (
            starts[in_bounds],
            window_counts[in_bounds],
            rows[in_bounds],
        )
        anchors = hashes[minimizers[starts] & POSITION_MASK]

        first_idx, occurrences = runs(rows, anchors)
        starts = starts - offsets[rows] + pieces["start"].to_numpy()[rows]
        return pa.record_batch(
            {
                **{name: pieces[name].to_numpy()[rows[first_idx]] for name in ROW_KEY},
                "start": starts[first_idx].astype(np.int32),
                "windows": np.add.reduceat(window_counts, first_idx).astype(np.int32),
                "anchor": anchors[first_idx],
                "occurrences": occurrences.astype(np.int32),
            }
        )

    for batch in batches:
        yield pa.concat_batches(
            [
                split_pieces(chunk)
                for chunk in slice_by_bytes(batch, batch["bytes"], SCAN_BYTES)
            ]
        )


def _candidates(texts: DataFrame, width: int) -> DataFrame:
    """Return each piece's ``segments`` with a repeated anchor, and its partition key ``home``.

    ``home`` is derived from the content. ``total`` is the number of windows in the whole corpus
    that have the segment's anchor.
    """
    starts = F.sequence(F.lit(0), F.length("bytes") - width, F.lit(PIECE_WINDOWS))
    pieces = (
        texts.filter(F.length("bytes") >= width)
        .withColumn("start", F.explode(starts))
        .withColumn(
            "bytes", F.substring("bytes", F.col("start") + 1, PIECE_WINDOWS + width - 1)
        )
    )
    segments = materialize(
        pieces.mapInArrow(partial(_split_into_segments, width), SEGMENT_SCHEMA)
    )
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(F.sum("occurrences").alias("key_rows"), F.sum("windows").alias("total"))
        .filter("key_rows > 1")
        .withColumn("homes", F.ceil(F.col("key_rows") / MAX_COLOCATED_DUPLICATES))
    )
    salt = F.pmod(F.xxhash64(*ROW_KEY, "piece"), F.min_by("homes", "anchor"))
    return (
        skew_join(segments, repeated_anchors, "anchor", scatter_by=ROW_KEY)
        .filter(F.col("total").isNotNull())
        .withColumn("piece", F.floor(F.col("start") / PIECE_WINDOWS))
        .groupBy(*ROW_KEY, "piece")
        .agg(
            F.xxhash64(F.min("anchor"), salt).alias("home"),
            F.min("start").alias("start"),
            F.max(F.col("start") + F.col("windows") + width - 1).alias("end"),
            F.sum("windows").alias("windows"),
            F.collect_list(F.struct("start", "windows", "anchor", "total")).alias(
                "segments"
            ),
        )
    )


def _windows_to_spans(origins: np.ndarray, width: int) -> pa.RecordBatch:
    """Convert (doc_key, text_hash, start) windows to byte spans, merging consecutive windows."""
    doc_keys, text_hashes, starts = origins.T
    first_idx, counts = runs(doc_keys, text_hashes, starts - np.arange(len(starts)))
    columns = [*origins[first_idx].T, starts[first_idx] + counts + width - 1]
    return pa.record_batch(columns, names=[*ROW_KEY, "start", "end"])


@dataclass(frozen=True)
class Excerpt:
    """The byte ranges covered by a set of windows, concatenated into one buffer.

    ``starts`` holds each window's offset in the buffer, and ``firsts`` holds the index of the first
    window in each range.
    """

    data: np.ndarray
    starts: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(
        cls, data: np.ndarray, starts: np.ndarray, width: int, *keys: np.ndarray
    ) -> "Excerpt":
        """Extract ranges, splitting at gaps and key changes. ``starts`` must ascend within each."""
        is_start = run_start_mask(*keys)
        is_start[1:] |= np.diff(starts) > width
        first_idx = np.flatnonzero(is_start)
        counts = np.diff(first_idx, append=len(starts))
        lengths = starts[first_idx + counts - 1] - starts[first_idx] + width
        shifts = np.repeat(lengths_to_offsets(lengths)[:-1] - starts[first_idx], counts)
        return cls(
            data[concat_ranges(starts[first_idx], lengths)], starts + shifts, first_idx
        )


class Shard:
    """The candidate windows of a batch of pieces, indexed in text order, and their suffix array."""

    def __init__(self, pieces: pa.RecordBatch, width: int):
        data, offsets = flatten_bytes(pieces["bytes"])
        rows = parent_indices(pieces["segments"].value_lengths().to_numpy())
        fields = [field.to_numpy() for field in pieces["segments"].flatten().flatten()]
        text_order = np.lexsort((fields[0], rows))
        starts, self.windows, self.anchors, self.totals = (
            field[text_order] for field in fields
        )

        self.width = width
        self.keys = np.column_stack([pieces[name].to_numpy() for name in ROW_KEY])
        self.rows = np.repeat(rows, self.windows)
        self.positions = concat_ranges(starts, self.windows)
        shifts = offsets[:-1] - pieces["start"].to_numpy()
        self.text = Excerpt.of(
            data, self.positions + shifts[self.rows], width, self.rows
        )

        suffixes = suffix_array(self.text.data)
        prefix_ids = np.cumsum(lcp_array(self.text.data, suffixes, width) < width)
        window_ids = np.full(len(suffixes), -1)
        window_ids[self.text.starts] = np.arange(len(self.rows))
        window_ids = window_ids[suffixes]
        self.sorted = window_ids[window_ids >= 0]
        self.first_of_equals = run_start_mask(prefix_ids[window_ids >= 0])

    def origins(self, window_ids: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [self.keys[self.rows[window_ids]], self.positions[window_ids]]
        )

    def repeats(self) -> pa.RecordBatch:
        """Return the spans of windows that occur more than once within the shard."""
        is_unique = self.first_of_equals & np.append(self.first_of_equals[1:], True)
        return _windows_to_spans(
            self.origins(np.sort(self.sorted[~is_unique])), self.width
        )

    def _routes(self, merge_count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct cross-shard candidate windows in suffix order, with merge bucket ids."""
        _, anchor_ids = np.unique(self.anchors, return_inverse=True)
        cross_shard = np.bincount(anchor_ids, self.windows)[anchor_ids] < self.totals
        window_ids = self.sorted[self.first_of_equals]
        segments = parent_indices(self.windows)[window_ids]
        window_ids = window_ids[cross_shard[segments]]
        segments = segments[cross_shard[segments]]

        shuffle_keys = self.anchors[segments].view(np.uint64)
        num_salts = (self.totals[segments] // (MERGE_WINDOWS // 4) + 1).astype(
            np.uint64
        )
        is_skewed = num_salts > 1
        hashes = window_hashes(
            self.text.data, self.text.starts[window_ids[is_skewed]], self.width
        )
        shuffle_keys[is_skewed] += hashes % num_salts[is_skewed]
        return window_ids, (mix64(shuffle_keys) % np.uint64(merge_count)).astype(
            np.int64
        )

    def runs(self, merge_count: int) -> pa.RecordBatch:
        """Build one sorted run per merge bucket.

        Each row holds the bytes, the sorted window starts, and each byte range's (offset, origin).
        """
        window_ids, buckets = self._routes(merge_count)
        bucket_order = np.argsort(buckets, kind="stable")
        window_ids = window_ids[bucket_order]
        buckets = buckets[bucket_order]
        position_order = np.argsort(buckets * len(self.rows) + window_ids)
        window_ids = window_ids[position_order]
        offsets = self.text.starts[window_ids]
        # Ranges that are adjacent in this buffer but not in the source text keep separate origins.
        shifts = self.positions[window_ids] - offsets
        excerpt = Excerpt.of(
            self.text.data, offsets, self.width, buckets, self.rows[window_ids], shifts
        )

        first_idx, counts = runs(buckets)
        bounds = lengths_to_offsets(counts)
        starts = excerpt.starts - np.repeat(excerpt.starts[first_idx], counts)
        suffixes = np.empty(len(starts), np.int32)
        suffixes[position_order] = starts
        origins = np.column_stack(
            [starts[excerpt.firsts], self.origins(window_ids[excerpt.firsts])]
        )
        return pa.record_batch(
            {
                "merge": buckets[first_idx],
                "bytes": binary_array(
                    excerpt.data,
                    np.append(excerpt.starts[first_idx], len(excerpt.data)),
                ),
                "suffixes": list_array(suffixes, bounds),
                "origins": list_array(
                    origins.ravel(), 4 * excerpt.firsts.searchsorted(bounds)
                ),
            }
        )


def _sort_shards(
    width: int, merge_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield rows with either a shard-local duplicate ``span`` or a sorted ``run`` to shuffle."""
    for batch in batches:
        for pieces in slice_by_bytes(batch, batch["bytes"], SHARD_BYTES):
            shard = Shard(pieces, width)
            spans = shard.repeats().to_struct_array()
            sorted_runs = shard.runs(merge_count).to_struct_array()
            yield pa.record_batch(
                {"span": spans, "run": pa.nulls(len(spans), sorted_runs.type)}
            )
            yield pa.record_batch(
                {"span": pa.nulls(len(sorted_runs), spans.type), "run": sorted_runs}
            )


class RunMerger:
    """Merges sorted runs of distinct windows, keeping one window per string seen so far."""

    def __init__(self, width: int):
        self.strings = np.zeros(0, f"S{width}")
        self.origins = np.zeros((0, 3), np.int64)

    def add(self, batch: pa.RecordBatch) -> np.ndarray:
        """Merge in a batch of runs and return the origins of the duplicate windows found."""
        data, offsets = flatten_bytes(batch["bytes"])
        starts, bounds = flatten_lists(batch["suffixes"])
        starts = starts + np.repeat(offsets[:-1], np.diff(bounds))
        ranges, range_bounds = flatten_lists(batch["origins"])
        ranges = ranges.reshape(-1, 4)
        range_starts = ranges[:, 0] + np.repeat(
            offsets[:-1], np.diff(range_bounds) // 4
        )
        range_idx = range_starts.searchsorted(starts, "right") - 1
        origins = ranges[range_idx, 1:]
        origins[:, 2] += starts - range_starts[range_idx]

        strings = np.concatenate(
            [self.strings, sliding_view(data, self.strings.dtype)[starts]]
        )
        origins = np.concatenate([self.origins, origins])
        is_dup = np.zeros(len(strings), bool)
        split_points = len(self.strings) + bounds
        pending = [
            run for run in np.split(np.arange(len(strings)), split_points) if len(run)
        ]
        while len(pending) > 1:
            pending.sort(key=len)
            pairs = zip(pending[::2], pending[1::2])
            unpaired = pending[len(pending) // 2 * 2 :]
            pending = [self._merge(strings, a, b, is_dup) for a, b in pairs] + unpaired
        self.strings, self.origins = strings[pending[0]], origins[pending[0]]
        duplicates = origins[is_dup]
        return duplicates[np.lexsort(duplicates.T[::-1])]

    @staticmethod
    def _merge(
        strings: np.ndarray,
        short_run: np.ndarray,
        long_run: np.ndarray,
        is_dup: np.ndarray,
    ) -> np.ndarray:
        sorted_keys = strings[long_run]
        probe_keys = strings[short_run]
        insert_idx = sorted_keys.searchsorted(probe_keys)
        is_match = sorted_keys.take(insert_idx, mode="clip") == probe_keys
        is_dup[short_run[is_match]] = is_dup[long_run[insert_idx[is_match]]] = True
        return np.insert(long_run, insert_idx[~is_match], short_run[~is_match])


def _find_cross_shard_spans(sorted_runs: DataFrame, width: int) -> DataFrame:
    def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = RunMerger(width)
        for batch in batches:
            for chunk in slice_by_bytes(batch, batch["bytes"]):
                yield _windows_to_spans(merger.add(chunk), width)

    return sorted_runs.groupBy("merge").applyInArrow(merge_runs, SPAN_SCHEMA)


def _has_gap(end: Column, next_start: Column) -> Column:
    return F.coalesce(end < next_start, F.lit(True))


def find_repeated_spans(docs: DataFrame, width: int) -> DataFrame:
    """Return ``ROW_KEY`` and span ``starts`` and ``ends`` for each row with duplicate spans."""
    spark = docs.sparkSession
    texts = docs.select(*row_key(), _text_bytes(F.col("text")).alias("bytes"))
    candidates = materialize_steps(spark, lambda: _candidates(texts, width))
    num_windows = candidates.agg(F.zeroifnull(F.sum("windows"))).first()[0]
    num_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(num_windows / TASK_WINDOWS)
    )

    candidate_bytes = F.substring(
        "bytes", F.col("start") + 1, F.col("end") - F.col("start")
    )
    sorted_shards = materialize(
        texts.join(candidates, ROW_KEY)
        .withColumn("bytes", candidate_bytes)
        .repartition(num_tasks, "home")
        .sortWithinPartitions("home")
        .mapInArrow(
            partial(_sort_shards, width, num_windows // MERGE_WINDOWS + 1),
            f"span struct<{SPAN_SCHEMA}>, run struct<{RUN_SCHEMA}>",
        )
    )
    local_spans = sorted_shards.filter(F.col("span").isNotNull()).select("span.*")
    sorted_runs = sorted_shards.filter(F.col("run").isNotNull()).select("run.*")
    cross_shard_spans = _find_cross_shard_spans(
        sorted_runs.repartition(num_tasks, "merge"), width
    )

    # Merge intervals: sort starts and ends separately, then split where start > previous end.
    starts = F.col("all_starts")
    ends = F.col("all_ends")
    return (
        local_spans.union(cross_shard_spans)
        .groupBy(*ROW_KEY)
        .agg(
            F.sort_array(F.collect_list("start")).alias("all_starts"),
            F.sort_array(F.collect_list("end")).alias("all_ends"),
        )
        .select(
            *ROW_KEY,
            F.filter(starts, lambda x, i: _has_gap(F.get(ends, i - 1), x)).alias(
                "starts"
            ),
            F.filter(ends, lambda x, i: _has_gap(x, F.get(starts, i + 1))).alias(
                "ends"
            ),
        )
    )


def remove_repeats(docs: DataFrame, width: int = 200) -> DataFrame:
    """Return every row with its removed ``spans`` (start, end) and remaining UTF-8 bytes ``kept``.

    A byte is removed if it is part of a ``width``-byte substring that also occurs elsewhere in the
    input, including in the same text. All occurrences are removed, matches never cross document
    boundaries, and a span may split a multi-byte character.

    Null text is treated as empty. Duplicate rows match each other, and ids, null or not, do not
    affect matching. Other columns pass through; existing ``spans`` and ``kept`` are overwritten.
    """
    if not MIN_WIDTH <= width <= MAX_WIDTH:
        raise ValueError(
            f"The width must lie between {MIN_WIDTH} and {MAX_WIDTH} bytes"
        )
    spans_df = materialize_steps(
        docs.sparkSession, lambda: find_repeated_spans(docs, width)
    )
    wrapped = join_on_row_key(docs, spans_df).withColumn(
        "bytes", _text_bytes(F.col("row.text"))
    )
    starts, ends = (
        F.nvl(name, F.array().cast("array<long>")) for name in ("starts", "ends")
    )
    fragments = F.zip_with(
        F.array_prepend(ends, 0),
        F.array_append(starts, F.length("bytes")),
        lambda start, end: F.substring("bytes", start + 1, end - start).cast("string"),
    )
    spans = F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
    )
    return unwrap_row(
        wrapped, {"spans": spans, "kept": F.array_join(fragments, "").cast("binary")}
    )
