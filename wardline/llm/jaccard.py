"""Exact Jaccard similarity self-join on word shingles, using signature trees.

A single tree over the whole corpus would have saturated bitmaps near its root and prune nothing.
The sets are therefore first partitioned into *cells* so that every matching pair shares a cell:

1. A set can only match if few of its shingles are unique to it. Counting the shingles in a fixed
   hash range rules out most documents. The remaining candidates are deduplicated by shingle set.
2. Prefix filtering: with shingles ordered by ascending frequency, matching sets share at least one
   prefix shingle. Each prefix shingle assigns its sets to the cell of the first document that
   contains it. Boilerplate shared by many documents sorts last, so it generates no candidates.
3. Each cell is self-joined with a signature tree. A large cell is split into bounded *tiles*: a
   first pass finds its largest component, and a second joins the remaining sets with the full cell.

Shingles are identified by 64-bit hashes and sets by 128-bit digests.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.batches import (
    flatten_lists,
    list_array,
    lengths_to_offsets,
    run_start_mask,
    shingle_hashes,
    slice_by_bytes,
    word_hashes,
)
from wardline.llm.components import connected_components
from wardline.llm.signature_tree import SignatureTree
from wardline.operators.joins import broadcast_if_small, skew_join, with_key_counts
from wardline.workspace import materialize, materialize_steps

# Approximate number of tokens per block of a cell. Each set counts as SET_OVERHEAD extra tokens.
BLOCK_TOKENS = 500_000
SET_OVERHEAD = 100
# Size of the hash range counted by the prefilter, as a multiple of the maximum fraction of unique
# shingles that a matching set can have.
COUNTED_RANGE = 1.35
LINKS_PER_BATCH = 100_000


def _build_shingle_sets(
    width: int, share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shingle set's size, digest, and tokens in the lowest ``share`` of hash space."""
    max_hash = min(2**63 - 1, int(share * 2**64) - 2**63)
    for batch in batches:
        for docs in slice_by_bytes(batch, batch["text"], 1 << 21):
            tokens, offsets = shingle_hashes(
                *word_hashes(pc.ascii_lower(docs["text"])), width
            )
            tokens = tokens.view(np.int64)
            for doc_tokens in np.split(tokens, offsets[1:-1]):
                doc_tokens.sort()
            distinct = run_start_mask(tokens)
            distinct[offsets[offsets < len(tokens)]] = True
            tokens, offsets = tokens[distinct], lengths_to_offsets(distinct)[offsets]
            digests = [
                xxhash.xxh3_128_digest(part) for part in np.split(tokens, offsets[1:-1])
            ]
            in_range = tokens <= max_hash
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "size": np.diff(offsets),
                    "digest": digests,
                    "tokens": list_array(
                        tokens[in_range], lengths_to_offsets(in_range)[offsets]
                    ),
                }
            )


def _join_tiles(
    percent: int, spanning: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Self-join each tile in a partition. The partition must be sorted by ``tile``."""

    def iter_members() -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in batches:
            tokens, offsets = flatten_lists(batch["tokens"])
            sets = np.split(tokens, offsets[1:-1])
            yield from zip(batch["tile"].to_pylist(), batch["label"].to_pylist(), sets)

    def to_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["left", "right"]
        )

    edges = []
    for _, tile in groupby(iter_members(), key=lambda member: member[0]):
        _, labels, sets = zip(*tile)
        tree = SignatureTree(sets, labels, percent)
        edges += tree.spanning_links() if spanning else tree.all_links()
        if len(edges) >= LINKS_PER_BATCH:
            yield to_batch(edges)
            edges = []
    yield to_batch(edges)


def _block(num_blocks: Column, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("cell", "doc_id", F.lit(seed)), num_blocks)


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``percent``/100.

    Text is ASCII-lowercased, split on ASCII whitespace, and converted to shingles of ``width``
    words. A shorter text produces one shingle. A text that is null or has no words has an empty set
    and never matches. Rows with a null ``doc_id`` are excluded. Rows with the same ``doc_id`` are
    deduplicated, keeping the maximum text. Columns other than ``doc_id`` and ``text`` are ignored.
    """

    width: int = 5
    percent: int = 80
    block_tokens: int = BLOCK_TOKENS

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``copy_of`` and ``component_id`` for every document.

        ``copy_of`` is the minimum id with an identical shingle set, and ``component_id`` is the
        minimum id in the connected component. Either may be the document's own id.
        """

        def build_components() -> DataFrame:
            members, sets = self._distinct_sets(docs)
            labels = self._connect(self._cells(sets), sets).withColumnRenamed(
                "node", "copy_of"
            )
            label_lookup = with_key_counts(labels, members, "copy_of").dropna()
            return skew_join(
                members, label_lookup, "copy_of", scatter_by=["doc_id"]
            ).select(
                *members.columns,
                F.coalesce("component", "copy_of").alias("component_id"),
            )

        return materialize_steps(docs.sparkSession, build_components)

    def links(self, docs: DataFrame) -> DataFrame:
        """Return all matching pairs of distinct shingle sets, with ``left`` < ``right``.

        Each set is represented by its minimum ``doc_id``.
        """

        def build_edges() -> DataFrame:
            _, sets = self._distinct_sets(docs)
            initial_state = {"label": F.col("doc_id"), "settled": F.lit(False)}
            tiles = self._all_tiles(self._cells(sets).withColumns(initial_state))
            ordered_pair = {
                "left": F.least("left", "right"),
                "right": F.greatest("left", "right"),
            }
            return (
                self._join(tiles, sets, spanning=False)
                .withColumns(ordered_pair)
                .distinct()
            )

        return materialize_steps(docs.sparkSession, build_edges)

    def _sets(self, texts: DataFrame, share: float = 1.0) -> DataFrame:
        schema = "doc_id long, size long, digest binary, tokens array<long>"
        return materialize(
            texts.mapInArrow(partial(_build_shingle_sets, self.width, share), schema)
        )

    def _screened(self, texts: DataFrame) -> DataFrame:
        """Count shingles per id and flag ids with too many unique ones to match as ``isolated``."""
        sets = self._sets(texts, COUNTED_RANGE * (100 - self.percent) / 100)
        unique_shingles = (
            sets.select("doc_id", F.explode("tokens").alias("token"))
            .groupBy("token")
            .agg(F.count("*").alias("lone"), F.max("doc_id").alias("doc_id"))
            .filter("lone = 1")
            .select("doc_id", "lone")
        )
        size = F.max("size")
        below_threshold = 100 * (size - F.count("lone")) < self.percent * size
        is_isolated = (F.count("size") == 1) & (below_threshold | (size == 0))
        return (
            unique_shingles.unionByName(
                sets.select("doc_id", "size"), allowMissingColumns=True
            )
            .groupBy("doc_id")
            .agg(size.alias("n_shingles"), is_isolated.alias("isolated"))
        )

    def _distinct_sets(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each document's ``copy_of`` mapping and the deduplicated candidate sets."""
        texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        texts = texts.dropna(subset="doc_id")
        screened = materialize_steps(docs.sparkSession, lambda: self._screened(texts))
        candidate_ids = broadcast_if_small(
            screened.filter(~F.col("isolated")).select("doc_id")
        )
        sets = self._sets(
            texts.join(candidate_ids, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(F.max("text").alias("text"))
        )
        duplicates = (
            sets.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("copy_of"), F.count("*").alias("key_rows"))
            .filter("key_rows > 1")
        )
        hex_key = {"digest": F.hex("digest")}
        digests = sets.drop("tokens").withColumns(hex_key)
        digests = skew_join(
            digests, duplicates.withColumns(hex_key), "digest", scatter_by=["doc_id"]
        )
        members = materialize(
            screened.join(digests, "doc_id", "left").select(
                "doc_id",
                F.coalesce("size", "n_shingles").alias("n_shingles"),
                F.coalesce("copy_of", "doc_id").alias("copy_of"),
            )
        )
        duplicate_ids = broadcast_if_small(
            members.filter("copy_of < doc_id").select("doc_id")
        )
        return members, sets.drop("digest").join(duplicate_ids, "doc_id", "left_anti")

    def _cells(self, sets: DataFrame) -> DataFrame:
        """Assign sets to cells, returning ``cell``, ``doc_id`` and ``weight`` for each member.

        Each row also has its cell's number of ``blocks`` and its ``hub``: the member with the most
        frequent shingles, which in a cluster of edited copies is the original document.
        """
        tokens = sets.select("doc_id", "size", F.explode("tokens").alias("token"))
        shared_tokens = (
            tokens.groupBy("token")
            .agg(F.count("*").alias("key_rows"), F.min("doc_id").alias("cell"))
            .filter("key_rows > 1")
            .withColumn("holders", F.col("key_rows"))
        )
        # Prefix filter: skip each set's most frequent tokens, which alone are too few for a match.
        frequency_window = Window.partitionBy("doc_id").orderBy(
            F.desc("holders"), "cell", "token"
        )
        running_window = frequency_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        members = materialize(
            skew_join(tokens, shared_tokens, "token", scatter_by=["doc_id"])
            .filter(F.col("cell").isNotNull())
            .withColumn("rank", F.row_number().over(frequency_window).cast("long"))
            .withColumn(
                "commonness", F.sum("holders").over(running_window) / F.col("size")
            )
            .filter(100 * F.col("rank") >= self.percent * F.col("size"))
            .groupBy("cell", "doc_id", (F.col("size") + SET_OVERHEAD).alias("weight"))
            .agg(F.max("commonness").alias("commonness"))
        )
        cells = members.groupBy("cell").agg(
            F.count("*").alias("key_rows"),
            self._blocks(F.col("weight")).alias("blocks"),
            F.max(F.struct("commonness", "doc_id")).doc_id.alias("hub"),
        )
        members = skew_join(
            members, cells.filter("key_rows > 1"), "cell", scatter_by=["doc_id"]
        )
        return materialize(members.drop("commonness").dropna())

    def _blocks(self, weight: Column) -> Column:
        """Return the number of blocks needed for the weights. An oversized set counts as one."""
        capped_weight = F.when(weight > self.block_tokens, self.block_tokens).otherwise(
            weight
        )
        return F.ceil(F.zeroifnull(F.sum(capped_weight)) / self.block_tokens)

    def _all_tiles(self, cells: DataFrame) -> DataFrame:
        """Build tiles that pair each member not yet ``settled`` with all others in its cell.

        Unsettled members are hashed to the cell's first (``open``) blocks. A tile is a pair of
        blocks, at least one of which is open.
        """
        settled = F.col("settled")
        weight = F.col("weight")
        cell_sizes = cells.groupBy("cell").agg(
            F.count("*").alias("key_rows"),
            self._blocks(F.when(~settled, weight)).alias("open"),
            self._blocks(F.when(settled, weight)).alias("closed"),
        )
        num_open = F.col("open")
        num_closed = F.col("closed")
        block_id = F.when(settled, num_open + _block(num_closed)).otherwise(
            _block(num_open)
        )
        partners = F.sequence(
            F.lit(0), F.when(settled, num_open).otherwise(num_open + num_closed) - 1
        )
        tile_id = F.xxhash64(
            "cell", F.least(block_id, "partner"), F.greatest(block_id, "partner")
        )
        return (
            skew_join(cells, cell_sizes, "cell", scatter_by=["doc_id"])
            .filter(num_open > 0)
            .withColumn("partner", F.explode(partners))
            .select(tile_id.alias("tile"), "doc_id", "label")
        )

    def _join(
        self, tiles: DataFrame, sets: DataFrame, spanning: bool = True
    ) -> DataFrame:
        return (
            tiles.join(sets, "doc_id")
            .select("tile", "label", "tokens")
            .repartition("tile")
            .sortWithinPartitions("tile")
            .mapInArrow(
                partial(_join_tiles, self.percent, spanning), "left long, right long"
            )
        )

    def _connect(self, cells: DataFrame, sets: DataFrame) -> DataFrame:
        """Compute the connected components of the matching sets."""
        # Replicate the hub to every block and hash other members to two, to connect the blocks.
        blocks = F.col("blocks")
        block_ids = F.when(
            F.col("doc_id") == F.col("hub"), F.sequence(F.lit(0), blocks - 1)
        )
        block_ids = block_ids.otherwise(
            F.array_distinct(F.array(_block(blocks, 1), _block(blocks, 2)))
        )
        tiles = cells.withColumn("block", F.explode(block_ids)).select(
            F.xxhash64("cell", "block").alias("tile"),
            "doc_id",
            F.col("doc_id").alias("label"),
        )
        labels = connected_components(self._join(tiles, sets))

        large_cells = cells.filter("blocks > 1")
        if large_cells.isEmpty():
            return labels
        large_cells = materialize(
            large_cells.join(labels, F.col("doc_id") == F.col("node"), "left").select(
                "cell",
                "doc_id",
                "weight",
                F.coalesce("component", "doc_id").alias("label"),
            )
        )
        largest_components = (
            large_cells.groupBy("cell", "label")
            .count()
            .groupBy("cell")
            .agg(
                F.max(F.struct("count", "label")).label.alias("bulk"),
                F.sum("count").alias("key_rows"),
            )
        )
        large_cells = skew_join(
            large_cells, largest_components, "cell", scatter_by=["doc_id"]
        )
        large_cells = materialize(
            large_cells.withColumn("settled", F.col("label") == F.col("bulk"))
        )
        if large_cells.filter(~F.col("settled")).isEmpty():
            return labels
        new_edges = materialize(self._join(self._all_tiles(large_cells), sets))
        return (
            labels
            if new_edges.isEmpty()
            else connected_components(new_edges.union(labels))
        )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Drop near-duplicates, keeping the minimum ``doc_id`` of each component with all its columns.

    Rows with the same id and text are deduplicated. Rows with a null id or no words are never
    treated as near-duplicates.
    """
    duplicates = join.components(docs).filter("component_id < doc_id")
    canonical_docs = docs.join(
        duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti"
    )
    return canonical_docs.dropDuplicates(["doc_id", "text"])
