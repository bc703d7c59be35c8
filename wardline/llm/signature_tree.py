"""A signature tree for the Jaccard self-join of one bounded tile of sets.

A set's signature is a bitmap of its tokens. Each node stores the bitwise OR of the signatures in
its subtree and their minimum and maximum set sizes. The overlap of two nodes is bounded by their
common bits plus bit collisions, so most node pairs are pruned without comparing any sets.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np

from wardline.llm.batches import parent_indices

LEAF_SETS = 16
BITS_PER_TOKEN = 16


@dataclass(frozen=True)
class Node:
    """A node over the sets in ``rows``. ``surplus`` is the most bit collisions in any one set."""

    rows: slice
    bitmap: np.ndarray
    smallest: int
    largest: int
    surplus: int
    children: tuple["Node", ...] = ()


def _signatures(
    sets: Sequence[np.ndarray], sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each set's bitmap and bit collision count.

    Tokens that occur in only one set cannot contribute to an overlap, so they get no bit.
    """
    _, token_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    shared = counts > 1
    rows = parent_indices(sizes)[shared[token_ids]]
    bits = np.cumsum(shared)[token_ids[shared[token_ids]]]
    num_words = int(min(shared.sum(), BITS_PER_TOKEN * sizes.mean())) // 64 + 1
    bit_matrix = np.zeros((len(sets), 64 * num_words), bool)
    bit_matrix[rows, bits % (64 * num_words)] = True
    bitmaps = np.packbits(bit_matrix, axis=1).view(np.uint64)
    return bitmaps, np.bincount(rows, minlength=len(sets)) - _popcount(bitmaps)


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=-1, dtype=np.int64)


class SignatureTree:
    """An index over labelled, non-empty sets, each given as a sorted array of tokens.

    Two sets are linked if their Jaccard similarity, as a percentage, is at least ``threshold_pct``.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], labels: Sequence[int], threshold_pct: int
    ):
        sizes = np.array([len(tokens) for tokens in sets])
        # Sets of similar size with the same minimum token are likely to match, so co-locate them.
        order = np.lexsort(
            (sizes, [tokens[0] for tokens in sets], np.log2(sizes) // 0.25)
        )
        self.sets = [sets[row] for row in order]
        self.sizes = sizes[order]
        self.labels = np.array(labels)[order]
        self.percent = threshold_pct
        self.bitmaps, self.surpluses = _signatures(self.sets, self.sizes)
        self.root = self._node(0, len(sets))

    def _node(self, start: int, stop: int) -> Node:
        rows, children, bitmaps = slice(start, stop), (), self.bitmaps[start:stop]
        if stop - start > LEAF_SETS:
            middle = (start + stop) // 2
            children = (self._node(start, middle), self._node(middle, stop))
            bitmaps = [child.bitmap for child in children]
        sizes = self.sizes[rows]
        bitmap = np.bitwise_or.reduce(bitmaps)
        return Node(
            rows, bitmap, sizes.min(), sizes.max(), self.surpluses[rows].max(), children
        )

    def _enough(self, overlap, left_size, right_size):
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)

    def _may_link(self, left: Node, right: Node) -> bool:
        overlap = _popcount(left.bitmap & right.bitmap) + min(
            left.surplus, right.surplus
        )
        overlap = min(overlap, left.largest, right.largest)
        return self._enough(
            overlap, max(overlap, left.smallest), max(overlap, right.smallest)
        )

    def leaf_pairs(self, groups: np.ndarray) -> Iterator[tuple[Node, Node]]:
        """Yield candidate leaf pairs, skipping node pairs whose sets all belong to one group."""
        stack = [(self.root, self.root)]
        while stack:
            left, right = stack.pop()
            group = groups[left.rows.start]
            if (groups[left.rows] == group).all() and (
                groups[right.rows] == group
            ).all():
                continue
            if not self._may_link(left, right):
                continue
            if left is right and left.children:
                child_a, child_b = left.children
                stack += [(child_a, child_b), (child_b, child_b), (child_a, child_a)]
            elif left.children or right.children:
                stack += product(left.children or [left], right.children or [right])
            else:
                yield left, right

    def _candidates(
        self, left: Node, right: Node, groups: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        a, b = (left.rows, None), (None, right.rows)
        overlap = _popcount(self.bitmaps[a] & self.bitmaps[b])
        overlap += np.minimum(self.surpluses[a], self.surpluses[b])
        may_match = self._enough(overlap, self.sizes[a], self.sizes[b]) & (
            groups[a] != groups[b]
        )
        rows, columns = np.nonzero(may_match)
        pairs = zip(
            (rows + left.rows.start).tolist(), (columns + right.rows.start).tolist()
        )
        return ((i, j) for i, j in pairs if i < j)

    def _linked(self, i: int, j: int) -> bool:
        left, right = self.sets[i], self.sets[j]
        overlap = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return self._enough(overlap, len(left), len(right))

    def all_links(self) -> list[tuple[int, int]]:
        """Return the label pair for every pair of linked sets with different labels."""
        return [
            (self.labels[i], self.labels[j])
            for leaves in self.leaf_pairs(self.labels)
            for i, j in self._candidates(*leaves, self.labels)
            if self._linked(i, j)
        ]

    def spanning_links(self) -> list[tuple[int, int]]:
        """Pair each label with the minimum label in its connected component, omitting self-pairs.

        Sets that are already connected are not compared, so a cluster of near-duplicates costs
        about one comparison per set.
        """
        groups = self.labels.copy()
        for leaves in self.leaf_pairs(groups):
            for i, j in self._candidates(*leaves, groups):
                if groups[i] != groups[j] and self._linked(i, j):
                    min_label, max_label = sorted((groups[i], groups[j]))
                    groups[groups == max_label] = min_label
        relabelled = groups != self.labels
        return sorted(
            set(zip(self.labels[relabelled].tolist(), groups[relabelled].tolist()))
        )
