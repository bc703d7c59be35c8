"""Vectorized byte-level BPE tokenization.

Instead of encoding words one at a time, each task stores the distinct words in a block of text as
linked lists of tokens, indexes the positions of all mergeable pairs, and applies the merges once
in rank order. A merge only updates its own positions and their two neighbours. No shuffle is
required, and the token ids match tiktoken's.
"""

import base64
import heapq
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.llm.batches import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    runs,
    slice_by_bytes,
)

# The published pre-tokenization pattern for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes of text per block. The distinct words in a block are encoded in a single merge pass.
REPLAY_BYTES = 1 << 24
SENTINEL = -1


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: ``tokens`` by id, sorted id ``pairs``, and each pair's ``merged`` id."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> "Vocabulary":
        """Build a vocabulary from trained BPE ranks.

        ``ranks`` must contain all single bytes. Every other token must be the concatenation of two
        lower-ranked tokens.
        """
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes")
        by_id = {rank: token for token, rank in ranks.items()}
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, merged = np.array([*merges, (np.iinfo(np.int64).max, SENTINEL)]).T
        return cls(
            pa.array(
                [by_id.get(rank) for rank in range(max(by_id) + 1)], pa.large_binary()
            ),
            np.array([ranks[bytes([value])] for value in range(256)], np.int32),
            pairs.copy(),
            merged.astype(np.int32),
        )

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a ``.tiktoken`` file on the driver. Each line has a Base64 token and its rank."""
        with open(path, "rb") as file:
            fields = [line.split() for line in file if line.strip()]
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in fields}
        )

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id of each pair, or ``SENTINEL`` if it cannot be merged."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.merged[indices], SENTINEL
        )


class BpeMerger:
    """Applies BPE merges to non-empty words stored as linked lists of tokens.

    An inverted index maps each merge rank to the left-token positions of its pairs. Postings are
    invalidated lazily: ``due`` holds the rank of the merge currently pending at each position.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, self.offsets = flatten_bytes(words)
        self.vocabulary = vocabulary
        self.tokens = vocabulary.byte_ids[data]
        self.before = np.arange(-1, len(data) - 1, dtype=np.int32)
        self.after = np.arange(1, len(data) + 1, dtype=np.int32)
        self.before[self.offsets[:-1]] = self.after[self.offsets[1:] - 1] = SENTINEL
        self.due = np.full(len(data), SENTINEL, np.int32)
        self.postings: dict[int, list[np.ndarray]] = {}
        self.ranks: list[int] = []
        self._post(np.flatnonzero(self.after != SENTINEL))

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the flattened token ids and per-word offsets."""
        while self.ranks:
            rank = heapq.heappop(self.ranks)
            positions = np.concatenate(self.postings.pop(rank))
            positions = positions[self.due[positions] == rank]
            if len(positions):
                self._merge(self._without_overlaps(positions, rank), rank)
        is_active = self.tokens != SENTINEL
        return self.tokens[is_active], lengths_to_offsets(is_active)[self.offsets]

    def _post(self, positions: np.ndarray) -> None:
        right = self.tokens[self.after[positions]]
        self.due[positions] = ranks = self.vocabulary.merge_ranks(
            self.tokens[positions], right
        )
        packed = np.sort((ranks.astype(np.int64) << 32 | positions)[ranks != SENTINEL])
        ranks = packed >> 32
        positions = packed.astype(np.int32)
        starts, lengths = runs(ranks)
        for rank, start, length in zip(
            ranks[starts].tolist(), starts.tolist(), lengths.tolist()
        ):
            if rank not in self.postings:
                heapq.heappush(self.ranks, rank)
            self.postings.setdefault(rank, []).append(positions[start : start + length])

    def _without_overlaps(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Resolve overlapping pairs, as in ``aaaaa``, by keeping every other one from the left."""
        if not (self.due[self.after[positions]] == rank).any():
            return positions
        positions = np.sort(positions)
        indices = np.arange(len(positions))
        overlaps_previous = np.append(
            False, self.after[positions[:-1]] == positions[1:]
        )
        run_starts = np.maximum.accumulate(np.where(overlaps_previous, 0, indices))
        return positions[(indices - run_starts) % 2 == 0]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self.after[positions]
        following = self.after[right_positions]
        self.tokens[positions], self.tokens[right_positions] = rank, SENTINEL
        self.due[positions] = self.due[right_positions] = SENTINEL
        self.after[positions] = following
        has_next = following != SENTINEL
        self.before[following[has_next]] = positions[has_next]
        preceding = self.before[positions]
        preceding = preceding[
            (preceding != SENTINEL) & (self.tokens[preceding] != rank)
        ]
        self._post(np.concatenate([preceding, positions[has_next]]))


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Mark the boundary before each space that follows printable ASCII. No word spans one."""
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = (data[1:] == ord(" ")) & (data[:-1].view(np.int8) > ord(" "))
    return mask


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at safe split points and return the chunks and per-text offsets.

    The chunks are dictionary-encoded because most of them are duplicates.
    """
    data, offsets = flatten_bytes(texts)
    split_mask = _safe_split_mask(data)
    split_mask[offsets] = True
    bounds = np.flatnonzero(split_mask)
    return binary_array(data, bounds).dictionary_encode(), bounds.searchsorted(offsets)


def _pretokenize(chunks: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split chunks with ``SPLIT_PATTERN`` and return the words and per-chunk offsets.

    Adjacent chunks that meet at a safe split point are processed in a single regex call.
    """
    data, offsets = flatten_bytes(chunks)
    segments = binary_array(data, offsets[~_safe_split_mask(data)[offsets]]).cast(
        pa.string()
    )
    split = regex.compile(SPLIT_PATTERN).findall
    parts = [
        pa.array(list(chain.from_iterable(map(split, part.to_pylist()))), pa.string())
        for part in slice_by_bytes(segments, segments)
    ]
    words = pa.chunked_array(parts, pa.string()).combine_chunks()
    return words.dictionary_encode(), flatten_bytes(words)[1].searchsorted(offsets)


def _encode_block(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    chunks, text_offsets = _split_into_chunks(texts)
    words, chunk_offsets = _pretokenize(chunks.dictionary)
    ids = list_array(*BpeMerger(vocabulary, words.dictionary).run())
    for parts, offsets in ((words, chunk_offsets), (chunks, text_offsets)):
        expanded_ids = ids.take(parts.indices)
        ids = pa.ListArray.from_arrays(
            expanded_ids.offsets.take(offsets), expanded_ids.values
        )
    return ids


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """Encode each text in a batch as a list of token ids."""
    parts = [
        _encode_block(vocabulary, block)
        for block in slice_by_bytes(texts, texts, REPLAY_BYTES)
    ]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def decode_ids(tokens: pa.Array, id_lists: pa.Array) -> pa.Array:
    """Decode each list of token ids in a batch to bytes."""
    _, offsets = flatten_lists(id_lists)
    slice_starts, _ = runs(offsets[:-1] >> 18)
    parts = []
    for start, stop in zip(slice_starts, [*slice_starts[1:], len(id_lists)]):
        decoded = tokens.take(id_lists[start:stop].flatten())
        if decoded.null_count:
            raise ValueError("An id is null or not in the vocabulary")
        data, token_offsets = flatten_bytes(decoded)
        parts.append(
            binary_array(
                data, token_offsets[offsets[start : stop + 1] - offsets[start]]
            )
        )
    return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode a text column as token ids, applying BPE to each ``SPLIT_PATTERN`` match separately.

    Null and empty texts produce an empty array. Special tokens are treated as plain text. Rows are
    encoded independently, so duplicate rows get the same ids.
    """

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        return encode_texts(vocabulary, texts)

    return token_ids(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. A null array decodes to empty bytes, and an unknown id raises."""
    tokens = vocabulary.tokens

    @F.arrow_udf("binary")
    def token_bytes(id_lists: pa.Array) -> pa.Array:
        return decode_ids(tokens, id_lists)

    return token_bytes(ids)
