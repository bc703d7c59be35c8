"""Helpers for converting between Arrow batches and flat NumPy arrays on executors."""

from collections.abc import Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

# Bytes of text processed per slice. Intermediate arrays use tens of bytes per input byte.
SLICE_BYTES = 1 << 18

# An odd 64-bit multiplier: the golden ratio in fixed point.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_by_bytes(
    rows: Rows, texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[Rows]:
    """Yield consecutive slices of ``rows`` whose ``texts`` total at most ``max_bytes``.

    A row that exceeds the limit gets its own slice.
    """
    ends = np.cumsum(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(ends):
        start_byte = ends[start - 1] if start else 0
        stop = max(
            start + 1, int(np.searchsorted(ends, start_byte + max_bytes, "right"))
        )
        yield rows.slice(start, stop - start)
        start = stop


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the ``len(texts) + 1`` boundary offsets."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all lists and their offsets. Null lists count as empty."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first element and wherever any key changes."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal keys."""
    starts = np.flatnonzero(run_start_mask(*keys))
    return starts, np.diff(starts, append=len(keys[0]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * HASH_MULTIPLIER
    return (values ^ (values >> np.uint64(29))) * HASH_MULTIPLIER


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return 64-bit word hashes and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    offsets = lengths_to_offsets(non_empty)[
        lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    ]
    return hashes[encoded.indices.to_numpy()[non_empty]], offsets


def shingle_hashes(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles, in order, and per-text offsets.

    A text with fewer than ``width`` words produces one shingle. A text with no words produces none.
    """
    word_counts = np.diff(offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    starts = lengths_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = words
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        hashes *= HASH_MULTIPLIER
        hashes += padded[shift : shift + len(hashes)]
    return hashes[concat_ranges(starts[:-1], shingle_counts)], lengths_to_offsets(
        shingle_counts
    )
