"""Split texts into passages and extract character, word and repetition features."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardline.llm.batches import (
    HASH_MULTIPLIER,
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    word_hashes,
)

PASSAGE_BYTES = 384
WORD_BUCKETS = 64

# Byte classes, numbered from 1. Class 0 is everything else: symbols and control characters.
BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(128, 256)),
    b".,;:'\"()-",
    b"!?",
    string.whitespace.encode(),
)
BYTE_CLASS_COUNT = len(BYTE_CLASSES) + 1
WHITESPACE_CLASS = len(BYTE_CLASSES)
BYTE_TO_CLASS = np.array(
    [
        next(
            (n for n, byte_class in enumerate(BYTE_CLASSES, 1) if byte in byte_class), 0
        )
        for byte in range(256)
    ],
    np.uint8,
)
FEATURE_COUNT = BYTE_CLASS_COUNT**2 + WORD_BUCKETS + 4


def _histograms(
    passage_ids: np.ndarray, values: np.ndarray, num_passages: int, bins: int
) -> np.ndarray:
    counts = np.bincount(
        passage_ids * bins + values, minlength=num_passages * bins
    ).reshape(num_passages, bins)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _duplicate_mask(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask that is True where the same hash occurred earlier in the same group."""
    index_bits = np.uint64(len(hashes).bit_length())
    keys = (hashes + group_ids.astype(np.uint64)) << index_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    keys.sort()
    duplicate_keys = keys[1:][(keys[1:] ^ keys[:-1]) >> index_bits == 0]
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[duplicate_keys - (duplicate_keys >> index_bits << index_bits)] = True
    return is_duplicate


def _previous(values: np.ndarray, offsets: np.ndarray, fill_value: int) -> np.ndarray:
    """Lag ``values`` by one within each text, using ``fill_value`` for the first item."""
    shifted = np.empty(len(values) + 1, values.dtype)
    shifted[1:], shifted[offsets] = values, fill_value
    return shifted[:-1]


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count for each text.

    Each text is split evenly into one or more passages of at most ``PASSAGE_BYTES``. The features
    are the square roots of these ratios: the frequency of each byte-class bigram and word hash
    bucket, the rates of consecutive duplicate words, duplicate words within the passage and
    duplicate word trigrams within the text, and the passage length relative to the maximum.
    """
    data, offsets = flatten_bytes(texts)
    text_lengths = np.diff(offsets)
    passage_counts = np.maximum(-(-text_lengths // PASSAGE_BYTES), 1)
    text_ids = parent_indices(passage_counts)
    starts = (
        offsets[text_ids]
        + concat_ranges(np.zeros_like(passage_counts), passage_counts)
        * text_lengths[text_ids]
        // passage_counts[text_ids]
    )
    passage_lengths = np.diff(starts, append=len(data))
    num_passages = len(starts)
    byte_passage_ids = parent_indices(passage_lengths)

    classes = BYTE_TO_CLASS[data]
    prev_classes = _previous(classes, offsets, WHITESPACE_CLASS)
    words, word_offsets = word_hashes(pc.ascii_lower(texts))
    word_passage_ids = byte_passage_ids[
        (classes != WHITESPACE_CLASS) & (prev_classes == WHITESPACE_CLASS)
    ]
    prev_words = _previous(words, word_offsets, 0)
    trigrams = (
        _previous(prev_words, word_offsets, 0) * HASH_MULTIPLIER + prev_words
    ) * HASH_MULTIPLIER + words
    word_counts = np.bincount(word_passage_ids, minlength=num_passages)
    repetition_rates = [
        np.diff(lengths_to_offsets(mask)[lengths_to_offsets(word_counts)])
        / np.maximum(word_counts, 1)
        for mask in (
            words == prev_words,
            _duplicate_mask(words, word_passage_ids),
            _duplicate_mask(trigrams, text_ids[word_passage_ids]),
        )
    ]
    buckets = (words % np.uint64(WORD_BUCKETS)).astype(np.int64)
    ratios = [
        _histograms(
            byte_passage_ids,
            prev_classes * BYTE_CLASS_COUNT + classes,
            num_passages,
            BYTE_CLASS_COUNT**2,
        ),
        _histograms(word_passage_ids, buckets, num_passages, WORD_BUCKETS),
        *repetition_rates,
        passage_lengths / PASSAGE_BYTES,
    ]
    return np.sqrt(np.column_stack(ratios), dtype=np.float32), passage_counts
