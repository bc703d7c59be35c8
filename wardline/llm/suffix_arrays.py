"""NumPy routines for one shard of text: suffix arrays, LCP arrays and window hashes."""

import numpy as np

from wardline.llm.batches import HASH_MULTIPLIER, mix64, run_start_mask

# Two ranks and a position are packed into one 64-bit sort key, which limits the shard size.
POSITION_BITS = 21
POSITION_MASK = (1 << POSITION_BITS) - 1
FIRST_SORT_BYTES = 5
KASAI_LANES = 4096


def sliding_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view with one ``dtype`` value starting at every byte offset."""
    count = max(0, len(data) - np.dtype(dtype).itemsize + 1)
    return np.ndarray((count,), dtype, data, strides=(1,))


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling (Larsson and Sadakane, 2007).

    Suffixes with the same first ``depth`` bytes form a group and share a rank. Each round sorts the
    unsorted groups by the rank of the suffix ``depth`` bytes ahead, which doubles the depth.
    Singleton groups are final and are skipped in later rounds.
    """
    size = len(data)
    if size >= POSITION_MASK:
        raise ValueError(f"A shard must have fewer than {POSITION_MASK} bytes")
    order = np.empty(size, np.int32)
    ranks = np.zeros(size + 1, np.int32)
    slots = np.arange(size)

    prefixes = sliding_view(np.pad(data, (0, 7)), ">u8") >> np.uint64(
        64 - 8 * FIRST_SORT_BYTES
    )
    # Break ties by length, so a zero-padded suffix sorts before a longer one with real zero bytes.
    lengths = np.minimum(size - slots, FIRST_SORT_BYTES)
    keys = (prefixes.astype(np.int64) << 3 | lengths) << POSITION_BITS | slots
    depth = FIRST_SORT_BYTES
    while len(slots):
        keys.view(np.uint64).sort()
        order[slots] = suffixes = keys & POSITION_MASK
        is_start = run_start_mask(keys >> POSITION_BITS)
        ranks[suffixes] = new_ranks = np.maximum.accumulate(slots * is_start) + 1
        unsorted = np.flatnonzero(~(is_start & np.append(is_start[1:], True)))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = new_ranks[unsorted]
        keys <<= POSITION_BITS
        keys |= ranks[depth:][suffixes]
        keys <<= POSITION_BITS
        keys |= suffixes
        depth *= 2
    return order


def lcp_array(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return each sorted suffix's longest common prefix (LCP) length with its predecessor.

    Lengths are capped at ``limit``. Kasai's algorithm visits suffixes in text order, where the LCP
    drops by at most one per step. This vectorized version scans many ranges of the text in
    lockstep, comparing eight bytes at a time.
    """
    size = len(data)
    words = sliding_view(np.pad(data, (0, 8)), "<u8")
    predecessors = np.full(size, size)
    predecessors[order[1:]] = order[:-1]
    lcp = np.zeros(size, np.int32)

    bounds = np.unique(np.linspace(0, size, KASAI_LANES + 1).astype(np.int64))
    pos, ends = bounds[:-1], bounds[1:]
    match_len = np.zeros(len(pos), np.int64)
    while len(pos):
        prev_pos = predecessors[pos]
        max_len = np.minimum(size - np.maximum(pos, prev_pos), limit)
        match_len = np.minimum(match_len, max_len)
        diff_bits = words[pos + match_len] ^ words[prev_pos + match_len]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        lcp[pos] = match_len = np.minimum(match_len + equal_bytes, max_len)
        done = (equal_bytes < 8) | (match_len == max_len)
        pos = pos + done
        match_len = np.maximum(match_len - done, 0)
        if not (active := pos < ends).all():
            pos = pos[active]
            ends = ends[active]
            match_len = match_len[active]
    return lcp[order]


def ngram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every ``width``-byte n-gram to 64 bits. ``width`` must be 8 times a power of 2."""
    hashes = mix64(sliding_view(data, "<u8").copy())
    current_width = 8
    while current_width < width:
        factor = np.uint64(pow(int(HASH_MULTIPLIER), current_width // 8, 2**64))
        hashes = hashes[:-current_width] * factor + hashes[current_width:]
        current_width *= 2
    return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values along the first axis."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def window_hashes(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-byte window at each start to 64 bits. ``width`` must be at least 8."""
    words = sliding_view(data, "<u8")
    hashes = words[starts + width - 8]
    for offset in range(0, width - 8, 8):
        hashes = mix64(hashes) + words[starts + offset]
    return mix64(hashes)
