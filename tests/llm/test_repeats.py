"""Test suffix arrays and repeated substring removal against brute force."""

import hashlib
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    create_df,
    prose,
    load_test_table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_folder
from wardline.llm import queries, repeats
from wardline.llm.suffix_arrays import lcp_array, suffix_array


def brute_force_remove_repeats(
    texts: list[str | None], width: int
) -> list[tuple[list, bytes]]:
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        b[i : i + width] for b in encoded for i in range(len(b) - width + 1)
    )
    results = []
    for data in encoded:
        is_repeated = np.zeros(len(data), bool)
        for i in range(len(data) - width + 1):
            if window_counts[data[i : i + width]] > 1:
                is_repeated[i : i + width] = True
        spans = np.flatnonzero(
            np.diff(is_repeated, prepend=False, append=False)
        ).reshape(-1, 2)
        results.append(
            (spans.tolist(), np.frombuffer(data, np.uint8)[~is_repeated].tobytes())
        )
    return results


def assert_repeats_removed(spark, rows: list[tuple], width: int) -> None:
    result = repeats.remove_repeats(
        with_conflicting_columns(create_df(spark, rows)), width
    )
    expected = brute_force_remove_repeats([text for _, text in rows], width)
    assert_rows_equal(
        [
            (row.doc_id, row.spans, bytes(row.kept), row.bytes)
            for row in result.collect()
        ],
        [
            (doc_id, *expected_row, "extra")
            for (doc_id, _), expected_row in zip(rows, expected)
        ],
    )


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=60), st.integers(1, 150)
)
def test_suffix_and_lcp_arrays_match_brute_force(pattern, n_repeats):
    text = bytes(pattern * n_repeats + pattern[::2])
    data = np.frombuffer(text, np.uint8)
    suffix_order = sorted(range(len(text)), key=lambda i: text[i:])
    prefixes = [text[i : i + 21] for i in suffix_order]
    assert suffix_array(data).tolist() == suffix_order
    expected = [0] + [len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
    assert lcp_array(data, np.array(suffix_order), 21).tolist() == expected


def test_repeat_removal_matches_brute_force_on_sample_corpus(spark):
    docs = load_test_table("documents", "sf0.001")
    expected = [
        (
            row["doc_id"],
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for row, (spans, retained_bytes) in zip(
            docs, brute_force_remove_repeats([row["text"] for row in docs], 200)
        )
        for size in [len(row["text"].encode())]
    ]
    assert_rows_equal(
        queries.repeated_passages(spark, data_folder("sf0.001")).drop("spans"), expected
    )


def test_handles_edge_case_rows_and_window_boundaries(spark):
    passage = prose(1, 100)
    long_text = prose(2, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *["b" * 200, "c" * 201, "d" * 150, "d" * 150],
        *[
            f"<{passage[:199]}>",
            f"[{passage[:199]}]",
            f"<{passage[-200:]}é",
            f"[{passage[-200:]}è",
        ],
        *[long_text, long_text[repeats.PIECE_WINDOWS - 100 :][:200]],
    ]
    duplicate_row = (90, prose(3, 80))
    assert_repeats_removed(
        spark,
        [
            *enumerate(texts),
            duplicate_row,
            duplicate_row,
            (90, "other"),
            (None, "e" * 300),
        ],
        200,
    )


@pytest.mark.parametrize("width", [16, 61])
def test_removes_repeats_across_small_shards_with_skewed_anchors(
    spark, monkeypatch, width
):
    for name, value in {
        "PIECE_WINDOWS": 300,
        "SHARD_BYTES": 500,
        "MERGE_WINDOWS": 1000,
    }.items():
        monkeypatch.setattr(repeats, name, value)
    texts = [
        f"{prose(i, 20)} {prose(1000 + i % 3, 25, 'ro')} {prose(-i, 9)}"
        for i in range(90)
    ]
    texts += [replace_random_words(prose(500 + i // 2, 200), 5, i) for i in range(20)]
    assert_repeats_removed(spark, list(enumerate(texts)), width)


def test_input_without_repeats_is_unchanged(spark):
    assert_repeats_removed(spark, [], 200)
    assert_repeats_removed(spark, [(1, prose(1, 300))], 200)
