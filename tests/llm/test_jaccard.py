"""Test the Jaccard join, signature trees and connected components against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    create_df,
    prose,
    load_test_table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_folder
from wardline.llm import queries
from wardline.llm.components import connected_components
from wardline.llm.jaccard import JaccardJoin
from wardline.llm.signature_tree import SignatureTree


def shingles(text: str | None) -> frozenset:
    words = tuple((text or "").encode().lower().split())
    return frozenset(words[i : i + 5] for i in range(max(len(words) - 4, bool(words))))


def find_similar_pairs(sets: dict) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, a), (j, b) in combinations(sorted(sets.items()), 2)
        if a and 180 * len(a & b) >= 80 * (len(a) + len(b))
    ]


def reference_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def assert_components(result, texts: dict) -> None:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    component_ids = reference_components(shingle_sets, find_similar_pairs(shingle_sets))
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]
    assert_rows_equal(result.select("doc_id", "n_shingles", "component_id"), expected)


def test_components_match_brute_force_on_sample_corpus(spark):
    result = queries.near_copy_components(spark, data_folder("sf0.01"))
    assert_components(
        result, {row["doc_id"]: row["text"] for row in load_test_table("documents")}
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = prose(1, 104).split()
    long_text = prose(2, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One  two",
        "one\ttwo\n",
        "É two",
        "é two",
        "one two three",
    ]
    texts += [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    texts += [long_text, replace_random_words(long_text, 500, 1)]
    texts = {2**40 - 7 * i: text for i, text in enumerate(texts)} | {-3: "x"}
    rows = [*texts.items(), (-3, "x"), (-3, "lesser text"), (None, "x")]
    assert_components(
        JaccardJoin().components(with_conflicting_columns(create_df(spark, rows))),
        texts,
    )


@pytest.fixture(scope="module")
def crowd() -> dict:
    """Build near-duplicates around the threshold, sliding windows, and texts sharing a passage."""
    base_text = prose(1, 150)
    chain_words = prose(2, 400).split()
    texts = [replace_random_words(base_text, i % 5, i) for i in range(120)]
    texts += [replace_random_words(texts[4 + 5 * i], 1, 500 + i) for i in range(20)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [f"{prose(3, 60)} {prose(100 + i, 1 + i % 20)}" for i in range(80)]
    random.Random(1).shuffle(texts)
    return dict(enumerate(texts))


def test_components_match_brute_force_with_multi_block_cells(spark, crowd):
    result = JaccardJoin(block_tokens=3000).components(
        create_df(spark, list(crowd.items()))
    )
    assert_components(result, crowd)


def test_finds_all_similar_pairs_of_distinct_sets(spark, crowd):
    min_id_by_set = {
        shingles(text): doc_id for doc_id, text in sorted(crowd.items(), reverse=True)
    }
    expected = find_similar_pairs(
        {doc_id: tokens for tokens, doc_id in min_id_by_set.items()}
    )
    assert_rows_equal(
        JaccardJoin(block_tokens=8000).links(create_df(spark, list(crowd.items()))),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().components(create_df(spark, [])).collect() == []


def test_signature_tree_prunes_node_pairs_without_losing_matches():
    rng = random.Random(2)
    base_sets = [rng.sample(range(10**9), size) for size in (40, 60, 90, 130, 200, 300)]
    sets = [
        frozenset(t for t in base_set if rng.random() < 0.89)
        for base_set in base_sets * 64
    ]
    tree = SignatureTree(
        [np.array(sorted(tokens)) for tokens in sets], range(len(sets)), 80
    )
    expected = find_similar_pairs(dict(enumerate(sets)))
    assert sorted(tuple(sorted(edge)) for edge in tree.all_links()) == expected
    component_ids = reference_components(range(len(sets)), expected)
    assert dict(tree.spanning_links()) == {
        a: b for a, b in component_ids.items() if a != b
    }
    assert len(list(tree.leaf_pairs(tree.labels))) < 32 * 33 / 2 / 3


def test_connected_components_on_path_and_random_graph(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(40)] + [(7, 7)]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(150)]
    component_ids = reference_components(range(300), edges)
    result = connected_components(create_df(spark, edges, "left long, right long"))
    assert_rows_equal(
        result, [(node, root) for node, root in component_ids.items() if node != root]
    )
