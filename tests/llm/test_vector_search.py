"""Tests comparing the permutation and M-tree indexes with brute-force search."""

import math

import duckdb
import numpy as np
import pytest

from tests.llm.corpora import create_df, load_test_table, with_conflicting_columns
from tests.support import assert_rows_equal, data_folder, get_physical_plan, settings
from wardline.llm import mtree, permutation_index, queries, vector_search
from wardline.llm.mtree import MTreeIndex
from wardline.llm.permutation_index import PermutationIndex

SCHEMA = "vec_id long, embedding array<double>"
VALID_VECTORS = {
    0: [1.0, 0.5],
    1: [1.0, 0.5],
    2: [1.0, 0.5],
    3: [-0.3, 2.0],
    4: [0.7],
    2**40: [9.0, -1.0],
}
INVALID_ROWS = [
    (5, None),
    (6, [1.0, None]),
    (7, [math.nan, 1.0]),
    (8, [-math.inf]),
    (None, [1.0]),
]


def brute_force_top_k(vectors: dict[int, list], query_ids, score, k=5) -> list[tuple]:
    width = max(map(len, vectors.values()))
    padded = {
        i: np.pad(np.array(v, float), (0, width - len(v))) for i, v in vectors.items()
    }
    return [
        (query_id, rank, vec_id, -negated_score)
        for query_id in query_ids
        for rank, (negated_score, vec_id) in enumerate(
            sorted(
                (-score(padded[query_id], v), i)
                for i, v in padded.items()
                if i != query_id
            )[:k],
            1,
        )
    ]


def cosine(a, b) -> float:
    return float(a @ b / math.sqrt((a @ a) * (b @ b)))


def inner_product(a, b) -> int:
    return int(np.floor(256 * a) @ np.floor(256 * b))


@pytest.mark.parametrize(
    "index, score, zeros",
    [(PermutationIndex, cosine, False), (MTreeIndex, inner_product, True)],
)
def test_search_handles_invalid_rows_ties_and_duplicates(spark, index, score, zeros):
    zero_vectors = {9: [0.0, 0.0], 10: []}
    rows = [
        *VALID_VECTORS.items(),
        *VALID_VECTORS.items(),
        (3, [5.0, 5.0]),
        *zero_vectors.items(),
        *INVALID_ROWS,
    ]
    embeddings_df = with_conflicting_columns(create_df(spark, rows, SCHEMA))
    vectors = VALID_VECTORS | zero_vectors if zeros else VALID_VECTORS
    assert_rows_equal(
        index.build(embeddings_df).search(embeddings_df),
        brute_force_top_k(vectors, vectors, score),
    )


@pytest.mark.parametrize("index", [PermutationIndex, MTreeIndex])
def test_empty_or_self_only_index_returns_no_neighbours(spark, index):
    single_vector_df = create_df(spark, [(0, [1.0])], SCHEMA)
    assert (
        index.build(create_df(spark, [], SCHEMA)).search(single_vector_df).collect()
        == []
    )
    assert index.build(single_vector_df).search(single_vector_df).collect() == []


def test_recall_on_test_dataset(spark):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in load_test_table("embeddings", "sf0.1")
    }
    exact = {
        (q, v): s
        for q, _, v, s in brute_force_top_k(vectors, range(0, len(vectors), 50), cosine)
    }
    results = queries.approximate_neighbours(spark, data_folder("sf0.1")).collect()
    hits = [row for row in results if (row.query_id, row.vec_id) in exact]
    assert len(results) == len(exact) and len(hits) >= 0.95 * len(exact)
    assert all(
        row.score == pytest.approx(exact[row.query_id, row.vec_id], 1e-12)
        for row in hits
    )


def test_recall_on_full_shards_of_random_vectors(spark):
    unit_vectors = permutation_index.normalize_rows(
        np.random.default_rng(1).normal(size=(12_000, 64))
    )
    embeddings_df = create_df(spark, list(enumerate(unit_vectors.tolist())), SCHEMA)
    results = (
        PermutationIndex.build(embeddings_df)
        .search(embeddings_df.filter("vec_id < 100"))
        .collect()
    )
    exact = np.argsort(-unit_vectors[:100] @ unit_vectors.T, axis=1)[:, 1:6]
    assert (
        sum(row.vec_id in exact[row.query_id] for row in results) >= 0.95 * exact.size
    )


@pytest.mark.parametrize(
    "width, noise", [(64, 3e-2), (64, 1e-3), (64, 1e-5), (256, None)]
)
def test_recall_with_near_duplicates_or_high_dimensionality(spark, width, noise):
    rng = np.random.default_rng(6)
    unit_vectors = permutation_index.normalize_rows(rng.normal(size=(12_000, width)))
    if noise:
        near_duplicates = unit_vectors[0] + noise * rng.normal(
            size=unit_vectors[::3].shape
        )
        unit_vectors[::3] = permutation_index.normalize_rows(near_duplicates)
    embeddings_df = create_df(spark, list(enumerate(unit_vectors.tolist())), SCHEMA)
    results = (
        PermutationIndex.build(embeddings_df)
        .search(embeddings_df.filter("vec_id < 150"))
        .collect()
    )
    exact = np.argsort(-unit_vectors[:150] @ unit_vectors.T, axis=1)[:, 1:6]
    hits = np.array([row.vec_id in exact[row.query_id] for row in results])
    near_duplicate_mask = np.array([row.query_id % 3 == 0 for row in results])
    recalls = [
        float(hits[near_duplicate_mask].mean()),
        float(hits[~near_duplicate_mask].mean()),
    ]
    assert len(results) == exact.size and min(recalls) >= 0.95


def test_reranks_all_candidates_tied_on_footrule_distance(spark):
    vectors = dict(enumerate(np.random.default_rng(7).normal(size=(600, 8)).tolist()))
    embeddings_df = create_df(spark, list(vectors.items()), SCHEMA)
    index = PermutationIndex.build(embeddings_df, pivot_count=1)
    result_df = index.search(embeddings_df.filter("vec_id < 20"))
    assert_rows_equal(result_df, brute_force_top_k(vectors, range(20), cosine))


def test_nearly_equidistant_pivots_are_ranked_correctly():
    unit_vectors = permutation_index.normalize_rows(
        np.array([[1, 1 + 1e-10], [1 + 1e-10, 1]])
    )
    assert permutation_index.nearest_pivots(unit_vectors, np.eye(2), 2).tolist() == [
        [1, 0],
        [0, 1],
    ]


@pytest.mark.parametrize("shift", [0, 100])
def test_near_duplicates_share_one_pivot_regardless_of_data_spread(shift):
    rng = np.random.default_rng(8)
    matrix = shift + rng.normal(size=(60, 64))
    matrix[:20] = matrix[0] + 1e-3 * rng.normal(size=(20, 64))
    unit_vectors = permutation_index.normalize_rows(matrix)
    assert np.array_equal(
        permutation_index.select_diverse_pivots(unit_vectors, 30),
        unit_vectors[[0, *range(20, 49)]],
    )


def test_inverted_index_footrule_distances_match_brute_force():
    unit_vectors = permutation_index.normalize_rows(
        np.random.default_rng(2).normal(size=(60, 4))
    )
    rankings = permutation_index.nearest_pivots(
        unit_vectors, unit_vectors[:20], 6
    ).tolist()
    shard = permutation_index.inverted_files(
        unit_vectors[:20], 6, np.arange(60), unit_vectors
    )

    def get_rank(ranking, pivot):
        return ranking.index(pivot) if pivot in ranking else 6

    expected = [
        sum(
            abs(get_rank(ranking, pivot) - get_rank(rankings[7], pivot))
            for pivot in range(20)
        )
        for ranking in rankings
    ]
    assert (
        permutation_index.footrule_distances(shard, np.array(rankings[7])).tolist()
        == expected
    )


def test_top_inner_products_match_reference_sql(spark):
    folder = data_folder("sf0.01")
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW embeddings AS FROM '{folder}/embeddings.parquet'")
        expected = connection.sql(queries.TOP_INNER_PRODUCTS_SQL).fetchall()
    assert_rows_equal(queries.top_inner_products(spark, folder), expected)


def test_deep_mtree_search_is_exact_with_many_duplicates(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(900, 3)) * rng.uniform(0.01, 4, (900, 1))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings_df = create_df(spark, list(vectors.items()), SCHEMA)
    index = MTreeIndex.build(embeddings_df, page_capacity=4, shard_rows=300)
    result_df = index.search(embeddings_df.filter("vec_id < 40"))
    assert_rows_equal(result_df, brute_force_top_k(vectors, range(40), inner_product))


@pytest.mark.parametrize(
    "index, score", [(PermutationIndex, cosine), (MTreeIndex, inner_product)]
)
def test_searches_query_blocks_across_shard_groups_without_join(
    spark, monkeypatch, index, score
):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 8)
    monkeypatch.setattr(
        vector_search, "GROUP_VALUES", 50 * (6 + vector_search.ROW_OVERHEAD)
    )
    vectors = dict(enumerate(np.random.default_rng(5).normal(size=(300, 6)).tolist()))
    embeddings_df = create_df(spark, list(vectors.items()), SCHEMA)
    built_index = index.build(embeddings_df, shard_rows=10)
    assert (built_index.shards.count, built_index.shards.per_task) == (30, 5)
    with settings(spark, {"execution.arrow.maxRecordsPerBatch": 3}):
        result_df = built_index.search(embeddings_df.filter("vec_id < 30"))
        assert "Join" not in get_physical_plan(result_df)
        assert_rows_equal(result_df, brute_force_top_k(vectors, range(30), score))


def test_mtree_pruning_reduces_distance_computations():
    unit_vectors = permutation_index.normalize_rows(
        np.random.default_rng(4).normal(size=(4000, 3))
    )
    ids = np.arange(4000)
    vectors = np.floor(4096 * unit_vectors).astype(np.int64)
    tree = mtree.bulk_load(32, ids, vectors)
    search = mtree.BestFirstSearch(tree, ids[:50], vectors[:50], 5)
    _, _, scores = search.run()
    products = vectors[:50] @ vectors.T
    np.fill_diagonal(products, 0)
    assert scores.tolist() == (-np.sort(-products)[:, :5]).ravel().tolist()
    assert (
        np.diff(tree["page_offsets"]).max() <= 32
        and search.computed < 0.03 * products.size
    )
