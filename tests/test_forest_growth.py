"""Tests for caching and block sizing during forest training."""

import numpy as np
import pytest

from wardline.operators import forest
from wardline.operators.passes import ArrowBlocks

ROWS, WIDTH, TREES = 3000, 9, 75


@pytest.fixture(scope="module")
def blocks(spark):
    matrix = np.random.default_rng(5).integers(-1, 3, (ROWS, WIDTH))
    rows = [
        (
            int(row[:4].sum() > 1),
            [(int(idx), float(row[idx])) for idx in np.flatnonzero(row)],
        )
        for row in matrix
    ]
    df = spark.createDataFrame(
        rows, "label int, features array<struct<idx:int, value:double>>"
    )
    return ArrowBlocks(df.repartition(12))


def test_cached_state_has_bounded_size_and_block_count(blocks, tmp_path, monkeypatch):
    block_sizes, cache_state = [], forest._kept

    def cache_and_record_sizes(state):
        cached_rdd = cache_state(state)
        block_sizes.append(cached_rdd.map(len).collect())
        return cached_rdd

    monkeypatch.setattr(forest, "_kept", cache_and_record_sizes)
    forest.train_forest(blocks, str(tmp_path), [TREES], WIDTH, 1, 1, 1.0, 7)
    assert max(map(sum, block_sizes)) < 4 * ROWS * TREES
    assert max(map(len, block_sizes)) <= blocks.spark.sparkContext.defaultParallelism


def test_block_size_does_not_affect_trees(spark, blocks, tmp_path, monkeypatch):
    def train_and_collect_levels(name: str) -> list:
        forest.train_forest(blocks, str(tmp_path / name), [3, 2], WIDTH, 3, 1, 1.0, 7)
        return sorted(spark.read.parquet(str(tmp_path / name)).collect())

    baseline = train_and_collect_levels("large")
    monkeypatch.setattr(forest, "ROWS_PER_BLOCK", 400)
    monkeypatch.setattr(forest, "DRAWS_AT_ONCE", 50)
    assert train_and_collect_levels("small") == baseline


def test_working_array_size_does_not_affect_trees(spark, blocks, tmp_path, monkeypatch):
    def train_and_collect_levels(name: str) -> list:
        forest.train_forest(blocks, str(tmp_path / name), [3, 2], WIDTH, 3, 1, 0.1, 7)
        return sorted(spark.read.parquet(str(tmp_path / name)).collect())

    baseline = train_and_collect_levels("large")
    monkeypatch.setattr(forest, "PLACES_AT_ONCE", 1)
    monkeypatch.setattr(forest, "PLACES_PER_SLAB", 1)
    assert train_and_collect_levels("small") == baseline
