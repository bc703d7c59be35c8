"""Tests that forest training does not depend on how work is split across tasks."""

import numpy as np
import pytest
from wardline.operators.forest import LEAF, train_forest
from wardline.operators.passes import ArrowBlocks

NUM_FEATURES = 16


@pytest.fixture(scope="module")
def samples(spark):
    """Return sparse samples labelled 1 if their first four features have a positive sum, else 0."""
    rng = np.random.default_rng(3)
    matrix = rng.integers(-1, 3, (300, NUM_FEATURES)) * (
        rng.random((300, NUM_FEATURES)) < 0.6
    )
    rows = [
        (
            int(row[:4].sum() > 0),
            [(int(idx), float(row[idx])) for idx in np.flatnonzero(row)],
        )
        for row in matrix
    ]
    return spark.createDataFrame(
        rows, "label int, features array<struct<idx: int, value: double>>"
    )


def test_node_range_size_does_not_affect_trees(spark, samples, tmp_path):
    blocks = ArrowBlocks(samples)

    def train_and_collect_levels(draws_per_range: int) -> list:
        path = str(tmp_path / str(draws_per_range))
        train_forest(blocks, path, [4, 2], NUM_FEATURES, 4, 1, 1.0, 7, draws_per_range)
        return sorted(spark.read.parquet(path).collect())

    baseline = train_and_collect_levels(10**6)
    assert any(
        feature != LEAF for row in baseline if row.depth == 3 for feature in row.feature
    )
    assert train_and_collect_levels(400) == baseline
