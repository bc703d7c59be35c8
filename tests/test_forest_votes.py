"""Tests for scoring sparse rows with a tree group."""

import numpy as np
import pyarrow as pa
import pytest

from wardline.operators import forest
from wardline.operators.forest import LEAF, TreeLevel
from wardline.operators.passes import SparseRows


@pytest.mark.parametrize("values_at_once", [1, 16, 1000])
def test_batch_size_does_not_affect_votes(monkeypatch, values_at_once):
    monkeypatch.setattr(forest, "VALUES_AT_ONCE", values_at_once)
    levels = [
        ([2, LEAF, LEAF], [-0.5, 0, 0], [0.5, np.nan, 0.125]),
        ([LEAF, 5], [0, 1.5], [1, 0.4]),
        ([LEAF, LEAF], [0, 0], [0.25, 0.5]),
    ]
    tree_group = forest.TreeGroup(
        [TreeLevel(*map(np.array, level)) for level in levels]
    )
    rows = [
        [(2, -1.0)],
        [],
        [(5, 2.0)],
        [(0, 9.0), (5, 1.5), (6, 9.0), (900, 9.0)],
        [(2, -0.5)],
    ]
    features_type = pa.list_(pa.struct([("idx", pa.int32()), ("value", pa.float64())]))
    votes = tree_group.votes(SparseRows.of(pa.array(rows, features_type)))
    assert votes.tolist() == [1.125, 0.375, 0.625, 0.375, 1.125]
