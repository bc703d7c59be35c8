"""Tests for mixture fitting on empty input and input larger than the initialization sample."""

import numpy as np

from wardline.operators.mixture import INIT_SAMPLE_SIZE, fit_mixture
from wardline.workspace import create_dataframe_from_columns

SCHEMA = "id bigint, point array<double>"


def test_subsampled_init_recovers_clusters_regardless_of_partitioning(spark):
    centres = np.array([[-20.0, 0.0], [20.0, 5.0]])
    num_points = 5 * INIT_SAMPLE_SIZE
    matrix = centres[np.arange(num_points) % 2] + np.random.default_rng(
        1
    ).standard_normal((num_points, 2))
    points_df = create_dataframe_from_columns(
        spark, {"id": range(num_points), "point": matrix.tolist()}, SCHEMA
    )
    model, multi_partition_model = (
        fit_mixture(points_df.repartition(n), "id", 2, 20, 6250) for n in (1, 5)
    )
    np.testing.assert_allclose(model.means, multi_partition_model.means)
    np.testing.assert_allclose(
        model.means[np.argsort(model.means[:, 0])], centres, atol=0.1
    )


def test_fit_mixture_returns_none_for_empty_input(spark):
    assert fit_mixture(spark.createDataFrame([], SCHEMA), "id", 2, 20, 6250) is None
