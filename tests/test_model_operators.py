"""Tests for sampling, gradient descent, scoring and metrics on small synthetic datasets."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force as exact
from tests.support import assert_rows_equal
from wardline import schemas
from wardline.operators import (
    linear,
    metrics,
    minibatch,
    sampling,
    sgd,
    solver,
)
from wardline.queries.samples import samples
from wardline.sources.model_store import load_classifier, save_classifier
from wardline.workspace import materialize

SAMPLE_SCHEMA = (
    "line_id bigint, label int, features array<struct<idx: int, value: double>>"
)


@pytest.fixture(scope="module")
def train(spark, odd_folder):
    return materialize(samples(spark, odd_folder, "train"))


def within_five_sigma(count: int, trials: int, prob: float) -> bool:
    return abs(count - trials * prob) <= 5 * (trials * prob * (1 - prob)) ** 0.5


def collect_weight_matrix(weights_df) -> np.ndarray:
    return (
        weights_df.toPandas()
        .pivot(index="model_id", columns="idx", values="weight")
        .to_numpy()
    )


def test_samples_are_independent_and_partition_invariant(spark):
    def collect_sampled_ids(df):
        ids_by_model = (
            sampling.ensemble_sample(df, "id")
            .toPandas()
            .groupby("model_id")
            .id.agg(set)
        )
        test_ids = (
            sampling.train_test_split(df, "id").where("split = 'testing'").toPandas().id
        )
        return ids_by_model.tolist(), set(test_ids)

    subsamples, test_ids = collect_sampled_ids(spark.range(20_000))
    assert (subsamples, test_ids) == collect_sampled_ids(
        spark.range(20_000).repartition(7)
    )
    assert within_five_sigma(len(test_ids), 20_000, 0.2)
    for subsample in subsamples:
        assert within_five_sigma(len(subsample), 20_000, 0.4)
        assert within_five_sigma(len(subsample & test_ids), 20_000, 0.08)
    for left, right in combinations(subsamples, 2):
        assert within_five_sigma(len(left & right), 20_000, 0.16)


@pytest.mark.parametrize("folds", [[1, 1, 2, 2, 3, 4, 5], [1, 2, 3], []])
def test_folds_are_contiguous_with_larger_folds_first(spark, folds):
    assignments_df = sampling.kfold_assign(spark.range(len(folds)).repartition(3), "id")
    assert_rows_equal(
        assignments_df, [(i, i + 1, fold) for i, fold in enumerate(folds)]
    )


@pytest.mark.parametrize("size, tested", [(35, 7), (36, 8), (1, 1)])
def test_shuffle_splits_have_exact_test_size(spark, size, tested):
    test_df = sampling.shuffle_split(spark.range(size), "id").where("is_test")
    assert_rows_equal(
        test_df.groupBy("trial").count(), [(trial, tested) for trial in range(1, 6)]
    )


def test_each_learning_rate_yields_distinct_weights_matching_reference(
    train, odd_folder
):
    _, x, y = exact.load_samples(odd_folder, "train")
    param_grid = [
        minibatch.Hyperparameters(*pair)
        for pair in [(0.02, 0), (0.05, 0), (0.1, 0), (0.3, 0.01)]
    ]
    weights = collect_weight_matrix(
        sgd.train_single_pass(train.repartition(5), "line_id", param_grid, x.shape[1])
    )
    expected = [exact.single_pass_minibatch_sgd(x, y, *params) for params in param_grid]
    np.testing.assert_allclose(weights, expected, rtol=0, atol=1e-13)
    assert len(np.unique(weights, axis=0)) == len(param_grid)


def test_each_ensemble_member_trains_only_on_its_subsample(train, odd_folder):
    ids, x, y = exact.load_samples(odd_folder, "train")
    subsamples = sampling.ensemble_sample(
        train.select("line_id"), "line_id", 3, 0.05
    ).toPandas()
    sample_masks = [
        np.isin(ids, rows.line_id) for _, rows in subsamples.groupby("model_id")
    ]
    ensemble_df = sgd.train_ensemble(train, "line_id", 3, 0.05, eta=0.2, mu=0.1)
    expected = [
        exact.single_pass_minibatch_sgd(x, y, 0.2, 0.1, mask) for mask in sample_masks
    ]
    np.testing.assert_allclose(
        collect_weight_matrix(ensemble_df), expected, rtol=0, atol=1e-13
    )
    sizes_df = ensemble_df.select("model_id", "sample_size").distinct()
    assert_rows_equal(
        sizes_df,
        [(model_id, int(mask.sum())) for model_id, mask in enumerate(sample_masks, 1)],
    )


def test_gradient_step_descends_and_is_noop_for_empty_batch(spark):
    batch_df = spark.createDataFrame([(1, 0, [(0, 1.0)])], SAMPLE_SCHEMA)
    step = minibatch.gradient_step(
        batch_df, np.zeros((1, 2)), [minibatch.Hyperparameters(0.1, 0.0)]
    )
    assert step.weights.tolist() == [[-0.05, 0.0]]
    empty_step = minibatch.gradient_step(
        batch_df.limit(0), step.weights, [minibatch.Hyperparameters(0.1, 1.0)]
    )
    assert (empty_step.samples.tolist(), empty_step.weights.tolist()) == (
        [0],
        [[-0.05, 0.0]],
    )


@pytest.mark.parametrize("max_inline", [1000, 1])
def test_weight_chunk_size_does_not_affect_margins(spark, max_inline):
    rows = [(1, 0, []), (2, 1, [(0, 2.0), (3, 1.0), (9, 5.0)])] * 2
    weights_df = spark.createDataFrame(
        [(8, 3, -1.0), (4, 0, 0.5), (4, 3, 2.0)], schemas.MODEL_WEIGHTS
    )
    samples_df = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    scored_df, model_ids = linear.with_margins(samples_df, weights_df, max_inline)
    assert model_ids == [4, 8]
    assert_rows_equal(
        scored_df.drop("features"), [(1, 0, [0.0, 0.0]), (2, 1, [3.0, -1.0])] * 2
    )
    matrix_scored_df = linear.with_matrix_margins(
        samples_df, np.array([[0.5, 0, 0, 2]]), max_inline
    )
    assert_rows_equal(
        matrix_scored_df.select("line_id", "margins"), [(1, [0.0]), (2, [3.0])] * 2
    )


def test_sample_without_features_has_probability_half_and_predicts_zero(spark):
    weights_df = spark.createDataFrame([(1, 0, 9.0)], schemas.MODEL_WEIGHTS)
    scored_df = linear.score_ensemble(
        spark.createDataFrame([(1, 1, [])], SAMPLE_SCHEMA), weights_df
    )
    assert_rows_equal(scored_df, [(1, 1, 0.5, 0)])


def test_undefined_metrics(spark):
    rows = [("timid", 1, 0), ("timid", 0, 0), ("one class", 1, 1)]
    predictions_df = spark.createDataFrame(
        rows, "model string, label int, prediction int"
    )
    assert_rows_equal(
        metrics.classification_metrics(predictions_df, ["model"]),
        [
            ("timid", 0, 0, 1, 1, 0.5, 0.5, 0.0, 0.0, 0.0),
            ("one class", 1, 0, 0, 0, 1.0, None, 1.0, 1.0, 1.0),
        ],
    )


def test_roc_curve_handles_ties_single_class_and_empty_input(spark):
    scored_df = spark.createDataFrame(
        [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)], "label int, s double"
    )
    assert_rows_equal(
        metrics.roc_curve(scored_df, F.col("s")),
        [
            (0, None, 0, 0, 0.0, 0.0, 0.875),
            (1, 0.9, 1, 0, 0.5, 0.0, 0.875),
            (2, 0.5, 2, 1, 1.0, 0.5, 0.875),
            (3, 0.1, 2, 2, 1.0, 1.0, 0.875),
        ],
    )
    assert_rows_equal(
        metrics.roc_curve(scored_df.where("s > 0.6"), F.col("s")),
        [(0, None, 0, 0, 0.0, None, None), (1, 0.9, 1, 0, 1.0, None, None)],
    )
    assert_rows_equal(
        metrics.roc_curve(scored_df.limit(0), F.col("s")),
        [(0, None, 0, 0, None, None, None)],
    )


def test_approx_auc_ranks_exactly_below_histogram_resolution(spark):
    rows = [("close", int(i >= 10), 0.5 + i * 1e-12) for i in range(20)]
    rows += [("wide", 1, 0.0), ("wide", 0, 1.0), ("wide", 1, 1.0)]
    scored_df = spark.createDataFrame(
        rows, "model string, label int, probability double"
    )
    expected = [("close", 10, 10, 1.0), ("wide", 2, 1, 0.25)]
    assert_rows_equal(metrics.approx_roc_auc(scored_df, ["model"]), expected)


def test_solver_raises_when_not_converged(train):
    with pytest.raises(ArithmeticError, match="not settled"):
        solver.fit_linear_models(
            train,
            [F.lit(True)],
            schemas.FEATURE_COUNT,
            solver.SQUARED_HINGE,
            max_passes=2,
        )
