"""Tests that compare fitted models with single-machine reference implementations."""

from functools import partial
from itertools import product

import numpy as np
import pytest

from tests import brute_force as exact
from tests.support import run_sql
from wardline.operators.forest import tree_group_votes
from wardline.queries import features, learning
from wardline.schemas import FEATURE_COUNT
from wardline.sources.model_store import load_classifier, load_weights


def collect_by_line_id(result, sample_set=None):
    rows = result.sort_values("line_id")
    return rows if sample_set is None else rows[rows.sample_set == sample_set]


def test_logistic_regression_converges_to_minimum(spark, folder):
    _, x, y = exact.load_samples(folder, "train")
    result = (
        learning.logistic_regression_weights(spark, folder)
        .toPandas()
        .sort_values("idx")
    )
    intercept = result.weight.iloc[0]
    weights = result.weight.to_numpy()[1:]

    assert result.idx.tolist() == list(range(-1, FEATURE_COUNT))
    assert not weights[~x.any(axis=0)].any()
    min_objective = exact.logistic_objective(x, y, *exact.exact_logistic(x, y))
    assert exact.logistic_objective(x, y, weights, intercept) == pytest.approx(
        min_objective, rel=1e-6
    )
    feature_map = run_sql("FROM event_feature_map", folder).to_pydict()
    mapped_rows = result.dropna()
    assert dict(zip(mapped_rows.idx, mapped_rows.event_id)) == dict(
        zip(feature_map["idx"], feature_map["event_id"])
    )


def test_svm_predictions_agree_with_reference(spark, folder):
    weights, intercept = exact.exact_svm(*exact.load_samples(folder, "train")[1:])
    result = learning.linear_svm_predictions(spark, folder).toPandas()

    assert (result.prediction == (result.margin > 0)).all()
    for sample_set in ("train", "validate"):
        ids, x, y = exact.load_samples(folder, sample_set)
        rows = collect_by_line_id(result, sample_set)
        assert (rows.line_id.tolist(), rows.label.tolist()) == (
            ids.tolist(),
            y.tolist(),
        )
        assert (rows.prediction == (x @ weights + intercept > 0)).mean() >= 0.96


def test_decision_tree_accuracy_matches_greedy_reference(spark, folder):
    _, x, y = exact.load_samples(folder, "train")
    result = learning.decision_tree_predictions(spark, folder).toPandas()
    train = collect_by_line_id(result, "train")

    assert result.leaf.nunique() <= 32
    positive_rates = train.groupby("leaf").label.mean()
    assert result.probability.to_numpy() == pytest.approx(
        positive_rates[result.leaf].to_numpy()
    )
    expected_accuracy = ((exact.tree_probabilities(x, y, x, 5) > 0.5) == y).mean()
    assert (train.prediction == y).mean() == pytest.approx(expected_accuracy, abs=0.01)


def test_random_forest_auc_matches_reference(spark, folder, tmp_path):
    _, x, y = exact.load_samples(folder, "train")
    ids, x_val, y_val = exact.load_samples(folder, "validate")
    result = collect_by_line_id(
        learning.random_forest_predictions(spark, folder, str(tmp_path)).toPandas()
    )

    assert result.line_id.tolist() == ids.tolist()
    assert result.probability.between(0, 1).all()
    expected_auc = exact.roc_auc(exact.forest_probabilities(x, y, x_val, 600), y_val)
    assert exact.roc_auc(result.probability, y_val) == pytest.approx(
        expected_auc, abs=0.04
    )
    model = load_classifier(spark, f"{tmp_path}/random_forest")
    assert (
        sum(
            tree_group_votes(spark, model.path, group_id)[1]
            for group_id in range(model.groves)
        )
        == 600
    )


def test_leaf_size_search_saves_best_forest(spark, folder, tmp_path):
    train = exact.load_samples(folder, "train")
    validation = exact.load_samples(folder, "validate")
    result = learning.forest_leaf_size_search(spark, folder, str(tmp_path)).toPandas()
    result = result.set_index("min_leaf").sort_index()

    assert result.index.tolist() == [1, 5, 10, 50, 200, 500]
    assert set(zip(result.train_lines, result.validate_lines)) == {
        (len(train.y), len(validation.y))
    }
    assert result.index[result.best].tolist() == [result.auc.iloc[::-1].idxmax()]
    if len(train.y) < 900:
        assert result.auc[500] == 0.5
    for min_leaf in (1, 5, 10):
        fit_predict = partial(
            exact.forest_probabilities, train.x, train.y, validation.x, 100, min_leaf
        )
        mean_auc = np.mean(
            [exact.roc_auc(fit_predict(seed), validation.y) for seed in range(5)]
        )
        assert result.auc[min_leaf] == pytest.approx(mean_auc, abs=0.05)
    model = load_classifier(spark, f"{tmp_path}/random_forest")
    predictions = model.predict(learning.samples(spark, folder, "validate")).toPandas()
    assert exact.roc_auc(predictions.probability, predictions.label) == pytest.approx(
        result.auc.max()
    )


def test_minibatch_descent_matches_reference(spark, folder):
    expected = exact.minibatch_weights(
        exact.load_samples(folder, "train"), 1.0, 0.001, passes=2
    )
    result = (
        learning.minibatch_logistic_descent(spark, folder).toPandas().sort_values("idx")
    )
    assert result.weight.to_numpy() == pytest.approx(expected, rel=0, abs=1e-13)


def test_parameter_sweep_matches_reference(spark, folder):
    train, (_, x, y) = exact.load_samples(folder, "train"), exact.load_samples(
        folder, "validate"
    )
    result = sorted(learning.sgd_parameter_sweep(spark, folder).collect())

    param_grid = list(product((0.01, 0.1, 1.0), (0.0, 0.01, 0.1)))
    assert len(result) == len(param_grid)
    for model_id, (row, (eta, mu)) in enumerate(zip(result, param_grid), start=1):
        weights = exact.minibatch_weights(train, eta, mu)
        loss = exact.log_loss(x @ weights, y).mean()
        auc = exact.roc_auc(exact.sigmoid(x @ weights).round(9), y)
        assert tuple(row) == pytest.approx(
            (model_id, eta, mu, np.linalg.norm(weights), loss, auc)
        )


def test_out_of_fold_probabilities_match_reference(spark, folder):
    feature_rows = run_sql(features.MAPPED_FEATURES_SQL, folder).to_pandas().dropna()
    x = feature_rows.pivot(
        index="patient_id", columns="idx", values="feature_value"
    ).fillna(0)
    result = (
        learning.out_of_fold_predictions(spark, folder)
        .toPandas()
        .sort_values("patient_id")
    )

    assert result.patient_id.tolist() == x.index.tolist()
    x, y = x.to_numpy(), result.label.to_numpy()
    for fold, test_idx in enumerate(np.array_split(np.arange(len(y)), 5), start=1):
        weights, intercept = exact.exact_logistic(
            np.delete(x, test_idx, 0), np.delete(y, test_idx)
        )
        assert set(result.fold.iloc[test_idx]) == {fold}
        expected = exact.sigmoid(x[test_idx] @ weights + intercept)
        assert result.probability.to_numpy()[test_idx] == pytest.approx(
            expected, abs=2e-3
        )


def load_pipeline_samples(folder: str) -> tuple[dict, np.ndarray]:
    samples = run_sql(
        f"{features.SPARSE_SAMPLES_SQL} ORDER BY patient_id", folder
    ).to_pydict()
    x = np.zeros((len(samples["label"]), samples["width"][0]))
    for row, indices, values in zip(x, samples["indices"], samples["feature_values"]):
        row[indices] = values
    return samples, x


def test_training_on_pipeline_samples_matches_reference_and_saves_weights(
    spark, folder, tmp_path
):
    samples, x = load_pipeline_samples(folder)
    x = np.floor(x * 1e6 + 0.5) / 1e6
    y = np.array(samples["label"])
    codes = run_sql(f"{features.FEATURE_VOCABULARY_SQL} ORDER BY idx", folder)[
        "event_id"
    ]
    result = learning.train_on_own_samples(spark, folder, str(tmp_path)).toPandas()

    assert set(result.eta) == {0.01, 0.05, 0.1}
    for eta, rows in result.sort_values("idx").groupby("eta"):
        assert rows.event_id.tolist() == codes.to_pylist()
        assert rows.samples.tolist() == (x > 0).sum(axis=0).tolist()
        np.testing.assert_allclose(
            rows.weight, exact.single_pass_minibatch_sgd(x, y, eta), 0, 1e-13
        )
        saved_weights = (
            load_weights(spark, f"{tmp_path}/models/eta={eta}")
            .toPandas()
            .sort_values("idx")
        )
        assert saved_weights.weight.tolist() == rows.weight.tolist()


def test_ensemble_study_auc_is_comparable_to_sequential_sgd(spark, folder):
    samples, x = load_pipeline_samples(folder)
    result = (
        learning.ensemble_mortality_study(spark, folder)
        .toPandas()
        .sort_values("patient_id")
    )

    assert result.patient_id.tolist() == samples["patient_id"]
    assert result.label.tolist() == samples["label"]
    y = result.label.to_numpy()
    test_mask = (result.split == "testing").to_numpy()
    (auc,) = set(result.auc)
    assert auc == pytest.approx(
        exact.roc_auc(result.probability[test_mask], y[test_mask])
    )
    sequential_margins = x[test_mask] @ exact.sequential_sgd(
        x[~test_mask], y[~test_mask]
    )
    assert auc >= exact.roc_auc(sequential_margins, y[test_mask]) - 0.08
