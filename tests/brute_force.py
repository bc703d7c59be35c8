"""Single-node reference implementations used to validate the distributed ML algorithms."""

from functools import cache
from typing import NamedTuple

import numpy as np

from tests.support import run_sql
from wardline.queries.samples import PARSE_SVMLIGHT_SAMPLES_SQL
from wardline.schemas import FEATURE_COUNT


class Samples(NamedTuple):
    ids: np.ndarray
    x: np.ndarray
    y: np.ndarray


@cache
def load_samples(folder: str, sample_set: str) -> Samples:
    """Load the valid records of a sample set as a dense matrix, ordered by ``line_id``."""
    sql = f"FROM ({PARSE_SVMLIGHT_SAMPLES_SQL}) WHERE valid AND sample_set = '{sample_set}'"
    columns = run_sql(f"{sql} ORDER BY line_id", folder).to_pydict()
    x = np.zeros((len(columns["line_id"]), FEATURE_COUNT))
    for row, indices, values in zip(x, columns["indices"], columns["feature_values"]):
        row[indices] = values
    return Samples(np.array(columns["line_id"]), x, np.array(columns["label"]))


def sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)


def log_loss(margin, y):
    return np.logaddexp(0, np.where(y == 1, -margin, margin))


def roc_auc(score, y) -> float:
    score, y = np.asarray(score), np.asarray(y)
    positive = score[y == 1][:, None]
    negative = score[y == 0][None, :]
    return (positive > negative).mean() + (positive == negative).mean() / 2


def balanced_accuracy(predicted, y) -> float:
    return (predicted[y == 1].mean() + 1 - predicted[y == 0].mean()) / 2


def sequential_sgd(x, y, eta=0.01, mu=0.0):
    weights = np.zeros(x.shape[1])
    for row, label in zip(x, y):
        weights = (weights + eta * (label - sigmoid(weights @ row)) * row) * (
            1 - 2 * eta * mu
        )
    return weights


def single_pass_minibatch_sgd(x, y, eta=0.01, mu=0.0, sample_mask=None):
    """Train for one epoch of 20 mini-batches, using only the rows in ``sample_mask`` if given."""
    weights = np.zeros(x.shape[1])
    for rows in np.array_split(np.arange(len(y)), 20):
        if len(rows := rows if sample_mask is None else rows[sample_mask[rows]]):
            gradient = (y[rows] - sigmoid(x[rows] @ weights)) @ x[rows] / len(rows)
            weights = (weights + eta * gradient) * (1 - 2 * eta * mu)
    return weights


def minibatch_steps(samples: Samples, eta, mu, passes=1):
    """Yield each batch's id, features and labels, with the weights before and after its update."""
    weights = np.zeros(samples.x.shape[1])
    for batch in sorted(set(samples.ids % 10)) * passes:
        x = samples.x[samples.ids % 10 == batch]
        y = samples.y[samples.ids % 10 == batch]
        new_weights = (weights + eta * (y - sigmoid(x @ weights)) @ x / len(y)) * (
            1 - 2 * eta * mu
        )
        yield batch, x, y, weights, new_weights
        weights = new_weights


def minibatch_weights(samples: Samples, eta, mu, passes=1):
    return list(minibatch_steps(samples, eta, mu, passes))[-1][-1]


def online_training_metrics(samples: Samples) -> list[tuple]:
    """Return each batch's id, size, pre-update correct count and loss, and updated weight norm."""
    return [
        (
            int(batch),
            len(y),
            int(((x @ old_weights > 0) == y).sum()),
            float(log_loss(x @ old_weights, y).mean()),
            float(np.linalg.norm(new_weights)),
        )
        for batch, x, y, old_weights, new_weights in minibatch_steps(samples, 1.0, 0.0)
    ]


def logistic_objective(x, y, weights, intercept) -> float:
    return log_loss(x @ weights + intercept, y).sum() + weights @ weights / 2


def exact_logistic(x, y):
    """Fit logistic regression with Newton's method and return the weights and intercept."""
    active_features = x.any(axis=0)
    design = np.column_stack([x[:, active_features], np.ones(len(x))])
    penalty = np.append(np.ones(active_features.sum()), 0)
    beta = np.zeros(design.shape[1])
    for _ in range(9):
        p = sigmoid(design @ beta)
        hessian = (design.T * (p * (1 - p))) @ design + np.diag(penalty)
        beta -= np.linalg.solve(hessian, design.T @ (p - y) + penalty * beta)
    weights = np.zeros(x.shape[1])
    weights[active_features] = beta[:-1]
    return weights, beta[-1]


def exact_svm(x, y, passes=150):
    """Fit squared-hinge SVM weights and a regularized intercept by dual coordinate descent."""
    signed_design = np.column_stack([x, np.ones(len(x))]) * (2 * y - 1)[:, None]
    sparse_rows = [(np.flatnonzero(row), row[row != 0]) for row in signed_design]
    alpha = np.zeros(len(x))
    beta = np.zeros(signed_design.shape[1])
    rng = np.random.default_rng(0)
    for _ in range(passes):
        for i in rng.permutation(len(x)):
            indices, values = sparse_rows[i]
            gradient = 1 - beta[indices] @ values - alpha[i] / 2
            new_alpha = max(alpha[i] + gradient / (values @ values + 0.5), 0)
            beta[indices] += (new_alpha - alpha[i]) * values
            alpha[i] = new_alpha
    return beta[:-1], beta[-1]


def tree_probabilities(x, y, unseen, depth, rng=None, min_leaf=1):
    """Fit a Gini decision tree with exact greedy splits and predict probabilities for ``unseen``.

    If ``rng`` is given, bootstrap the rows and subsample features as in a random forest.
    """
    probabilities = np.zeros(len(unseen))
    by_feature = x.T

    def split_node(rows, test_rows, depth):
        probabilities[test_rows] = y[rows].mean()
        if depth == 0 or len(test_rows) == 0 or y[rows].min() == y[rows].max():
            return
        n_features = x.shape[1]
        candidates = (
            rng.choice(n_features, round(n_features**0.5), replace=False)
            if rng
            else np.arange(n_features)
        )
        columns = by_feature[candidates][:, rows].T
        non_constant = columns.min(axis=0) < columns.max(axis=0)
        if not non_constant.any():
            return
        candidates = candidates[non_constant]
        columns = columns[:, non_constant]
        order = columns.argsort(axis=0)
        values = np.take_along_axis(columns, order, axis=0)
        n_left = np.arange(1, len(rows))[:, None]
        n_right = len(rows) - n_left
        pos_left = y[rows][order].cumsum(axis=0)[:-1]
        pos_right = y[rows].sum() - pos_left
        impurity = (
            pos_left * (n_left - pos_left) / n_left
            + pos_right * (n_right - pos_right) / n_right
        )
        impurity[
            (values[:-1] == values[1:]) | (np.minimum(n_left, n_right) < min_leaf)
        ] = np.inf
        split, column = np.unravel_index(impurity.argmin(), impurity.shape)
        if np.isfinite(impurity[split, column]):
            feature = candidates[column]
            threshold = values[split : split + 2, column].mean()
            train_left = x[rows, feature] <= threshold
            test_left = unseen[test_rows, feature] <= threshold
            split_node(rows[train_left], test_rows[test_left], depth - 1)
            split_node(rows[~train_left], test_rows[~test_left], depth - 1)

    rows = rng.integers(len(x), size=len(x)) if rng else np.arange(len(x))
    split_node(rows, np.arange(len(unseen)), depth)
    return probabilities


def forest_probabilities(x, y, unseen, trees, min_leaf=1, seed=1):
    rng, x = np.random.default_rng(seed), np.asfortranarray(x)
    return np.mean(
        [tree_probabilities(x, y, unseen, 30, rng, min_leaf) for _ in range(trees)], 0
    )


def dense_features(sql: str, folder: str):
    """Pivot feature tuples to one row per patient and one column per (kind, term)."""
    features_df = run_sql(sql, folder).to_pandas()
    matrix = features_df.pivot(
        index="patient_id", columns=["kind", "term"], values="feature_value"
    )
    return matrix.sort_index(axis="columns", level=["term", "kind"])


class PrincipalComponents(NamedTuple):
    mean: np.ndarray
    deviation: np.ndarray
    loadings: np.ndarray
    variances: np.ndarray

    def project(self, x):
        return (x - self.mean) / self.deviation @ self.loadings


def principal_components(x, k=10) -> PrincipalComponents:
    """Compute PCA by singular value decomposition of the dense, standardized matrix."""
    mean, std = x.mean(axis=0), x.std(axis=0, ddof=1)
    std[std == 0] = np.inf
    _, singular_values, vt = np.linalg.svd((x - mean) / std, full_matrices=False)
    components = [row * np.sign(row[np.abs(row).round(7).argmax()]) for row in vt[:k]]
    return PrincipalComponents(
        mean, std, np.transpose(components), singular_values**2 / (len(x) - 1)
    )


def squared_distances(points, centers):
    return ((points[:, None, :] - np.asarray(centers)[None, :, :]) ** 2).sum(axis=2)


def next_iteration_cost_reduction(points, centers) -> float:
    """Return the relative reduction in k-means cost from one more iteration."""
    distances = squared_distances(points, centers)
    assignments = distances.argmin(axis=1)
    new_centers = [
        points[assignments == cluster].mean(axis=0) for cluster in set(assignments)
    ]
    return (
        1
        - squared_distances(points, new_centers).min(axis=1).sum()
        / distances.min(axis=1).sum()
    )


def mixture_log_densities(points, responsibilities):
    """Return weighted log densities of Gaussian components estimated from the responsibilities."""
    log_densities = []
    for weights in responsibilities.T:
        centered = points - np.average(points, axis=0, weights=weights)
        covariance = (centered.T * weights) @ centered / weights.sum() + 1e-9 * np.eye(
            points.shape[1]
        )
        mahalanobis_sq = (centered * np.linalg.solve(covariance, centered.T).T).sum(
            axis=1
        )
        log_densities.append(
            np.log(weights.mean())
            - (np.linalg.slogdet(covariance)[1] + mahalanobis_sq) / 2
        )
    return np.transpose(log_densities)
