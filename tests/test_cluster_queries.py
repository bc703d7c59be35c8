"""Tests comparing PCA and clustering queries with dense, single-node reference implementations."""

from functools import cache

import numpy as np

from tests import brute_force as exact
from tests.support import run_sql
from wardline.operators import pca
from wardline.queries import clinic, clusters
from wardline.sources.model_store import load_centers
from wardline.workspace import materialize


@cache
def expected_points(folder: str) -> tuple[list[str], np.ndarray]:
    matrix = exact.dense_features(clinic.CLINICAL_FEATURE_TUPLES_SQL, folder).fillna(0)
    x = matrix.to_numpy()
    return matrix.index.tolist(), exact.principal_components(x).project(x)


def wide(coordinates_df):
    coordinates = coordinates_df.toPandas()
    return coordinates.pivot(
        index="patient_id", columns="component", values="coordinate"
    )


def test_principal_components_match_reference(spark, folder):
    matrix = exact.dense_features(clinic.CLINICAL_FEATURE_TUPLES_SQL, folder).fillna(0)
    expected = exact.principal_components(matrix.to_numpy())
    result = clusters.principal_components(spark, folder).toPandas()

    loadings = result.pivot(
        index=["kind", "term"], columns="component", values="loading"
    )
    assert len(loadings) == matrix.shape[1]
    np.testing.assert_allclose(
        loadings.loc[matrix.columns], expected.loadings, atol=1e-8
    )
    explained_variance = result.groupby("component").first()
    np.testing.assert_allclose(explained_variance["variance"], expected.variances[:10])
    variance_ratios = expected.variances / expected.variances.sum()
    np.testing.assert_allclose(explained_variance.variance_share, variance_ratios[:10])


def test_pca_projection_matches_reference(spark, folder):
    patient_ids, points = expected_points(folder)
    result = wide(clusters.pca_projection(spark, folder))
    assert result.index.tolist() == patient_ids
    np.testing.assert_allclose(result, points, atol=1e-7)


def test_new_patients_are_projected_with_pca_fitted_on_established_patients(
    spark, folder
):
    matrix = exact.dense_features(clinic.CANDIDATE_FEATURE_TUPLES_SQL, folder).fillna(0)
    before_cutoff_sql = (
        f"FROM ({clinic.LOAD_CLINICAL_TABLES_SQL}) WHERE record_date < '2020-01-01'"
    )
    is_established = matrix.index.isin(
        run_sql(before_cutoff_sql, folder)["patient_id"].to_pylist()
    )
    pca_model = exact.principal_components(matrix[is_established].to_numpy())

    result = wide(clusters.project_new_patients(spark, folder))
    assert result.index.tolist() == matrix.index[~is_established].tolist()
    np.testing.assert_allclose(
        result, pca_model.project(matrix[~is_established].to_numpy()), atol=1e-7
    )


def test_kmeans_converges_and_assigns_nearest_center(spark, folder):
    patient_ids, points = expected_points(folder)
    result = (
        clusters.kmeans_clusters(spark, folder).toPandas().sort_values("patient_id")
    )
    centers = np.stack(result.groupby("cluster").center.first())
    distances = exact.squared_distances(points, centers)

    assert (result.patient_id.tolist(), len(centers)) == (patient_ids, 3)
    assert result.cluster.tolist() == distances.argmin(axis=1).tolist()
    np.testing.assert_allclose(
        result.squared_distance, distances.min(axis=1), atol=1e-6
    )
    assert exact.next_iteration_cost_reduction(points, centers) < 0.03


def test_gaussian_mixture_converges_and_outperforms_single_gaussian(spark, folder):
    patient_ids, points = expected_points(folder)
    result = (
        clusters.gaussian_mixture_clusters(spark, folder)
        .toPandas()
        .sort_values("patient_id")
    )
    memberships = np.stack(result.memberships)

    assert result.patient_id.tolist() == patient_ids
    np.testing.assert_allclose(memberships.sum(axis=1), 1)
    assert result.cluster.tolist() == memberships.argmax(axis=1).tolist()
    log_densities = exact.mixture_log_densities(points, memberships)
    baseline_log_densities = exact.mixture_log_densities(
        points, np.ones((len(points), 1))
    )
    assert (
        np.logaddexp.reduce(log_densities, axis=1).sum() > baseline_log_densities.sum()
    )
    assert (log_densities.argmax(axis=1) != result.cluster).mean() < 0.05


def test_online_kmeans_update_matches_reference(spark, folder, tmp_path):
    _, points = expected_points(folder)
    result = clusters.online_kmeans_update(spark, folder, str(tmp_path)).toPandas()
    result = result.sort_values("cluster")
    initial_centers = np.stack(result.start_center)
    memberships = np.eye(3)[
        exact.squared_distances(points, initial_centers).argmin(axis=1)
    ]
    counts = memberships.sum(axis=0)
    centers = (0.5 * initial_centers + memberships.T @ points) / (0.5 + counts[:, None])

    assert (result.gained.tolist(), result.weight.tolist()) == (
        list(counts),
        list(counts + 0.5),
    )
    np.testing.assert_allclose(np.stack(result.center), centers, atol=1e-7)
    assignments = exact.squared_distances(points, centers).argmin(axis=1)
    assert result.assigned.tolist() == np.bincount(assignments, minlength=3).tolist()
    saved_model = load_centers(spark, f"{tmp_path}/centers")
    np.testing.assert_allclose(saved_model.centers, centers, atol=1e-7)


def test_cluster_count_sweep(spark, folder):
    patient_ids, points = expected_points(folder)
    labels = (
        run_sql(clinic.T2DM_PHENOTYPE_SQL, folder).to_pandas().set_index("patient_id")
    )
    one_hot_labels = np.eye(3)[labels.phenotype[patient_ids] - 1]
    result = (
        clusters.cluster_count_sweep(spark, folder).toPandas().sort_values("cluster")
    )

    assert sorted(set(result.k)) == [2, 3, 5, 10]
    for k, rows in result.groupby("k"):
        assert rows.cluster.tolist() == list(range(k))
        distances = exact.squared_distances(points, np.stack(rows.center))
        memberships = np.eye(k)[distances.argmin(axis=1)]
        counts = memberships.T @ one_hot_labels
        np.testing.assert_array_equal(rows[["cases", "controls", "others"]], counts)
        np.testing.assert_allclose(
            rows.cost, memberships.T @ distances.min(axis=1), atol=1e-6
        )
        np.testing.assert_allclose(rows.purity, counts.max(axis=1).sum() / len(points))
        assert exact.next_iteration_cost_reduction(points, np.stack(rows.center)) < 0.03


def test_pca_is_independent_of_block_size(spark, folder):
    features_df = materialize(clinic.all_feature_tuples(spark, folder))
    direct_model, iterative_model = (
        pca.fit_pca(features_df, block_values=n) for n in (2**20, 0)
    )
    np.testing.assert_allclose(iterative_model.variances, direct_model.variances)
    np.testing.assert_allclose(
        iterative_model.loadings, direct_model.loadings, atol=1e-7
    )


def test_new_patients_are_labelled_using_established_patient_clusters(spark, folder):
    matrix = exact.dense_features(clinic.CANDIDATE_FEATURE_TUPLES_SQL, folder).fillna(0)
    before_cutoff_sql = (
        f"FROM ({clinic.LOAD_CLINICAL_TABLES_SQL}) WHERE record_date < '2020-01-01'"
    )
    is_established = matrix.index.isin(
        run_sql(before_cutoff_sql, folder)["patient_id"].to_pylist()
    )
    points = exact.principal_components(matrix[is_established].to_numpy()).project(
        matrix.to_numpy()
    )
    labels = (
        run_sql(clinic.T2DM_PHENOTYPE_SQL, folder).to_pandas().set_index("patient_id")
    )
    result = (
        clusters.phenotype_new_patients(spark, folder)
        .toPandas()
        .sort_values("patient_id")
    )
    centers = np.stack(result.groupby("cluster").center.first())

    assert result.patient_id.tolist() == matrix.index.tolist()
    assert result.is_new.tolist() == (~is_established).tolist()
    assert result.phenotype.tolist() == labels.phenotype[matrix.index].tolist()
    assert (
        result.cluster.tolist()
        == exact.squared_distances(points, centers).argmin(1).tolist()
    )
    assert exact.next_iteration_cost_reduction(points[is_established], centers) < 0.03
    majority_labels = (
        result[is_established]
        .groupby("cluster")
        .phenotype.agg(lambda group: group.mode().min())
    )
    assert len(majority_labels) == 3
    assert result.cluster_phenotype.tolist() == majority_labels[result.cluster].tolist()


def test_returns_no_labels_without_established_patients(spark, odd_folder):
    assert (
        clusters.phenotype_new_patients(spark, odd_folder, None, "0001-01-01").collect()
        == []
    )
