"""Tests for phenotype rules, clinical features, PCA and clustering on hand-built inputs."""

import re

import numpy as np
import pytest

from tests import brute_force as exact
from tests.odd_tables import date_from_offset
from tests.support import assert_rows_equal
from wardline import schemas
from wardline.operators import clinical_features, clustering, pca, phenotype
from wardline.workspace import create_dataframe_from_columns, materialize

RECORD_SCHEMA = (
    "patient_id string, kind string, term string, record_date date, lab_value double"
)
TUPLE_SCHEMA = "patient_id string, kind string, term string, feature_value double"


def diagnosis(code):
    return "diagnosis", code, date_from_offset(0), None


def drug(name, when=date_from_offset(0)):
    return "medication", name, when, None


def lab(name, value):
    return "lab", name, date_from_offset(0), float(value)


def records(spark, histories: dict[str, list[tuple]]):
    rows = [
        (patient_id, *record)
        for patient_id, history in histories.items()
        for record in history
    ]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def points(spark, coordinates):
    rows = [(str(i), [float(x) for x in point]) for i, point in enumerate(coordinates)]
    return spark.createDataFrame(rows, schemas.POINTS).coalesce(2).cache()


def test_phenotype_rules(spark):
    type2 = diagnosis("250.00")
    patients = {
        "no insulin": ([type2], 1, "A"),
        "only insulin": ([type2, drug("lantus", None)], 1, "B"),
        "tablets first": (
            [type2, drug("lantus"), drug("actos", date_from_offset(-1))],
            1,
            "C",
        ),
        "same day": ([type2, drug("lantus"), drug("actos")], 3, None),
        "undated insulin": ([type2, drug("lantus", None), drug("actos")], 3, None),
        "both types": ([type2, diagnosis("250.93")], 3, None),
        "other spelling": ([diagnosis("250.30")], 3, None),
        "at the limits": ([lab("glucose, bedside", 110), lab("hba1c", 5.9)], 2, None),
        "high hba1c": ([lab("glucose", 90), lab("hemoglobin a1c", 6)], 3, None),
        "related": ([lab("glucose", 90), diagnosis("648.81")], 3, None),
        "glucose as a drug": ([drug("glucose")], 3, None),
    }
    records_df = records(
        spark, {name: patient[0] for name, patient in patients.items()}
    )
    labels_df = phenotype.t2dm_phenotype(phenotype.diabetes_evidence(records_df))
    assert_rows_equal(
        labels_df, [(name, *patient[1:]) for name, patient in patients.items()]
    )


def test_default_code_sets_match_specification():
    # The expected terms are listed independently of the library's constants.
    insulins = [
        f"insulin {kind}" for kind in "aspart detemir glargine lente nph reg".split()
    ]
    type2_drugs = (
        "acarbose, acetohexamide, actos, amaryl, avandia, chlorpropamide, diabanase, diabeta, "
        "diabetamide, diabinase, diabinese, exenatide, glimepiride, glipizide, glucatrol, "
        "glucotrol, glucotrol xl, glyburide, glynase, metformin, micronase, miglitol, nateglinide, "
        "pioglitazone, prandin, repaglinide, rosiglitazone, sitagliptin, tolazamide, tolbutamide, "
        "troglitazone"
    )
    related_codes = "790.2 790.21 790.22 790.29 791.5 277.7 v18.0 v77.1"
    codes = [f"250.{n}" for n in range(10)] + [f"250.{n:02}" for n in range(100)]
    criteria = phenotype.DEFAULT_CRITERIA
    assert set(criteria.type1_drugs) == {"lantus", "insulin,ultralente", *insulins}
    assert set(criteria.type2_drugs) == set(type2_drugs.split(", "))
    assert set(criteria.related_diagnoses) == set(related_codes.split())
    assert set(criteria.type1_diagnoses) == set(
        filter(re.compile(r"250\.\d[13]").fullmatch, codes)
    )
    type2_pattern = re.compile(r"250\.(0[02]|[2-9]2?)")
    assert set(criteria.type2_diagnoses) == set(filter(type2_pattern.fullmatch, codes))


def test_phenotype_labels_use_custom_criteria(spark):
    records_df = records(spark, {"a": [diagnosis("e11.9")], "b": [lab("glucose", 120)]})
    criteria = phenotype.Criteria(
        type2_diagnoses=["E11.9 "], highest_normal_glucose=125
    )
    assert_rows_equal(
        phenotype.phenotype_labels(records_df, criteria), [("a", 1), ("b", 2)]
    )


def test_features_are_counts_and_lab_means(spark):
    labs = [lab("a", 42), lab("a", 24), lab("b", 7475)]
    records_df = records(
        spark, {"p": [*map(diagnosis, "aab"), *map(drug, "abb"), *labs]}
    )
    expected = {
        ("diagnosis", "a"): 2.0,
        ("diagnosis", "b"): 1.0,
        ("medication", "a"): 1.0,
        ("medication", "b"): 2.0,
        ("lab", "a"): 33.0,
        ("lab", "b"): 7475.0,
    }
    features_df = clinical_features.feature_tuples(records_df)
    assert_rows_equal(
        features_df, [("p", *feature, value) for feature, value in expected.items()]
    )

    candidates = [("diagnosis", "b"), ("lab", "a")]
    candidates_df = spark.createDataFrame(candidates * 2, "kind string, term string")
    filtered_df = clinical_features.feature_tuples(records_df, candidates_df)
    assert_rows_equal(
        filtered_df, [("p", *feature, expected[feature]) for feature in candidates]
    )


def test_feature_vectors_share_index_sorted_by_name(spark):
    rows = [
        ("p1", "lab", "c", 24.0),
        ("p1", "medication", "a", 42.0),
        ("p2", "lab", "b", 12.0),
    ]
    vectors_df, index_df = clinical_features.feature_vectors(
        spark.createDataFrame(rows, TUPLE_SCHEMA)
    )
    assert_rows_equal(vectors_df, [("p1", [(0, 42.0), (2, 24.0)]), ("p2", [(1, 12.0)])])
    assert_rows_equal(
        index_df, [("medication", "a", 0), ("lab", "b", 1), ("lab", "c", 2)]
    )


def test_constant_feature_standardizes_to_zero_despite_rounding_error(spark):
    histories = {"p1": [lab("a", 0.1)] * 3, "p2": [lab("a", 0.1), lab("b", 4)]}
    features_df = clinical_features.feature_tuples(
        records(spark, histories).coalesce(1)
    )
    scores_df = clinical_features.standardize(
        features_df, clinical_features.feature_moments(features_df)
    )
    expected = [
        ("p1", "a", 0.0),
        ("p2", "a", 0.0),
        ("p1", "b", -(0.5**0.5)),
        ("p2", "b", 0.5**0.5),
    ]
    assert_rows_equal(scores_df.drop("kind"), expected)


def test_pca_is_numerically_stable_with_large_offsets_and_small_values(spark):
    x = np.random.default_rng(0).normal(size=(40, 3)) @ np.triu(np.ones((3, 3)))
    readings = x * [1, 1e-9, 1] + [1e7, 0, 0]
    rows = [
        (str(i), "lab", "abc"[j], float(value))
        for (i, j), value in np.ndenumerate(readings)
    ]
    rows += [(str(i), "diagnosis", f"rare{i}", 1.0) for i in range(8)]
    pca_model = pca.fit_pca(spark.createDataFrame(rows, TUPLE_SCHEMA))
    expected = np.linalg.eigvalsh(np.corrcoef(np.hstack([x, np.eye(40, 8)]).T))[::-1]
    np.testing.assert_allclose(pca_model.variances, expected[:10], atol=1e-6)


def test_pca_projects_single_patient_to_origin(spark):
    features_df = spark.createDataFrame(
        [("p", "lab", "a", 3.0), ("p", "lab", "b", 1.0)], TUPLE_SCHEMA
    )
    assert_rows_equal(
        pca.fit_pca(features_df).project(features_df), [("p", [0.0, 0.0])]
    )


@pytest.mark.parametrize(
    "table, purity",
    [
        ([(0, 1, 5), (1, 4, 1), (3, 0, 2)], 12 / 17),
        ([(0, 53, 10), (0, 1, 60), (0, 16, 0)], 129 / 140),
    ],
)
def test_cluster_purity(spark, table, purity):
    assignments = [
        (cluster, c + 1) for (cluster, c), n in np.ndenumerate(table) for _ in range(n)
    ]
    patients_df = spark.createDataFrame(
        [(i, *assignment) for i, assignment in enumerate(assignments)],
        "patient_id int, cluster int, phenotype int",
    )
    result_df = clustering.cluster_purity(
        patients_df.drop("phenotype"), patients_df.drop("cluster")
    )
    assert_rows_equal(
        result_df,
        [(i, *row, max(row) / sum(row), purity) for i, row in enumerate(table)],
    )


def test_clustering_recovers_well_separated_blobs(spark):
    blobs = np.repeat(np.eye(3) * 30, 40, axis=0) + np.random.default_rng(1).normal(
        size=(120, 3)
    )
    points_df = points(spark, blobs)
    kmeans_df = clustering.assign_clusters(points_df, clustering.fit_kmeans(points_df))
    for clustered_df in (kmeans_df, clustering.gaussian_mixture(points_df)):
        pairs = {
            (int(row.patient_id) // 40, row.cluster) for row in clustered_df.collect()
        }
        assert len(pairs) == len({cluster for _, cluster in pairs}) == 3


def test_fewer_distinct_points_than_clusters(spark):
    assert len(clustering.fit_kmeans(points(spark, [(0, 0)] * 5 + [(1, 1)]))) == 2
    assert len(clustering.fit_kmeans(points(spark, np.eye(4, 8)), k=10)) == 4
    clustered_df = clustering.gaussian_mixture(points(spark, [(2, 2)] * 4))
    assert {row.cluster for row in clustered_df.collect()} == {0}


@pytest.mark.parametrize(
    "decay, time_unit, coordinates, weights",
    [
        (1.0, "points", [1.2, 28 / 3, 99], [2.5, 1.5, 0.5]),
        (0.5, "points", [16 / 11, 154 / 17, 99], [2.0625, 1.0625, 0.0625]),
        (0.0, "batches", [1.5, 9, 99], [2, 1, 0]),
    ],
)
def test_online_kmeans_update(spark, decay, time_unit, coordinates, weights):
    centers = np.array([[0.0, 0.0], [10.0, 10.0], [99.0, 99.0]])
    initial_model = clustering.OnlineKMeans(
        centers, np.full(3, 0.5), np.zeros(3, dtype=int)
    )
    updated_model = initial_model.update(
        points(spark, [(1, 1), (2, 2), (9, 9)]), decay, time_unit
    )
    np.testing.assert_allclose(updated_model.centers.T, [coordinates, coordinates])
    np.testing.assert_allclose(updated_model.weights, weights)


def test_distance_tie_resolves_to_lowest_cluster_id(spark):
    clustered_df = clustering.assign_clusters(
        points(spark, [(0,)]), np.array([[5.0], [1.0], [-1.0]])
    )
    assert_rows_equal(clustered_df.select("cluster", "squared_distance"), [(1, 1.0)])


def test_empty_batch_does_not_decay_weights(spark):
    initial_model = clustering.OnlineKMeans.random(dimensions=2)
    assert (
        initial_model.update(points(spark, []), 0.5, "batches").weights.tolist()
        == [0.5] * 3
    )


def test_gaussian_mixture_is_independent_of_partitioning(spark):
    points_df = points(spark, np.random.default_rng(5).lognormal(size=(2500, 4)))
    clusters = [
        dict(
            clustering.gaussian_mixture(repartitioned_df)
            .select("patient_id", "cluster")
            .collect()
        )
        for repartitioned_df in (
            materialize(points_df.repartition(num_partitions))
            for num_partitions in (1, 3, 7)
        )
    ]
    assert clusters[0] == clusters[1] == clusters[2] and set(clusters[0].values()) == {
        0,
        1,
        2,
    }


def matrix_to_feature_tuples(spark, matrix: np.ndarray):
    rows, columns = np.nonzero(matrix)
    table = {
        "patient_id": rows.astype(str),
        "kind": ["lab"] * len(rows),
        "term": [f"{column:05}" for column in columns],
        "feature_value": matrix[rows, columns],
    }
    return materialize(create_dataframe_from_columns(spark, table, TUPLE_SCHEMA))


def test_pca_with_twenty_thousand_features(spark):
    rng = np.random.default_rng(6)
    matrix = np.zeros((150, 20_000))
    for _ in range(3):
        matrix[(150 * rng.random(20_000) ** 2).astype(int), np.arange(20_000)] += 1
    pca_model = pca.fit_pca(matrix_to_feature_tuples(spark, matrix))
    expected = exact.principal_components(matrix)
    np.testing.assert_allclose(pca_model.variances, expected.variances[:10])
    np.testing.assert_allclose(pca_model.loadings, expected.loadings, atol=1e-7)


def test_components_beyond_nonconstant_feature_count_are_zero(spark):
    pca_model = pca.fit_pca(
        matrix_to_feature_tuples(spark, np.array([[1.0, 2, 7], [3, 1, 7], [4, 4, 7]]))
    )
    np.testing.assert_allclose(np.linalg.norm(pca_model.loadings, axis=0), [1, 1, 0])
    assert pca_model.variances[2] == 0 and not pca_model.loadings[2].any()
