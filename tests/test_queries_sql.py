"""Tests that each query with a reference SQL statement returns the same result as that SQL."""

import pytest

from tests.support import assert_matches_sql
from wardline.queries import clinic, cohorts, deliveries, features, samples, scoring

SQL_BY_QUERY = {
    cohorts.split_events_by_cohort: cohorts.SPLIT_EVENTS_BY_COHORT_SQL,
    cohorts.patient_record_summary: cohorts.PATIENT_RECORD_SUMMARY_SQL,
    cohorts.cohort_activity: cohorts.COHORT_ACTIVITY_SQL,
    cohorts.top_codes: cohorts.TOP_CODES_SQL,
    features.index_dates: features.INDEX_DATES_SQL,
    features.anchor_events: features.ANCHOR_EVENTS_SQL,
    features.events_in_window: features.EVENTS_IN_WINDOW_SQL,
    features.ordered_window_export: features.ORDERED_WINDOW_EXPORT_SQL,
    features.event_count_features: features.EVENT_COUNT_FEATURES_SQL,
    features.sample_labels: features.SAMPLE_LABELS_SQL,
    features.feature_vocabulary: features.FEATURE_VOCABULARY_SQL,
    features.sparse_samples: features.SPARSE_SAMPLES_SQL,
    features.mapped_features: features.MAPPED_FEATURES_SQL,
    features.export_scoring_features: features.EXPORT_SCORING_FEATURES_SQL,
    features.scale_by_training_maxima: features.SCALE_BY_TRAINING_MAXIMA_SQL,
    features.event_attrition_report: features.EVENT_ATTRITION_REPORT_SQL,
    features.window_length_sweep: features.WINDOW_LENGTH_SWEEP_SQL,
    deliveries.ingest_event_files: deliveries.INGEST_EVENT_FILES_SQL,
    deliveries.merge_mortality_notices: deliveries.MERGE_MORTALITY_NOTICES_SQL,
    deliveries.refresh_count_features: deliveries.REFRESH_COUNT_FEATURES_SQL,
    samples.parse_svmlight_samples: samples.PARSE_SVMLIGHT_SAMPLES_SQL,
    samples.train_test_split: samples.TRAIN_TEST_SPLIT_SQL,
    samples.ensemble_subsamples: samples.ENSEMBLE_SUBSAMPLES_SQL,
    samples.kfold_assignment: samples.KFOLD_ASSIGNMENT_SQL,
    samples.shuffle_splits: samples.SHUFFLE_SPLITS_SQL,
    scoring.score_linear_models: scoring.SCORE_LINEAR_MODELS_SQL,
    scoring.score_ensemble: scoring.SCORE_ENSEMBLE_SQL,
    scoring.score_new_patients_ensemble: scoring.SCORE_NEW_PATIENTS_ENSEMBLE_SQL,
    scoring.score_with_training_maxima: scoring.SCORE_WITH_TRAINING_MAXIMA_SQL,
    scoring.classification_metrics: scoring.CLASSIFICATION_METRICS_SQL,
    scoring.ensemble_size_auc: scoring.ENSEMBLE_SIZE_AUC_SQL,
    clinic.load_clinical_tables: clinic.LOAD_CLINICAL_TABLES_SQL,
    clinic.t2dm_cases: clinic.T2DM_CASES_SQL,
    clinic.t2dm_controls: clinic.T2DM_CONTROLS_SQL,
    clinic.t2dm_phenotype: clinic.T2DM_PHENOTYPE_SQL,
    clinic.phenotype_rule_funnel: clinic.PHENOTYPE_RULE_FUNNEL_SQL,
    clinic.clinical_feature_tuples: clinic.CLINICAL_FEATURE_TUPLES_SQL,
    clinic.candidate_feature_tuples: clinic.CANDIDATE_FEATURE_TUPLES_SQL,
    clinic.clinical_feature_vectors: clinic.CLINICAL_FEATURE_VECTORS_SQL,
    clinic.phenotype_feature_profile: clinic.PHENOTYPE_FEATURE_PROFILE_SQL,
    clinic.standardize_features: clinic.STANDARDIZE_FEATURES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), SQL_BY_QUERY[query], folder)
