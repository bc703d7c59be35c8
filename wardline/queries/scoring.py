"""Scoring and evaluation queries for the saved ensemble of linear models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import linear, metrics, validation
from wardline.plans.classification import publish_predictions, score_scaled_events
from wardline.queries.features import (
    NEW_PATIENT_CTES,
    WINDOW_CTES,
    feature_vocabulary,
    new_patient_samples,
)
from wardline.queries.samples import SAMPLE_CTES, samples
from wardline.sources.model_store import load_weights, save_weights
from wardline.sources.warehouse import read_table
from wardline.workspace import create_scratch_dir

ALL_MODELS_SQL = "unnest((SELECT list(DISTINCT model_id) FROM model_weights))"

SCORE_CTES = f"""{SAMPLE_CTES},
scores AS (
    SELECT line_id, sample_set, model_id, label,
        1 / (1 + exp(-coalesce(sum(weight * value), 0))) AS probability
    FROM (SELECT *, {ALL_MODELS_SQL} AS model_id FROM samples)
    LEFT JOIN entries USING (line_id) LEFT JOIN model_weights USING (model_id, idx)
    GROUP BY line_id, sample_set, model_id, label
),
ensemble_scores AS (
    SELECT line_id, sample_set, label, avg(probability) AS probability FROM scores GROUP BY ALL
)"""

# ROC AUC via the rank-sum formula, given each row's label and rank (averaged over ties).
_RANK_SUM_AUC_SQL = """(sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2)
    / nullif(sum(label) * sum(1 - label), 0)"""


def _read_weights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_weights")


SCORE_LINEAR_MODELS_SQL = f"""
WITH {SCORE_CTES}
SELECT line_id, model_id, label, probability, (probability > 0.5)::INT AS prediction FROM scores
"""


def score_linear_models(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save and reload the models, then score every valid sample with each model."""
    path = f"{output or create_scratch_dir(spark)}/models"
    save_weights(_read_weights(spark, folder), path)
    scored = linear.score_linear(samples(spark, folder), load_weights(spark, path))
    return scored.select("line_id", "model_id", "label", "probability", "prediction")


SCORE_ENSEMBLE_SQL = f"""
WITH {SCORE_CTES} SELECT *, (probability > 0.5)::INT AS prediction FROM ensemble_scores
"""


def score_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid sample's mean probability across all models and its predicted label."""
    return linear.score_ensemble(samples(spark, folder), _read_weights(spark, folder))


SCORE_NEW_PATIENTS_ENSEMBLE_SQL = f"""
WITH {NEW_PATIENT_CTES},
members AS (
    SELECT patient_id, count(*)::INT AS features,
        1 / (1 + exp(-coalesce(sum(weight * event_count / max_count), 0))) AS member
    FROM (SELECT *, {ALL_MODELS_SQL} AS model_id FROM new_entries)
    LEFT JOIN model_weights USING (model_id, idx) GROUP BY patient_id, model_id
)
SELECT patient_id, features, avg(member) AS probability, (avg(member) > 0.5)::DOUBLE AS label
FROM members GROUP BY patient_id, features
"""


def score_new_patients_ensemble(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score new patients from raw events with the saved ensemble and write the predictions."""
    patients = new_patient_samples(spark, folder).withColumn(
        "entries", F.size("features")
    )
    scored = linear.score_ensemble(
        patients, load_weights(spark, f"{folder}/model_weights.parquet")
    )
    published = publish_predictions(
        scored, f"{output or create_scratch_dir(spark)}/predictions"
    )
    return published.withColumnRenamed("entries", "features")


SCORE_WITH_TRAINING_MAXIMA_SQL = f"""
WITH {WINDOW_CTES}, {NEW_PATIENT_CTES},
scaled AS (
    SELECT patient_id, mapped.idx, event_count / max_count AS value, {ALL_MODELS_SQL} AS model_id
    FROM new_counts JOIN vocabulary USING (event_id) JOIN event_feature_map mapped USING (event_id)
),
members AS (
    SELECT patient_id, count(*)::INT AS features, (count(*) FILTER (value > 1))::INT AS above_max,
        1 / (1 + exp(-coalesce(sum(weight * value), 0))) AS member
    FROM scaled LEFT JOIN model_weights USING (model_id, idx) GROUP BY patient_id, model_id
)
SELECT patient_id, features, above_max, avg(member) AS probability,
    (avg(member) > 0.5)::DOUBLE AS label
FROM members GROUP BY patient_id, features, above_max
"""


def score_with_training_maxima(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save the training maxima, scale new patients' features by them and apply the ensemble."""
    output = output or create_scratch_dir(spark)
    return score_scaled_events(
        read_table(spark, folder, "scoring_events"),
        read_table(spark, folder, "event_feature_map"),
        feature_vocabulary(spark, folder, output),
        load_weights(spark, f"{folder}/model_weights.parquet"),
        output,
    )


CLASSIFICATION_METRICS_SQL = f"""
WITH {SCORE_CTES},
confusion AS (
    SELECT scorer, sample_set,
        count(*) FILTER (probability > 0.5 AND label = 1) AS tp,
        count(*) FILTER (probability > 0.5 AND label = 0) AS fp,
        count(*) FILTER (probability <= 0.5 AND label = 0) AS tn,
        count(*) FILTER (probability <= 0.5 AND label = 1) AS fn
    FROM (
        SELECT model_id::VARCHAR AS scorer, sample_set, label, probability FROM scores
        UNION ALL SELECT 'ensemble', sample_set, label, probability FROM ensemble_scores
    )
    GROUP BY ALL
)
SELECT *, (tp + tn) / (tp + fp + tn + fn) AS accuracy,
    (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS auc,
    tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM confusion
"""


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confusion counts and metrics per sample set for each model and the ensemble."""
    scored = linear.score_members_and_ensemble(
        samples(spark, folder), _read_weights(spark, folder)
    )
    return metrics.classification_metrics(scored, ["scorer", "sample_set"])


ENSEMBLE_SIZE_AUC_SQL = f"""
WITH {SCORE_CTES},
held_out AS (SELECT * FROM scores WHERE sample_set = 'validate'),
curves AS (
    SELECT model_id, 'member' AS curve, label, round(probability, 9) AS score FROM held_out
    UNION ALL
    SELECT model_id, 'ensemble', label,
        round(avg(probability) OVER (PARTITION BY line_id ORDER BY model_id), 9)
    FROM held_out
),
areas AS (
    SELECT model_id, curve, {_RANK_SUM_AUC_SQL} AS area
    FROM (
        SELECT *, rank() OVER (PARTITION BY model_id, curve ORDER BY score)
            + (count(*) OVER (PARTITION BY model_id, curve, score) - 1) / 2 AS mid_rank
        FROM curves
    )
    GROUP BY model_id, curve
)
SELECT model_id, row_number() OVER (ORDER BY model_id)::INT AS members,
    max(area) FILTER (curve = 'member') AS member_auc,
    max(area) FILTER (curve = 'ensemble') AS ensemble_auc
FROM (SELECT DISTINCT model_id FROM model_weights) LEFT JOIN areas USING (model_id)
GROUP BY model_id
"""


def ensemble_size_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute validation ROC AUC for each model and the ensemble up to and including it."""
    return validation.auc_by_ensemble_size(
        samples(spark, folder, "validate"), _read_weights(spark, folder)
    )


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate ROC AUC per model and sample set to within 0.5%, without sorting."""
    scored = linear.score_linear(samples(spark, folder), _read_weights(spark, folder))
    return metrics.approx_roc_auc(scored, ["model_id", "sample_set"])
