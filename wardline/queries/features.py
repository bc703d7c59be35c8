"""Queries for index dates, observation windows and count features of hospital patients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import sparse
from wardline.operators import audits, features, windows
from wardline.operators.ordering import with_row_numbers
from wardline.plans.sample_files import write_scoring_features
from wardline.sources.delimited import write_delimited
from wardline.sources.model_store import load_vocabulary, save_vocabulary
from wardline.sources.warehouse import read_hospital_tables, read_table
from wardline.workspace import materialize, create_scratch_dir

WINDOW_CTES = """
deceased AS (
    SELECT patient_id, min(death_date) AS death_date
    FROM mortality WHERE label = 1 AND patient_id IS NOT NULL GROUP BY ALL
),
indexed AS (
    SELECT patient_id, 1 AS label, death_date - 30 AS index_date FROM deceased
    UNION ALL
    SELECT patient_id, 0, max(event_date) FROM patient_events ANTI JOIN deceased USING (patient_id)
    WHERE patient_id IS NOT NULL GROUP BY patient_id
),
anchored AS (
    SELECT patient_id, event_id, if(isnan(event_value), NULL, event_value) AS event_value, label,
        (index_date - event_date)::INT AS time_difference
    FROM patient_events JOIN indexed USING (patient_id)
),
observed AS (
    SELECT * FROM anchored
    WHERE time_difference BETWEEN 0 AND 2000 AND event_id IS NOT NULL AND event_value IS NOT NULL
),
counts AS (SELECT patient_id, event_id, label, count(*) AS event_count FROM observed GROUP BY ALL),
vocabulary AS (
    SELECT event_id, (row_number() OVER (ORDER BY event_id) - 1)::INT AS idx,
        max(event_count) AS max_count, count(*) AS patients
    FROM counts GROUP BY event_id
)"""

NEW_PATIENT_CTES = """
new_counts AS (
    SELECT patient_id, event_id, count(*) AS event_count FROM scoring_events
    WHERE patient_id IS NOT NULL AND event_id IS NOT NULL AND NOT isnan(event_value) GROUP BY ALL
),
new_entries AS (
    SELECT patient_id, idx, event_count, max(event_count) OVER (PARTITION BY idx) AS max_count
    FROM new_counts JOIN event_feature_map USING (event_id)
)"""

# Format a patient's idx:value pairs, rounding each ratio to six decimals with integer arithmetic.
_MILLIONTHS_SQL = "((2000000 * event_count + max_count) // (2 * max_count))"
PAIRS_TEXT_SQL = f"""string_agg(
    printf('%d:%d.%06d', idx, {_MILLIONTHS_SQL} // 1000000, {_MILLIONTHS_SQL} % 1000000), ' ' ORDER BY idx
)"""

INDEX_DATES_SQL = f"WITH {WINDOW_CTES} SELECT * FROM indexed"


def index_dates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each patient's label and index date, and write the dates as CSV."""
    dates = materialize(windows.index_dates(*read_hospital_tables(spark, folder)))
    path = f"{output or create_scratch_dir(spark)}/index_dates"
    write_delimited(dates.drop("label"), path, header=True)
    return dates


ANCHOR_EVENTS_SQL = f"WITH {WINDOW_CTES} SELECT * FROM anchored"


def anchor_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event with the patient's label and the number of days before the index date."""
    return windows.anchor_events(*read_hospital_tables(spark, folder))


EVENTS_IN_WINDOW_SQL = f"""
WITH {WINDOW_CTES}
SELECT patient_id, event_id, event_value FROM anchored WHERE time_difference BETWEEN 0 AND 2000
"""


def events_in_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return all events in the observation window, including those with a null code or value."""
    events, mortality = read_hospital_tables(spark, folder)
    return windows.events_in_window(events, windows.index_dates(events, mortality))


ORDERED_WINDOW_EXPORT_SQL = f"""
WITH {WINDOW_CTES}
SELECT row_number() OVER (ORDER BY patient_id, event_id, time_difference, event_value) AS row_no, *
FROM observed
"""


def ordered_window_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export valid in-window events as globally sorted CSV and return them with row numbers."""
    observed_events = materialize(
        windows.observed_events(*read_hospital_tables(spark, folder))
    )
    sort_cols = ["patient_id", "event_id", "time_difference", "event_value"]
    numbered_events = with_row_numbers(observed_events, sort_cols)
    write_delimited(
        numbered_events.drop("row_no"),
        f"{output or create_scratch_dir(spark)}/windowed_events",
    )
    return numbered_events.select("row_no", *observed_events.columns)


EVENT_COUNT_FEATURES_SQL = f"WITH {WINDOW_CTES} SELECT * FROM counts"


def event_count_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return unscaled event counts per patient and code within the observation window."""
    counts = features.windowed_counts(*read_hospital_tables(spark, folder))
    return counts.select("patient_id", "event_id", "label", "event_count")


SAMPLE_LABELS_SQL = (
    f"WITH {WINDOW_CTES} SELECT DISTINCT patient_id, label FROM observed"
)


def sample_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the label of each sample, i.e. each patient with a valid in-window event."""
    return features.patient_labels(
        windows.observed_events(*read_hospital_tables(spark, folder))
    )


FEATURE_VOCABULARY_SQL = f"WITH {WINDOW_CTES} SELECT * FROM vocabulary"


def feature_vocabulary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit and save the vocabulary, with each observed code's feature index and maximum count."""
    path = f"{output or create_scratch_dir(spark)}/fitted_vocabulary"
    save_vocabulary(
        features.build_vocabulary(event_count_features(spark, folder)), path
    )
    return load_vocabulary(spark, path)


SPARSE_SAMPLES_SQL = f"""
WITH {WINDOW_CTES}
SELECT patient_id, label, (SELECT count(*) FROM vocabulary)::INT AS width,
    list(idx ORDER BY idx) AS indices,
    list(event_count / max_count ORDER BY idx) AS feature_values
FROM counts JOIN vocabulary USING (event_id) GROUP BY patient_id, label
"""


def sparse_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Build one labelled, max-scaled sparse vector per patient, without rounding."""
    samples, vocabulary = features.build_samples(event_count_features(spark, folder))
    num_features = F.lit(vocabulary.count()).alias("width")
    return samples.select(
        "patient_id", "label", num_features, *sparse.as_lists(F.col("features"))
    )


MAPPED_FEATURES_SQL = f"""
WITH {WINDOW_CTES}
SELECT patient_id, event_id, mapped.idx, event_count / max_count AS feature_value
FROM counts JOIN vocabulary USING (event_id) LEFT JOIN event_feature_map mapped USING (event_id)
"""


def mapped_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return scaled counts with their feature map index, which is null for unmapped codes."""
    counts = materialize(event_count_features(spark, folder))
    vocabulary = features.mapped_vocabulary(
        counts, read_table(spark, folder, "event_feature_map")
    )
    encoded = features.encode_features(counts, vocabulary)
    return encoded.select("patient_id", "event_id", "idx", "feature_value")


def new_patient_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Build sparse samples for the scoring set, scaled by that set's per-feature maxima."""
    counts = features.count_features(read_table(spark, folder, "scoring_events"))
    return features.build_samples(
        counts, read_table(spark, folder, "event_feature_map")
    )[0]


EXPORT_SCORING_FEATURES_SQL = f"""
WITH {NEW_PATIENT_CTES}
SELECT patient_id, row_number() OVER (ORDER BY patient_id) AS line_no,
    patient_id || ' ' || pairs AS line, '1 ' || pairs AS dummy_line
FROM (SELECT patient_id, {PAIRS_TEXT_SQL} AS pairs FROM new_entries GROUP BY patient_id)
"""


def export_scoring_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the sample files for the scoring set and return their lines."""
    samples = new_patient_samples(spark, folder)
    exported_lines = write_scoring_features(
        samples, output or create_scratch_dir(spark)
    )
    return exported_lines.select("patient_id", "line_no", "line", "dummy_line")


SCALE_BY_TRAINING_MAXIMA_SQL = f"""
WITH {WINDOW_CTES}, {NEW_PATIENT_CTES}
SELECT patient_id, idx, event_id, event_count, event_count / max_count AS feature_value
FROM new_counts JOIN vocabulary USING (event_id)
"""


def scale_by_training_maxima(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Encode and scale the scoring set using the saved training vocabulary."""
    vocabulary = feature_vocabulary(spark, folder, output)
    counts = features.count_features(read_table(spark, folder, "scoring_events"))
    encoded = features.encode_features(counts, vocabulary)
    return encoded.select(
        "patient_id", "idx", "event_id", "event_count", "feature_value"
    )


EVENT_ATTRITION_REPORT_SQL = f"""
WITH {WINDOW_CTES}
SELECT coalesce(label, -1) AS label,
    CASE
        WHEN patient_id IS NULL THEN 'no_patient'
        WHEN index_date IS NULL THEN 'no_index_date'
        WHEN event_date IS NULL THEN 'no_date'
        WHEN event_date > index_date THEN 'after_index'
        WHEN event_date < index_date - 2000 THEN 'before_window'
        WHEN event_id IS NULL THEN 'no_code'
        WHEN event_value IS NULL OR isnan(event_value) THEN 'no_value'
        WHEN event_id NOT IN (SELECT event_id FROM event_feature_map) THEN 'unmapped'
        ELSE 'kept'
    END AS fate,
    count(*) AS events, count(DISTINCT patient_id) AS patients
FROM patient_events LEFT JOIN indexed USING (patient_id) GROUP BY 1, 2
"""


def event_attrition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the events retained as features and those dropped, by exclusion reason."""
    feature_map = read_table(spark, folder, "event_feature_map")
    return audits.event_attrition(*read_hospital_tables(spark, folder), feature_map)


WINDOW_LENGTH_SWEEP_SQL = f"""
WITH {WINDOW_CTES},
settings AS (
    SELECT prediction_days, unnest([365, 1000, 2000]) AS observation_days
    FROM (SELECT unnest([0, 30, 90]) AS prediction_days)
)
SELECT prediction_days, observation_days,
    count(patient_id) AS events,
    count(DISTINCT patient_id) AS samples,
    count(DISTINCT patient_id) FILTER (label = 1) AS dead_samples,
    count(DISTINCT event_id) AS features,
    count(DISTINCT (patient_id, event_id)) FILTER (patient_id IS NOT NULL) AS entries
FROM settings
LEFT JOIN (SELECT * FROM anchored WHERE event_id IS NOT NULL AND event_value IS NOT NULL)
    ON time_difference + label * (30 - prediction_days) BETWEEN 0 AND observation_days
GROUP BY ALL
"""


def window_length_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare training set sizes across prediction and observation window lengths."""
    return audits.window_sweep(*read_hospital_tables(spark, folder))
