"""Explicit DDL schemas for the input tables. Readers never infer column types."""

EVENTS = (
    "patient_id bigint, event_id string, event_description string, event_date date, "
    "event_value double"
)
MORTALITY = "patient_id bigint, death_date date, label int"
FEATURE_MAP = "idx bigint, event_id string"
SAMPLE_LINES = "line_id bigint, sample_set string, line_text string"
MODEL_WEIGHTS = "model_id bigint, idx bigint, weight double"
DIAGNOSES = "patient_id string, encounter_date string, code string"
LAB_RESULTS = (
    "patient_id string, date_resulted string, test_name string, result_value string"
)
MEDICATION_ORDERS = "patient_id string, order_date string, medicine string"
CANDIDATE_CODES = "kind string, code string"
DELIVERED_LINES = (
    "file_name string, line_no bigint, feed string, delivered_on date, line_text string"
)
VOCABULARY = "event_id string, idx int, max_count bigint, patients bigint"
POINTS = "patient_id string, point array<double>"

WAREHOUSE_TABLES = {
    "patient_events": EVENTS,
    "mortality": MORTALITY,
    "scoring_events": EVENTS,
    "event_feature_map": FEATURE_MAP,
    "sample_lines": SAMPLE_LINES,
    "model_weights": MODEL_WEIGHTS,
    "diagnoses": DIAGNOSES,
    "lab_results": LAB_RESULTS,
    "medication_orders": MEDICATION_ORDERS,
    "candidate_codes": CANDIDATE_CODES,
    "export_lines": DELIVERED_LINES,
}

# Size of the standard feature map, used as the default feature vector width.
FEATURE_COUNT = 3190
