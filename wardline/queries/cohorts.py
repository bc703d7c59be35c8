"""Cohort assignment and descriptive statistics for deceased and living hospital patients."""

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import cohorts, sketches, statistics
from wardline.sources.warehouse import read_hospital_tables, read_table
from wardline.workspace import create_scratch_dir, writing_unsorted

COHORT_CTES = """
dead AS (
    SELECT patient_id, min(death_date) AS death_date
    FROM mortality WHERE label = 1 AND patient_id IS NOT NULL GROUP BY ALL
),
cohort_events AS (
    SELECT if(patient_id IN (SELECT patient_id FROM dead), 'dead', 'alive') AS cohort, *
    FROM patient_events WHERE patient_id IS NOT NULL
),
activity AS (
    SELECT patient_id, cohort,
        count(event_id) AS event_count,
        count(*) FILTER (event_id LIKE 'DIAG%') AS diag_events,
        count(*) FILTER (event_id LIKE 'DRUG%') AS drug_events,
        count(*) FILTER (event_id LIKE 'LAB%') AS lab_events,
        count(DISTINCT event_date) AS encounter_count,
        min(event_date) AS first_date,
        max(event_date) AS last_date,
        (max(event_date) - min(event_date))::INT AS record_length
    FROM cohort_events GROUP BY ALL
),
measures AS (
    SELECT cohort, 'event_count' AS measure, event_count AS value FROM activity
    UNION ALL SELECT cohort, 'encounter_count', encounter_count FROM activity
    UNION ALL SELECT cohort, 'record_length', record_length FROM activity
),
ranked_codes AS (
    SELECT cohort, family,
        row_number() OVER (
            PARTITION BY cohort, family ORDER BY events DESC, event_id DESC
        )::INT AS place,
        event_id, events
    FROM (
        SELECT cohort, regexp_extract(event_id, '^(DIAG|LAB|DRUG)') AS family, event_id,
            count(*) AS events
        FROM cohort_events GROUP BY ALL
    )
    WHERE family <> ''
)"""

SPLIT_EVENTS_BY_COHORT_SQL = f"""
WITH {COHORT_CTES} SELECT cohort, patient_id, event_id, event_date FROM cohort_events
"""


def split_events_by_cohort(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write events that have a patient ID, partitioned by cohort to allow partition pruning."""
    path = f"{output or create_scratch_dir(spark)}/events_by_cohort"
    labelled_events = cohorts.attach_outcome(*read_hospital_tables(spark, folder))
    events = labelled_events.select("*", cohorts.cohort_name()).drop("label")
    with writing_unsorted(spark, len(cohorts.COHORTS)):
        events.write.parquet(path, mode="overwrite", partitionBy="cohort")
    saved_events = spark.read.schema(events.schema).parquet(path)
    return saved_events.select("cohort", "patient_id", "event_id", "event_date")


PATIENT_RECORD_SUMMARY_SQL = f"WITH {COHORT_CTES} SELECT * FROM activity"


def patient_record_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patient's cohort, event counts by code family, encounter count and date range."""
    events, mortality = read_hospital_tables(spark, folder)
    activity = statistics.patient_activity(events)
    measure_cols = activity.drop("patient_id").columns
    return cohorts.with_cohort(activity, mortality).select(
        "patient_id", "cohort", *measure_cols
    )


COHORT_ACTIVITY_SQL = f"""
WITH {COHORT_CTES}
SELECT cohort, measure, avg(value) AS avg,
    median(value) FILTER (measure = 'record_length') AS median,
    min(value) AS min, max(value) AS max
FROM measures WHERE value IS NOT NULL GROUP BY ALL
"""


def cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean, min and max event count, encounter count and record length per cohort."""
    return statistics.cohort_statistics(*read_hospital_tables(spark, folder))


def _load_labelled_events(spark: SparkSession, folder: str) -> DataFrame:
    events, mortality = read_hospital_tables(spark, folder)
    return cohorts.attach_outcome(
        cohorts.filter_family(events, *cohorts.FAMILIES), mortality
    )


TOP_CODES_SQL = f"WITH {COHORT_CTES} SELECT * FROM ranked_codes WHERE place <= 5"


def top_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequent codes per cohort and family (diagnosis, lab or drug)."""
    return statistics.top_codes(
        statistics.code_counts(_load_labelled_events(spark, folder))
    )


def approx_cohort_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles and 95th percentile of each activity measure per cohort."""
    return sketches.measure_quantiles(
        statistics.patient_measures(*read_hospital_tables(spark, folder))
    )


def approx_code_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct patient count per code, for pruning a large vocabulary."""
    return sketches.approx_patients_per_code(
        read_table(spark, folder, "patient_events")
    )


def approx_top_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent codes (1% minimum support) per cohort and family, using bounded memory."""
    return sketches.frequent_codes(_load_labelled_events(spark, folder))
