"""Ingestion of the event and mortality feeds, and incremental updates to stored tables."""

from pyspark.sql import DataFrame, SparkSession

from wardline.plans import deliveries
from wardline.queries.features import WINDOW_CTES
from wardline.sources.deliveries import filter_by_feed
from wardline.sources.warehouse import read_hospital_tables, read_table
from wardline.workspace import create_scratch_dir

DECIMAL_PATTERN_SQL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

DELIVERY_CTES = f"""
delivered AS (
    SELECT *,
        if(regexp_full_match(field[1], '[+-]?[0-9]+'), try_cast(field[1] AS BIGINT), NULL)
            AS patient_id,
        if(regexp_full_match(day, '[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]') AND day >= '0001',
            try_cast(day AS DATE), NULL) AS line_date
    FROM (
        SELECT *, string_split(line_text, ',') AS field, field[if(feed = 'events', 4, 2)] AS day
        FROM export_lines
    )
),
event_lines AS (
    SELECT file_name, line_no, patient_id,
        nullif(field[2], '') AS event_id,
        nullif(field[3], '') AS event_description,
        line_date AS event_date,
        if(regexp_full_match(field[5], '{DECIMAL_PATTERN_SQL}')
            AND isfinite(try_cast(field[5] AS DOUBLE)), try_cast(field[5] AS DOUBLE), NULL)
            AS event_value,
        patient_id IS NOT NULL AND event_id IS NOT NULL AND line_date IS NOT NULL AS accepted,
        delivered_on
    FROM delivered WHERE feed = 'events'
),
notices AS (
    SELECT patient_id, line_date AS death_date, 1 AS label FROM delivered
    WHERE feed = 'mortality' AND patient_id IS NOT NULL AND line_date IS NOT NULL AND field[3] = '1'
)"""

INGEST_EVENT_FILES_SQL = (
    f"WITH {DELIVERY_CTES} SELECT * EXCLUDE (delivered_on) FROM event_lines"
)


def ingest_event_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    table: str = "delivered_events",
) -> DataFrame:
    """Parse the raw event lines, store valid records and quarantine invalid ones."""
    lines = filter_by_feed(read_table(spark, folder, "export_lines"), "events")
    return deliveries.ingest_event_lines(
        lines, table, output or create_scratch_dir(spark)
    )


MERGE_MORTALITY_NOTICES_SQL = f"""
WITH {DELIVERY_CTES},
reports AS (
    SELECT patient_id, death_date, true AS known FROM mortality
    WHERE label = 1 AND patient_id IS NOT NULL
    UNION ALL SELECT patient_id, death_date, false FROM notices
)
SELECT patient_id, min(death_date) AS death_date,
    CASE
        WHEN NOT bool_or(known) THEN 'inserted'
        WHEN min(death_date) IS DISTINCT FROM min(death_date) FILTER (known) THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM reports GROUP BY patient_id
"""


def merge_mortality_notices(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert each mortality batch into the death registry and return each row's merge action."""
    registry = deliveries.DeathRegistry(spark, output or create_scratch_dir(spark))
    registry.initialize(read_table(spark, folder, "mortality"))
    registry.merge_deliveries(
        filter_by_feed(read_table(spark, folder, "export_lines"), "mortality")
    )
    return registry.compared_with_start()


REFRESH_COUNT_FEATURES_SQL = f"""
WITH {DELIVERY_CTES},
all_events AS (
    FROM patient_events UNION ALL BY NAME
    SELECT patient_id, event_id, event_date, event_value FROM event_lines WHERE accepted
),
all_mortality AS (FROM mortality UNION ALL BY NAME FROM notices),
earlier AS (WITH {WINDOW_CTES} FROM counts),
later AS (
    WITH patient_events AS (FROM all_events), mortality AS (FROM all_mortality), {WINDOW_CTES}
    FROM counts
)
SELECT patient_id, event_id,
    coalesce(earlier.event_count, 0) AS old_count, coalesce(later.event_count, 0) AS new_count,
    CASE WHEN old_count = 0 THEN 'inserted' WHEN new_count = 0 THEN 'deleted' ELSE 'updated' END
        AS action
FROM earlier FULL JOIN later USING (patient_id, event_id)
WHERE old_count <> new_count
"""


def refresh_count_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update stored count features from the event and mortality feeds and return the changes."""
    lines = read_table(spark, folder, "export_lines")
    return deliveries.refresh_feature_store(
        *read_hospital_tables(spark, folder), lines, output or create_scratch_dir(spark)
    )
