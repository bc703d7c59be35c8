"""Queries for clinical records, diabetes phenotypes and clinical features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import sparse
from wardline.operators import clinical_features, phenotype
from wardline.operators.phenotype import DEFAULT_CRITERIA, Criteria
from wardline.queries.deliveries import DECIMAL_PATTERN_SQL
from wardline.sources import clinic
from wardline.sources.delimited import write_delimited
from wardline.sources.model_store import load_moments, save_moments
from wardline.sources.warehouse import read_clinic_exports, read_table
from wardline.workspace import materialize, create_scratch_dir

_HOUR_SQL = "([01][0-9]|2[0-3])"

RECORD_CTES = rf"""
exports AS (
    SELECT 'diagnosis' AS kind, patient_id, encounter_date AS stamp, code AS name, NULL AS reading
    FROM diagnoses
    UNION ALL
    SELECT 'lab', patient_id, date_resulted, test_name, trim(replace(result_value, ',', ''), ' ')
    FROM lab_results
    UNION ALL SELECT 'medication', patient_id, order_date, medicine, NULL FROM medication_orders
),
records AS (
    SELECT kind, patient_id,
        if(stamp >= '0001' AND regexp_full_match(stamp,
                '\d{{4}}-\d\d-\d\dT{_HOUR_SQL}(:[0-5]\d){{2}}(Z|[+-]{_HOUR_SQL}(:?[0-5]\d)?)'),
            make_timestamp(epoch_us(try_cast(stamp AS TIMESTAMPTZ)))::DATE, NULL) AS record_date,
        lower(trim(name, ' ')) AS term,
        try_cast(reading AS DOUBLE) AS lab_value
    FROM exports
    WHERE patient_id IS NOT NULL AND term <> '' AND (
        kind <> 'lab' OR regexp_full_match(reading, '{DECIMAL_PATTERN_SQL}') AND isfinite(lab_value)
    )
),
candidates AS (
    SELECT DISTINCT kind, lower(trim(code, ' ')) AS term FROM candidate_codes WHERE term <> ''
),
tuples AS (
    SELECT patient_id, kind, term, if(kind = 'lab', avg(lab_value), count(*)) AS feature_value
    FROM records GROUP BY patient_id, kind, term
)"""

PHENOTYPE_CTES = rf"""{RECORD_CTES},
findings AS (
    SELECT *,
        kind = 'diagnosis' AND regexp_full_match(term, '250\.\d[13]') AS dx1,
        kind = 'diagnosis' AND regexp_full_match(term, '250\.(0[02]|[2-9]2?)') AS dx2,
        kind = 'diagnosis' AND (
            regexp_matches(term, '^(250\.|648\.[08])') OR term IN {phenotype.RELATED_DIAGNOSES}
        ) AS related,
        kind = 'medication' AND term IN {phenotype.TYPE1_DRUGS} AS rx1,
        kind = 'medication' AND term IN {phenotype.TYPE2_DRUGS} AS rx2,
        kind = 'lab' AND contains(term, 'glucose') AS glucose,
        kind = 'lab' AND (
            glucose AND lab_value > 110 OR term IN ('hba1c', 'hemoglobin a1c') AND lab_value >= 6
        ) AS abnormal
    FROM records
),
histories AS (
    SELECT patient_id, bool_or(dx1) AS dx1, bool_or(dx2) AS dx2, bool_or(related) AS related,
        bool_or(rx1) AS rx1, bool_or(rx2) AS rx2, bool_or(abnormal) AS abnormal,
        min(record_date) FILTER (findings.rx2) < min(record_date) FILTER (findings.rx1)
            AS rx2_first,
        count(*) FILTER (glucose) AS glucose_tests, max(lab_value) FILTER (glucose) AS max_glucose
    FROM findings GROUP BY patient_id
),
phenotypes AS (
    SELECT *,
        CASE WHEN dx1 OR NOT dx2 THEN NULL
            WHEN NOT rx1 THEN 'A' WHEN NOT rx2 THEN 'B' WHEN rx2_first THEN 'C' END AS path,
        CASE WHEN path IS NOT NULL THEN 1
            WHEN glucose_tests > 0 AND NOT abnormal AND NOT related THEN 2 ELSE 3 END AS phenotype
    FROM histories
)"""

LOAD_CLINICAL_TABLES_SQL = f"WITH {RECORD_CTES} SELECT * FROM records"


def load_clinical_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the three clinic exports as typed records, with ``kind`` identifying the source."""
    return clinic.load_clinical_tables(*read_clinic_exports(spark, folder)).records()


def load_candidate_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Load the candidate feature terms from ``candidate_codes``."""
    return clinic.candidate_terms(read_table(spark, folder, "candidate_codes"))


def _load_evidence(
    spark: SparkSession,
    folder: str,
    criteria: Criteria,
    kinds: Sequence[str] = clinic.KINDS,
) -> DataFrame:
    records = load_clinical_tables(spark, folder).filter(F.col("kind").isin(*kinds))
    return phenotype.diabetes_evidence(records, criteria)


T2DM_CASES_SQL = f"""
WITH {PHENOTYPE_CTES} SELECT patient_id, path FROM phenotypes WHERE phenotype = 1
"""


def t2dm_cases(
    spark: SparkSession, folder: str, criteria: Criteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Return the type 2 diabetes cases and the rule path each one matched."""
    kinds = clinic.DIAGNOSIS, clinic.MEDICATION
    return phenotype.t2dm_cases(_load_evidence(spark, folder, criteria, kinds))


T2DM_CONTROLS_SQL = f"""
WITH {PHENOTYPE_CTES}
SELECT patient_id, glucose_tests, max_glucose FROM phenotypes WHERE phenotype = 2
"""


def t2dm_controls(
    spark: SparkSession, folder: str, criteria: Criteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Return the non-diabetic controls with their glucose test count and maximum result."""
    kinds = clinic.DIAGNOSIS, clinic.LAB
    return phenotype.t2dm_controls(_load_evidence(spark, folder, criteria, kinds))


T2DM_PHENOTYPE_SQL = (
    f"WITH {PHENOTYPE_CTES} SELECT patient_id, phenotype FROM phenotypes"
)


def t2dm_phenotype(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    criteria: Criteria = DEFAULT_CRITERIA,
) -> DataFrame:
    """Label each clinic patient as case, control or other, and write the labels as TSV."""
    labels = materialize(
        phenotype.phenotype_labels(load_clinical_tables(spark, folder), criteria)
    )
    write_delimited(
        labels, f"{output or create_scratch_dir(spark)}/phenotypes", sep="\t"
    )
    return labels


PHENOTYPE_RULE_FUNNEL_SQL = f"""
WITH {PHENOTYPE_CTES}
SELECT 'case' AS branch, unnest([1, 2, 3, 4, 5, 6]) AS stage, unnest([
    count(*),
    count(*) FILTER (NOT dx1),
    count(*) FILTER (NOT dx1 AND dx2),
    count(*) FILTER (NOT dx1 AND dx2 AND rx1),
    count(*) FILTER (NOT dx1 AND dx2 AND rx1 AND rx2),
    count(*) FILTER (path = 'C')
]) AS patients
FROM phenotypes
UNION ALL
SELECT 'control', unnest([1, 2, 3, 4]), unnest([
    count(*),
    count(*) FILTER (glucose_tests > 0),
    count(*) FILTER (glucose_tests > 0 AND NOT abnormal),
    count(*) FILTER (phenotype = 2)
])
FROM phenotypes
"""


def phenotype_rule_funnel(
    spark: SparkSession, folder: str, criteria: Criteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Count the patients remaining after each case and control criterion."""
    return phenotype.rule_funnel(_load_evidence(spark, folder, criteria))


def all_feature_tuples(spark: SparkSession, folder: str) -> DataFrame:
    """Compute diagnosis counts, medication counts and mean lab values per patient."""
    return clinical_features.feature_tuples(load_clinical_tables(spark, folder))


CLINICAL_FEATURE_TUPLES_SQL = f"WITH {RECORD_CTES} SELECT * FROM tuples"


def clinical_feature_tuples(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the full clinical feature table as TSV and return it."""
    feature_tuples = materialize(all_feature_tuples(spark, folder))
    write_delimited(
        feature_tuples,
        f"{output or create_scratch_dir(spark)}/feature_tuples",
        sep="\t",
    )
    return feature_tuples


CANDIDATE_FEATURE_TUPLES_SQL = f"""
WITH {RECORD_CTES} SELECT * FROM tuples SEMI JOIN candidates USING (kind, term)
"""


def candidate_feature_tuples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clinical feature table filtered to the candidate terms."""
    records = load_clinical_tables(spark, folder)
    return clinical_features.feature_tuples(
        records, load_candidate_terms(spark, folder)
    )


CLINICAL_FEATURE_VECTORS_SQL = f"""
WITH {RECORD_CTES},
numbered AS (SELECT *, (dense_rank() OVER (ORDER BY term, kind) - 1)::INT AS idx FROM tuples)
SELECT patient_id, (SELECT max(idx) + 1 FROM numbered) AS width,
    list(idx ORDER BY idx) AS indices, list(feature_value ORDER BY idx) AS feature_values
FROM numbered GROUP BY patient_id
"""


def clinical_feature_vectors(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build one sparse vector per clinic patient and write the feature index as Parquet."""
    vectors, feature_index = clinical_features.feature_vectors(
        all_feature_tuples(spark, folder)
    )
    feature_index.write.parquet(
        f"{output or create_scratch_dir(spark)}/feature_index", mode="overwrite"
    )
    num_features = F.lit(feature_index.count()).alias("width")
    return vectors.select(
        "patient_id", num_features, *sparse.as_lists(F.col("features"))
    )


PHENOTYPE_FEATURE_PROFILE_SQL = f"""
WITH {PHENOTYPE_CTES},
sized AS (SELECT *, count(*) OVER (PARTITION BY phenotype) AS size FROM phenotypes)
SELECT phenotype, kind, term, count(*) AS patients, count(*) / max(size) AS prevalence,
    avg(feature_value) AS mean_value
FROM tuples JOIN sized USING (patient_id) GROUP BY phenotype, kind, term
"""


def phenotype_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's prevalence and mean by phenotype, for feature selection."""
    labels = phenotype.phenotype_labels(load_clinical_tables(spark, folder))
    return clinical_features.phenotype_profile(
        all_feature_tuples(spark, folder), labels
    )


STANDARDIZE_FEATURES_SQL = f"""
WITH {RECORD_CTES},
listed AS (SELECT * FROM tuples SEMI JOIN candidates USING (kind, term)),
grid AS (
    SELECT kind, term, unnest((SELECT list(DISTINCT patient_id) FROM listed)) AS patient_id
    FROM (SELECT DISTINCT kind, term FROM listed)
),
matrix AS (
    SELECT patient_id, kind, term, coalesce(feature_value, 0) AS x
    FROM grid LEFT JOIN listed USING (patient_id, kind, term)
)
SELECT patient_id, kind, term,
    coalesce((x - avg(x) OVER feature) / nullif(stddev_samp(x) OVER feature, 0), 0) AS z_score
FROM matrix WINDOW feature AS (PARTITION BY kind, term)
"""


def standardize_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Z-score the candidate features and save their means and standard deviations for reuse."""
    path = f"{output or create_scratch_dir(spark)}/feature_moments"
    feature_tuples = materialize(candidate_feature_tuples(spark, folder))
    save_moments(clinical_features.feature_moments(feature_tuples), path)
    return clinical_features.standardize(feature_tuples, load_moments(spark, path))
