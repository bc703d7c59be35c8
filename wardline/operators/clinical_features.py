"""Feature engineering for clinic patients.

Features are keyed by ``kind`` and ``term``, so a lab test and a drug with the same name are distinct.
*Tuples* are the sparse feature matrix in long format: ``patient_id, kind, term, feature_value``.
"""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import sparse
from wardline.operators.features import collect_sparse
from wardline.operators.joins import broadcast_if_small, join_codes
from wardline.operators.ordering import with_row_numbers
from wardline.sources.clinic import LAB
from wardline.workspace import materialize

FEATURE_KEY = ["kind", "term"]

# Means of equal readings can differ by rounding; treat a stddev below this fraction of the mean as 0.
_STDDEV_TOLERANCE = 1e-12


def filter_terms(df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Filter records or tuples to those whose kind and term appear in ``candidates``."""
    return df.join(
        broadcast_if_small(candidates.select(*FEATURE_KEY)), FEATURE_KEY, "left_semi"
    ).select(*df.columns)


def feature_tuples(
    records: DataFrame, candidates: DataFrame | None = None
) -> DataFrame:
    """Count diagnoses and medications and average lab values, optionally for candidates only."""
    if candidates is not None:
        records = filter_terms(records, candidates)
    value = F.when(F.col("kind") == LAB, F.avg("lab_value")).otherwise(F.count("*"))
    return records.groupBy("patient_id", *FEATURE_KEY).agg(value.alias("feature_value"))


def with_enrolment(
    tuples: DataFrame, records: DataFrame, enrolled_from: str
) -> DataFrame:
    """Add ``is_new``, true if the patient has no record dated before ``enrolled_from``."""
    before_cutoff = F.col("record_date") < F.lit(enrolled_from).cast("date")
    enrolment = records.groupBy("patient_id").agg(
        (F.count_if(before_cutoff) == 0).alias("is_new")
    )
    return tuples.join(enrolment, "patient_id")


def candidate_coverage(records: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count the ``records`` and ``patients`` matching each candidate term, or 0 if unmatched."""
    match_counts = (
        filter_terms(records, candidates)
        .groupBy(*FEATURE_KEY)
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("patient_id").alias("patients"),
        )
    )
    return candidates.join(match_counts, FEATURE_KEY, "left").fillna(
        0, ["records", "patients"]
    )


def phenotype_profile(tuples: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the patient count, prevalence and mean value of each feature per phenotype."""
    labels = materialize(labels)
    phenotype_sizes = labels.groupBy("phenotype").agg(F.count("*").alias("size"))
    return (
        tuples.join(labels, "patient_id")
        .groupBy("phenotype", *FEATURE_KEY)
        .agg(F.count("*").alias("patients"), F.avg("feature_value").alias("mean_value"))
        .join(phenotype_sizes, "phenotype")
        .withColumn("prevalence", F.col("patients") / F.col("size"))
        .select("phenotype", *FEATURE_KEY, "patients", "prevalence", "mean_value")
    )


def assign_feature_indices(features: DataFrame) -> DataFrame:
    """Add a 0-based ``idx`` to distinct features, sorted by term then kind in code point order."""
    indexed = with_row_numbers(features, ["term", "kind"], "idx", start=0)
    return indexed.withColumn("idx", F.col("idx").cast("int"))


def index_tuples(tuples: DataFrame, index: DataFrame) -> DataFrame:
    """Return ``patient_id, features``, keeping only features with an ``idx`` in ``index``."""
    return collect_sparse(
        join_codes(tuples, index.select(*FEATURE_KEY, "idx"), FEATURE_KEY)
    )


def feature_vectors(tuples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one sparse vector per patient and the shared ``kind, term, idx`` feature index."""
    tuples = materialize(tuples)
    index = assign_feature_indices(tuples.select(*FEATURE_KEY).distinct())
    return index_tuples(tuples, index), index


def count_patients(tuples: DataFrame) -> int:
    """Count the distinct patients with at least one feature."""
    return tuples.select("patient_id").distinct().count()


def feature_moments(tuples: DataFrame, num_patients: int | None = None) -> DataFrame:
    """Compute each feature's ``mean`` and sample standard ``deviation`` over all patients.

    Missing entries count as 0; they are pooled as a second group rather than materialized.
    """
    num_patients = num_patients or count_patients(tuples)
    present_count = F.count("*").cast("double")
    present_mean = F.avg("feature_value")
    sum_squared_deviations = present_count * (
        F.var_pop("feature_value")
        + present_mean**2 * (num_patients - present_count) / num_patients
    )
    mean = present_mean * present_count / num_patients
    raw_stddev = F.sqrt(sum_squared_deviations / max(num_patients - 1, 1))
    stddev = F.when(raw_stddev > _STDDEV_TOLERANCE * F.abs(mean), raw_stddev).otherwise(
        0.0
    )
    return tuples.groupBy(*FEATURE_KEY).agg(
        mean.alias("mean"), stddev.alias("deviation")
    )


def standardize(tuples: DataFrame, moments: DataFrame) -> DataFrame:
    """Compute each patient's ``z_score`` for every feature in ``moments``; 0 if it is constant."""
    scaler = assign_feature_indices(moments)
    num_features = scaler.count()
    indexed = join_codes(
        tuples, scaler.select(*FEATURE_KEY, "idx"), FEATURE_KEY, "left"
    )
    dense = vector_to_array(sparse.to_vector(F.col("features"), num_features))
    z_score = F.zeroifnull(F.try_divide(F.col("value") - F.col("mean"), "deviation"))
    return (
        collect_sparse(indexed, keep_empty=True)
        .select("patient_id", F.posexplode(dense).alias("idx", "value"))
        .join(broadcast_if_small(scaler), "idx")
        .select("patient_id", *FEATURE_KEY, z_score.alias("z_score"))
    )
