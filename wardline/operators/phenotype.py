"""Rule-based labels for type 2 diabetes: case, control or other.

Each patient's records are first aggregated into a few flags and dates (the *evidence*), which are
the only input to the rules. The aggregation is order-independent, so it works for both batch and
streaming queries.

The default rules simplify the published eMERGE algorithm (Kho et al., JAMIA 19(2), 2012). They
have not been validated clinically.
"""

from collections.abc import Collection
from dataclasses import dataclass
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.sources.clinic import DIAGNOSIS, LAB, MEDICATION

CASE, CONTROL, OTHER = 1, 2, 3
CLASS_NAMES = {CASE: "cases", CONTROL: "controls", OTHER: "others"}

# ICD-9 codes for diabetes. The fifth digit identifies the type.
TYPE1_DIAGNOSES = tuple(
    f"250.{fourth}{fifth}" for fourth in range(10) for fifth in "13"
)
TYPE2_DIAGNOSES = (
    "250.00",
    "250.02",
    *(f"250.{fourth}{fifth}" for fourth in range(2, 10) for fifth in ("", "2")),
)

# Insulin and type 2 drug names as they appear in medication orders, including common misspellings.
TYPE1_DRUGS = (
    "insulin aspart",
    "insulin detemir",
    "insulin glargine",
    "insulin lente",
    "insulin nph",
    "insulin reg",
    "insulin,ultralente",
    "lantus",
)
TYPE2_DRUGS = (
    "acarbose",
    "acetohexamide",
    "actos",
    "amaryl",
    "avandia",
    "chlorpropamide",
    "diabanase",
    "diabeta",
    "diabetamide",
    "diabinase",
    "diabinese",
    "exenatide",
    "glimepiride",
    "glipizide",
    "glucatrol",
    "glucotrol",
    "glucotrol xl",
    "glyburide",
    "glynase",
    "metformin",
    "micronase",
    "miglitol",
    "nateglinide",
    "pioglitazone",
    "prandin",
    "repaglinide",
    "rosiglitazone",
    "sitagliptin",
    "tolazamide",
    "tolbutamide",
    "troglitazone",
)

# ICD-9 exclusion codes for controls: abnormal glucose, metabolic syndrome, family history and
# screening. The prefixes match any diabetes, including diabetes in pregnancy.
RELATED_DIAGNOSES = (
    "277.7",
    "790.2",
    "790.21",
    "790.22",
    "790.29",
    "791.5",
    "v18.0",
    "v77.1",
)
RELATED_PREFIXES = ("250.", "648.0", "648.8")


@dataclass(frozen=True)
class Criteria:
    """Code sets and thresholds for the rules. Term matching ignores case and surrounding spaces."""

    type1_diagnoses: Collection[str] = TYPE1_DIAGNOSES
    type2_diagnoses: Collection[str] = TYPE2_DIAGNOSES
    type1_drugs: Collection[str] = TYPE1_DRUGS
    type2_drugs: Collection[str] = TYPE2_DRUGS
    related_diagnoses: Collection[str] = RELATED_DIAGNOSES
    related_prefixes: Collection[str] = RELATED_PREFIXES
    glucose_word: str = "glucose"
    highest_normal_glucose: float = 110.0
    hba1c_tests: Collection[str] = ("hba1c", "hemoglobin a1c")
    lowest_abnormal_hba1c: float = 6.0


DEFAULT_CRITERIA = Criteria()


def _normalize_terms(terms: Collection[str]) -> list[str]:
    return sorted(term.strip(" ").lower() for term in terms)


def diabetes_evidence(
    records: DataFrame, criteria: Criteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Aggregate the unioned clinical records into one row of flags and dates per patient."""
    term, value = F.col("term"), F.col("lab_value")

    def matches_terms(kind: str, terms: Collection[str]) -> Column:
        return (F.col("kind") == kind) & term.isin(_normalize_terms(terms))

    is_type1_drug = matches_terms(MEDICATION, criteria.type1_drugs)
    is_type2_drug = matches_terms(MEDICATION, criteria.type2_drugs)
    is_glucose_test = (F.col("kind") == LAB) & term.contains(
        criteria.glucose_word.lower()
    )
    is_abnormal_lab = (is_glucose_test & (value > criteria.highest_normal_glucose)) | (
        matches_terms(LAB, criteria.hba1c_tests)
        & (value >= criteria.lowest_abnormal_hba1c)
    )
    is_related_diagnosis = matches_terms(DIAGNOSIS, criteria.related_diagnoses)
    for prefix in _normalize_terms(criteria.related_prefixes):
        is_related_diagnosis |= (F.col("kind") == DIAGNOSIS) & term.startswith(prefix)

    agg_specs = {
        "type1_diagnosis": (
            F.bool_or,
            matches_terms(DIAGNOSIS, criteria.type1_diagnoses),
        ),
        "type2_diagnosis": (
            F.bool_or,
            matches_terms(DIAGNOSIS, criteria.type2_diagnoses),
        ),
        "related_diagnosis": (F.bool_or, is_related_diagnosis),
        "type1_drug": (F.bool_or, is_type1_drug),
        "type2_drug": (F.bool_or, is_type2_drug),
        "first_type1_drug": (F.min, F.when(is_type1_drug, F.col("record_date"))),
        "first_type2_drug": (F.min, F.when(is_type2_drug, F.col("record_date"))),
        "glucose_tests": (F.count_if, is_glucose_test),
        "max_glucose": (F.max, F.when(is_glucose_test, value)),
        "abnormal_lab": (F.bool_or, is_abnormal_lab),
    }
    # The projection is pushed down through the union, so only medication order dates are parsed.
    return (
        records.select(
            "patient_id", *[expr.alias(name) for name, (_, expr) in agg_specs.items()]
        )
        .groupBy("patient_id")
        .agg(*[agg_fn(name).alias(name) for name, (agg_fn, _) in agg_specs.items()])
    )


def _is_type2_drug_first() -> Column:
    return F.col("first_type2_drug") < F.col("first_type1_drug")


def _control_stages() -> list[Column]:
    return [
        F.col("glucose_tests") > 0,
        ~F.col("abnormal_lab"),
        ~F.col("related_diagnosis"),
    ]


def is_control() -> Column:
    """Return whether a patient has a glucose test, no abnormal labs and no related diagnosis."""
    has_glucose_test, no_abnormal_lab, no_related_diagnosis = _control_stages()
    return has_glucose_test & no_abnormal_lab & no_related_diagnosis


def case_path() -> Column:
    """Return the rule path that qualifies a patient as a case, or null for non-cases.

    Every path requires a type 2 diagnosis and no type 1 diagnosis:

    - ``A``: no type 1 drug.
    - ``B``: a type 1 drug but no type 2 drug.
    - ``C``: a type 2 drug ordered before the first type 1 drug.
    """
    medication_path = (
        F.when(~F.col("type1_drug"), "A")
        .when(~F.col("type2_drug"), "B")
        .when(_is_type2_drug_first(), "C")
    )
    return F.when(F.col("type2_diagnosis") & ~F.col("type1_diagnosis"), medication_path)


def t2dm_cases(evidence: DataFrame) -> DataFrame:
    """Return ``patient_id, path`` for each case."""
    return evidence.select("patient_id", case_path().alias("path")).filter(
        F.isnotnull("path")
    )


def t2dm_controls(evidence: DataFrame) -> DataFrame:
    """Return ``patient_id, glucose_tests, max_glucose`` for each control."""
    return evidence.filter(is_control()).select(
        "patient_id", "glucose_tests", "max_glucose"
    )


def t2dm_phenotype(evidence: DataFrame) -> DataFrame:
    """Return ``patient_id, phenotype, path`` per patient (1 = case, 2 = control, 3 = other)."""
    phenotype = (
        F.when(case_path().isNotNull(), CASE)
        .when(is_control(), CONTROL)
        .otherwise(OTHER)
    )
    return evidence.select(
        "patient_id", phenotype.alias("phenotype"), case_path().alias("path")
    )


def phenotype_labels(
    records: DataFrame, criteria: Criteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Compute ``patient_id, phenotype`` directly from the unioned clinical records."""
    return t2dm_phenotype(diabetes_evidence(records, criteria)).drop("path")


def rule_funnel(evidence: DataFrame) -> DataFrame:
    """Count the patients remaining after each stage of the case and control branches.

    Stage 1 includes all patients.
    """
    branches = {
        "case": [
            ~F.col("type1_diagnosis"),
            F.col("type2_diagnosis"),
            F.col("type1_drug"),
            F.col("type2_drug"),
            _is_type2_drug_first(),
        ],
        "control": _control_stages(),
    }
    stages = [
        F.struct(
            F.lit(branch).alias("branch"),
            F.lit(stage).alias("stage"),
            F.count_if(predicate).alias("patients"),
        )
        for branch, conditions in branches.items()
        for stage, predicate in enumerate(
            accumulate(conditions, and_, initial=F.lit(True)), start=1
        )
    ]
    return evidence.agg(F.array(*stages).alias("stages")).select(F.inline("stages"))


def class_counts() -> list[Column]:
    """Return aggregate expressions that count ``cases, controls, others`` by ``phenotype``."""
    return [
        F.count_if(F.col("phenotype") == label).alias(name)
        for label, name in CLASS_NAMES.items()
    ]
