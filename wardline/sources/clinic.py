"""Parsers for string-typed clinic exports and manually maintained candidate term lists."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.parsing import normalize_term, parse_lab_value, parse_utc_date

DIAGNOSIS, LAB, MEDICATION = KINDS = ("diagnosis", "lab", "medication")


@dataclass(frozen=True)
class ExportColumns:
    """Source column names for one export."""

    date: str
    term: str
    value: str | None = None
    patient: str = "patient_id"


STANDARD_COLUMNS = {
    DIAGNOSIS: ExportColumns("encounter_date", "code"),
    LAB: ExportColumns("date_resulted", "test_name", "result_value"),
    MEDICATION: ExportColumns("order_date", "medicine"),
}


class ClinicalTables(NamedTuple):
    """Typed records: ``kind, patient_id, record_date, term, lab_value``. Only labs have a value."""

    diagnoses: DataFrame
    labs: DataFrame
    medications: DataFrame

    def records(self) -> DataFrame:
        """Return the union of the three tables."""
        return reduce(DataFrame.unionByName, self)


def parse_export(export: DataFrame, kind: str, columns: ExportColumns) -> DataFrame:
    """Parse one export into the common record schema, dropping invalid rows."""
    lab_value = (
        parse_lab_value(F.col(columns.value))
        if kind == LAB
        else F.lit(None).cast("double")
    )
    is_valid = F.col(columns.patient).isNotNull() & (F.trim(columns.term) != "")
    if kind == LAB:
        is_valid &= lab_value.isNotNull()
    return export.filter(is_valid).select(
        F.lit(kind).alias("kind"),
        F.col(columns.patient).alias("patient_id"),
        parse_utc_date(F.col(columns.date)).alias("record_date"),
        normalize_term(F.col(columns.term)).alias("term"),
        lab_value.alias("lab_value"),
    )


def load_clinical_tables(
    diagnoses: DataFrame,
    labs: DataFrame,
    medications: DataFrame,
    columns: Mapping[str, ExportColumns] | None = None,
) -> ClinicalTables:
    """Parse the three exports, static or streaming. ``columns`` overrides column names by kind.

    Rows missing a patient ID or term are dropped, as are labs without a numeric result. Rows with
    an unparseable date are kept with a null date.
    """
    columns_by_kind = STANDARD_COLUMNS | dict(columns or {})
    exports = zip(KINDS, (diagnoses, labs, medications))
    return ClinicalTables(
        *[parse_export(export, kind, columns_by_kind[kind]) for kind, export in exports]
    )


def candidate_terms(codes: DataFrame) -> DataFrame:
    """Normalise raw ``kind, code`` rows into distinct, non-empty ``kind, term`` rows."""
    terms = codes.select("kind", normalize_term(F.col("code")).alias("term"))
    return terms.filter(F.col("term") != "").distinct()


def read_code_sets(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read candidate terms from one text file per kind, with one term per line."""
    code_sets = [
        spark.read.text(path).select(
            F.lit(kind).alias("kind"), F.col("value").alias("code")
        )
        for kind, path in paths.items()
    ]
    return candidate_terms(reduce(DataFrame.unionByName, code_sets))
