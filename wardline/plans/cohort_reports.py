"""Reports that compare deceased and living patients."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import cohorts, statistics
from wardline.sources.delimited import (
    DatasetFolder,
    read_hospital_files,
    write_delimited,
)
from wardline.workspace import run_concurrently, materialize, materialize_all

MEASURE_REPORTS = {
    "event_count": ["avg", "min", "max"],
    "encounter_count": ["avg", "min", "max"],
    "record_length": ["avg", "median", "min", "max"],
}
CODE_REPORTS = {"DIAG": "common_diag", "LAB": "common_lab", "DRUG": "common_med"}


def cohort_statistics_report(
    spark: SparkSession,
    events_path: str,
    mortality_path: str,
    output: str,
    multiline: bool = False,
) -> DataFrame:
    """Compare the cohorts' activity, record lengths and most common codes.

    Reads headerless CSV and writes twelve directories named ``<report>_<cohort>``. Creates or
    replaces the temp views ``hospital_events``, ``hospital_mortality``, ``alive_events`` and
    ``dead_events`` for follow-up SQL. Returns all statistics as ``cohort, report, item, amount``.
    """
    events, mortality = read_hospital_files(
        spark, events_path, mortality_path, multiline
    )
    events.createOrReplaceTempView("hospital_events")
    mortality.createOrReplaceTempView("hospital_mortality")

    events = materialize(events.select("patient_id", "event_id", "event_date"))
    labelled_events = cohorts.attach_outcome(events, mortality)
    cohorts.alive_events(labelled_events).drop("label").createOrReplaceTempView(
        "alive_events"
    )
    cohorts.dead_events(labelled_events).drop("label").createOrReplaceTempView(
        "dead_events"
    )

    measures = statistics.cohort_statistics(events, mortality)
    codes = statistics.top_codes(statistics.code_counts(labelled_events))
    measures, codes = materialize_all(
        measures.withColumnRenamed("measure", "report"),
        codes.withColumnRenamed("family", "report").replace(
            CODE_REPORTS, subset=["report"]
        ),
    )

    def write_report(report: str, cohort: str) -> None:
        condition = (F.col("report") == report) & (F.col("cohort") == cohort)
        if report in MEASURE_REPORTS:
            rows = measures.filter(condition).select(*MEASURE_REPORTS[report])
        else:
            ranked = (
                codes.filter(condition).orderBy("place").limit(statistics.TOP_CODES)
            )
            rows = ranked.select("event_id", "events")
        write_delimited(rows, f"{output}/{report}_{cohort}")

    reports = [*MEASURE_REPORTS, *CODE_REPORTS.values()]
    run_concurrently(
        spark,
        [
            partial(write_report, r, cohort)
            for r in reports
            for cohort in cohorts.COHORTS
        ],
    )

    stats = measures.unpivot(["cohort", "report"], None, "item", "amount").dropna(
        subset="amount"
    )
    return stats.union(codes.select("cohort", "report", "event_id", "events"))


def registry_cohort_statistics(
    spark: SparkSession, dataset: str, multiline: bool = False
) -> DataFrame:
    """Report activity per cohort, averaging the dead cohort over the full death registry.

    ``dataset`` is a directory containing ``events.csv`` and ``mortality_events.csv``.
    """
    source = DatasetFolder(spark, dataset, multiline)
    return statistics.registry_statistics(source.events(), source.mortality())
