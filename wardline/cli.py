"""Command-line interface: ``python -m wardline <job> ...``.

A job's required parameters become positional arguments, and those with defaults become options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from wardline.plans import (
    classification,
    cohort_reports,
    deliveries,
    linear_models,
    phenotyping,
    sample_files,
    studies,
)
from wardline.streaming import inboxes


def run_query(spark: SparkSession, name: str, folder: str, output: str) -> DataFrame:
    """Run a query from ``wardline.queries``, such as features.sparse_samples, on a warehouse folder.

    The rows are written to ``result`` in the output folder, alongside any side outputs.
    """
    module_name, _, function_name = f"wardline.queries.{name}".rpartition(".")
    query = getattr(import_module(module_name), function_name)
    kwargs = (
        {"output": output} if "output" in inspect.signature(query).parameters else {}
    )
    query(spark, folder, **kwargs).write.parquet(f"{output}/result", mode="overwrite")
    return spark.read.parquet(f"{output}/result")


JOBS = (
    cohort_reports.cohort_statistics_report,
    cohort_reports.registry_cohort_statistics,
    deliveries.ingest_event_files,
    deliveries.merge_mortality_notices,
    deliveries.refresh_count_features,
    sample_files.build_training_sets,
    sample_files.build_mapped_samples,
    linear_models.train_sgd_model,
    linear_models.train_bagged_ensemble,
    linear_models.train_minibatch_model,
    linear_models.evaluate_saved_model,
    linear_models.evaluate_saved_ensemble,
    linear_models.risk_calibration_report,
    classification.compare_classifiers,
    classification.cross_validation_report,
    classification.predict_new_patients,
    classification.score_new_patients,
    classification.score_with_training_maxima,
    classification.train_classifier,
    classification.score_with_saved_classifier,
    phenotyping.phenotype_clustering_report,
    phenotyping.fit_phenotype_clusters,
    phenotyping.assign_phenotype_clusters,
    studies.ensemble_mortality_study,
    studies.classifier_mortality_study,
    inboxes.stream_event_ingest,
    inboxes.stream_patient_summaries,
    inboxes.stream_top_codes,
    inboxes.stream_window_features,
    inboxes.stream_risk_scores,
    inboxes.stream_phenotype_labels,
    inboxes.stream_kmeans,
    inboxes.stream_logistic_training,
    run_query,
)


def _add_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        option = "--" + parameter.name.replace("_", "-")
        arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=arg_type)
        elif arg_type is bool:
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(
                option,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="wardline", description="Clinical event analytics jobs."
    )
    parser.add_argument(
        "--show", type=int, default=50, help="result rows to print; 0 for none"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        help_text = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=help_text.splitlines()[0],
            description=help_text,
        )
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job in the session configured by ``spark-submit`` and print the first result rows."""
    args = vars(build_parser().parse_args(argv))
    job, num_rows = args.pop("job"), args.pop("show")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("wardline").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"wardline {job.__name__}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    result = job(spark, **args)
    if num_rows:
        result.show(num_rows, truncate=80)
