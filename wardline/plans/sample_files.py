"""Build sparse sample files from raw events, writing intermediate stages for inspection."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import cohorts, features, sampling, windows
from wardline.operators.ordering import materialize_sorted, with_row_numbers
from wardline.sources import svmlight
from wardline.sources.delimited import (
    DatasetFolder,
    read_hospital_files,
    write_delimited,
)
from wardline.sources.model_store import save_vocabulary
from wardline.sources.svmlight import format_sample_line, write_svmlight
from wardline.workspace import (
    run_concurrently,
    materialize,
    materialize_steps,
    scratch_scope,
)


def _number_by_patient(samples: DataFrame) -> DataFrame:
    return with_row_numbers(samples, ["patient_id"], "line_no")


def split_writers(
    samples: DataFrame,
    output: str,
    width: int,
    layout: Sequence[str] = svmlight.LABELLED_LAYOUT,
) -> list[Callable[[], None]]:
    """Return callables that write samples to ``training`` and ``testing`` based on ``split``."""
    write = partial(write_svmlight, layout=layout, width=width)
    return [
        partial(write, samples.filter(F.col("split") == split), f"{output}/{split}")
        for split in ("training", "testing")
    ]


def write_labelled_samples(
    events: DataFrame,
    mortality: DataFrame,
    output: str,
    feature_map: DataFrame | None = None,
) -> None:
    """Write ``samples_with_ids``, sorted by patient, and ``fitted_vocabulary``.

    Intermediate stages are not written. Feature indices come from ``feature_map`` if provided,
    otherwise from the event codes in the data.
    """
    with scratch_scope(events.sparkSession):
        counts = features.windowed_counts(events, mortality)
        samples, vocabulary = features.build_samples(counts, feature_map)
        ordered = materialize(samples).orderBy("patient_id")
        width = vocabulary.count() if feature_map is None else None
        write_svmlight(
            ordered, f"{output}/samples_with_ids", svmlight.PATIENT_LABEL_LAYOUT, width
        )
        save_vocabulary(vocabulary, f"{output}/fitted_vocabulary")


def _stage_writers(
    stages: Mapping[str, DataFrame], output: str, compression: str | None
) -> list[Callable[[], None]]:
    write = partial(write_delimited, compression=compression)
    return [partial(write, df, f"{output}/{name}") for name, df in stages.items()]


def _write_event_stages(
    raw: DataFrame,
    mortality: DataFrame,
    output: str,
    prediction_days: int,
    observation_days: int,
    compression: str | None,
) -> DataFrame:
    """Write the three anchored event stages using a single sort, and return the windowed counts."""

    def build_anchored_events() -> DataFrame:
        events = materialize(cohorts.conform_events(raw))
        return windows.anchor_events(events, mortality, prediction_days)

    sort_cols = ["patient_id", "event_id", "time_difference"]
    anchored = materialize_sorted(
        materialize_steps(raw.sparkSession, build_anchored_events), sort_cols
    )
    windowed = windows.drop_missing(
        windows.observation_window(anchored, observation_days)
    )
    stages = {
        "alive_events": cohorts.alive_events(anchored),
        "dead_events": cohorts.dead_events(anchored),
        "windowed_events": windowed,
    }
    run_concurrently(raw.sparkSession, _stage_writers(stages, output, compression))
    return features.count_features(windowed)


def _write_sample_stages(
    counts: DataFrame,
    output: str,
    test_share: float,
    seed: int,
    compression: str | None,
) -> DataFrame:
    """Write the counts and all downstream outputs, and return each patient's line and split."""
    code_keys = ["patient_id", "event_id"]
    index_keys = ["patient_id", "idx"]
    vocabulary = features.build_vocabulary(counts)
    width = vocabulary.count()
    # Feature indices are assigned in event code order, so one sort covers all three outputs.
    encoded = materialize_sorted(
        features.encode_features(counts, vocabulary), index_keys
    )
    samples = materialize_sorted(features.collect_sparse(encoded), ["patient_id"])
    samples = sampling.train_test_split(samples, "patient_id", test_share, seed)

    stages = {
        "counts": encoded.select(*code_keys, "event_count"),
        "indexed_counts": encoded.select(*index_keys, "event_count"),
        "scaled_values": encoded.select(*index_keys, "feature_value"),
    }
    feature_indices = vocabulary.select("idx", "event_id")
    writers = _stage_writers(stages, output, compression)
    writers += [
        partial(write_delimited, feature_indices, f"{output}/vocabulary", sep=" "),
        partial(save_vocabulary, vocabulary, f"{output}/fitted_vocabulary"),
        partial(write_svmlight, samples, f"{output}/samples", width=width),
        *split_writers(samples, output, width),
    ]
    run_concurrently(counts.sparkSession, writers)
    return samples.select(
        "patient_id", "label", format_sample_line("label").alias("line"), "split"
    )


def build_training_sets(
    spark: SparkSession,
    events_path: str,
    mortality_path: str,
    output: str,
    prediction_days: int = windows.PREDICTION_DAYS,
    observation_days: int = windows.OBSERVATION_DAYS,
    test_share: float = sampling.TEST_SHARE,
    seed: int = sampling.SAMPLING_SEED,
    multiline: bool = False,
    stage_compression: str | None = None,
) -> DataFrame:
    """Build labelled samples with a fitted vocabulary and split them into training and test sets.

    Reads headerless CSV. Writes ``samples``, ``training``, ``testing`` and ``vocabulary``, plus a
    sorted CSV folder for each intermediate stage. Returns ``patient_id, label, line, split``.

    The six intermediate stages are several times larger than the samples. Set ``stage_compression``
    (e.g. gzip) to compress them; the samples and vocabulary remain plain text.
    """
    raw, mortality = read_hospital_files(spark, events_path, mortality_path, multiline)
    window_days = prediction_days, observation_days
    write_events = partial(
        _write_event_stages, raw, mortality, output, *window_days, stage_compression
    )
    counts = materialize_steps(spark, write_events)
    return materialize_steps(
        spark,
        partial(
            _write_sample_stages, counts, output, test_share, seed, stage_compression
        ),
    )


def build_mapped_samples(
    spark: SparkSession,
    dataset: str,
    output: str,
    prediction_days: int = windows.PREDICTION_DAYS,
    observation_days: int = windows.OBSERVATION_DAYS,
    fail_on_unmapped: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Build labelled samples using the indices from a supplied feature map.

    ``dataset`` contains ``events.csv``, ``mortality_events.csv`` and ``event_feature_map.csv``.
    Writes ``samples`` and ``samples_with_ids`` sorted by patient, and three intermediate stages as
    CSV with headers. Returns ``patient_id, line_no, label, line``.
    """
    source = DatasetFolder(spark, dataset, multiline)
    events = materialize(cohorts.conform_events(source.events()))
    patients = materialize(windows.timelines(events, source.mortality()))
    anchored = windows.anchor_to_timelines(events, patients, prediction_days)
    windowed = materialize(
        windows.observation_window(anchored, observation_days).select(
            "patient_id", "label", "event_id", "event_value"
        )
    )
    counts = materialize(features.count_features(windowed))
    vocabulary = features.mapped_vocabulary(
        counts, source.feature_map(), fail_on_unmapped
    )
    encoded = features.encode_features(counts, vocabulary).filter(F.isnotnull("idx"))
    samples = _number_by_patient(features.collect_sparse(encoded))

    stages = {
        "index_dates": patients.select(
            "patient_id", windows.index_date(prediction_days)
        ),
        "windowed_events": windowed.drop("label"),
        "scaled_features": encoded.select("patient_id", "idx", "feature_value"),
    }
    writers = [
        partial(write_delimited, df, f"{output}/{name}", header=True)
        for name, df in stages.items()
    ]
    writers += [
        partial(save_vocabulary, vocabulary, f"{output}/fitted_vocabulary"),
        partial(write_svmlight, samples, f"{output}/samples"),
        partial(
            write_svmlight,
            samples,
            f"{output}/samples_with_ids",
            svmlight.PATIENT_LABEL_LAYOUT,
        ),
    ]
    run_concurrently(spark, writers)
    line = format_sample_line(*svmlight.PATIENT_LABEL_LAYOUT).alias("line")
    return samples.select("patient_id", "line_no", "label", line)


def write_scoring_features(samples: DataFrame, output: str) -> DataFrame:
    """Write unlabelled samples, sorted by patient, in two layouts.

    Lines start with the patient id in the first layout, and with a dummy label of 1 in the second,
    for tools that require a label. Returns the materialized samples with ``line_no`` and the
    formatted ``line`` and ``dummy_line`` columns.
    """
    samples = _number_by_patient(samples)
    dummy_labelled = samples.withColumn("label", F.lit(1))
    writers = [
        partial(
            write_svmlight,
            samples,
            f"{output}/features_with_ids",
            svmlight.UNLABELLED_LAYOUT,
        ),
        partial(write_svmlight, dummy_labelled, f"{output}/features_with_dummy_label"),
    ]
    run_concurrently(samples.sparkSession, writers)
    line_cols = {
        "line": format_sample_line("patient_id"),
        "dummy_line": format_sample_line("label"),
    }
    return dummy_labelled.withColumns(line_cols).drop("label")
