"""Resumable end-to-end mortality studies, from raw events to evaluation on held-out data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import features, linear, sampling, sgd, validation
from wardline.plans.linear_models import read_roc_auc, write_roc_curve
from wardline.plans.resume import ResumableRun, input_fingerprint
from wardline.plans.sample_files import split_writers
from wardline.sources import model_store
from wardline.sources.delimited import DatasetFolder, read_hospital_files
from wardline.sources.svmlight import (
    PATIENT_LABEL_LAYOUT,
    SampleFiles,
    read_svmlight,
    write_svmlight,
)
from wardline.workspace import run_concurrently, materialize

_SCORES_SCHEMA = "patient_id bigint, label int, split string, probability double"


def ensemble_study(
    events: DataFrame,
    mortality: DataFrame,
    output: str,
    models: int = sampling.ENSEMBLE_SIZE,
    ratio: float = sampling.ENSEMBLE_RATIO,
    eta: float = sgd.DEFAULT_LEARNING_RATE,
    mu: float = sgd.DEFAULT_REG_PARAM,
    seed: int = sampling.SAMPLING_SEED,
) -> DataFrame:
    """Build and split samples, train a bagged ensemble and evaluate it on the test split.

    Each stage reads the previous stage's output files. Returns every patient's ``label, split,
    probability`` and the test ``auc``.
    """
    spark = events.sparkSession

    def get_feature_count() -> int:
        return model_store.load_vocabulary(spark, f"{output}/vocabulary").count()

    def read_split(split: str) -> DataFrame:
        samples = read_svmlight(
            spark, f"{output}/{split}", PATIENT_LABEL_LAYOUT, get_feature_count()
        )
        return samples.withColumn("split", F.lit(split))

    def write_samples() -> None:
        samples, vocabulary = features.build_samples(
            features.windowed_counts(events, mortality)
        )
        samples = materialize(
            sampling.train_test_split(samples, "patient_id", seed=seed)
        )
        write_vocabulary = partial(
            model_store.save_vocabulary, vocabulary, f"{output}/vocabulary"
        )
        writers = split_writers(
            samples, output, vocabulary.count(), PATIENT_LABEL_LAYOUT
        )
        run_concurrently(spark, [write_vocabulary, *writers])

    def train() -> None:
        train_df = read_split("training")
        ensemble = sgd.train_ensemble(
            train_df, "patient_id", models, ratio, eta, mu, get_feature_count(), seed
        )
        model_store.save_weights(ensemble, f"{output}/ensemble")

    def read_scores() -> DataFrame:
        return spark.read.schema(_SCORES_SCHEMA).parquet(f"{output}/scores")

    def evaluate() -> None:
        train_df, test_df = run_concurrently(
            spark, [partial(read_split, split) for split in ("training", "testing")]
        )
        ensemble = model_store.load_weights(spark, f"{output}/ensemble")
        scored = linear.score_ensemble(train_df.unionByName(test_df), ensemble)
        scored.write.parquet(f"{output}/scores", mode="overwrite")
        test_scores = read_scores().filter(F.col("split") == "testing")
        write_roc_curve(test_scores, F.col("probability"), output)

    run = ResumableRun(spark, output)
    fingerprint = input_fingerprint(events, mortality)
    folders = ["vocabulary", "training", "testing"]
    run.stage("samples", write_samples, folders, inputs=fingerprint, seed=seed)
    run.stage(
        "ensemble", train, ["ensemble"], models=models, ratio=ratio, eta=eta, mu=mu
    )
    run.stage("evaluation", evaluate, ["scores", "roc"])
    return read_scores().withColumn(
        "auc", F.lit(read_roc_auc(spark, output)).cast("double")
    )


def classifier_study(
    events: DataFrame,
    mortality: DataFrame,
    feature_map: DataFrame,
    validation_path: str,
    output: str,
    width: int | None = None,
) -> DataFrame:
    """Write a training file, fit three classifiers on it and evaluate them on a validation file."""
    spark = events.sparkSession

    def write_samples() -> None:
        counts = features.windowed_counts(events, mortality)
        samples, _ = features.build_samples(counts, feature_map)
        write_svmlight(samples.orderBy("patient_id"), f"{output}/training")

    fingerprint = input_fingerprint(events, mortality, feature_map)
    ResumableRun(spark, output).stage(
        "samples", write_samples, ["training"], inputs=fingerprint
    )

    train_files = SampleFiles.open(spark, f"{output}/training", width)
    validation_files = SampleFiles.open(spark, validation_path, width)
    readers = [
        train_files.read,
        partial(validation_files.read, min_width=train_files.width),
    ]
    train_df, validation_df = run_concurrently(spark, readers)
    sample_count, positive_count = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    report = validation.compare_classifiers(
        train_df, {"validate": validation_df}, train_files.width
    )
    return report.select(
        "classifier",
        F.lit(sample_count).cast("bigint").alias("train_samples"),
        F.lit(positive_count).cast("bigint").alias("train_positives"),
        *report.drop("classifier", "sample_set").columns,
    )


def ensemble_mortality_study(
    spark: SparkSession,
    events_path: str,
    mortality_path: str,
    output: str,
    models: int = sampling.ENSEMBLE_SIZE,
    ratio: float = sampling.ENSEMBLE_RATIO,
    eta: float = sgd.DEFAULT_LEARNING_RATE,
    mu: float = sgd.DEFAULT_REG_PARAM,
    seed: int = sampling.SAMPLING_SEED,
    multiline: bool = False,
) -> DataFrame:
    """Run the resumable ensemble study end to end on headerless event and mortality CSV files."""
    events, mortality = read_hospital_files(
        spark, events_path, mortality_path, multiline
    )
    return ensemble_study(events, mortality, output, models, ratio, eta, mu, seed)


def classifier_mortality_study(
    spark: SparkSession,
    dataset: str,
    validation_path: str,
    output: str,
    feature_count: int | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Run the resumable classifier study end to end on a dataset folder."""
    source = DatasetFolder(spark, dataset, multiline)
    tables = source.events(), source.mortality(), source.feature_map()
    return classifier_study(*tables, validation_path, output, feature_count)
