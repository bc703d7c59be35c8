"""Train/test splits, subsampling and cross-validation folds.

Every random choice is a function of a sample's unique ``key`` and the seed, so it does not depend
on how the rows are ordered or partitioned.
"""

from fractions import Fraction
from itertools import accumulate
from math import ceil, isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.numeric import array_literal, deterministic_uniform
from wardline.operators.ordering import with_row_numbers

SAMPLING_SEED = 6505
SHUFFLE_SEED = 545510477
TEST_SHARE = 0.2
ENSEMBLE_SIZE = 5
ENSEMBLE_RATIO = 0.4
FOLDS = 5
TRIALS = 5


def train_test_split(
    samples: DataFrame,
    key: str,
    test_share: float = TEST_SHARE,
    seed: int = SAMPLING_SEED,
) -> DataFrame:
    """Add ``split``: ``testing`` with probability ``test_share``, otherwise ``training``."""
    is_test = deterministic_uniform(F.col(key), seed) < test_share
    return samples.withColumn("split", F.when(is_test, "testing").otherwise("training"))


def sample_model_ids(key: str, num_models: int, ratio: float, seed: int) -> Column:
    """Return the 1-based model IDs assigned to a sample, each chosen with probability ``ratio``."""
    if num_models < 1:
        raise ValueError("An ensemble needs at least one model")
    return F.filter(
        F.sequence(F.lit(1), F.lit(num_models)),
        lambda model_id: deterministic_uniform(F.col(key), seed, model_id) < ratio,
    )


def ensemble_sample(
    samples: DataFrame,
    key: str,
    num_models: int = ENSEMBLE_SIZE,
    ratio: float = ENSEMBLE_RATIO,
    seed: int = SAMPLING_SEED,
) -> DataFrame:
    """Sample rows with probability ``ratio`` for each 1-based ``model_id``, without replacement."""
    return samples.select(
        F.explode(sample_model_ids(key, num_models, ratio, seed)).alias("model_id"), "*"
    )


def kfold_assign(samples: DataFrame, key: str, folds: int = FOLDS) -> DataFrame:
    """Add ``row_no`` and ``fold``. Folds are contiguous in key order, with larger folds first."""
    numbered_df = with_row_numbers(samples, [key])
    fold_size, remainder = divmod(numbered_df.count(), folds)
    fold = F.lit(1)
    for last_row in accumulate(fold_size + (i < remainder) for i in range(folds - 1)):
        fold += (F.col("row_no") > last_row).cast("int")
    return numbered_df.withColumn("fold", fold)


def kfold_tests(samples: DataFrame, key: str, folds: int = FOLDS) -> list[Column]:
    """Return a test-set predicate for each fold. Only the key column is sorted."""
    folds_df = kfold_assign(samples.select(key), key, folds)
    bounds = folds_df.groupBy("fold").agg(F.min(key), F.max(key)).collect()
    predicates = {
        fold: F.col(key).between(min_key, max_key) for fold, min_key, max_key in bounds
    }
    return [predicates.get(fold, F.lit(False)) for fold in range(1, folds + 1)]


def shuffle_tests(
    samples: DataFrame,
    key: str,
    trials: int = TRIALS,
    test_share: float = TEST_SHARE,
    seed: int = SHUFFLE_SEED,
) -> list[Column]:
    """Return a predicate per trial that selects exactly ``ceil(test_share * n)`` random samples.

    The samples with the smallest random draws are selected. A histogram of the draws locates the
    bucket containing the cutoff, and only that bucket is sorted. The histogram and the bucket each
    have about ``sqrt(n)`` rows.
    """
    if not 0 <= test_share <= 1:
        raise ValueError("test_share must lie between 0 and 1")
    num_samples = samples.count()
    test_size = ceil(Fraction(str(test_share)) * num_samples)
    if test_size == 0:
        return [F.lit(False)] * trials

    draws_df = (
        samples.select(
            key, F.explode(F.sequence(F.lit(1), F.lit(trials))).alias("trial")
        )
        .withColumn("draw", deterministic_uniform(F.col(key), seed, F.col("trial")))
        .withColumn("bucket", F.floor(F.col("draw") * isqrt(num_samples)))
    )
    trial_window = Window.partitionBy("trial")
    boundaries_df = (
        draws_df.groupBy("trial", "bucket")
        .count()
        .withColumn(
            "place",
            test_size
            + F.col("count")
            - F.sum("count").over(trial_window.orderBy("bucket")),
        )
        .filter(F.col("place").between(1, F.col("count")))
        .select("trial", "bucket", "place")
    )
    _, cutoff_buckets, cutoff_ranks = zip(*sorted(boundaries_df.collect()))

    def lookup_by_trial(values: tuple[int, ...]) -> Column:
        return F.element_at(array_literal(values, "bigint"), F.col("trial"))

    cutoffs_df = (
        draws_df.filter(F.col("bucket") == lookup_by_trial(cutoff_buckets))
        .withColumn("place", F.row_number().over(trial_window.orderBy("draw", key)))
        .filter(F.col("place") == lookup_by_trial(cutoff_ranks))
        .select("trial", "draw", key)
    )

    def is_within_cutoff(trial: int, cutoff_draw: float, cutoff_key) -> Column:
        draw = deterministic_uniform(F.col(key), seed, trial)
        return (draw < cutoff_draw) | (
            (draw == cutoff_draw) & (F.col(key) <= cutoff_key)
        )

    return [is_within_cutoff(*cutoff) for cutoff in sorted(cutoffs_df.collect())]


def shuffle_split(
    samples: DataFrame,
    key: str,
    trials: int = TRIALS,
    test_share: float = TEST_SHARE,
    seed: int = SHUFFLE_SEED,
) -> DataFrame:
    """Return one row per sample and ``trial``, with ``is_test`` set by ``shuffle_tests``."""
    predicates = shuffle_tests(samples, key, trials, test_share, seed)
    assignments = [
        F.struct(F.lit(trial).alias("trial"), is_test.alias("is_test"))
        for trial, is_test in enumerate(predicates, start=1)
    ]
    return samples.select("*", F.inline(F.array(*assignments)))
