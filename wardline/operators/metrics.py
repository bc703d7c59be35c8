"""Evaluation metrics for classification, ranking and clustering. Label 1 is the positive class."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.joins import broadcast_if_small
from wardline.operators.ordering import with_running_totals
from wardline.workspace import materialize

# Scores equal to this many decimals are ties: they differ only by floating-point summation order.
SCORE_DECIMALS = 9

_BINS_PER_LOGIT = 512
_MAX_LOGIT = 40.0


def classification_metrics(
    predictions_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix and metrics of ``prediction`` against ``label``, per group.

    ``auc`` uses hard predictions, so it equals balanced accuracy; it is null if a class is absent.
    Precision, recall and F1 are 0 where undefined. Unlabeled rows are not counted, but their group
    still appears in the output.
    """
    outcomes = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}
    counts = [
        F.count_if(
            (F.col("label") == label) & (F.col("prediction") == prediction)
        ).alias(name)
        for name, (label, prediction) in outcomes.items()
    ]
    tp, fp, tn, fn = map(F.col, outcomes)
    recall = F.try_divide(tp, tp + fn)
    metrics = {
        "accuracy": F.try_divide(tp + tn, tp + fp + tn + fn),
        "auc": (recall + F.try_divide(tn, tn + fp)) / 2,
        "precision": F.zeroifnull(F.try_divide(tp, tp + fp)),
        "recall": F.zeroifnull(recall),
        "f1": F.zeroifnull(F.try_divide(2 * tp, 2 * tp + fp + fn)),
    }
    return predictions_df.groupBy(*group_by).agg(*counts).withColumns(metrics)


def round_score(probability: str | Column = "probability") -> Column:
    """Round a probability to the precision used to compare scores."""
    return F.round(probability, SCORE_DECIMALS)


def _class_counts() -> list[Column]:
    return [
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    ]


def _pair_fraction(pairs: Column) -> Column:
    return F.try_divide(
        F.sum(pairs), F.sum("positives").cast("double") * F.sum("negatives")
    )


def _trapezoid_auc() -> Column:
    """Compute AUC with the trapezoidal rule over ROC steps in descending score order."""
    positives_above = F.col("running_positives") - F.col("positives") / 2
    return _pair_fraction(F.col("negatives") * positives_above)


def _roc_steps(
    scored_df: DataFrame, score: Column, group_by: Sequence[str]
) -> DataFrame:
    steps_df = scored_df.groupBy(*group_by, score.alias("threshold")).agg(
        *_class_counts(), F.lit(1).alias("points")
    )
    count_columns = ["positives", "negatives", "points"]
    return with_running_totals(steps_df, F.desc("threshold"), count_columns, group_by)


def roc_auc(
    scored_df: DataFrame, score: Column, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ROC ``auc``: the probability that a positive scores above a negative.

    Ties count as half. The result is null if a class is absent.
    """
    return (
        _roc_steps(scored_df, score, group_by)
        .groupBy(*group_by)
        .agg(_trapezoid_auc().alias("auc"))
    )


def roc_curve(scored_df: DataFrame, score: Column) -> DataFrame:
    """Compute the exact ROC curve: the origin as point 0, then one point per score, descending."""
    steps_df = materialize(_roc_steps(scored_df, score, ()))
    positives, negatives, auc = steps_df.agg(
        F.sum("positives"), F.sum("negatives"), _trapezoid_auc()
    ).first()
    source_columns = {
        "point": "running_points",
        "true_positives": "running_positives",
        "false_positives": "running_negatives",
    }
    origin_df = scored_df.sparkSession.range(1, numPartitions=1).select(
        *[F.col("id").alias(name) for name in source_columns]
    )
    points_df = steps_df.select(
        "threshold", *[F.col(old).alias(new) for new, old in source_columns.items()]
    )
    return points_df.unionByName(origin_df, allowMissingColumns=True).select(
        "point",
        "threshold",
        "true_positives",
        "false_positives",
        F.try_divide("true_positives", F.lit(positives or 0)).alias("tpr"),
        F.try_divide("false_positives", F.lit(negatives or 0)).alias("fpr"),
        F.lit(auc).cast("double").alias("auc"),
    )


def approx_roc_auc(
    scored_df: DataFrame, group_by: Sequence[str], relative_error: float = 0.005
) -> DataFrame:
    """Compute ``positives, negatives, approx_auc`` per group, without sorting by ``probability``.

    AUC is estimated from a fixed-bin histogram of the log odds. Only pairs in the same bin can be
    misranked, which bounds the error. Groups whose bound exceeds ``relative_error`` fall back to
    the exact AUC.
    """
    probability = F.col("probability")
    logit = F.log(probability + 1e-300) - F.log(1 - probability + 1e-300)
    clipped_logit = F.greatest(F.lit(-_MAX_LOGIT), F.least(logit, F.lit(_MAX_LOGIT)))
    has_mixed_scores = F.min(probability) < F.max(probability)
    bin_window = Window.partitionBy(*group_by).orderBy(F.desc("bin"))
    error_bound = _pair_fraction(
        F.when(F.col("mixed"), F.col("positives") / 2 * F.col("negatives"))
    )
    estimates_df = materialize(
        scored_df.groupBy(
            *group_by, F.floor(clipped_logit * _BINS_PER_LOGIT).alias("bin")
        )
        .agg(*_class_counts(), has_mixed_scores.alias("mixed"))
        .withColumn("running_positives", F.sum("positives").over(bin_window))
        .groupBy(*group_by)
        .agg(
            _trapezoid_auc().alias("approx_auc"),
            (error_bound > relative_error * (_trapezoid_auc() - error_bound)).alias(
                "doubtful"
            ),
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
        )
    )
    fallback_groups_df = estimates_df.filter("doubtful").select(*group_by)
    if not fallback_groups_df.isEmpty():
        fallback_scores_df = scored_df.join(
            broadcast_if_small(fallback_groups_df), list(group_by), "left_semi"
        )
        exact_df = roc_auc(fallback_scores_df, probability, group_by)
        estimates_df = estimates_df.join(exact_df, list(group_by), "left").withColumn(
            "approx_auc", F.coalesce("auc", "approx_auc")
        )
    return estimates_df.select(*group_by, "positives", "negatives", "approx_auc")


def with_purity(
    clusters_df: DataFrame, class_columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``cluster_share`` and ``purity`` to a table of class counts with one row per cluster.

    ``cluster_share`` is the fraction of a cluster in its majority class. ``purity`` is the fraction
    of all members of a group that belong to their cluster's majority class.
    """
    counts = [F.col(name) for name in class_columns]
    majority_count = F.array_max(F.array(*counts))
    cluster_size = sum(counts)
    clusters_df = materialize(
        clusters_df.withColumn(
            "cluster_share", F.try_divide(majority_count, cluster_size)
        )
    )
    purity_df = clusters_df.groupBy(*group_by).agg(
        F.try_divide(F.sum(majority_count), F.sum(cluster_size)).alias("purity")
    )
    if group_by:
        return clusters_df.join(purity_df, list(group_by))
    return clusters_df.withColumn(
        "purity", F.lit(purity_df.first().purity).cast("double")
    )
