"""Online learning jobs that update a model one micro-batch at a time.

Model state is global rather than keyed, so it is saved after each batch instead of being held in
Spark's state store. The trained model depends on the batch boundaries.
"""

from math import inf

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline import schemas
from wardline.operators import linear, minibatch
from wardline.operators.clustering import OnlineKMeans
from wardline.sources import model_store
from wardline.sources.batch_tables import BatchLog
from wardline.sources.svmlight import log_skipped_lines, filter_valid_samples
from wardline.streaming.job import StreamingJob
from wardline.workspace import create_dataframe_from_columns, materialize


class StreamingKMeans(StreamingJob):
    """Updates cluster centers with each batch of points, starting from the ``initial`` model."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        initial: OnlineKMeans,
        decay: float = 1.0,
        time_unit: str = "points",
        interval: str | None = None,
    ):
        super().__init__(spark, folder, interval)
        self._initial = initial
        self._decay = decay
        self._time_unit = time_unit
        self._states = BatchLog(
            spark, f"{folder}/centers", f"step int, {model_store.CENTERS_SCHEMA}"
        )

    def start(self, points: DataFrame) -> StreamingQuery:
        """Start the query on a stream with a ``point`` column."""
        if not self._states.batches():
            self._save(0, self._initial)
        return self._start(points.select("point"))

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        prev_model = model_store.centers_from_table(self._states.read([batch_id]))
        self._save(
            batch_id + 1, prev_model.update(batch_df, self._decay, self._time_unit)
        )

    def model(self) -> OnlineKMeans:
        """Return the model with the latest cluster centers and weights."""
        return model_store.centers_from_table(self._states.latest())

    def read(self) -> DataFrame:
        """Return each cluster's state after every ``batch``. Batch 0 is the initial state."""
        batch_points = F.sum("gained").over(Window.partitionBy("step"))
        return self._states.read().select(
            F.col("step").alias("batch"),
            "cluster",
            batch_points.alias("batch_points"),
            "gained",
            "center",
            "weight",
        )

    def decay_report(self) -> DataFrame:
        """Return ``read()`` plus the decay settings and each batch's decayed ``total_weight``."""
        return self.read().select(
            F.lit(self._time_unit).alias("time_unit"),
            F.lit(float(self._decay)).alias("decay"),
            "*",
            F.sum("weight").over(Window.partitionBy("batch")).alias("total_weight"),
        )

    def _save(self, step: int, model: OnlineKMeans) -> None:
        centers_df = model_store.centers_to_table(self.spark, model)
        self._states.write(step, centers_df.withColumn("step", F.lit(step)))


class OnlineLogisticRegression(StreamingJob):
    """Evaluates a logistic model on each batch of labeled samples, then takes one gradient step."""

    _PROGRESS = (
        "step int, lines bigint, correct bigint, log_loss double, weight_norm double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        eta: float = 1.0,
        mu: float = 0.0,
        width: int = schemas.FEATURE_COUNT,
        interval: str | None = None,
    ):
        super().__init__(spark, folder, interval)
        self._setting = minibatch.Hyperparameters(eta, mu)
        self._width = width
        self._models = BatchLog(spark, f"{folder}/models", schemas.MODEL_WEIGHTS)
        self._progress = BatchLog(spark, f"{folder}/progress", self._PROGRESS)

    def start(self, samples: DataFrame) -> StreamingQuery:
        """Start the query on a stream of ``label, features``. Both are null for invalid lines."""
        return self._start(samples.select("label", "features"))

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        samples = materialize(batch_df.withColumn("valid", F.isnotnull("label")))
        log_skipped_lines(samples, f"batch {batch_id}")
        prev_weights = model_store.weight_vector(
            self.model(before=batch_id), self._width
        )
        step = minibatch.gradient_step(
            filter_valid_samples(samples), prev_weights, [self._setting]
        )
        if not step.samples.any():
            return
        metrics = {
            "step": [batch_id],
            "lines": step.samples,
            "correct": step.correct,
            "log_loss": step.log_loss,
            "weight_norm": np.linalg.norm(step.weights, axis=1),
        }
        self._models.write(
            batch_id, linear.matrix_to_weight_table(self.spark, step.weights)
        )
        self._progress.write(
            batch_id, create_dataframe_from_columns(self.spark, metrics, self._PROGRESS)
        )

    def model(self, before: float = inf) -> DataFrame:
        """Return the last weight table saved before the given batch ID, by default the latest."""
        return self._models.latest(before)

    def read(self) -> DataFrame:
        """Return evaluation metrics and the updated weight norm for each non-empty ``batch``."""
        return self._progress.read().withColumnRenamed("step", "batch")
