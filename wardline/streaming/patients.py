"""Streaming jobs that maintain a mortality risk score or a diabetes label per patient."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline.functions.numeric import array_mean, predicted_label, sigmoid
from wardline.operators import linear, phenotype, windows
from wardline.operators.joins import broadcast_if_small
from wardline.sources.batch_tables import KeyedTable
from wardline.sources.clinic import ClinicalTables
from wardline.streaming.job import StreamingJob
from wardline.workspace import materialize


class RiskScoringJob(StreamingJob):
    """Updates each new patient's ensemble probability as their events arrive."""

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        super().__init__(spark, folder, interval)
        schema = "patient_id bigint, events bigint, probability double, prediction int"
        self._scores = KeyedTable(spark, f"{folder}/scores", schema, ["patient_id"])

    def start(
        self, events: DataFrame, vocabulary: DataFrame, weights: DataFrame
    ) -> StreamingQuery:
        """Start the query on an event stream already filtered to the observation windows.

        The vocabulary fixes each code's feature index and maximum count, so a margin is a sum over
        events and a patient's state is one running sum per model. Changing the models therefore
        requires a new ``folder``.
        """
        weights_by_index, model_ids = linear.weights_by_position(weights)
        indexed_codes = vocabulary.filter(F.isnotnull("idx")).select(
            "event_id", "idx", "max_count"
        )
        code_weights = materialize(indexed_codes.join(weights_by_index, "idx", "left"))
        margins = [
            F.zeroifnull(F.sum(F.col("weights")[model_index] / F.col("max_count")))
            for model_index in range(len(model_ids))
        ]
        probability = array_mean(F.transform("margins", sigmoid))
        scores = (
            windows.drop_missing(events)
            .join(broadcast_if_small(code_weights), "event_id")
            .groupBy("patient_id")
            .agg(F.count("*").alias("events"), F.array(*margins).alias("margins"))
            .withColumn("probability", probability)
            .withColumn("prediction", predicted_label(F.col("probability")))
        )
        return self._start(scores, "update")

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._scores.merge(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self._scores.read()


class PhenotypeRegistryJob(StreamingJob):
    """Maintains diabetes labels. Later records can revise a label in either direction."""

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        super().__init__(spark, folder, interval)
        schema = "patient_id string, phenotype int, path string"
        self._labels = KeyedTable(spark, f"{folder}/labels", schema, ["patient_id"])

    def start(
        self,
        tables: ClinicalTables,
        criteria: phenotype.Criteria = phenotype.DEFAULT_CRITERIA,
    ) -> StreamingQuery:
        """Start the query on three typed streams, with fixed-size evidence as per-patient state."""
        evidence = phenotype.diabetes_evidence(tables.records(), criteria)
        return self._start(phenotype.t2dm_phenotype(evidence), "update")

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_labels = materialize(batch_df.select(*self._labels.columns))
        prev_labels = self._labels.read(
            before=batch_id, only=batch_labels.select("patient_id")
        )
        self._labels.merge(batch_id, batch_labels.subtract(prev_labels))

    def changes(self, batch_id: int) -> DataFrame:
        """Return the labels inserted or updated by the given batch."""
        return self._labels.changes(batch_id)

    def read(self) -> DataFrame:
        return self._labels.read()
