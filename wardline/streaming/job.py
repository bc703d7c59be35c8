"""File stream readers and the base class for checkpointed jobs with idempotent batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardline.sources.text import with_file_metadata
from wardline.workspace import scratch_scope


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the files arriving in a directory as a stream with an explicit schema."""
    reader = spark.readStream.format(file_format).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def read_text_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the text files arriving in a directory as a stream of lines with file metadata."""
    return with_file_metadata(
        read_file_stream(spark, path, "value string", files_per_batch, "text")
    )


class StreamingJob(ABC):
    """Base class for streaming jobs that keep their tables and checkpoint in one directory.

    Spark may replay the last micro-batch after a restart. To stay idempotent, every job writes a
    batch under its ID and depends only on earlier batches, so a replay overwrites its own output.
    No job uses a watermark: clinical records can arrive years late and must still be processed.

    Without a trigger ``interval``, such as ``"5 minutes"``, the job processes all available data
    and stops.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.folder = folder
        self.interval = interval

    @abstractmethod
    def start(self, *inputs) -> StreamingQuery:
        """Start the streaming query on the job's inputs."""

    @abstractmethod
    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write its output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def run(self, *inputs) -> DataFrame:
        """Start the job, await termination and return its result."""
        self.start(*inputs).awaitTermination()
        return self.read()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.store_batch(batch_df, batch_id)

    def _start(
        self, stream_df: DataFrame, output_mode: str = "append"
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._process)
            .trigger(**trigger)
            .start()
        )
