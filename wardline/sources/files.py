"""Small-file I/O and directory utilities for any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def folder_size(spark: SparkSession, path: str) -> list[int] | None:
    """Return the file count and total bytes under a path, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    summary = fs.getContentSummary(hadoop_path)
    return [summary.getFileCount(), summary.getLength()]


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small directory, such as a saved model. The target must not already exist."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    copy(
        *_resolve_hadoop_path(spark, source),
        *_resolve_hadoop_path(spark, target),
        False,
        hadoop_conf,
    )


class TemporaryFolder:
    """A directory created by this run and deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _resolve_hadoop_path(spark, path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    @classmethod
    def under(cls, spark: SparkSession, parent: str) -> "TemporaryFolder":
        """Create a randomly named temporary directory under ``parent``."""
        return cls(spark, f"{parent}/wardline-{uuid.uuid4().hex}")

    @classmethod
    def of_checkpoint(cls, df: DataFrame) -> "TemporaryFolder":
        """Wrap the checkpoint directory of a DataFrame that has just been checkpointed."""
        return cls(
            df.sparkSession, df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document, returning None if it is missing or only partially written."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, sort_keys=True).encode())
    finally:
        stream.close()
