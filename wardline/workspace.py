"""Scratch storage for intermediate results, and helpers for running Spark actions concurrently.

Data that must survive executor loss is written to the shared directory configured by
``spark.checkpoint.dir``.
"""

import re
import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wardline.sources.files import TemporaryFolder

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_ACTIONS = 8

_setup_lock = threading.Lock()
# The innermost scratch scope's root directory, followed by its checkpoint directories.
_scoped_scratch_dirs: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It must be configured except in local mode."""
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder all executors can reach"
                )
            checkpoint_dir = TemporaryFolder.under(
                spark, f"file://{tempfile.gettempdir()}"
            ).path
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty scratch directory under the checkpoint directory and return its path.

    It is deleted when the enclosing ``scratch_scope`` exits, or otherwise at application exit.
    """
    scope = _scoped_scratch_dirs.get()
    return TemporaryFolder.under(
        spark, scope[0].path if scope else get_checkpoint_dir(spark)
    ).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables and checkpoints created inside the block."""
    folders = [TemporaryFolder.under(spark, get_checkpoint_dir(spark))]
    token = _scoped_scratch_dirs.set(folders)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def _temporary_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    prev_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in prev_settings.items():
            spark.conf.set(key, value)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up each query's shuffle files when it ends, without waiting for garbage collection.

    Intended for pipelines in which each step materializes its result.
    """
    with _temporary_spark_conf(spark, {SHUFFLE_CLEANUP_KEY: "true"}):
        yield


@contextmanager
def writing_unsorted(spark: SparkSession, folders: int) -> Iterator[None]:
    """Configure Spark to avoid sorts when writing join output to a few partition directories.

    Each task keeps one writer open per directory. Joins use a shuffled hash join when the smaller
    side's partitions fit within the advisory partition size.
    """
    advisory_size = spark.conf.get(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64MB"
    )
    settings = {
        # Spark falls back to sorting as soon as this many writers are open.
        "spark.sql.maxConcurrentOutputFileWriters": str(folders + 1),
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": advisory_size,
    }
    with _temporary_spark_conf(spark, settings):
        yield


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, so it is computed only once.

    Downstream reads get column and partition pruning, and the planner gets accurate size stats.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize ``build_df()``, cleaning up its intermediate scratch tables and shuffle files."""
    path = f"{create_scratch_dir(spark)}/rows"
    with scratch_scope(spark), releasing_shuffles(spark):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving partitioning and row order within each partition.

    The checkpoint has the same lifetime as a scratch table.
    """
    get_checkpoint_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    folder = TemporaryFolder.of_checkpoint(checkpointed_df)
    if scope := _scoped_scratch_dirs.get():
        scope.append(folder)
    return checkpointed_df


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a file scan with too few splits, so expensive per-row work uses every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def create_dataframe_from_columns(
    spark: SparkSession, columns: Mapping[str, Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from columns of small driver-side data, such as model parameters."""
    return spark.createDataFrame(pa.table(dict(columns)), schema)


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )
