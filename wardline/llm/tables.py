"""Helpers for reading corpus tables from a warehouse directory and building document row keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(
    spark: SparkSession, warehouse_dir: str, table_name: str
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table, including any extra columns."""
    return spark.read.parquet(f"{warehouse_dir}/{table_name}.parquet")


def repartition_if_few_row_groups(df: DataFrame) -> DataFrame:
    """Repartition a Parquet scan with few row groups so expensive per-row work uses every core.

    Spark divides a small table into about one split per core, but each row group is read by a
    single split, so the others stay empty. Counting the non-empty partitions reads no columns.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > 2 * parallelism:
        return df
    non_empty_partitions = df.select(F.spark_partition_id()).distinct().count()
    return (
        df.repartition(parallelism) if 2 * non_empty_partitions <= parallelism else df
    )


def fold(num_folds: int) -> Column:
    """Return the fold: CRC-32 of ``doc_id`` as text, modulo ``num_folds``. Null for a null id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def text_or_empty() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 sequences replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


ROW_KEY = ["doc_key", "text_hash"]


def row_key() -> list[Column]:
    """Build the ``ROW_KEY`` columns: non-null, ordered by id, and equal only for duplicate rows.

    Null ids sort last. The text hash distinguishes rows with null or duplicate ids.
    """
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_key"),
        F.xxhash64("text").alias("text_hash"),
    ]


def join_on_row_key(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left-join per-row results to the documents on ``ROW_KEY``.

    The original document columns are nested in a ``row`` struct to avoid name collisions.
    """
    return docs.select(F.struct("*").alias("row"), *row_key()).join(
        results_df, ROW_KEY, "left"
    )


def unwrap_row(wrapped: DataFrame, result_columns: dict[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct, adding ``result_columns`` or replacing same-named columns."""
    row = F.col("row")
    for name, column in result_columns.items():
        row = row.withField(name, column)
    return wrapped.select(row.alias("row")).select("row.*")
