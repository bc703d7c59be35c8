"""Read and write text files where line order matters."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.operators.joins import broadcast_if_small
from wardline.workspace import materialize

Parser = Callable[[DataFrame], DataFrame]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file or directory into a ``line_text`` column."""
    return spark.read.text(path).toDF("line_text")


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add the file path, modification date and block offset to a static or streaming text scan."""
    return df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("date").alias("delivered_on"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line_text"),
    )


def number_lines(lines: DataFrame, parse: Parser | None = None) -> DataFrame:
    """Add ``line_no`` and ``line_id`` to ``with_file_metadata`` output covering whole files.

    ``line_no`` counts from 1 within a file and ``line_id`` across all files in name order. Large
    files are still read in parallel blocks; only one row per block is sorted to compute offsets.
    Lines are materialised once, after ``parse``, which must keep every row but may drop the text.
    """
    block_keys = ["file_name", "_block"]
    lines = lines.withColumns(
        {"_all": F.lit(0), "_serial": F.monotonically_increasing_id()}
    )
    lines = materialize(parse(lines) if parse else lines)

    def compute_offset(partition_column: str) -> Column:
        cumulative_lines = F.sum("lines").over(
            Window.partitionBy(partition_column).orderBy(*block_keys)
        )
        return cumulative_lines - F.col("last_serial")

    offsets = materialize(
        lines.groupBy("_all", *block_keys)
        .agg(F.count("*").alias("lines"), F.max("_serial").alias("last_serial"))
        .select(
            *block_keys,
            compute_offset("file_name").alias("line_no"),
            compute_offset("_all").alias("line_id")
        )
    )
    return (
        lines.join(broadcast_if_small(offsets), block_keys)
        .withColumns(
            {name: F.col("_serial") + F.col(name) for name in ("line_no", "line_id")}
        )
        .drop("_all", "_block", "_serial")
    )


def read_numbered_lines(
    spark: SparkSession, path: str, parse: Parser | None = None
) -> DataFrame:
    """Read a file or directory as ``file_name, delivered_on, line_text, line_no, line_id``."""
    return number_lines(with_file_metadata(spark.read.text(path)), parse)


def write_lines(rows: DataFrame, line: str | Column, path: str) -> None:
    """Overwrite ``path`` with text files containing one line per row, preserving row order."""
    rows.select(line).write.mode("overwrite").text(path)
