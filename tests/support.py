"""Test helpers for creating a local SparkSession and comparing DataFrames with expected rows or DuckDB SQL."""

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from wardline.schemas import WAREHOUSE_TABLES

# Simulate a large cluster by disabling automatic broadcast joins and shuffle partition coalescing.
LARGE_SCALE_CONF = {
    "autoBroadcastJoinThreshold": -1,
    "adaptive.coalescePartitions.enabled": "false",
}


def local_session(folder: Path, cores: int = 4) -> SparkSession:
    """Return a local SparkSession that stores its files in ``folder``. The time zone is deliberately not UTC.

    An active session is reused unchanged, since its checkpoint directory would not move to the new folder.
    """
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(folder / "catalog"))
        .config("spark.checkpoint.dir", str(folder / "checkpoints"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def data_folder(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def read_output_lines(folder: Path | str) -> list[str]:
    """Read all lines from the part files in ``folder``, in filename order."""
    parts = sorted(Path(folder).glob("part-*"))
    return [line for part in parts for line in part.read_text().splitlines()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str | int]) -> Iterator[None]:
    """Temporarily override ``spark.sql.*`` settings, restoring them on exit."""
    original_values = {name: spark.conf.get(f"spark.sql.{name}") for name in values}
    for name, value in values.items():
        spark.conf.set(f"spark.sql.{name}", value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(f"spark.sql.{name}", value)


def run_sql(sql: str, folder: str):
    """Run a DuckDB query against the warehouse in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in WAREHOUSE_TABLES:
            connection.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    return actual == expected


def assert_rows_equal(actual: DataFrame | list[tuple], expected: list[tuple]) -> None:
    """Assert that rows and their duplicate counts match in any order, within floating-point tolerance."""
    if isinstance(actual, DataFrame):
        actual = [tuple(row) for row in actual.collect()]
    actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``df`` has the same column names, column types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, folder)

    def get_schema(table) -> list[tuple]:
        return [(f.name, getattr(f.type, "value_type", f.type)) for f in table.schema]

    def get_rows(table) -> list[tuple]:
        return list(zip(*(column.to_pylist() for column in table.columns)))

    assert get_schema(actual) == get_schema(
        expected
    ), f"{get_schema(actual)} != {get_schema(expected)}"
    assert_rows_equal(get_rows(actual), get_rows(expected))
