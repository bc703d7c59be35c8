"""Read and write comma-, tab- and space-delimited files. Quotes are escaped by doubling."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import schemas
from wardline.operators.ordering import sort_with_salt

# Used as nullValue to distinguish a quoted empty string from an empty field.
_SENTINEL_TEXT = "\0"
# Cap the file size, because compressed and multiline files are not splittable.
ROWS_PER_FILE = 250_000


def _disable_column_pruning(df: DataFrame) -> DataFrame:
    """Make malformed row detection independent of the columns selected downstream.

    Spark validates a line's field count only if all columns are read. This always-true filter
    references every column to prevent pruning.
    """
    fields = [df[f"`{column}`"].cast("string") for column in df.columns]
    return df.filter(F.octet_length(F.concat_ws("", *fields)) >= 0)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str,
    header: bool = False,
    sep: str = ",",
    multiline: bool = False,
    drop_malformed: bool = False,
) -> DataFrame:
    """Read a delimited file or directory, applying the schema by position.

    Empty fields become null. So do missing and unparseable fields, unless ``drop_malformed`` drops
    their rows. Set ``multiline`` if quoted fields contain line breaks; each file is then read by a
    single task.
    """
    df = spark.read.csv(
        path,
        schema,
        sep=sep,
        header=header,
        escape='"',
        nullValue=_SENTINEL_TEXT,
        multiLine=multiline,
        mode="DROPMALFORMED" if drop_malformed else "PERMISSIVE",
    )
    return _disable_column_pruning(df) if drop_malformed else df


def read_hospital_files(
    spark: SparkSession, events_path: str, mortality_path: str, multiline: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read the event and mortality tables from headerless CSV."""
    return (
        read_delimited(spark, events_path, schemas.EVENTS, multiline=multiline),
        read_delimited(spark, mortality_path, schemas.MORTALITY),
    )


def write_delimited(
    rows: DataFrame,
    path: str,
    sep: str = ",",
    header: bool = False,
    order_by: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Overwrite ``path`` with delimited files. Strings are untrimmed and nulls are empty fields.

    With ``order_by``, rows are globally sorted when the files are read in name order. Each file
    has at most ``ROWS_PER_FILE`` rows.
    """
    ordered = sort_with_salt(rows, order_by) if order_by else rows
    ordered.write.option("maxRecordsPerFile", ROWS_PER_FILE).csv(
        path,
        mode="overwrite",
        compression=compression,
        sep=sep,
        header=header,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Write ``patient_id,label`` with a header, in patient order, labels as 0.0 or 1.0."""
    labels = predictions.select("patient_id", F.col("label").cast("double"))
    write_delimited(labels, path, header=True, order_by=["patient_id"])


@dataclass(frozen=True)
class DatasetFolder:
    """A directory of CSV files with headers, each read on demand."""

    spark: SparkSession
    path: str
    multiline: bool = False

    EVENTS = "events.csv"
    MORTALITY = "mortality_events.csv"
    FEATURE_MAP = "event_feature_map.csv"

    def events(self) -> DataFrame:
        return self._read(self.EVENTS, schemas.EVENTS)

    def mortality(self) -> DataFrame:
        return self._read(self.MORTALITY, schemas.MORTALITY)

    def feature_map(self) -> DataFrame:
        return self._read(self.FEATURE_MAP, schemas.FEATURE_MAP)

    def _read(self, file_name: str, schema: str) -> DataFrame:
        path = f"{self.path}/{file_name}"
        return read_delimited(
            self.spark, path, schema, header=True, multiline=self.multiline
        )


def default_view_name(path: str) -> str:
    """Derive a view name from the last word of a path, ignoring a ``.csv`` suffix."""
    words = re.findall(r"\w+", path.rstrip("/").removesuffix(".csv"))
    if not words:
        raise ValueError(f"Cannot name a view after {path!r}")
    return words[-1]


def load_csv_as_table(
    spark: SparkSession,
    path: str,
    view_name: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Read CSV files with headers and register them as a temporary view.

    Columns are strings named by the header, unless ``schema`` is given, which is applied by
    position. Rows with too few or too many fields are dropped.
    """
    raw_df = spark.read.csv(path, schema, header=True, escape='"', mode="DROPMALFORMED")
    df = _disable_column_pruning(raw_df)
    df.createOrReplaceTempView(f"`{view_name or default_view_name(path)}`")
    return df
