"""Read and parse raw lines from the headerless event and mortality feeds.

These feeds have no quoting: lines are split on every comma and fields are not trimmed. Invalid
lines never fail the job; they have ``accepted`` set to false and should be quarantined.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.parsing import (
    empty_to_null,
    parse_date,
    parse_decimal,
    parse_long,
)
from wardline.sources.text import read_numbered_lines

LINE_KEY = ("file_name", "line_no")
QUARANTINE_SCHEMA = "file_name string, line_no bigint, line_text string"
EVENT_FIELDS = (
    "patient_id",
    "event_id",
    "event_description",
    "event_date",
    "event_value",
)


def read_delivery(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read one feed's raw lines, using the file modification date as the delivery date."""
    return (
        read_numbered_lines(spark, path).withColumn("feed", F.lit(feed)).drop("line_id")
    )


def filter_by_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Return the lines that belong to the given feed."""
    return lines.filter(F.col("feed") == feed)


def _get_field(position: int) -> Column:
    return F.get("_fields", position)


def _parse(
    lines: DataFrame, fields: dict[str, Column], required: list[str]
) -> DataFrame:
    is_accepted = F.lit(True)
    for name in required:
        is_accepted &= F.col(name).isNotNull()
    # The generator blocks predicate pushdown, so each line is split only once.
    split_fields = F.explode(F.array(F.split("line_text", ","))).alias("_fields")
    parsed = lines.select("*", split_fields).withColumns(fields).drop("_fields")
    return parsed.withColumn("accepted", is_accepted)


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Add the five typed event columns. Patient ID, event ID and date are required."""
    fields = {
        "patient_id": parse_long(_get_field(0)),
        "event_id": empty_to_null(_get_field(1)),
        "event_description": empty_to_null(_get_field(2)),
        "event_date": parse_date(_get_field(3)),
        "event_value": parse_decimal(_get_field(4)),
    }
    return _parse(lines, fields, required=["patient_id", "event_id", "event_date"])


def parse_death_notices(lines: DataFrame) -> DataFrame:
    """Add the three typed mortality columns. Patient ID, date and a label of 1 are required."""
    fields = {
        "patient_id": parse_long(_get_field(0)),
        "death_date": parse_date(_get_field(1)),
        "label": F.when(_get_field(2) == "1", 1),
    }
    return _parse(lines, fields, required=list(fields))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw text, source file and line number of each rejected line."""
    return parsed.filter(~F.col("accepted")).select(*LINE_KEY, "line_text")
