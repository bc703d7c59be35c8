"""Strict string parsers that return null for malformed input.

Spark's casts are more lenient (they trim, and accept ``2020-1-1``, ``1d`` or ``NaN``), so each
parser validates the format first. None depends on ANSI mode or on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.numeric import is_finite

INTEGER_PATTERN = r"[+-]?+[0-9]++"
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_PATTERN = r"(?:[01][0-9]|2[0-3])"
OFFSET_TIMESTAMP_PATTERN = rf"{DATE_PATTERN}T{_HOUR_PATTERN}:[0-5][0-9]:[0-5][0-9](?:Z|[+-]{_HOUR_PATTERN}(?::?[0-5][0-9])?)"

_MINUTES_PER_DAY = 24 * 60


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches a regular expression."""
    return text.rlike(rf"\A{pattern}\z")


def parse_long(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign."""
    return F.when(matches(text, INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number, with an optional sign and exponent, as a double."""
    value = text.try_cast("double")
    return F.when(matches(text, DECIMAL_PATTERN) & is_finite(value), value)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return F.when(matches(text, DATE_PATTERN), text.try_cast("date"))


def parse_utc_date(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` followed by Z, +/-hh, +/-hhmm or +/-hh:mm into a UTC date."""

    def parse_two_digits(position: int) -> Column:
        return F.substring(text, position, 2).try_cast("int")

    length = F.length(text)
    offset_minutes = F.when(length > 20, parse_two_digits(21) * 60).otherwise(0)
    offset_minutes += F.when(length > 22, parse_two_digits(-2)).otherwise(0)
    offset_sign = F.when(F.substring(text, 20, 1) == "-", -1).otherwise(1)
    utc_minutes = (
        parse_two_digits(12) * 60 + parse_two_digits(15) - offset_sign * offset_minutes
    )
    day_shift = F.floor(utc_minutes / _MINUTES_PER_DAY).cast("int")
    local_date = F.substring(text, 1, 10).try_cast("date")
    return F.when(
        matches(text, OFFSET_TIMESTAMP_PATTERN), F.date_add(local_date, day_shift)
    )


def parse_lab_value(text: Column) -> Column:
    """Parse a finite lab value, allowing surrounding spaces and thousands separators."""
    return parse_decimal(F.trim(F.replace(text, F.lit(","))))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def normalize_term(text: Column) -> Column:
    """Trim and lowercase a code, test name or drug name for matching."""
    return F.lower(F.trim(text))
