"""Strict string parsers that return null for malformed input instead of raising or coercing.

Spark's built-in casts are lenient: they trim whitespace and accept "2018" as a date and "1d" as a
number. Each parser here therefore validates the format before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# Field values that are treated as null.
MISSING_MARKERS = ("", "NA")

# Regular expressions for the accepted formats.
_DIGITS_PATTERN = r"[0-9]+"
_SIGNED_DIGITS_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def null_if_missing(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~text.isin(*MISSING_MARKERS), text)


def parse_id(text: Column) -> Column:
    """Parse an unsigned integer that fits in a bigint."""
    return _cast_if_matches(text, _DIGITS_PATTERN, "bigint")


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed integer that fits in a bigint."""
    return _cast_if_matches(text, _SIGNED_DIGITS_PATTERN, "bigint")


def parse_decimal(text: Column) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent."""
    number = _cast_if_matches(text, _DECIMAL_PATTERN, "double")
    return when(F.abs(number) < float("inf"), number)


def parse_date(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_time(text: Column) -> Column:
    """Parse a valid timestamp in yyyy-MM-dd HH:mm:ss format, without a time zone."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp_ntz")


# Maps each supported Spark type to its string parser.
PARSERS = {
    "bigint": parse_integer,
    "double": parse_decimal,
    "date": parse_date,
    "timestamp_ntz": parse_time,
}
