"""Safe string casts that return null for invalid input instead of raising or coercing it.

Spark's casts are too permissive: "yes" casts to a boolean, "2025-03" to a date, " 7 " to an int.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, timestamp_seconds, when

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_DATE_PATTERN = r"\A\d{1,4}-\d{1,2}-\d{1,2}\z"

# The first second of year 1 and the last second of year 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def to_integer(text: Column) -> Column:
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_boolean(text: Column) -> Column:
    return when(text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast("boolean"))


def to_date(text: Column) -> Column:
    """Parse a valid year-month-day date, with or without leading zeros."""
    # The cast requires a year of four to seven digits.
    padded = concat(lit("000"), text)
    return when(
        text.rlike(_DATE_PATTERN) & ~text.rlike(r"\A0+-"), padded.try_cast("date")
    )


def epoch_to_timestamp(text: Column) -> Column:
    """Convert integer epoch seconds to a timestamp; null outside the years 1 to 9999."""
    seconds = to_integer(text)
    return when(seconds.between(*_EPOCH_RANGE), timestamp_seconds(seconds))


def to_number_text(text: Column) -> Column:
    """Return the text if it is a valid decimal number, leaving it uncast to preserve precision."""
    return when(text.rlike(_NUMBER_PATTERN), text)
