"""Date and timestamp conversions in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
)

SECONDS_PER_DAY = 86_400
SECONDS_PER_HOUR = 3_600


def day_start(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of the given date."""
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def to_inclusive_end_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date, assigning midnight to the previous day."""
    return utc_day(timestamp_micros(unix_micros(timestamp) - 1))


def hour_start(timestamp: Column | str) -> Column:
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, SECONDS_PER_HOUR))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return date_sub(day, weekday(day))
