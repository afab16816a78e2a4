"""Calendar DataFrames with one row per day.

Their size depends on the date range rather than the data volume: a century is 36,525 rows.
This makes them safe to broadcast and to process in an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    explode,
    lag,
    lead,
    row_number,
    sequence,
)


def calendar_window(date_col: Column | str) -> WindowSpec:
    """Return an unpartitioned, date-ordered window for a DataFrame with one row per day."""
    return Window.orderBy(date_col)


def build_loaded_calendar(snapshots: DataFrame, date_col: str) -> DataFrame:
    """Return distinct snapshot dates with `day_number`, `previous_day` and `next_day` among them."""
    window = calendar_window(date_col)
    return (
        snapshots.select(date_col)
        .dropna()
        .distinct()
        .select(
            date_col,
            row_number().over(window).alias("day_number"),
            lag(date_col).over(window).alias("previous_day"),
            lead(date_col).over(window).alias("next_day"),
        )
    )


def join_calendar(
    df: DataFrame, calendar: DataFrame, date_col: str, how: str = "inner"
) -> DataFrame:
    """Add the calendar's columns with a broadcast join to avoid shuffling `df`."""
    return df.join(broadcast(calendar), date_col, how)


def build_date_spine(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Generate every date from aggregate `start` to `end`, inclusive. Empty if `df` is empty."""
    date_range = df.agg(start.alias("first"), end.alias("last"))
    return date_range.select(explode(sequence("first", "last")).alias(output_col))


def forward_fill(daily_df: DataFrame, date_col: str, output_col: str) -> DataFrame:
    """Forward-fill missing dates from the preceding row, with the calendar date in `output_col`."""
    end_date = coalesce(
        date_sub(lead(date_col).over(calendar_window(date_col)), 1), col(date_col)
    )
    intervals = daily_df.withColumn("_until", end_date)
    return intervals.select(
        *daily_df.columns, explode(sequence(date_col, "_until")).alias(output_col)
    )
