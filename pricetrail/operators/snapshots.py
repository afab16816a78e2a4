"""Operators on full daily snapshots, which have one row per key and loaded day.

A key missing from a loaded day counts as removed, while a day with no rows counts as not loaded.
A key has at most one row per day, so per-key window partitions are bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from pricetrail.operators.calendar import join_calendar, build_loaded_calendar


def newest_day(snapshots_df: DataFrame, date_col: str) -> Column:
    """Return the latest snapshot date as a scalar subquery that Spark can push down into scans."""
    return snapshots_df.agg(F.max(date_col)).scalar()


def get_latest_snapshot(snapshots_df: DataFrame, date_col: str) -> DataFrame:
    """Return the rows for the latest snapshot date, which excludes removed keys."""
    return snapshots_df.where(col(date_col) == newest_day(snapshots_df, date_col))


def compute_seen_date_ranges(
    snapshots_df: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Compute each key's `first_seen_date` and `last_seen_date`, ignoring gaps."""
    return snapshots_df.groupBy(key).agg(
        F.min(date_col).alias("first_seen_date"),
        F.max(date_col).alias("last_seen_date"),
    )


def get_latest_per_key(
    snapshots_df: DataFrame,
    key: str,
    date_col: str,
    columns: Sequence[str],
    previous_df: DataFrame | None = None,
) -> DataFrame:
    """Return `columns` from each key's latest row, including null values.

    Also adds `first_seen_date`, `last_seen_date` and `days_listed`. For an incremental update, pass
    `previous_df`, an earlier result over non-overlapping rows, to merge it in.
    """
    observations_df = snapshots_df.select(
        key,
        *columns,
        col(date_col).alias("first_seen_date"),
        col(date_col).alias("last_seen_date"),
        lit(1).alias("days_listed"),
    )
    if previous_df is not None:
        observations_df = observations_df.unionByName(
            previous_df, allowMissingColumns=True
        )
    merged_df = observations_df.groupBy(key).agg(
        max_by(struct(*columns), "last_seen_date").alias("latest"),
        F.min("first_seen_date").alias("first_seen_date"),
        F.max("last_seen_date").alias("last_seen_date"),
        F.sum("days_listed").alias("days_listed"),
    )
    return merged_df.select(
        key, "latest.*", "first_seen_date", "last_seen_date", "days_listed"
    )


def with_adjacent_days(
    snapshots_df: DataFrame, key: str, date_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Add the previous and next loaded days to each row, with the key's state on those days.

    `before` is a struct of `tracked_cols` on `previous_day`, or null if the key was absent that day.
    `removed_on` is `next_day` if the key is absent that day, otherwise null.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    adjacent_df = snapshots_df.select(
        "*",
        lag(date_col).over(window).alias("_seen_before"),
        lead(date_col).over(window).alias("_seen_next"),
        lag(struct(*tracked_cols)).over(window).alias("_values_before"),
    )
    in_previous_snapshot = col("_seen_before") == col("previous_day")
    in_next_snapshot = col("_seen_next").eqNullSafe(col("next_day"))
    return join_calendar(
        adjacent_df, build_loaded_calendar(snapshots_df, date_col), date_col
    ).select(
        *snapshots_df.columns,
        "previous_day",
        "next_day",
        when(in_previous_snapshot, col("_values_before")).alias("before"),
        when(~in_next_snapshot, col("next_day")).alias("removed_on"),
    )


def find_presence_intervals(
    snapshots_df: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Return each interval of consecutive loaded days containing a key, and the gap before it."""
    presence_df = join_calendar(
        snapshots_df.select(key, date_col),
        build_loaded_calendar(snapshots_df, date_col),
        date_col,
    )
    # Gaps and islands: both counters advance together in an interval, so their difference identifies it.
    days_missed = col("day_number") - row_number().over(
        Window.partitionBy(key).orderBy(date_col)
    )
    intervals_df = (
        presence_df.withColumn("_days_missed", days_missed)
        .groupBy(key, "_days_missed")
        .agg(
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            count("*").alias("loaded_days"),
            max_by("next_day", date_col).alias("removed_on"),
        )
    )
    window = Window.partitionBy(key).orderBy("first_date")
    return intervals_df.select(
        key,
        row_number().over(window).cast("bigint").alias("spell_number"),
        "first_date",
        "last_date",
        "loaded_days",
        "removed_on",
        datediff("first_date", lag("removed_on").over(window)).alias("days_away"),
    )
