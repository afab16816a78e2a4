"""Find and fix integrity issues in a stored history, and reconcile it against the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_sub,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    sequence,
    struct,
    when,
)

from pricetrail.functions.dates import utc_day
from pricetrail.operators.calendar import join_calendar
from pricetrail.operators.skew import detect_hot_keys
from pricetrail.operators.snapshots import newest_day
from pricetrail.operators.windows import max_before, next_row, previous_row
from pricetrail.plans.history import (
    PRICE_HISTORY,
    apply_version_window,
    compute_effective_intervals,
)
from pricetrail.schemas import INPUT_PRICE, OUTPUT_PRICE, TRACKED_COLUMNS


def find_integrity_issues(history: DataFrame) -> DataFrame:
    """Return one row per version and violated integrity rule."""
    versions = apply_version_window(
        history,
        previous=previous_row("valid_to", *TRACKED_COLUMNS),
        following=next_row("valid_from"),
        latest_earlier_end=max_before(col("valid_to")),
    )
    contiguous_duplicate = struct(col("valid_from").alias("valid_to"), *TRACKED_COLUMNS)
    rules = {
        "overlap": col("latest_earlier_end") > col("valid_from"),
        "stale_open": isnull("valid_to") & isnotnull("following"),
        "empty_interval": col("valid_to") <= col("valid_from"),
        "no_change": col("previous").eqNullSafe(contiguous_duplicate),
        "negative_price": least(INPUT_PRICE, OUTPUT_PRICE) < 0,
    }
    issues = explode(
        array(*[when(is_violated, name) for name, is_violated in rules.items()])
    )
    results = versions.select(
        "model_id", "valid_from", issues.alias("issue"), "valid_to"
    )
    return results.where("issue IS NOT NULL")


def fix_integrity_issues(history: DataFrame) -> DataFrame:
    """Fix every issue reported by `find_integrity_issues`.

    Overlapping and stale open versions are closed at the next version's start, empty intervals are
    dropped, and redundant versions are merged. Negative prices become variable pricing, as in
    staging. Each model's listing periods and non-negative prices are preserved exactly.
    """
    hot_keys = detect_hot_keys(history, "model_id")
    prices = {
        name: when(col(name) >= 0, col(name)) for name in (INPUT_PRICE, OUTPUT_PRICE)
    }
    is_variable = col("is_variable_pricing") | (least(*prices) < 0).eqNullSafe(True)
    versions = compute_effective_intervals(history, hot_keys).withColumns(
        {**prices, "is_variable_pricing": is_variable}
    )
    return PRICE_HISTORY.compact(versions, hot_keys)


def reconcile(history: DataFrame, staged: DataFrame) -> DataFrame:
    """Count matches and mismatches between each snapshot and the history's end-of-day state.

    A nonzero count other than `agreeing_models` means that the snapshot, or a correction to it,
    was never merged.
    """
    first_day = staged.agg(F.min("snapshot_date")).scalar()
    last_day = newest_day(staged, "snapshot_date")
    intervals = compute_effective_intervals(history).select(
        "model_id",
        struct(*TRACKED_COLUMNS).alias("recorded"),
        greatest(utc_day("valid_from"), first_day).alias("first"),
        least(date_sub(utc_day("valid_to"), 1), last_day).alias("last"),
    )
    daily_history = intervals.where("first <= last").select(
        "model_id",
        "recorded",
        explode(sequence("first", "last")).alias("snapshot_date"),
    )
    snapshots = staged.select(
        "model_id", "snapshot_date", struct(*TRACKED_COLUMNS).alias("listed")
    )
    return (
        join_calendar(
            daily_history, staged.select("snapshot_date").distinct(), "snapshot_date"
        )
        .join(snapshots, ["model_id", "snapshot_date"], "full")
        .groupBy("snapshot_date")
        .agg(
            count_if(col("recorded") == col("listed")).alias("agreeing_models"),
            count_if(col("recorded") != col("listed")).alias("differing_models"),
            count_if(isnull("recorded")).alias("only_in_raw"),
            count_if(isnull("listed")).alias("only_in_history"),
        )
    )
