"""Build and maintain the SCD Type 2 price history from raw snapshots, and compare its versions."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from pricetrail.functions.dates import day_start, utc_day
from pricetrail.functions.keys import extract_provider
from pricetrail.functions.labels import change_type
from pricetrail.operators.calendar import join_calendar, build_loaded_calendar
from pricetrail.operators.scd2 import RepairScope, Type2History
from pricetrail.operators.skew import HotKeys
from pricetrail.operators.windows import (
    SliceableFunction,
    apply_skew_aware_window,
    next_row,
    previous_row,
)
from pricetrail.plans.staging import PRICING_COLUMNS, RECORD_FIELDS, stage
from pricetrail.schemas import INPUT_PRICE, LATEST, OUTPUT_PRICE, TRACKED_COLUMNS
from pricetrail.session import checkpoint, run_concurrently

logger = logging.getLogger(__name__)

PRICE_HISTORY = Type2History(
    key="model_id", day="snapshot_date", tracked=TRACKED_COLUMNS
)

_DETAIL_HISTORY = replace(PRICE_HISTORY, tracked=[*RECORD_FIELDS, *PRICING_COLUMNS])


def price_history(raw: DataFrame) -> DataFrame:
    """Build the price history from the given raw snapshots only. Versions change at 00:00 UTC."""
    return PRICE_HISTORY.rebuild(stage(raw, LATEST.names))


def replay_days(history: DataFrame, raw: DataFrame) -> DataFrame:
    """Replay the snapshots in `raw` in a single pass, equivalent to merging them in date order.

    History from the earliest snapshot date onward is replaced. Older versions are preserved.
    """
    return replay_staged_days(history, stage(raw, LATEST.names))


def replay_staged_days(history: DataFrame, staged: DataFrame) -> DataFrame:
    """Replay snapshots that are already staged. See `replay_days`."""
    first_day = staged.agg(F.min("snapshot_date")).first()[0]
    if first_day is None:
        return history
    start = day_start(lit(first_day))
    rebuilt = checkpoint(PRICE_HISTORY.rebuild(staged.selectExpr(LATEST.names)))
    return PRICE_HISTORY.splice(PRICE_HISTORY.rewind(history, start), rebuilt, start)


def repair_days(
    history: DataFrame,
    raw: DataFrame,
    changed: Collection[date],
    loaded: Collection[date],
) -> DataFrame:
    """Repair the history for the `changed` days, parsing only those and the adjacent loaded days."""
    scope = RepairScope.around(changed, loaded)
    partial_history = price_history(
        raw.where(col("snapshot_date").isin(sorted(scope.needed)))
    )
    return PRICE_HISTORY.repair(history, partial_history, scope)


def snapshot_changes(raw: DataFrame) -> DataFrame:
    """Return models added, removed or changed in any staged column since the previous snapshot."""
    details = stage(raw, ["model_id", "snapshot_date", *_DETAIL_HISTORY.tracked])
    versions = _DETAIL_HISTORY.rebuild(details)
    days_with_previous = build_loaded_calendar(raw, "snapshot_date").where(
        "previous_day IS NOT NULL"
    )
    return join_calendar(
        _DETAIL_HISTORY.change_feed(versions), days_with_previous, "snapshot_date"
    ).select(
        "snapshot_date",
        "model_id",
        col("previous_day").alias("previous_date"),
        extract_provider("model_id").alias("provider"),
        "change_kind",
        "changed_fields",
    )


def get_latest_version_start_date(history: DataFrame) -> date | None:
    """Return the UTC date of the latest `valid_from`. Only later snapshots can be merged."""
    return history.agg(utc_day(F.max("valid_from"))).first()[0]


def get_day_to_merge(history: DataFrame, staged: DataFrame) -> date | None:
    """Return the latest snapshot date, or None if it is not after the latest version start date.

    Also return None for an empty snapshot, because merging it would mark every model as removed.
    """
    day, latest_start_date = run_concurrently(
        history.sparkSession,
        lambda: staged.agg(F.max("snapshot_date")).first()[0],
        lambda: get_latest_version_start_date(history),
    )
    if day is None:
        logger.warning("The snapshot is empty, so the history is left as it is.")
        return None
    return day if latest_start_date is None or day > latest_start_date else None


def merge_day(history: DataFrame, staged: DataFrame, day: date) -> DataFrame:
    """Merge one day's snapshot into the history. Versions open and close at 00:00 UTC on that day."""
    snapshot = staged.where(col("snapshot_date") == day).selectExpr(LATEST.names)
    return PRICE_HISTORY.merge(history, snapshot, day_start(lit(day)))


def apply_version_window(
    history: DataFrame, hot: HotKeys | None = None, **functions: SliceableFunction
) -> DataFrame:
    """Apply window functions over each model's ordered versions, splitting skewed partitions."""
    return apply_skew_aware_window(history, "model_id", ["valid_from"], functions, hot)


def with_change_type(
    history: DataFrame, hot: HotKeys | None = None, **functions: SliceableFunction
) -> DataFrame:
    """Add the `previous` version, the `change_type` relative to it, and any extra window columns."""
    previous = previous_row(*TRACKED_COLUMNS, "valid_to")
    versions = apply_version_window(history, hot, previous=previous, **functions)
    return versions.withColumn("change_type", change_type("previous"))


def compute_effective_intervals(
    history: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Compute each version's effective interval, even if the history has integrity issues.

    `valid_to` is capped at the next version's `valid_from`, and empty intervals are dropped.
    """
    return (
        apply_version_window(history, hot, following=next_row("valid_from"))
        .withColumn("valid_to", least("valid_to", "following.valid_from"))
        .where("valid_to IS NULL OR valid_to > valid_from")
        .drop("following")
    )


def diff_histories(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return inserted, deleted and updated versions, with their old and new `valid_to` and prices."""
    output_columns = {
        "valid_to": "valid_to",
        "input_price": INPUT_PRICE,
        "output_price": OUTPUT_PRICE,
    }
    return PRICE_HISTORY.differences(old, new).select(
        "model_id",
        "valid_from",
        "action",
        *[
            col(side)[column].alias(f"{side}_{name}")
            for name, column in output_columns.items()
            for side in ("old", "new")
        ],
    )
