"""Jobs that maintain the price history table. Each returns the resulting stored history."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from pricetrail.functions.dates import day_start
from pricetrail.plans.history import (
    PRICE_HISTORY,
    get_day_to_merge,
    merge_day,
    get_latest_version_start_date,
    price_history,
    repair_days,
)
from pricetrail.plans.history_audit import fix_integrity_issues
from pricetrail.plans.staging import stage
from pricetrail.schemas import LATEST
from pricetrail.session import checkpoint
from pricetrail.sources.releases import VersionedTable


def merge_latest_snapshot(history: VersionedTable, raw: DataFrame) -> DataFrame:
    """Merge the latest raw snapshot. An empty or already merged snapshot is a no-op."""
    existing = history.read()
    staged = stage(raw, LATEST.names)
    day = get_day_to_merge(existing, staged)
    if day is None or day <= _get_last_merged_date(history):
        return existing
    snapshot = checkpoint(staged.where(col("snapshot_date") == day))
    return _write_history(history, merge_day(existing, snapshot, day), day)


def rebuild(history: VersionedTable, raw: DataFrame) -> DataFrame:
    """Rebuild the history from all raw snapshots."""
    return _write_history(
        history, price_history(raw), raw.agg(F.max("snapshot_date")).first()[0]
    )


def catch_up(
    history: VersionedTable, raw: DataFrame, through: date | None = None
) -> DataFrame:
    """Merge raw snapshots after the last merged date, optionally up to and including `through`.

    Equivalent to merging them one at a time, but runs in a single pass.
    """
    existing = history.read()
    watermark = max(
        get_latest_version_start_date(existing) or date.min,
        _get_last_merged_date(history),
    )
    day = col("snapshot_date")
    pending = raw.where(day > lit(watermark.isoformat()).cast("date"))
    if through:
        pending = pending.where(day <= through)
    first_day, last_day = pending.agg(F.min(day), F.max(day)).first()
    if first_day is None:
        return existing
    new_versions = checkpoint(price_history(pending))
    merged = PRICE_HISTORY.splice(existing, new_versions, day_start(lit(first_day)))
    return _write_history(history, merged, last_day)


def repair(
    history: VersionedTable, raw: DataFrame, changed_days: Collection[date]
) -> DataFrame:
    """Update a rebuilt history after partitions of `raw` were added, corrected or deleted.

    Only the changed days and their neighbours are parsed. The repair is idempotent.
    """
    if not changed_days:
        return history.read()
    loaded_days = raw.agg(collect_set("snapshot_date")).first()[0]
    repaired = repair_days(history.read(), raw, changed_days, loaded_days)
    return _write_history(history, repaired, max(loaded_days, default=None))


def repair_history(history: VersionedTable) -> DataFrame:
    """Fix the issues the integrity audit would report, keeping the old release for inspection."""
    return _write_history(
        history, fix_integrity_issues(history.read()), _get_last_merged_date(history)
    )


def _write_history(
    history: VersionedTable, versions: DataFrame, last_day: date | None
) -> DataFrame:
    # A day with only removals opens no version, so the watermark cannot be derived from the rows.
    return history.replace(versions, merged_through=(last_day or date.min).isoformat())


def _get_last_merged_date(history: VersionedTable) -> date:
    merged_through = history.notes().get("merged_through")
    return date.fromisoformat(merged_through) if merged_through else date.min
