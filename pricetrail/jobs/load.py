"""The load jobs: overwrite date partitions of the raw table from the archive or load batches."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date, datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from pricetrail.plans.batches import (
    validate_batches,
    get_latest_accepted_batches,
    select_batch_rows,
)
from pricetrail.session import checkpoint, materialize
from pricetrail.sources.archive import Archive
from pricetrail.sources.day_table import DatePartitionedTable
from pricetrail.sources.table import Table
from pricetrail.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOAD_REPORT = Table(
    "load_report",
    {
        "snapshot_date": "date",
        "status": "string",
        "records": "bigint",
        "duplicate_ids": "bigint",
    },
    day_column="snapshot_date",
)


class DayLoadResult(NamedTuple):
    """One day's load outcome: `loaded`, or skipped as `missing`, `incomplete` or `duplicate_ids`."""

    snapshot_date: date
    status: str
    records: int = 0
    duplicate_ids: int = 0

    @property
    def is_loaded(self) -> bool:
        return self.status == "loaded"


def load_days(
    archive: Archive,
    raw: DatePartitionedTable,
    days: Iterable[date],
    loaded_at: datetime | None = None,
    multi_line: bool = False,
) -> list[DayLoadResult]:
    """Overwrite raw partitions with their archived records, adding source file and load time.

    Each day's load is all-or-nothing, because a model that is missing from a loaded day is
    treated as removed.
    """
    days = sorted(set(days))
    raw.create()
    # Materialize so that documents are parsed once and validation reads only the ids.
    records = materialize(archive.records(days, multi_line), "records")
    record_counts = records.groupBy("snapshot_date").agg(
        count("model_id").alias("records"),
        count_if(isnull("model_id")).alias("unreadable"),
        (count("model_id") - count_distinct("model_id")).alias("duplicate_ids"),
    )
    daily_stats = record_counts.join(
        archive.coverage(days), "snapshot_date", "left"
    ).collect()
    stats_by_day = {row.snapshot_date: row for row in daily_stats}
    results = [_validate_day(day, stats_by_day.get(day)) for day in days]

    if valid_days := [result.snapshot_date for result in results if result.is_loaded]:
        load_timestamp = lit(loaded_at or datetime.now(timezone.utc))
        valid_records = records.where(col("snapshot_date").isin(valid_days))
        raw.replace_days(valid_records.withColumn("loaded_at", load_timestamp))

    for result in results:
        if result.is_loaded:
            logger.info(
                "%s was loaded with %d rows", result.snapshot_date, result.records
            )
        else:
            logger.error("%s was not loaded: %s", result.snapshot_date, result.status)
    return results


def _validate_day(day: date, stats: Row | None) -> DayLoadResult:
    if stats is None:
        return DayLoadResult(day, "missing")
    # The counts differ if the extract stopped between writing the documents and writing its log.
    has_count_mismatch = stats.archived_records not in (None, stats.records)
    if stats.missing_shards or stats.unreadable or has_count_mismatch:
        status = "incomplete"
    else:
        status = "duplicate_ids" if stats.duplicate_ids else "loaded"
    return DayLoadResult(day, status, stats.records, stats.duplicate_ids)


def backfill(
    archive: Archive,
    raw: DatePartitionedTable,
    days: Iterable[date] | None = None,
    loaded_at: datetime | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Load or reload `days` (default: today in UTC), and report how each partition changed."""
    days = [datetime.now(timezone.utc).date()] if days is None else list(days)
    join_keys = ["snapshot_date", "model_id"]
    before = checkpoint(raw.read(days).select(*join_keys, lit(True).alias("before")))
    results = load_days(archive, raw, days, loaded_at, multi_line)
    after = raw.read(days).select(*join_keys, lit(True).alias("after"))

    changes = (
        before.join(after, join_keys, "full")
        .groupBy("snapshot_date")
        .agg(
            count("before").alias("rows_before"),
            count("after").alias("rows_after"),
            count_if(isnull("before")).alias("ids_added"),
            count_if(isnull("after")).alias("ids_dropped"),
        )
    )
    report = LOAD_REPORT.from_rows(raw.spark, results).select("snapshot_date", "status")
    return report.join(changes, "snapshot_date", "left").fillna(0)


def apply_batches(warehouse: Warehouse, pending: DataFrame) -> DataFrame:
    """Overwrite each day's raw partition with its latest accepted batch.

    Stores and returns a report of every batch, with a `status` that gives the reason for a
    rejection, and the `rows_written` to its partition.
    """
    validated = checkpoint(validate_batches(pending))
    latest_batches = get_latest_accepted_batches(validated)
    warehouse.raw.create()
    warehouse.raw.replace_days(select_batch_rows(pending, latest_batches))
    rows_written = when(
        col("batch_id").isin(*latest_batches.values()), col("row_count")
    ).otherwise(0)
    return warehouse.batch_reports.replace(
        validated.withColumn("rows_written", rows_written)
    )
