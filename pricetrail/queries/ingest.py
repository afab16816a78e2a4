"""Ingestion queries: response archiving, raw table loads and the end-to-end daily job."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    json_object_keys,
    unix_micros,
)

from pricetrail.jobs.audit import compare_with_archive
from pricetrail.jobs.daily import run_day
from pricetrail.jobs.extract import archive_responses
from pricetrail.jobs.load import apply_batches, backfill, load_days
from pricetrail.operators.calendar import build_date_spine
from pricetrail.operators.checks import row_counts
from pricetrail.operators.snapshots import newest_day
from pricetrail.queries.inputs import open_inputs
from pricetrail.schemas import HISTORY, MARTS
from pricetrail.session import run_concurrently
from pricetrail.sources.table import Table
from pricetrail.sources.warehouse import Warehouse

RUN_REPORT = Table(
    "run_report",
    {
        "snapshot_date": "date",
        "status": "string",
        "raw_rows": "bigint",
        "history_rows": "bigint",
        "open_versions": "bigint",
        "dimension_rows": "bigint",
        "daily_price_rows": "bigint",
        "change_rows": "bigint",
        "summary_rows": "bigint",
    },
)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def snapshot_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the latest valid response per day and shard, and return the archive manifest.

    The source keeps no history, so bodies are stored unmodified to allow rebuilding any table.
    """
    inputs = open_inputs(spark, data_dir)
    archive = inputs.new_warehouse().archive
    archive_responses(archive, inputs.responses)
    return archive.manifest()


def raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the responses, load each valid snapshot into an empty raw table, and return it.

    `field_count` counts each stored record's top-level keys, to verify that none were dropped.
    """
    inputs = open_inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    archive_responses(warehouse.archive, inputs.responses)
    load_days(warehouse.archive, warehouse.raw, warehouse.archive.days())
    field_count = array_size(array_distinct(json_object_keys("raw_json")))
    return warehouse.raw.read().withColumn("field_count", field_count)


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the raw table over the responses' date range and report on each date.

    Dates reported as `missing`, `incomplete` or `duplicate_ids` keep their existing rows.
    """
    inputs = open_inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    spine_df = build_date_spine(
        inputs.responses, F.min("snapshot_date"), F.max("snapshot_date"), "day"
    )
    days, _, _ = run_concurrently(
        spark,
        lambda: [row.day for row in spine_df.collect()],
        lambda: warehouse.raw.replace_days(inputs.raw),
        lambda: archive_responses(warehouse.archive, inputs.responses),
    )
    return backfill(warehouse.archive, warehouse.raw, days)


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the responses, then reconcile each day's records against the raw table.

    Dates marked `out_of_sync` or `not_loaded` need loading; those marked `not_archived` cannot be
    rebuilt. Records are compared as JSON values, so formatting differences are ignored.
    """
    inputs = open_inputs(spark, data_dir)
    archive = inputs.new_warehouse().archive
    archive_responses(archive, inputs.responses)
    return compare_with_archive(archive, inputs.raw)


def partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the raw table with date partitions overwritten by accepted load batches.

    A batch is accepted if it has a single date, no duplicate IDs and no nulls in required columns.
    If a date has multiple accepted batches, the latest is used.
    """
    inputs = open_inputs(spark, data_dir)
    warehouse = inputs.new_warehouse()
    warehouse.raw.replace_days(inputs.raw)
    apply_batches(warehouse, inputs.pending)
    return warehouse.raw.read()


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for each fetched date after the latest raw snapshot.

    Each run uses its date's last fetch time as the run timestamp, and reports its status and the
    resulting table row counts.
    """
    inputs = open_inputs(spark, data_dir)
    warehouse = inputs.new_warehouse(inputs.history)
    warehouse.raw.replace_days(inputs.raw)

    is_loaded = col("snapshot_date") <= newest_day(inputs.raw, "snapshot_date")
    pending_days_df = (
        inputs.responses.where(~is_loaded.eqNullSafe(True))
        .groupBy("snapshot_date")
        .agg(unix_micros(F.max("fetched_at")))
    )
    report_rows = []
    for day, last_fetch_micros in sorted(pending_days_df.collect()):
        run_timestamp = _EPOCH + timedelta(microseconds=last_fetch_micros)
        status = run_day(warehouse, inputs.responses, day, run_timestamp)
        report_rows.append((day, status, *_count_table_rows(warehouse)))
    return RUN_REPORT.from_rows(spark, report_rows)


def _count_table_rows(warehouse: Warehouse) -> list[int]:
    history_df = warehouse.published(HISTORY)
    mart_dfs = map(warehouse.published, MARTS)
    return row_counts(
        [
            warehouse.raw.read(),
            history_df,
            history_df.where("valid_to IS NULL"),
            *mart_dfs,
        ]
    )
