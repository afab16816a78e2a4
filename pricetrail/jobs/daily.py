"""The daily job: extract, load, check freshness, build. A failure skips all downstream tasks."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pricetrail.jobs.build import build_new_days
from pricetrail.jobs.extract import extract_day
from pricetrail.jobs.load import load_days
from pricetrail.plans.monitoring import freshness_at
from pricetrail.sources.day_table import DatePartitionedTable
from pricetrail.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def run_day(
    warehouse: Warehouse, responses: DataFrame, day: date, now: datetime
) -> str:
    """Run the pipeline for one day, from fetched responses to published marts.

    Returns `published` or a failure status: `extract_failed`, `load_failed`, `stale` or
    `tests_failed`. Every task overwrites the output of earlier attempts, so a run interrupted at
    any point can be recovered by rerunning the day.
    """
    if not extract_day(warehouse.archive, responses, day):
        return "extract_failed"
    (load_result,) = load_days(warehouse.archive, warehouse.raw, [day], loaded_at=now)
    if not load_result.is_loaded:
        return "load_failed"
    return build_if_fresh(warehouse, now)


def build_if_fresh(warehouse: Warehouse, now: datetime) -> str:
    """Build and publish, unless the latest load is stale."""
    if check_freshness(warehouse.raw, now) == "error":
        return "stale"
    return "published" if build_new_days(warehouse).is_published else "tests_failed"


def check_freshness(raw: DatePartitionedTable, now: datetime) -> str:
    """Return the freshness of the latest load across all partitions: `pass`, `warn` or `error`."""
    # Checking the latest partition is nearly always enough, and avoids a full table scan.
    if freshness_at(raw.read(raw.days()[-1:]), lit(now)).first().status == "pass":
        return "pass"
    freshness = freshness_at(raw.read(), lit(now)).first()
    if freshness.status != "pass":
        logger.warning(
            "The raw table was last loaded at: %s", freshness.max_loaded_at or "never"
        )
    return freshness.status
