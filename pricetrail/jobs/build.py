"""The build job: merge the history, build the marts, run data quality checks, then publish.

The history and the four marts are published atomically. After a failed check or an interruption,
readers and the next build still see the previous release.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from pricetrail.operators.checks import CheckResult, count_status
from pricetrail.plans import marts
from pricetrail.plans.history import get_day_to_merge, merge_day
from pricetrail.plans.quality import (
    QUALITY_FAILURES,
    QUALITY_REPORT,
    SuiteResult,
    run_suite,
    merge_earlier_outcomes,
)
from pricetrail.plans.staging import (
    latest_models,
    publish_views,
    stage,
    stage_first_and_last,
)
from pricetrail.schemas import (
    DAILY_PRICES,
    HISTORY,
    LATEST,
    MARTS,
    MODEL_DIMENSION,
    PRICE_CHANGES,
    PROVIDER_SUMMARY,
)
from pricetrail.session import checkpoint, run_concurrently, materialize
from pricetrail.sources.catalog import register_tables
from pricetrail.sources.day_table import DatePartitionedTable
from pricetrail.sources.releases import Release
from pricetrail.sources.table import Table
from pricetrail.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

Materializer = Callable[[Table, DataFrame], DataFrame]

# Each row in these marts depends only on its own day, so new days can simply be appended.
DAILY_TABLES = (DAILY_PRICES, PROVIDER_SUMMARY)

# Each group of this many appends is compacted into one part, so a row is rewritten at most once.
ADDITIONS_PER_PART = 30

# Columns needed from every raw row. Other dimension attributes come from each model's latest row.
_STAGED_COLUMNS = list(dict.fromkeys([*marts.DAILY_SOURCE_COLUMNS, *LATEST.names]))


@dataclass(frozen=True)
class BuildResult:
    """Result of a publish attempt. Even a blocked release has a quality report and failing keys."""

    release: Release
    outcomes: list[CheckResult]

    @property
    def is_published(self) -> bool:
        return not count_status(self.outcomes, "error")


@dataclass(frozen=True)
class ParsedRaw:
    """Raw rows and their staged form, parsed once and reused across tables, checks and builds."""

    raw: DataFrame
    staged: DataFrame

    @classmethod
    def of(cls, raw: DataFrame) -> ParsedRaw:
        return cls(raw, materialize(stage(raw, _STAGED_COLUMNS), "staging"))

    def where(self, condition: Column) -> ParsedRaw:
        """Filter the raw and staged rows by a condition on `snapshot_date` or `model_id`."""
        return ParsedRaw(self.raw.where(condition), self.staged.where(condition))

    def union(self, other: ParsedRaw) -> ParsedRaw:
        return ParsedRaw(
            self.raw.unionByName(other.raw), self.staged.union(other.staged)
        )


class ParsedDayCache:
    """Parses each raw partition on first access and caches it until it is overwritten."""

    def __init__(self, raw: DatePartitionedTable):
        self._raw = raw
        self._parts: list[tuple[set[tuple[date, str]], DataFrame]] = []

    def read(self, days: Collection[date] | None = None) -> ParsedRaw:
        """Return the current raw and staged rows for the given days, or all days by default."""
        versions = {
            (date.fromisoformat(day), stamp)
            for day, stamp in self._raw.stamps().items()
        }
        pending = {
            version for version in versions if days is None or version[0] in days
        }
        staged = []
        for cached_versions, cached_df in self._parts:
            if cached_days := sorted(day for day, _ in cached_versions & pending):
                staged.append(cached_df.where(col("snapshot_date").isin(cached_days)))
                pending -= cached_versions
        if pending or not staged:
            staged.append(
                ParsedRaw.of(self._raw.read(day for day, _ in pending)).staged
            )
            self._parts.append((pending, staged[-1]))
        return ParsedRaw(self._raw.read(days), reduce(DataFrame.union, staged))


def build_in_full(
    warehouse: Warehouse,
    raw: DataFrame | ParsedRaw | None = None,
    history: DataFrame | None = None,
) -> BuildResult:
    """Rebuild the marts from all raw partitions and publish them if the quality checks pass.

    `raw` overrides the warehouse's raw table, and `history` overrides its published history. Builds
    over largely the same rows can pass a shared `ParsedRaw` to avoid reparsing.
    """
    if raw is not None:
        parsed = raw if isinstance(raw, ParsedRaw) else ParsedRaw.of(raw)
        return _attempt_publish(warehouse, parsed, history, raw_days={})
    raw_days = warehouse.raw.stamps()
    return _attempt_publish(
        warehouse, ParsedRaw.of(warehouse.raw.read()), history, raw_days
    )


def build_new_days(
    warehouse: Warehouse,
    history: DataFrame | None = None,
    parsed: ParsedDayCache | None = None,
) -> BuildResult:
    """Build incrementally where possible, publishing the same tables as a full build.

    The base is the latest release whose raw partitions are still an unchanged prefix of the raw
    table. Only later partitions are parsed, written and checked, so a normal run processes one day
    and a correction reprocesses from the corrected day onward. Partitions cached in `parsed` are
    not reparsed.
    """
    parsed = parsed or ParsedDayCache(warehouse.raw)
    raw_days = warehouse.raw.stamps()
    versions = list(raw_days.items())
    for base in warehouse.releases.published():
        processed = list(base.notes["raw_days"].items())
        is_prefix = (
            0 < len(processed) < len(versions)
            and versions[: len(processed)] == processed
        )
        # Releases that predate storing failing keys lack this metadata and cannot serve as a base.
        if is_prefix and "loose_parts" in base.notes:
            days = [date.fromisoformat(day) for day, _ in versions[len(processed) :]]
            return build_incremental(warehouse, base, days, history, parsed)
    return _attempt_publish(warehouse, parsed.read(), history, raw_days)


def build_incremental(
    warehouse: Warehouse,
    base: Release,
    days: Collection[date],
    history: DataFrame | None = None,
    parsed: ParsedDayCache | None = None,
) -> BuildResult:
    """Publish a release that extends `base` with later `days`, reading only those raw partitions.

    Its tables and quality report match a full build over the base and new days combined.
    """
    base_days = base.notes["raw_days"]
    if not base_days or not days or min(days).isoformat() <= max(base_days):
        raise ValueError("Only days after a release's own raw days can be added to it.")
    stamps = warehouse.raw.stamps()
    new_days = {
        day: stamp for day, stamp in stamps.items() if date.fromisoformat(day) in days
    }
    parsed = parsed or ParsedDayCache(warehouse.raw)
    return _attempt_publish(
        warehouse, parsed.read(days), history, base_days | new_days, base
    )


def dry_run(raw: DataFrame, history: DataFrame) -> list[CheckResult]:
    """Return the quality check results of a full build without writing a release."""

    def checkpoint_table(table: Table, df: DataFrame) -> DataFrame:
        # Skip the daily fact table: it is as large as staging and only a projection of it.
        return df if table is DAILY_PRICES else checkpoint(df)

    return _build_and_test(ParsedRaw.of(raw), history, None, checkpoint_table).outcomes


def _attempt_publish(
    warehouse: Warehouse,
    parsed: ParsedRaw,
    history: DataFrame | None,
    raw_days: dict[str, str],
    base: Release | None = None,
) -> BuildResult:
    history = warehouse.published(HISTORY) if history is None else checkpoint(history)
    release = warehouse.releases.begin()
    uncompacted_parts = (
        (base.notes["loose_parts"] + 1) % ADDITIONS_PER_PART if base else 0
    )
    parts_to_compact = 0 if uncompacted_parts else ADDITIONS_PER_PART - 1

    def write_table(table: Table, df: DataFrame) -> DataFrame:
        is_append_only = table in (*DAILY_TABLES, QUALITY_FAILURES)
        return release.write(
            table, df, base if is_append_only else None, parts_to_compact
        )

    known_models = base.read(MODEL_DIMENSION) if base else None
    outcomes, failures = _build_and_test(parsed, history, known_models, write_table)
    if base:
        outcomes = merge_earlier_outcomes(outcomes, base.read(QUALITY_REPORT))
    run_concurrently(
        warehouse.spark,
        lambda: write_table(
            QUALITY_REPORT, QUALITY_REPORT.from_rows(warehouse.spark, outcomes)
        ),
        lambda: write_table(QUALITY_FAILURES, failures),
    )
    result = BuildResult(release, outcomes)
    for outcome in result.outcomes:
        if outcome.failures:
            logger.log(
                logging.ERROR if outcome.status == "error" else logging.WARNING, outcome
            )
    if result.is_published:
        release.publish(raw_days=raw_days, loose_parts=uncompacted_parts)
        publish_views(warehouse.raw.read() if base else parsed.raw)
        if warehouse.database:
            register_tables(release, MARTS, warehouse.database)
    return result


def _build_and_test(
    parsed: ParsedRaw,
    history: DataFrame,
    known_models: DataFrame | None,
    keep: Materializer,
) -> SuiteResult:
    return run_suite(
        parsed.staged, lambda: _derive_tables(parsed, history, known_models, keep)
    )


def _derive_tables(
    parsed: ParsedRaw,
    history: DataFrame,
    known_models: DataFrame | None,
    keep: Materializer,
) -> dict[str, DataFrame]:
    staged = parsed.staged
    spark = parsed.staged.sparkSession
    tables = {LATEST.name: latest_models(staged)}

    def add_table(table: Table, df: DataFrame) -> DataFrame:
        tables[table.name] = keep(table, df)
        return tables[table.name]

    def build_history() -> DataFrame:
        day = get_day_to_merge(history, staged)
        return add_table(HISTORY, merge_day(history, staged, day) if day else history)

    def build_history_and_dependent_marts() -> None:
        merged, first_last_df = run_concurrently(
            spark,
            build_history,
            lambda: stage_first_and_last(parsed.raw, marts.DIMENSION_ATTRIBUTES),
        )
        run_concurrently(
            spark,
            lambda: add_table(
                MODEL_DIMENSION,
                marts.model_dimension(first_last_df, merged, known_models),
            ),
            lambda: add_table(PRICE_CHANGES, marts.price_changes(merged)),
        )

    daily_prices = marts.daily_prices(staged)
    run_concurrently(
        spark,
        build_history_and_dependent_marts,
        lambda: add_table(DAILY_PRICES, daily_prices),
        lambda: add_table(PROVIDER_SUMMARY, marts.provider_daily_summary(daily_prices)),
    )
    return tables
