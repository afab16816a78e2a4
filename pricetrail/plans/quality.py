"""Data quality checks that validate a build before it is published."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from pricetrail.functions.labels import CHANGE_TYPES
from pricetrail.operators.checks import (
    Check,
    CheckResult,
    Tables,
    accepted_values,
    count_status,
    non_negative,
    not_null,
    relationships,
    run_checks,
    union_tables,
    unique,
)
from pricetrail.schemas import (
    DAILY_PRICES,
    HISTORY,
    INPUT_PRICE,
    LATEST,
    MODEL_DIMENSION,
    OUTPUT_PRICE,
    PRICE_CHANGES,
    PROVIDER_SUMMARY,
    STAGED,
)
from pricetrail.sources.table import Table

QUALITY_REPORT = Table(
    "quality_report",
    {
        "table_name": "string",
        "column_name": "string",
        "check_name": "string",
        "severity": "string",
        "failures": "bigint",
        "status": "string",
    },
)

QUALITY_FAILURES = Table(
    "quality_failures",
    {
        **QUALITY_REPORT.pick("table_name", "column_name", "check_name", "severity"),
        "row_key": "string",
        **STAGED.pick("model_id", "snapshot_date"),
        "row_count": "bigint",
    },
)

# Primary key column of each checked table.
ROW_KEYS = {
    STAGED.name: "model_snapshot_id",
    LATEST.name: "model_id",
    MODEL_DIMENSION.name: "model_id",
    DAILY_PRICES.name: "model_snapshot_id",
    PRICE_CHANGES.name: "price_change_id",
    PROVIDER_SUMMARY.name: "provider_day_id",
}

# Severity of each not-null check on the staging table.
STAGED_NULL_SEVERITIES = {
    "model_snapshot_id": "error",
    "snapshot_date": "error",
    "model_id": "error",
    "provider": "error",
    "model_name": "warn",
    "context_length": "warn",
}


def _primary_key_checks(table: Table) -> list[Check]:
    key_column = ROW_KEYS[table.name]
    return [unique(table.name, key_column), not_null(table.name, key_column)]


STAGING_CHECKS = (
    unique(STAGED.name, "model_snapshot_id"),
    *[not_null(STAGED.name, *entry) for entry in STAGED_NULL_SEVERITIES.items()],
    non_negative(STAGED.name, "prices", [INPUT_PRICE, OUTPUT_PRICE]),
)

DOWNSTREAM_CHECKS = (
    *_primary_key_checks(LATEST),
    *_primary_key_checks(MODEL_DIMENSION),
    not_null(MODEL_DIMENSION.name, "provider"),
    not_null(MODEL_DIMENSION.name, "is_active"),
    *_primary_key_checks(DAILY_PRICES),
    not_null(DAILY_PRICES.name, "model_id"),
    relationships(DAILY_PRICES.name, "model_id", MODEL_DIMENSION.name),
    *_primary_key_checks(PRICE_CHANGES),
    accepted_values(PRICE_CHANGES.name, "change_type", CHANGE_TYPES),
    *_primary_key_checks(PROVIDER_SUMMARY),
)

ALL_CHECKS = (*STAGING_CHECKS, *DOWNSTREAM_CHECKS)


class _ControlTotalSpec(NamedTuple):
    """SQL expressions aggregated into a table's control totals."""

    price: str = INPUT_PRICE
    first_day: str = "snapshot_date"
    last_day: str = "snapshot_date"
    is_current: str = "CAST(NULL AS boolean)"


_CONTROL_TOTAL_SPECS = {
    HISTORY.name: _ControlTotalSpec(is_current="valid_to IS NULL"),
    MODEL_DIMENSION.name: _ControlTotalSpec(
        INPUT_PRICE, "first_seen_date", "last_seen_date", "is_active"
    ),
    PRICE_CHANGES.name: _ControlTotalSpec(
        "new_input_price", "changed_on", "changed_on", "is_current_version"
    ),
    PROVIDER_SUMMARY.name: _ControlTotalSpec("cheapest_paid_blended_price"),
}


class SuiteResult(NamedTuple):
    """One result per check in `ALL_CHECKS`, plus the `QUALITY_FAILURES` rows for failed checks."""

    outcomes: list[CheckResult]
    failures: DataFrame


def run_suite(staged: DataFrame, build_downstream: Callable[[], Tables]) -> SuiteResult:
    """Validate staging, then build and validate the downstream tables.

    If a staging check reports an error, the downstream tables are not built and their checks are
    reported as skipped.
    """
    tables = {STAGED.name: staged}
    outcomes = run_checks(tables, STAGING_CHECKS)
    if count_status(outcomes, "error"):
        outcomes += [CheckResult.of(check, None) for check in DOWNSTREAM_CHECKS]
    else:
        tables |= build_downstream()
        outcomes += run_checks(tables, DOWNSTREAM_CHECKS)
    failed_checks = [
        check for check, outcome in zip(ALL_CHECKS, outcomes) if outcome.failures
    ]
    failing_keys = [_find_failing_keys(check, tables) for check in failed_checks]
    empty_failures = QUALITY_FAILURES.empty(staged.sparkSession)
    return SuiteResult(outcomes, reduce(DataFrame.union, failing_keys, empty_failures))


def _find_failing_keys(check: Check, tables: Tables) -> DataFrame:
    failing_rows = check.offending_rows(tables)
    context_columns = [
        (
            col(name) if name in failing_rows.columns else lit(None).cast(data_type)
        ).alias(name)
        for name, data_type in STAGED.pick("model_id", "snapshot_date").items()
    ]
    key_counts = failing_rows.groupBy(
        col(ROW_KEYS[check.table]).alias("row_key"), *context_columns
    ).count()
    return key_counts.select(
        *map(lit, (check.table, check.column, check.name, check.severity)), "*"
    )


def merge_earlier_outcomes(
    outcomes: Sequence[CheckResult], previous_report: DataFrame
) -> list[CheckResult]:
    """Merge an incremental run's check results with the stored report for earlier dates.

    Only daily-grain tables are checked incrementally. Their keys include the date, so failure
    counts are additive.
    """
    is_incremental = col("table_name").isin(
        STAGED.name, DAILY_PRICES.name, PROVIDER_SUMMARY.name
    )
    previous_failures = {
        row[:3]: row.failures for row in previous_report.where(is_incremental).collect()
    }
    return [
        (
            outcome
            if outcome.failures is None
            else CheckResult.of(
                check, outcome.failures + previous_failures.get(outcome[:3], 0)
            )
        )
        for check, outcome in zip(ALL_CHECKS, outcomes)
    ]


def compute_control_totals(
    tables: Tables, by: Sequence[str] = ("provider",)
) -> DataFrame:
    """Compute per-table row counts, price sums, date ranges and current-row counts to reconcile builds."""
    projections = {}
    for name, df in tables.items():
        control_exprs = (
            _CONTROL_TOTAL_SPECS.get(name, _ControlTotalSpec())._asdict().items()
        )
        label = "history" if name == HISTORY.name else name
        projections[label] = df.selectExpr(
            *by, *[f"{expr} AS {alias}" for alias, expr in control_exprs]
        )
    return (
        union_tables(projections, "table_name", [*by, *_ControlTotalSpec._fields])
        .groupBy("table_name", *by)
        .agg(
            count("*").alias("row_count"),
            F.sum("price").cast("decimal(38,6)").alias("price_sum"),
            F.min("first_day").alias("oldest_day"),
            F.max("last_day").alias("newest_day"),
            F.sum(col("is_current").cast("int")).alias("current_rows"),
        )
    )
