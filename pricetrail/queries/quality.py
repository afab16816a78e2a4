"""Data quality checks and feed monitoring reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import least

from pricetrail.functions.keys import surrogate_key
from pricetrail.functions.labels import CHANGE_TYPES, KNOWN_MODALITIES
from pricetrail.jobs.build import build_in_full, dry_run
from pricetrail.operators import checks
from pricetrail.operators.json_fields import filter_without_pushdown
from pricetrail.plans import monitoring, responses
from pricetrail.plans.batches import validate_batches
from pricetrail.plans.quality import (
    QUALITY_FAILURES,
    QUALITY_REPORT,
    STAGED_NULL_SEVERITIES,
)
from pricetrail.plans.staging import stage
from pricetrail.queries.inputs import open_inputs
from pricetrail.schemas import HISTORY, INPUT_PRICE, OUTPUT_PRICE, STAGED
from pricetrail.session import run_concurrently
from pricetrail.sources.table import Table

SUITE_RESULTS = Table(
    "suite_results", {"raw_input": "string", **QUALITY_REPORT.columns}
)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 23 build checks separately on the raw table and the unvalidated load batches.

    Nothing is published. After a staging error, checks on the other tables are marked `skipped`.
    """
    inputs = open_inputs(spark, data_dir)
    sources = {"loaded": inputs.raw, "pending": inputs.pending}
    runs = run_concurrently(
        spark,
        *[partial(dry_run, raw_df, inputs.history) for raw_df in sources.values()],
    )
    results = [
        (name, *outcome)
        for name, outcomes in zip(sources, runs)
        for outcome in outcomes
    ]
    return SUITE_RESULTS.from_rows(spark, results)


def quality_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that fail each check, for the raw table and the unvalidated load batches.

    Failures are read from each build's release, which retains them even if publishing was blocked.
    """
    inputs = open_inputs(spark, data_dir)
    failures = {}
    for name, raw_df in {"pending": inputs.pending, "loaded": inputs.raw}.items():
        build = build_in_full(inputs.new_warehouse(inputs.history), raw_df)
        failures[name] = build.release.read(QUALITY_FAILURES)
    return checks.union_tables(failures, "raw_input", QUALITY_FAILURES.names)


def check_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each fetched response for archiving and report which check it fails, if any.

    A response needs HTTP 200 and a `data` list of at least 50 records, all with an ID and pricing.
    """
    id_cols = ["response_id", "snapshot_date", "shard_id"]
    responses_df = open_inputs(spark, data_dir).responses.select(
        *id_cols, "http_status", "body"
    )
    validated_df = responses.grade_responses(responses_df)
    return validated_df.select(*id_cols, "verdict", "record_count", "bad_records")


def fetch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shards per day that succeeded first try, on retry or never, with failure reasons."""
    validated_df = responses.grade_responses(open_inputs(spark, data_dir).responses)
    return responses.summarize_fetch_reliability(validated_df)


def unanswered_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shards with no valid response, which block their snapshot from being loaded.

    Pass the result to the fetch job to retry only these shards.
    """
    validated_df = responses.grade_responses(open_inputs(spark, data_dir).responses)
    return responses.find_failed_shards(validated_df)


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records in fetched responses that are missing an ID or a pricing key.

    A single such record prevents the entire response from being archived.
    """
    return responses.find_incomplete_records(open_inputs(spark, data_dir).responses)


def check_load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each load batch has its required columns, a single date and no duplicate IDs."""
    return validate_batches(open_inputs(spark, data_dir).pending)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each load batch, distinguishing exact duplicates from conflicts.

    `distinct_records` is 1 for exact duplicates, which are safe to drop.
    """
    key = surrogate_key("model_id", "snapshot_date")
    keyed_df = open_inputs(spark, data_dir).pending.withColumn("model_snapshot_id", key)
    return checks.find_duplicate_keys(
        keyed_df, ["batch_id", "model_snapshot_id"], content="raw_json"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find load batch rows that would fail a staging not-null check.

    A missing key is an `error`, while a missing name or context length is only a warning.
    """
    output_cols = ["batch_id", "snapshot_date", "model_id"]
    staged_df = stage(
        open_inputs(spark, data_dir).pending, ["batch_id", *STAGED_NULL_SEVERITIES]
    )
    return checks.find_null_values(staged_df, STAGED_NULL_SEVERITIES, output_cols)


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find model IDs referenced by fact tables or lookups but missing from the model dimension.

    These are mostly mistyped IDs and models removed before the earliest raw snapshot.
    """
    inputs = open_inputs(spark, data_dir)
    child_tables = {
        "daily_prices": inputs.daily(),
        "price_changes": inputs.changes(),
        "price_lookups": inputs.lookups,
    }
    foreign_keys_df = checks.union_tables(child_tables, "child_table", ["model_id"])
    # The dimension has a row for every raw model ID, so use the raw table to avoid parsing JSON.
    return checks.find_orphan_keys(
        foreign_keys_df, inputs.raw, "model_id", by=["child_table"]
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find change types and modalities that are not among the accepted values.

    Matching is case- and whitespace-sensitive, as are the reports that group by these values.
    """
    inputs = open_inputs(spark, data_dir)
    modalities = dict.fromkeys(
        ["input_modalities", "output_modalities"], KNOWN_MODALITIES
    )
    invalid_types_df = checks.find_unexpected_values(
        inputs.changes(), {"change_type": CHANGE_TYPES}
    )
    return invalid_types_df.union(
        checks.find_unexpected_values(inputs.staged(*modalities), modalities)
    )


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with a negative price in staging or the stored history."""
    inputs = open_inputs(spark, data_dir)
    price_cols = [INPUT_PRICE, OUTPUT_PRICE]
    tables = {STAGED.name: inputs.staged(*price_cols), HISTORY.name: inputs.history}
    prices_df = checks.union_tables(
        tables, "table_name", ["model_id", "snapshot_date", *price_cols]
    )
    return filter_without_pushdown(prices_df, least(*price_cols) < 0)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest load's age at each daily check: warn after two days, error after four.

    Checks run at 14:00 UTC and continue for ten days past the latest snapshot. Reloading any date
    resets freshness.
    """
    return monitoring.freshness_timeline(open_inputs(spark, data_dir).raw)


def load_calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each raw table date for missed runs, late loads, low row counts and missing lineage."""
    return monitoring.load_calendar(open_inputs(spark, data_dir).raw)


def brief_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find removed models that reappear in the next snapshot, which suggests dropped records."""
    return monitoring.brief_absences(open_inputs(spark, data_dir).raw)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source's JSON fields, their types and when each appeared or disappeared.

    Fields are discovered two levels deep without a predefined schema, so the report shows which
    ones staging could gain or lose.
    """
    return monitoring.schema_drift(open_inputs(spark, data_dir).raw)


def parse_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values nulled by lenient parsing per day, separately from those missing at the source.

    A spike in `failed_rows` indicates a format change in the source.
    """
    return monitoring.parse_failures(open_inputs(spark, data_dir).raw)
