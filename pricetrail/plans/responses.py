"""Validation of fetched responses before archiving, and fetch reliability reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    max_by,
    posexplode_outer,
    struct,
    to_json,
    when,
)

from pricetrail.functions.json_values import (
    decode,
    decoded_value,
    is_well_formed,
    get_variant_field,
    parse_strictly,
)
from pricetrail.operators.skew import drop_hot_duplicates

# A response with fewer records is treated as incomplete rather than as a smaller catalogue.
MIN_RECORDS = 50

# Rate limits and server errors may be transient, so they are retryable, like timeouts.
TRANSIENT_STATUSES = (429, *range(500, 600))

# Variants distinguish an id of 7 from "7", and null pricing from a missing pricing key.
_RECORDS_SCHEMA = "array<struct<id: variant, pricing: variant>>"

_FAILURE_CONDITIONS = {
    "timeouts": "http_status IS NULL",
    "rate_limits": "http_status = 429",
    "server_errors": "http_status >= 500",
    "refusals": "http_status < 500 AND http_status NOT IN (200, 429)",
    "bad_bodies": "http_status = 200 AND verdict != 'ok'",
}


def grade_responses(responses: DataFrame, min_records: int = MIN_RECORDS) -> DataFrame:
    """Validate and deduplicate responses, adding `verdict`, `record_count` and `bad_records`.

    The verdict is `ok` or the first failed check: `http_error`, `no_data_list`,
    `too_few_records` or `missing_fields`. Response bodies are validated without being shuffled.
    """
    bad_records = F.filter(
        "records", lambda record: _is_missing_id(record) | _is_missing_pricing(record)
    )
    verdict = (
        when(~col("http_status").eqNullSafe(200), "http_error")
        .when(isnull("record_count"), "no_data_list")
        .when(col("record_count") < min_records, "too_few_records")
        .when(col("bad_records") > 0, "missing_fields")
        .otherwise("ok")
    )
    counts = {
        "record_count": array_size("records").cast("bigint"),
        "bad_records": array_size(bad_records).cast("bigint"),
    }
    return (
        _with_records(responses)
        .withColumns(counts)
        .drop("records")
        .distinct()
        .withColumn("verdict", verdict)
    )


def get_latest_valid_responses(validation_results: DataFrame) -> DataFrame:
    """Return the latest valid `response_id` to archive for each snapshot date and shard."""
    sort_key = struct("fetched_at", "response_id")
    return (
        validation_results.where("verdict = 'ok'")
        .groupBy("snapshot_date", "shard_id")
        .agg(F.max(sort_key).alias("last"))
        .select("last.response_id")
    )


def summarize_fetch_reliability(validation_results: DataFrame) -> DataFrame:
    """Count each day's shards that passed first time, on retry or never, and failures by type."""
    first_success = col("first_pass")
    return (
        _aggregate_by_shard_day(validation_results)
        .groupBy("snapshot_date")
        .agg(
            count("*").alias("shards"),
            count_if(first_success == col("first_try")).alias("passed_first_try"),
            count_if(first_success > col("first_try")).alias("passed_on_retry"),
            count_if(first_success.isNull()).alias("never_passed"),
            *[F.sum(name).alias(name) for name in ("responses", *_FAILURE_CONDITIONS)],
        )
    )


def find_failed_shards(validation_results: DataFrame) -> DataFrame:
    """Find the shards blocking a day's load and flag whether their last failure is retryable."""
    status = col("last_try.http_status")
    return (
        _aggregate_by_shard_day(validation_results)
        .where("first_pass IS NULL")
        .select(
            "snapshot_date",
            "shard_id",
            "responses",
            col("last_try.fetched_at").alias("last_fetched_at"),
            col("last_try.verdict").alias("last_verdict"),
            status.alias("last_http_status"),
            "last_try.source",
            (status.isNull() | status.isin(*TRANSIENT_STATUSES)).alias("is_transient"),
        )
    )


def _aggregate_by_shard_day(validation_results: DataFrame) -> DataFrame:
    sort_key = struct("fetched_at", "response_id")
    outcome = struct("fetched_at", "verdict", "http_status", "source")
    return validation_results.groupBy("snapshot_date", "shard_id").agg(
        count("*").alias("responses"),
        *[
            count_if(expr(condition)).alias(name)
            for name, condition in _FAILURE_CONDITIONS.items()
        ],
        F.min(sort_key).alias("first_try"),
        F.min(when(col("verdict") == "ok", sort_key)).alias("first_pass"),
        max_by(outcome, sort_key).alias("last_try"),
    )


def find_incomplete_records(responses: DataFrame) -> DataFrame:
    """Find records missing an id or a pricing key, with their 1-based position in the response."""
    key_columns = ["response_id", "snapshot_date", "shard_id"]
    record = col("record")
    # posexplode_outer stops Spark from adding an empty-array filter, which would parse twice.
    records = _with_records(responses).select(
        *key_columns, posexplode_outer("records").alias("index", "record")
    )
    flagged = records.withColumns(
        {
            "missing_id": _is_missing_id(record),
            "missing_pricing": _is_missing_pricing(record),
        }
    )
    return (
        flagged.where("index IS NOT NULL AND (missing_id OR missing_pricing)")
        .select(
            "response_id",
            (col("index") + 1).alias("position"),
            "snapshot_date",
            "shard_id",
            when(~col("missing_id"), record["id"].cast("string")).alias("model_id"),
            "missing_id",
            "missing_pricing",
        )
        .distinct()
    )


def _with_records(responses: DataFrame) -> DataFrame:
    """Replace `body` with `records`: the id and pricing of each `data` array element, or null."""
    body = when(col("http_status") == 200, col("body"))
    decoded = col("decoded")
    fallback_records = get_variant_field(
        parse_strictly(body), "$.data", _RECORDS_SCHEMA
    )
    records = when(is_well_formed(decoded), decoded_value(decoded)["data"]).otherwise(
        fallback_records
    )
    return (
        drop_hot_duplicates(responses, "response_id")
        .withColumn("decoded", decode(body, f"data: {_RECORDS_SCHEMA}"))
        .withColumn("records", records)
        .drop("body", "decoded")
    )


def _is_missing_id(record: Column) -> Column:
    # A non-empty string id serializes to JSON as at least one character between quotes.
    return ~coalesce(to_json(record["id"]).like('"_%"'), lit(False))


def _is_missing_pricing(record: Column) -> Column:
    return record["pricing"].isNull()
