"""Feed monitoring reports: freshness, missing loads, schema drift and parse failures."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_add,
    flatten,
    inline,
    isnull,
    lag,
    lead,
    lit,
    map_entries,
    schema_of_variant,
    sha2,
    struct,
    transform,
    unhex,
    unix_micros,
    when,
)

from pricetrail.functions.dates import to_inclusive_end_date, day_start, utc_day
from pricetrail.functions.json_values import (
    json_type,
    get_variant_field,
    parse_strictly,
)
from pricetrail.functions.keys import extract_provider
from pricetrail.functions.prices import per_million_tokens, sign_of
from pricetrail.operators.calendar import (
    calendar_window,
    build_date_spine,
    forward_fill,
)
from pricetrail.operators.joins import filter_by_keys
from pricetrail.operators.json_fields import JsonField, with_json_fields
from pricetrail.operators.snapshots import newest_day, with_adjacent_days
from pricetrail.plans.responses import MIN_RECORDS
from pricetrail.plans.staging import QUOTE_FIELDS, RECORD_FIELDS
from pricetrail.session import checkpoint

# Freshness thresholds for the age of the latest load.
WARN_AFTER = timedelta(days=2)
ERROR_AFTER = timedelta(days=4)

_MICROSECOND = timedelta(microseconds=1)


def freshness_at(raw: DataFrame, now: Column) -> DataFrame:
    """Return one row with the freshness status as of `now`: `pass`, `warn` or `error`."""
    loads = raw.where(col("loaded_at") <= now)
    return _with_freshness_status(
        loads.agg(now.alias("checked_at"), F.max("loaded_at").alias("max_loaded_at"))
    )


def freshness_timeline(
    raw: DataFrame, time_of_day: timedelta = timedelta(hours=14), days_after: int = 10
) -> DataFrame:
    """Simulate a daily freshness check from the first snapshot to `days_after` the latest."""
    end_date = date_add(F.max("snapshot_date"), days_after)
    checks = build_date_spine(raw, F.min("snapshot_date"), end_date, "day").withColumn(
        "is_check", lit(True)
    )
    first_check_date = date_add(
        to_inclusive_end_date(col("loaded_at") - lit(time_of_day)), 1
    )
    loads = raw.where("loaded_at IS NOT NULL").select(
        first_check_date.alias("day"), "loaded_at"
    )
    timeline = (
        checks.unionByName(loads, allowMissingColumns=True)
        .groupBy("day")
        .agg(F.max("is_check").alias("is_check"), F.max("loaded_at").alias("loaded_at"))
        .withColumn("max_loaded_at", F.max("loaded_at").over(calendar_window("day")))
    )
    checked_at = day_start("day") + lit(time_of_day)
    return _with_freshness_status(
        timeline.where("is_check").select(
            checked_at.alias("checked_at"), "max_loaded_at"
        )
    )


def _with_freshness_status(checks: DataFrame) -> DataFrame:
    age_micros = unix_micros("checked_at") - unix_micros("max_loaded_at")
    status = (
        when(age_micros <= WARN_AFTER // _MICROSECOND, "pass")
        .when(age_micros <= ERROR_AFTER // _MICROSECOND, "warn")
        .otherwise("error")
    )
    age_seconds = call_function("div", age_micros, lit(1_000_000))
    return checks.withColumns({"age_seconds": age_seconds, "status": status})


def load_calendar(raw: DataFrame) -> DataFrame:
    """Return the load status of each calendar day: `missing`, `too_few`, `late` or `ok`."""
    daily_loads = raw.groupBy(col("snapshot_date").alias("loaded_day")).agg(
        count("*").alias("row_count"),
        count_distinct("source_file").alias("source_files"),
        count_if(isnull("source_file") | isnull("loaded_at")).alias(
            "rows_without_lineage"
        ),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    row_change = col("row_count") - lag("row_count").over(calendar_window("loaded_day"))
    calendar = forward_fill(
        daily_loads.withColumn("row_change", row_change), "loaded_day", "snapshot_date"
    )

    has_rows = col("snapshot_date") == col("loaded_day")
    status = (
        when(~has_rows, "missing")
        .when(col("row_count") < MIN_RECORDS, "too_few")
        .when(utc_day("last_loaded_at") > col("snapshot_date"), "late")
        .otherwise("ok")
    )
    missing_day_defaults = {
        "row_count": 0,
        "source_files": 0,
        "rows_without_lineage": 0,
        "last_loaded_at": None,
        "row_change": None,
    }
    return calendar.select(
        "snapshot_date",
        *[
            when(has_rows, col(name)).otherwise(default).alias(name)
            for name, default in missing_day_defaults.items()
        ],
        status.alias("status"),
    )


def brief_absences(raw: DataFrame) -> DataFrame:
    """Find the dates and providers with removed models that reappeared in the next snapshot.

    The history records these as removals, but many at once suggest an incomplete snapshot.
    """
    snapshots = with_adjacent_days(raw, "model_id", "snapshot_date", ["snapshot_date"])
    model_window = Window.partitionBy("model_id").orderBy("snapshot_date")
    is_transient = lead("previous_day").over(model_window) == col("removed_on")
    return (
        snapshots.withColumns(
            {"provider": extract_provider("model_id"), "is_brief": is_transient}
        )
        .where("removed_on IS NOT NULL")
        .groupBy(col("removed_on").alias("snapshot_date"), "provider")
        .agg(
            count("*").alias("removed_models"),
            count_if("is_brief").alias("back_next_day"),
        )
        .where("back_next_day > 0")
    )


def parse_failures(raw: DataFrame) -> DataFrame:
    """Count absent, parsed and unparseable values per snapshot date and typed field."""
    fields = RECORD_FIELDS | QUOTE_FIELDS
    typed_fields = {name: field for name, field in fields.items() if not field.is_text}
    raw_fields = {
        f"sent_{name}": JsonField(field.path, "any")
        for name, field in typed_fields.items()
    }

    def count_parse_results(name: str) -> Column:
        value = col(name)
        if name in QUOTE_FIELDS:
            # A negative quote counts as parsed; one that overflows the price type counts as failed.
            value = when(sign_of(value) < 0, 0).otherwise(per_million_tokens(value))
        present_count = count(f"sent_{name}")
        return struct(
            lit(typed_fields[name].path).alias("field_path"),
            (count("*") - present_count).alias("absent_rows"),
            count(value).alias("parsed_rows"),
            (present_count - count(value)).alias("failed_rows"),
        )

    return (
        with_json_fields(raw, "raw_json", typed_fields | raw_fields)
        .groupBy("snapshot_date")
        .agg(array(*map(count_parse_results, typed_fields)).alias("fields"))
        .select("snapshot_date", inline("fields"))
    )


def schema_drift(raw: DataFrame) -> DataFrame:
    """List each field path and JSON type, up to two levels deep, with first and last seen dates.

    Records share a few distinct schemas, so rows are counted per model and schema hash, and fields
    are extracted from only one sample record per schema.
    """
    schema_hash = unhex(sha2(schema_of_variant(parse_strictly("raw_json")), 256))
    schema_stats = checkpoint(
        raw.groupBy("model_id", schema_hash.alias("shape")).agg(
            count("*").alias("rows"),
            F.min("snapshot_date").alias("first_day"),
            F.max("snapshot_date").alias("last_day"),
        )
    )
    sample_key = F.min(struct("model_id", col("first_day").alias("snapshot_date")))
    sample_keys = (
        schema_stats.groupBy("shape")
        .agg(sample_key.alias("example"))
        .select("example.*")
    )
    schema_fields = filter_by_keys(raw, sample_keys).select(
        schema_hash.alias("shape"),
        _extract_field_types(parse_strictly("raw_json")).alias("fields"),
    )
    field_stats = (
        schema_stats.join(checkpoint(schema_fields), "shape")
        .select("*", inline("fields"))
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct("model_id").alias("model_count"),
            F.min("first_day").alias("first_seen_date"),
            F.max("last_day").alias("last_seen_date"),
        )
    )
    return field_stats.withColumns(
        {
            "is_new": col("first_seen_date") > raw.agg(F.min("snapshot_date")).scalar(),
            "is_gone": col("last_seen_date") < newest_day(raw, "snapshot_date"),
        }
    )


def _extract_field_types(record: Column) -> Column:
    """Return the distinct (field_path, json_type) pairs in the top two levels of a record."""

    def get_entries(value: Column) -> Column:
        return map_entries(get_variant_field(value, "$", "map<string, variant>"))

    def describe_field(path: Column, value: Column) -> Column:
        return struct(path.alias("field_path"), json_type(value).alias("json_type"))

    def describe_with_children(parent: Column) -> Column:
        child_fields = transform(
            get_entries(parent["value"]),
            lambda child: describe_field(
                concat_ws(".", parent["key"], child["key"]), child["value"]
            ),
        )
        parent_field = array(describe_field(parent["key"], parent["value"]))
        return concat(parent_field, coalesce(child_fields, array()))

    return array_distinct(
        flatten(transform(get_entries(record), describe_with_children))
    )
