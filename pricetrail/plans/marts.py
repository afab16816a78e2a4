"""Star schema marts: three dimensions, two fact tables and a summary table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    month,
    percentile_approx,
    quarter,
    weekday,
    weekofyear,
    when,
    year,
)

from pricetrail.functions.dates import week_start
from pricetrail.functions.keys import surrogate_key
from pricetrail.functions.prices import blended_price, paid, paid_offer, percent_change
from pricetrail.operators.calendar import calendar_window, forward_fill
from pricetrail.operators.snapshots import get_latest_per_key, newest_day
from pricetrail.operators.windows import sum_before
from pricetrail.plans.history import with_change_type
from pricetrail.plans.staging import stage_last_seen
from pricetrail.schemas import (
    BLENDED_PRICE,
    DAILY_PRICES,
    INPUT_PRICE,
    MODEL_DIMENSION,
    OUTPUT_PRICE,
    PRICE_CHANGES,
    PROVIDER_SUMMARY,
    STAGED,
)
from pricetrail.session import built_once

PRICE_COLUMN_BY_SIDE = {"input": INPUT_PRICE, "output": OUTPUT_PRICE}

# The staged columns that each mart is built from.
DAILY_SOURCE_COLUMNS = [name for name in DAILY_PRICES.columns if name in STAGED.columns]
DIMENSION_ATTRIBUTES = [
    name for name in MODEL_DIMENSION.names[1:] if name in STAGED.columns
]

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1_000


def with_blended_price(staged: DataFrame) -> DataFrame:
    return staged.withColumn(BLENDED_PRICE, blended_price(INPUT_PRICE, OUTPUT_PRICE))


def daily_prices(staged: DataFrame) -> DataFrame:
    """Build the daily fact table of limits and prices per listed model and snapshot date."""
    return with_blended_price(staged).selectExpr(DAILY_PRICES.names)


def model_dimension(
    staged: DataFrame, history: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Return every model ever listed, with its latest attributes, date range and version count.

    For an incremental build, pass the existing dimension as `earlier`. `staged` then only needs
    the snapshots after those it covers.
    """
    models = get_latest_per_key(
        staged, "model_id", "snapshot_date", DIMENSION_ATTRIBUTES, earlier
    )
    return _with_status(models, history, newest_day(staged, "snapshot_date"))


def model_dimension_from_raw(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Build the model dimension with far less parsing, for callers that do not need staged data."""
    models = stage_last_seen(raw, DIMENSION_ATTRIBUTES)
    return _with_status(models, history, newest_day(raw, "snapshot_date"))


def _with_status(
    models: DataFrame, history: DataFrame, latest_date: Column
) -> DataFrame:
    version_counts = history.groupBy("model_id").agg(
        count("*").alias("price_version_count")
    )
    return (
        models.join(version_counts, "model_id", "left")
        .fillna({"price_version_count": 0})
        .withColumn("is_active", col("last_seen_date") == latest_date)
        .selectExpr(MODEL_DIMENSION.names)
    )


def price_comparison_columns(old_prices: Column) -> dict[str, Column]:
    """Build old, new and percent change columns for the input and output prices.

    `old_prices` is a struct containing both previous prices.
    """
    columns = {}
    for side, price in PRICE_COLUMN_BY_SIDE.items():
        columns[f"old_{side}_price"] = old_prices[price]
        columns[f"new_{side}_price"] = col(price)
        columns[f"{side}_price_change_pct"] = percent_change(
            old_prices[price], col(price)
        )
    return columns


def price_changes(history: DataFrame, hot: Sequence[str] | None = None) -> DataFrame:
    """Build the price change fact table by comparing each version with the previous one.

    Each model's first version is excluded. Pass `hot=()` to skip hot key detection when the history
    has at most one version per model and day.
    """
    versions = with_change_type(history, hot, earlier_versions=sum_before(lit(1)))
    return (
        versions.where("earlier_versions > 0")
        .selectExpr("*", "earlier_versions + 1 AS version_number")
        .withColumns(_change_columns())
        .selectExpr(PRICE_CHANGES.names)
    )


@built_once
def _change_columns() -> dict[str, Column]:
    return {
        "price_change_id": surrogate_key("model_id", "version_number"),
        "changed_on": col("snapshot_date"),
        **price_comparison_columns(col("previous")),
        "old_context_length": col("previous.context_length"),
        "new_context_length": col("context_length"),
        "is_current_version": isnull("valid_to"),
    }


def provider_totals() -> list[Column]:
    """Return the daily provider measures that can be merged from partial aggregates."""
    return [
        count("*").alias("model_count"),
        count_if("is_free").alias("free_model_count"),
        F.max("context_length").alias("max_context_length"),
        F.min(paid_offer(BLENDED_PRICE)).alias("cheapest"),
    ]


def unpack_cheapest(rows: DataFrame) -> DataFrame:
    """Flatten the `cheapest` struct into model id and blended price columns."""
    return rows.withColumns(
        {
            "cheapest_paid_model_id": col("cheapest.model_id"),
            "cheapest_paid_blended_price": col("cheapest.price"),
        }
    ).drop("cheapest")


def provider_daily_summary(daily: DataFrame) -> DataFrame:
    """Aggregate counts, max context length, and median and lowest paid price per provider and day.

    Every measure is partially aggregated before the shuffle (the median with a quantile sketch), so
    a provider with most of the models does not cause skew.
    """
    median = percentile_approx(paid(BLENDED_PRICE), 0.5, SKETCH_ACCURACY)
    summary = daily.groupBy("snapshot_date", "provider").agg(
        *provider_totals(), median.alias("median_paid_blended_price")
    )
    return (
        unpack_cheapest(summary)
        .withColumn("provider_day_id", surrogate_key("provider", "snapshot_date"))
        .selectExpr(PROVIDER_SUMMARY.names)
    )


def provider_dimension(models: DataFrame) -> DataFrame:
    """Aggregate the model dimension by provider. Free model counts and prices use active models only."""
    active_price = when(col("is_active"), paid(INPUT_PRICE))
    return models.groupBy("provider").agg(
        count("*").alias("model_count"),
        count_if("is_active").alias("active_model_count"),
        count_if(col("is_active") & col("is_free")).alias("free_model_count"),
        F.min("first_seen_date").alias("first_seen_date"),
        F.max("last_seen_date").alias("last_seen_date"),
        bool_or("is_active").alias("is_active"),
        F.sum("price_version_count").alias("price_version_count"),
        F.min(active_price).alias("min_paid_input_price"),
        F.max(active_price).alias("max_paid_input_price"),
    )


def date_dimension(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Build the date dimension spanning the raw table and the history, flagging loaded dates."""
    days = raw.selectExpr("snapshot_date", "snapshot_date AS loaded").unionByName(
        history.select("snapshot_date"), allowMissingColumns=True
    )
    latest_loaded_date = F.max("loaded").over(calendar_window("snapshot_date"))
    snapshot_dates = (
        days.groupBy("snapshot_date")
        .agg(F.max("loaded").alias("loaded"))
        .withColumn("latest_loaded_date", latest_loaded_date)
    )
    day = col("calendar_date")
    return forward_fill(snapshot_dates, "snapshot_date", "calendar_date").select(
        day,
        year(day).alias("calendar_year"),
        quarter(day).alias("calendar_quarter"),
        month(day).alias("calendar_month"),
        weekofyear(day).alias("iso_week"),
        week_start(day).alias("week_start"),
        (weekday(day) + 1).alias("day_of_week"),
        day.eqNullSafe(col("latest_loaded_date")).alias("is_loaded"),
        "latest_loaded_date",
    )
