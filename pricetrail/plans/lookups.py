"""Point-in-time price lookups against the price history and the daily fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    isnotnull,
    isnull,
    least,
    struct,
    when,
)

from pricetrail.functions.dates import utc_day
from pricetrail.functions.prices import cost_in_microdollars, to_dollars
from pricetrail.operators.calendar import forward_fill, join_calendar
from pricetrail.operators.joins import as_of_join
from pricetrail.operators.json_fields import filter_without_pushdown
from pricetrail.operators.skew import detect_hot_keys
from pricetrail.operators.snapshots import newest_day, get_latest_snapshot
from pricetrail.plans.marts import price_comparison_columns
from pricetrail.schemas import BLENDED_PRICE, INPUT_PRICE, OUTPUT_PRICE


def price_as_of(lookups: DataFrame, history: DataFrame) -> DataFrame:
    """Return each distinct lookup with its `status` and, if `listed`, the effective version.

    Only the latest version starting at or before `price_at` is considered, so overlapping versions
    still produce one row per lookup.
    """
    price_columns = [INPUT_PRICE, OUTPUT_PRICE, "is_variable_pricing"]
    hot_keys = detect_hot_keys(
        lookups.select("model_id").union(history.select("model_id")), "model_id"
    )
    joined = as_of_join(
        lookups.distinct(),
        history,
        "model_id",
        "price_at",
        ["valid_to", *price_columns],
        hot_keys,
    )
    is_expired = col("version.valid_to") <= col("price_at")
    status = (
        when(isnull("model_id") | isnull("price_at"), "invalid")
        .when(~col("is_known"), "unknown_model")
        .when(isnull("version") | is_expired, "not_listed")
        .otherwise("listed")
    )
    effective_version = when(col("status") == "listed", col("version"))
    return joined.withColumn("status", status).select(
        *lookups.columns,
        "status",
        *[
            effective_version[name].alias(name)
            for name in ["valid_from", *price_columns]
        ],
    )


def get_most_requested_model(lookups: DataFrame, known_models: DataFrame) -> str | None:
    """Return the known model id with the most distinct lookups, breaking ties by smallest id."""
    lookup_counts = lookups.groupBy("model_id").agg(
        count_distinct("lookup_id").alias("lookups")
    )
    candidates = lookup_counts.join(
        known_models.select("model_id").distinct(), "model_id"
    )
    top_model = candidates.orderBy(desc("lookups"), "model_id").first()
    return top_model.model_id if top_model else None


def token_cost() -> Column:
    """Compute a row's token cost in microdollars, or null if either price is null or negative."""
    input_price = col(INPUT_PRICE)
    output_price = col(OUTPUT_PRICE)
    return when(
        (input_price >= 0) & (output_price >= 0),
        cost_in_microdollars(col("input_tokens"), input_price)
        + cost_in_microdollars(col("output_tokens"), output_price),
    )


def cost_by_provider(
    lookups: DataFrame, history: DataFrame, latest: DataFrame
) -> DataFrame:
    """Aggregate token volumes per provider, with costs at both point-in-time and latest prices."""
    per_model = (
        price_as_of(lookups.drop("asked_at"), history)
        .withColumn("cost", token_cost())
        .where("cost IS NOT NULL")
        .fillna(0, ["input_tokens", "output_tokens"])
        .groupBy("model_id")
        .agg(
            count("*").alias("lookups"),
            *[
                F.sum(name).alias(name)
                for name in ("input_tokens", "output_tokens", "cost")
            ],
        )
    )
    current_prices = filter_without_pushdown(
        latest, isnotnull(INPUT_PRICE) & isnotnull(OUTPUT_PRICE)
    )
    return (
        per_model.join(current_prices, "model_id")
        .groupBy("provider")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("lookups", "input_tokens", "output_tokens")
            ],
            to_dollars(F.sum("cost")).alias("cost_then"),
            to_dollars(F.sum(token_cost())).alias("cost_now"),
        )
    )


def price_on_day(lookups: DataFrame, daily: DataFrame) -> DataFrame:
    """Join each distinct lookup to the daily prices of the latest snapshot on or before `price_at`.

    The join keys are model and day. Adaptive query execution handles skew from frequently
    requested keys.
    """
    loaded_days = daily.select(col("snapshot_date").alias("priced_on")).distinct()
    requested_day = utc_day("price_at")
    capped_day = least(requested_day, newest_day(daily, "snapshot_date"))
    distinct_lookups = lookups.select(
        "lookup_id",
        "model_id",
        when(requested_day.isNotNull(), capped_day).alias("day"),
    ).distinct()

    price_columns = [INPUT_PRICE, OUTPUT_PRICE, BLENDED_PRICE]
    facts = daily.selectExpr(
        "model_id", "snapshot_date AS priced_on", "true AS is_listed", *price_columns
    )
    return (
        join_calendar(
            distinct_lookups,
            forward_fill(loaded_days, "priced_on", "day"),
            "day",
            "left",
        )
        .join(facts, ["model_id", "priced_on"], "left")
        .fillna({"is_listed": False})
        .select("lookup_id", "model_id", "priced_on", "is_listed", *price_columns)
    )


def compare_historical_prices(daily: DataFrame, lookback_days: int = 14) -> DataFrame:
    """Compare each listed model's prices with the latest snapshot at least `lookback_days` earlier.

    Only those two snapshots are read.
    """
    day = col("snapshot_date")
    eligible_snapshots = daily.where(
        day <= date_sub(newest_day(daily, "snapshot_date"), lookback_days)
    )
    baseline_date = newest_day(eligible_snapshots, "snapshot_date")
    baseline_prices = daily.where(day == baseline_date).select(
        "model_id", struct(INPUT_PRICE, OUTPUT_PRICE).alias("old")
    )
    return (
        get_latest_snapshot(daily, "snapshot_date")
        .join(baseline_prices, "model_id", "left")
        .select(
            "model_id",
            "provider",
            baseline_date.alias("compared_on"),
            isnotnull("old").alias("was_listed"),
            *[
                value.alias(name)
                for name, value in price_comparison_columns(col("old")).items()
            ],
        )
    )
