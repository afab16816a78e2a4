"""Price time series and distributions derived from the daily price fact table."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    first,
    isnotnull,
    lag,
    lit,
    log,
    percentile_approx,
    row_number,
    when,
)

from pricetrail.functions.labels import context_tier
from pricetrail.functions.prices import mean_price, paid
from pricetrail.operators.calendar import calendar_window, forward_fill, join_calendar
from pricetrail.operators.json_fields import filter_without_pushdown
from pricetrail.operators.quantiles import MEDIAN, compute_exact_quantiles
from pricetrail.operators.snapshots import newest_day, with_adjacent_days
from pricetrail.plans.marts import SKETCH_ACCURACY, with_blended_price
from pricetrail.schemas import BLENDED_PRICE, INPUT_PRICE, OUTPUT_PRICE


def filter_paid_rows(daily_df: DataFrame) -> DataFrame:
    """Keep rows with a positive blended price, excluding free, variable and unknown prices."""
    return filter_without_pushdown(daily_df, col(BLENDED_PRICE) > 0)


def gap_filled_prices(daily_df: DataFrame) -> DataFrame:
    """Forward-fill daily prices for dates with no snapshot, using the previous snapshot."""
    calendar_df = forward_fill(
        daily_df.select("snapshot_date").distinct(), "snapshot_date", "price_date"
    )
    return join_calendar(daily_df, calendar_df, "snapshot_date").select(
        "price_date",
        "model_id",
        col("snapshot_date").alias("source_date"),
        "provider",
        INPUT_PRICE,
        OUTPUT_PRICE,
        BLENDED_PRICE,
        (col("price_date") != col("snapshot_date")).alias("is_filled"),
    )


def price_spikes(daily_df: DataFrame, factor: int = 10) -> DataFrame:
    """Find daily paid prices at least `factor` times above or below the model's median."""
    price = col(BLENDED_PRICE)
    median = col("usual_price")
    window = Window.partitionBy("model_id")
    in_lower_half = (
        2 * row_number().over(window.orderBy(price)) <= count("*").over(window) + 1
    )
    direction = when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    return (
        filter_paid_rows(daily_df)
        .withColumn("lower_price", when(in_lower_half, price))
        .withColumn("usual_price", F.max("lower_price").over(window))
        .select(
            "snapshot_date",
            "model_id",
            "provider",
            price,
            median,
            direction.alias("direction"),
        )
        .where("direction IS NOT NULL")
    )


def capability_price_trend(staged_df: DataFrame) -> DataFrame:
    """Aggregate daily counts and paid prices by each model's latest modality and active status.

    The latest values come from a window partitioned by model, so staging is read only once.
    """
    latest_window = Window.partitionBy("model_id").orderBy(desc("snapshot_date"))
    prices_df = with_blended_price(staged_df).select(
        "snapshot_date",
        "is_free",
        paid(BLENDED_PRICE).alias("price"),
        coalesce(first("modality").over(latest_window), lit("unknown")).alias(
            "modality"
        ),
        first("snapshot_date").over(latest_window).alias("last_seen_date"),
    )
    return (
        prices_df.withColumn(
            "is_active", col("last_seen_date") == newest_day(staged_df, "snapshot_date")
        )
        .groupBy("snapshot_date", "modality", "is_active")
        .agg(
            count("*").alias("model_count"),
            count_if("is_free").alias("free_model_count"),
            count("price").alias("paid_model_count"),
            F.min("price").alias("min_paid_blended_price"),
            mean_price(F.sum("price"), count("price")).alias("avg_paid_blended_price"),
        )
    )


def provider_price_index(daily_df: DataFrame) -> DataFrame:
    """Compute a chained geometric price index per provider.

    Only models with a paid price in two consecutive snapshots are compared. Launches and removals
    change the matched sample, but never move the index themselves.
    """
    log_price = log(paid(BLENDED_PRICE)).alias("log_price")
    prices_df = daily_df.select("model_id", "provider", "snapshot_date", log_price)
    log_diff = col("log_price") - col("before.log_price")
    cumulative_window = Window.partitionBy("provider").orderBy("snapshot_date")
    return (
        with_adjacent_days(prices_df, "model_id", "snapshot_date", ["log_price"])
        .groupBy("provider", "snapshot_date")
        .agg(
            count(log_diff).alias("matched_models"),
            coalesce(avg(log_diff), lit(0)).alias("step"),
        )
        .select(
            "provider",
            "snapshot_date",
            "matched_models",
            exp("step").alias("daily_factor"),
            (100 * exp(F.sum("step").over(cumulative_window))).alias("price_index"),
        )
    )


def typical_price_bridge(daily_df: DataFrame) -> DataFrame:
    """Compute the daily geometric mean paid price and decompose its change between snapshots.

    The total change is the product of three factors: exits (models no longer paid or listed),
    repricing of retained models, and entries. All three are null if no models were retained.
    """
    log_price = col("level")
    prices_df = daily_df.select(
        "model_id", "snapshot_date", log(paid(BLENDED_PRICE)).alias("level")
    )
    is_retained = log_price.isNotNull() & isnotnull("before.level")
    previous_mean = lag("mean").over(calendar_window("snapshot_date"))
    return (
        with_adjacent_days(prices_df, "model_id", "snapshot_date", ["level"])
        .groupBy("snapshot_date")
        .agg(
            count(log_price).alias("paid_models"),
            avg(log_price).alias("mean"),
            avg(when(is_retained, col("before.level"))).alias("stayers_before"),
            avg(when(is_retained, log_price)).alias("stayers_after"),
        )
        .select(
            "snapshot_date",
            "paid_models",
            exp("mean").alias("typical_price"),
            exp(col("stayers_before") - previous_mean).alias("exit_factor"),
            exp(col("stayers_after") - col("stayers_before")).alias("repricing_factor"),
            exp(col("mean") - col("stayers_after")).alias("entry_factor"),
        )
    )


def provider_price_percentiles(daily_df: DataFrame) -> DataFrame:
    """Compute the exact 10th, 50th and 90th percentiles of paid prices per provider and day."""
    percentiles = {
        "p10_price": Fraction(1, 10),
        "median_price": MEDIAN,
        "p90_price": Fraction(9, 10),
    }
    stats_df = compute_exact_quantiles(
        daily_df, ["provider", "snapshot_date"], paid(BLENDED_PRICE), percentiles
    )
    return stats_df.withColumnRenamed("value_count", "paid_model_count")


def tier_price_quantiles(daily_df: DataFrame) -> DataFrame:
    """Estimate paid price quantiles per day and context tier using mergeable sketches."""
    percentiles = {
        "p25_price": 0.25,
        "p50_price": 0.5,
        "p75_price": 0.75,
        "p95_price": 0.95,
    }
    quantiles = percentile_approx(
        BLENDED_PRICE, list(percentiles.values()), SKETCH_ACCURACY
    )
    return (
        filter_paid_rows(daily_df)
        .groupBy("snapshot_date", context_tier().alias("context_tier"))
        .agg(
            count("*").alias("paid_model_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(percentiles)],
        )
    )
