"""Approximate distinct counts and frequent items using mergeable sketches."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
    xxhash64,
)

from pricetrail.functions.dates import utc_day, week_start
from pricetrail.functions.keys import extract_provider
from pricetrail.operators.calendar import calendar_window
from pricetrail.sources.table import Table

DAILY_SKETCHES = Table(
    "daily_sketches",
    {
        "snapshot_date": "date",
        "models_listed": "bigint",
        "models": "binary",
        "providers": "binary",
    },
    day_column="snapshot_date",
)

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14

# This many counters keeps each count's error below 0.04 percent of the week's lookups.
_MAX_TRACKED_MODELS = 10_000


def build_daily_sketches(raw: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of model ids and providers, one row per snapshot date."""
    # HLL sketches ignore empty strings, so hash the values first.
    return raw.groupBy("snapshot_date").agg(
        count("*").alias("models_listed"),
        hll_sketch_agg(xxhash64("model_id"), _HLL_LG_CONFIG_K).alias("models"),
        hll_sketch_agg(xxhash64(extract_provider("model_id")), _HLL_LG_CONFIG_K).alias(
            "providers"
        ),
    )


def estimate_distinct_over_time(sketches: DataFrame) -> DataFrame:
    """Estimate rolling 7-day and cumulative distinct counts of models and providers."""
    date_window = calendar_window(unix_date("snapshot_date"))
    windows = {
        "7d": date_window.rangeBetween(-6, Window.currentRow),
        "to_date": date_window.rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        ),
    }
    return sketches.select(
        "snapshot_date",
        "models_listed",
        *[
            hll_sketch_estimate(hll_union_agg(column).over(window)).alias(
                f"{column}_{period}"
            )
            for period, window in windows.items()
            for column in ("models", "providers")
        ],
    )


def estimate_frequent_models(lookups: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Estimate lookup counts for models with at least `min_share` of a week's distinct lookups.

    The threshold is 90 percent of `min_share`, so underestimates do not drop qualifying models.
    """
    threshold = 0.9 * min_share
    top_models = expr(
        f"approx_top_k(model_id, {ceil(1 / threshold)}, {_MAX_TRACKED_MODELS})"
    )
    return (
        lookups.where("model_id IS NOT NULL")
        .select(
            "lookup_id", "model_id", week_start(utc_day("asked_at")).alias("week_start")
        )
        .distinct()
        .groupBy("week_start")
        .agg(count("*").alias("week_lookups"), top_models.alias("top"))
        .selectExpr(
            "week_start", "inline(top) AS (model_id, estimated_lookups)", "week_lookups"
        )
        .where(col("estimated_lookups") >= col("week_lookups") * threshold)
    )
