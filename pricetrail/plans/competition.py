"""Market concentration and competitor price cut analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    lit,
    struct,
    to_json,
    when,
)

from pricetrail.functions.dates import utc_day
from pricetrail.operators.skew import detect_hot_keys
from pricetrail.operators.windows import apply_skew_aware_window, max_before
from pricetrail.plans.history import with_change_type
from pricetrail.session import checkpoint


def compute_market_concentration(daily: DataFrame) -> DataFrame:
    """Compute each day's largest provider and Herfindahl index (sum of squared market shares).

    The index is 1 for a monopoly and 1/n for n providers of equal size.
    """
    model_count = col("listed")
    leading_provider = F.min(struct(-model_count, "provider"))["provider"]
    return (
        daily.groupBy("snapshot_date", "provider")
        .agg(count("*").alias("listed"))
        .groupBy("snapshot_date")
        .agg(
            count("*").alias("providers"),
            leading_provider.alias("leading_provider"),
            (F.max(model_count) / F.sum(model_count)).alias("leading_share"),
            (F.sum(model_count**2) / F.sum(model_count) ** 2).alias("herfindahl_index"),
        )
    )


def match_competitor_cuts(offers: DataFrame, history: DataFrame) -> DataFrame:
    """Match each price cut to the most recent prior cut of the same model by another provider.

    `offers` comes from `identity.match_cross_provider_offers`. Cuts with no prior competitor cut
    are dropped. Cuts with the same timestamp never match each other, and ties between competitor
    cuts go to the larger model id.
    """
    market_key = to_json(struct("underlying_model", "tokenizer")).alias("market")
    markets = offers.select("model_id", "underlying_model", market_key)
    cuts = with_change_type(history).where("change_type = 'price_cut'")
    cut_columns = ["valid_from", "model_id", "provider"]
    cuts = checkpoint(cuts.select(cut_columns).join(markets, "model_id"))
    hot_keys = detect_hot_keys(cuts, "market")

    # Emit a lookup row and a candidate row (`is_known`) per cut. Lookup rows sort first within a
    # timestamp, so simultaneous cuts cannot match each other.
    timeline = cuts.withColumn("is_known", explode(lit([False, True])))
    order_by = ["valid_from", "is_known", "model_id"]
    is_known = col("is_known")
    latest_cut = {"latest": max_before(when(is_known, struct(*cut_columns)))}
    # If the latest cut is from the same provider, use the one preceding its run of consecutive cuts.
    competitor_cut = when(col("latest.provider") != col("provider"), col("latest"))
    cut_before_run = {"before_run": max_before(when(is_known, competitor_cut))}
    timeline = apply_skew_aware_window(
        timeline, "market", order_by, latest_cut, hot_keys
    )
    return (
        apply_skew_aware_window(timeline, "market", order_by, cut_before_run, hot_keys)
        .where(~is_known)
        .withColumn("rival", coalesce(competitor_cut, "before_run"))
        .where("rival IS NOT NULL")
        .select(
            "underlying_model",
            "model_id",
            col("valid_from").alias("cut_at"),
            col("rival.model_id").alias("rival_model_id"),
            col("rival.valid_from").alias("rival_cut_at"),
            datediff(utc_day("valid_from"), utc_day("rival.valid_from")).alias(
                "lag_days"
            ),
        )
    )
