"""Model comparisons by price and context length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from pricetrail.operators.dominance import compute_pareto_front, with_better_offers
from pricetrail.operators.json_fields import filter_without_pushdown
from pricetrail.plans.marts import with_blended_price
from pricetrail.schemas import BLENDED_PRICE
from pricetrail.session import checkpoint


def price_context_frontier(daily_df: DataFrame) -> DataFrame:
    """Return the daily Pareto frontier of paid models by price and context length."""
    candidates_df = filter_without_pushdown(
        daily_df, (col(BLENDED_PRICE) > 0) & (col("context_length") > 0)
    )
    candidates_df = candidates_df.select(
        "snapshot_date", "model_id", "provider", "context_length", BLENDED_PRICE
    )
    return compute_pareto_front(
        checkpoint(candidates_df), ["snapshot_date"], BLENDED_PRICE, "context_length"
    )


def cheapest_alternatives(listed_df: DataFrame) -> DataFrame:
    """Count the cheaper alternatives to each paid model and return the cheapest.

    An alternative must have the same modality and at least the same context length.
    """
    models_df = with_blended_price(listed_df).select(
        "model_id",
        "modality",
        "context_length",
        col(BLENDED_PRICE).alias("blended_price"),
    )
    is_comparable = expr("modality IS NOT NULL AND context_length IS NOT NULL")
    candidates_df = checkpoint(
        filter_without_pushdown(models_df, is_comparable & (col("blended_price") > 0))
    )
    alternatives_df = with_better_offers(
        candidates_df,
        ["modality"],
        cost="blended_price",
        benefit="context_length",
        label="model_id",
    )
    return alternatives_df.select(
        *models_df.columns,
        col("better_count").alias("alternative_count"),
        col("best_offer.model_id").alias("alternative_model_id"),
        col("best_offer.blended_price").alias("alternative_price"),
    )
