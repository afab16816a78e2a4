"""Category labels used to group and filter reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, when

from pricetrail.schemas import INPUT_PRICE, OUTPUT_PRICE
from pricetrail.session import built_once

# Types of change between two versions of a model, in order of precedence.
CHANGE_TYPES = (
    "price_cut",
    "price_increase",
    "mixed_price_change",
    "pricing_type_change",
    "limits_change",
)

PRICING_CLASSES = ("variable", "free", "paid")

# Exclusive upper bound on each tier's context length, in tokens.
TIER_UPPER_BOUNDS = {"under_32k": 32_000, "32k_200k": 200_000, "200k_1m": 1_000_000}
CONTEXT_TIERS = ("unknown", *TIER_UPPER_BOUNDS, "1m_plus")

KNOWN_MODALITIES = ("text", "image", "audio", "video", "file")


@built_once
def pricing_class() -> Column:
    """Classify a model's pricing as variable, free or paid. An unknown price counts as paid."""
    return (
        when(col("is_variable_pricing"), "variable")
        .when(col("is_free"), "free")
        .otherwise("paid")
    )


@built_once
def context_tier() -> Column:
    length = col("context_length")
    tier = when(length.isNull(), "unknown")
    for name, upper_bound in TIER_UPPER_BOUNDS.items():
        tier = tier.when(length < upper_bound, name)
    return tier.otherwise("1m_plus")


@built_once
def change_type(previous: str) -> Column:
    """Classify the change from the version in struct column `previous`; null for a first version.

    A price that is null in either version counts as neither an increase nor a decrease.
    """
    prev_version = col(previous)
    deltas = [col(price) - prev_version[price] for price in (INPUT_PRICE, OUTPUT_PRICE)]
    has_decrease = least(*deltas) < 0
    has_increase = greatest(*deltas) > 0
    pricing_type_changed = (
        col("is_variable_pricing") != prev_version["is_variable_pricing"]
    )
    return (
        when(has_decrease & has_increase, "mixed_price_change")
        .when(has_decrease, "price_cut")
        .when(has_increase, "price_increase")
        .when(pricing_type_changed, "pricing_type_change")
        .when(prev_version.isNotNull(), "limits_change")
    )
