"""Exact decimal price arithmetic, rounding half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    struct,
    try_divide,
    try_mod,
    when,
)

from pricetrail.schemas import PERCENT_TYPE, PRICE_TYPE
from pricetrail.session import built_once

TOKENS_PER_PRICE = 1_000_000

# The blended price assumes three input tokens for each output token.
INPUT_SHARE = Decimal("0.75")
OUTPUT_SHARE = Decimal("0.25")


def sign_of(number_text: Column) -> Column:
    """Return the sign (-1, 0 or 1) without casting the string, to avoid underflow and overflow."""
    return (
        when(number_text.rlike(r"\A[+-]?[0.]++(?:[eE]|\z)"), 0)
        .when(number_text.startswith("-"), -1)
        .when(number_text.isNotNull(), 1)
    )


def per_million_tokens(number_text: Column) -> Column:
    """Convert a non-negative per-token price to a price per million tokens; null on overflow."""
    # Rescaling a number such as 1e-999999999 exactly would take minutes, only to give zero.
    is_negligible = number_text.contains("-") & (number_text.try_cast("double") < 1e-13)
    per_token = (
        when(is_negligible, "0").otherwise(number_text).try_cast("decimal(18,12)")
    )
    return (per_token * TOKENS_PER_PRICE).cast(PRICE_TYPE)


@built_once
def blended_price(input_price: str, output_price: str) -> Column:
    """Return the weighted average price used to compare models; null if either price is null."""
    blended = col(input_price) * lit(INPUT_SHARE) + col(output_price) * lit(
        OUTPUT_SHARE
    )
    return blended.cast(PRICE_TYPE)


@built_once
def paid(price: str) -> Column:
    """Return the price if positive, otherwise null, so that aggregates include only paid prices."""
    return when(col(price) > 0, col(price))


@built_once
def paid_offer(price: str, model_id: str = "model_id") -> Column:
    """Build a (price, model_id) struct whose min is the cheapest paid model, lowest id on ties."""
    offer = struct(col(price).alias("price"), col(model_id).alias("model_id"))
    return when(col(price) > 0, offer)


def percent_change(old: Column, new: Column) -> Column:
    """Return the percent change, or null if `old` is zero.

    The ratio is rounded to nine decimal places, then expressed as a percentage with two.
    """
    # Truncating the quotient to ten decimal places makes the division exact, so it is rounded once.
    delta = new - old
    delta -= try_mod(delta, old * lit(Decimal("1e-10")))
    return (F.round(try_divide(delta, old), 9) * 100).cast(PERCENT_TYPE)


def mean_price(total: Column, count: Column) -> Column:
    """Compute the mean of non-negative prices from their sum and count; null if the count is zero.

    Uses integer microdollars because `avg` would be rounded twice to reach six decimal places.
    """
    microdollars = (total.cast("decimal(30,6)") * 1_000_000).cast("decimal(30,0)")
    rounded = call_function("div", microdollars * 2 + count, count * 2)
    return when(count > 0, (rounded * lit(Decimal("1e-6"))).cast(PRICE_TYPE))


def cost_in_microdollars(token_count: Column, price: Column) -> Column:
    """Compute the exact token cost in microdollars, treating a null token count as zero."""
    return coalesce(token_count, lit(0)).cast("decimal(19,0)") * price


def to_dollars(microdollars: Column) -> Column:
    """Convert microdollars to dollars, rounding once to the nearest cent."""
    return (F.round(microdollars, -4) / 1_000_000).cast("decimal(38,2)")
