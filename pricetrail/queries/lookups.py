"""Historical price lookup queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.plans import lookups, sketches
from pricetrail.queries.inputs import open_inputs


def price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time price for each lookup from the price history.

    `status` is `listed`, or explains the missing price: `not_listed`, `unknown_model` or `invalid`.
    """
    inputs = open_inputs(spark, data_dir)
    lookups_df = inputs.lookups.select("lookup_id", "model_id", "price_at")
    return lookups.price_as_of(lookups_df, inputs.history)


def price_on_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price for each lookup from the latest snapshot on or before its date.

    A model absent from that snapshot has no price, even if it had one earlier.
    """
    inputs = open_inputs(spark, data_dir)
    return lookups.price_on_day(inputs.lookups, inputs.daily())


def price_two_weeks_ago(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listed model's current prices with its prices two weeks earlier.

    If that date has no snapshot, the most recent earlier snapshot is used.
    """
    return lookups.compare_historical_prices(open_inputs(spark, data_dir).daily())


def lookup_cost_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of lookup token volumes per provider at point-in-time and latest prices.

    A lookup counts only if its model has input and output prices at both times.
    """
    inputs = open_inputs(spark, data_dir)
    return lookups.cost_by_provider(inputs.lookups, inputs.history, inputs.listed())


def frequent_lookup_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find models that account for at least 1% of a week's lookups.

    Counts are estimated with a sketch, so models just below the threshold may also appear.
    """
    return sketches.estimate_frequent_models(open_inputs(spark, data_dir).lookups)
