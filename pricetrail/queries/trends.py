"""Time series queries for prices and market size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.plans import competition, sketches, timeline, trends
from pricetrail.queries.inputs import open_inputs
from pricetrail.schemas import INPUT_PRICE, OUTPUT_PRICE
from pricetrail.session import new_scratch_path
from pricetrail.sources.day_table import DatePartitionedTable


def daily_prices_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price series for charts, forward-filling missed runs from the last loaded day."""
    return trends.gap_filled_prices(open_inputs(spark, data_dir).daily())


def price_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a price differs tenfold from the model's typical price, e.g. a unit error."""
    return trends.price_spikes(open_inputs(spark, data_dir).daily())


def capability_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily counts and prices by each model's latest modality and active status."""
    staged_df = open_inputs(spark, data_dir).staged(
        "modality", INPUT_PRICE, OUTPUT_PRICE, "is_free"
    )
    return trends.capability_price_trend(staged_df)


def provider_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained daily price index per provider, unaffected by launches and removals.

    Every provider's index starts at 100.
    """
    return trends.provider_price_index(open_inputs(spark, data_dir).daily())


def typical_price_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the daily change in the mean market price into exits, repricing and entries."""
    return trends.typical_price_bridge(open_inputs(spark, data_dir).daily())


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market concentration and largest provider for each day."""
    return competition.compute_market_concentration(
        open_inputs(spark, data_dir).staged("provider")
    )


def launch_cohort_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price changes after 30, 90 and 180 days for each monthly launch cohort."""
    return timeline.launch_cohorts(open_inputs(spark, data_dir).history)


def provider_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and spread of paid prices per provider and day.

    Percentiles are discrete: each is an observed price, never an interpolated one.
    """
    return trends.provider_price_percentiles(open_inputs(spark, data_dir).daily())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the market's paid prices per day and context tier.

    Each quantile is an observed price with a rank error of at most 0.1% of the group size.
    """
    return trends.tier_price_quantiles(open_inputs(spark, data_dir).daily())


def approx_distinct_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches, then estimate weekly and cumulative distinct models and providers.

    The sketches can be merged over any date range without rescanning the raw table.
    """
    inputs = open_inputs(spark, data_dir)
    sketch_table = DatePartitionedTable(
        spark, new_scratch_path(spark, "sketches"), sketches.DAILY_SKETCHES
    )
    sketch_table.replace_days(sketches.build_daily_sketches(inputs.raw))
    return sketches.estimate_distinct_over_time(sketch_table.read())
