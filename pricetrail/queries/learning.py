"""Statistical and machine learning queries: estimation, forecasting and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.learning import (
    cut_likelihood,
    fair_price,
    forecast,
    price_level,
    regression,
    segments,
    survival,
)
from pricetrail.queries.inputs import open_inputs
from pricetrail.schemas import INPUT_PRICE


def like_for_like_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily market price index, controlling for model fixed effects.

    The first day is 100. Unlike a chained index, it also compares prices across listing gaps.
    """
    return price_level.like_for_like_index(open_inputs(spark, data_dir).daily())


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival curve: the share of models still listed after each number of days.

    Active listings are treated as right-censored, so recent launches do not bias the estimate
    downward.
    """
    return survival.listing_survival(open_inputs(spark, data_dir).history)


def price_factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of context length, extra modalities and moderation on input price.

    Fits a least-squares regression of log price using each model's latest record.
    """
    columns = (INPUT_PRICE, "context_length", "modality", "is_moderated")
    return regression.fit_price_regression(
        open_inputs(spark, data_dir).as_last_seen(*columns)
    )


def fair_price_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's fair price, using the other models as training data.

    An estimate far above the actual price indicates underpricing. Unpriced models are also scored.
    """
    models_df = open_inputs(spark, data_dir).as_last_seen(
        INPUT_PRICE, *fair_price.FEATURE_COLUMNS
    )
    return fair_price.estimate_fair_prices(models_df)


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listed paid models into four segments by price and context length.

    Segment 1 is the cheapest.
    """
    return segments.market_segments(open_inputs(spark, data_dir).listed())


def price_cut_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each model's 60-day price cut probability on the last 60 days of history.

    Predictions use only data from before the holdout period. `was_cut` is the observed outcome.
    """
    return cut_likelihood.backtest_price_cuts(open_inputs(spark, data_dir).history)


def provider_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each provider's typical paid price for the next seven days from its trend."""
    return forecast.provider_price_forecast(open_inputs(spark, data_dir).daily())
