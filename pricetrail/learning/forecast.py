"""Price trend forecasts by provider."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    exp,
    explode,
    lit,
    log,
    regr_slope,
    sequence,
    unix_date,
)

from pricetrail.functions.prices import paid
from pricetrail.operators.snapshots import newest_day
from pricetrail.schemas import BLENDED_PRICE


def provider_price_forecast(daily: DataFrame, days_ahead: int = 7) -> DataFrame:
    """Extrapolate a linear trend fitted to each provider's daily mean log price.

    Providers with paid prices on fewer than two days have no trend and are excluded.
    """
    mean_log_prices = (
        daily.groupBy("provider", "snapshot_date")
        .agg(avg(log(paid(BLENDED_PRICE))).alias("level"))
        .where("level IS NOT NULL")
        .withColumn("day", unix_date("snapshot_date"))
    )
    trends = mean_log_prices.groupBy("provider").agg(
        count("*").alias("days_observed"),
        regr_slope("level", "day").alias("slope"),
        avg("level").alias("mean_level"),
        avg("day").alias("mean_day"),
    )
    days_from_mean = unix_date("forecast_date") - col("mean_day")
    return (
        trends.where("days_observed >= 2")
        .withColumn("ahead", explode(sequence(lit(1), lit(days_ahead))))
        .withColumn(
            "forecast_date", date_add(newest_day(daily, "snapshot_date"), "ahead")
        )
        .withColumn(
            "forecast_price", exp(col("mean_level") + col("slope") * days_from_mean)
        )
        .select("provider", "forecast_date", "days_observed", "forecast_price")
    )
