"""Survival analysis of how long models stay listed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    isnull,
    lit,
    max_by,
    product,
)

from pricetrail.functions.dates import utc_day
from pricetrail.operators.calendar import calendar_window
from pricetrail.plans.timeline import last_recorded_day


def listing_survival(history: DataFrame) -> DataFrame:
    """Return the Kaplan-Meier curve of days listed. Models still listed are right-censored."""
    models = history.groupBy("model_id").agg(
        utc_day(F.min("valid_from")).alias("launched_on"),
        utc_day(max_by("valid_to", "valid_from")).alias("removed_on"),
    )
    observed_until = coalesce("removed_on", history.agg(last_recorded_day()).scalar())
    duration = greatest(datediff(observed_until, "launched_on"), lit(0))
    durations = (
        models.withColumn("days_listed", duration)
        .groupBy("days_listed")
        .agg(
            count("removed_on").alias("removed"),
            count_if(isnull("removed_on")).alias("still_listed"),
        )
    )

    removed_or_censored = col("removed") + col("still_listed")
    conditional_survival = 1 - col("removed") / col("at_risk")
    return (
        durations.withColumn(
            "at_risk",
            F.sum(removed_or_censored).over(calendar_window(desc("days_listed"))),
        )
        .withColumn(
            "survival",
            product(conditional_survival).over(calendar_window("days_listed")),
        )
        .select("days_listed", "at_risk", "removed", "still_listed", "survival")
    )
