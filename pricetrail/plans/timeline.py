"""Historical market metrics derived solely from the version history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    exp,
    explode,
    greatest,
    last_day,
    least,
    lit,
    log,
    make_dt_interval,
    min_by,
    sequence,
    trunc,
    unix_micros,
    when,
)

from pricetrail.functions.dates import (
    SECONDS_PER_HOUR,
    to_inclusive_end_date,
    day_start,
    utc_day,
)
from pricetrail.functions.prices import mean_price, paid
from pricetrail.operators.calendar import calendar_window, build_date_spine
from pricetrail.operators.joins import as_of_join
from pricetrail.operators.skew import detect_hot_keys
from pricetrail.plans.history import compute_effective_intervals
from pricetrail.schemas import INPUT_PRICE, OUTPUT_PRICE


def last_recorded_day() -> Column:
    """Return an aggregate expression for the UTC date of the latest `valid_from` or `valid_to`."""
    return utc_day(F.max(greatest("valid_from", "valid_to")))


def daily_market(history: DataFrame) -> DataFrame:
    """Compute end-of-day model counts and mean paid input price for each day the history spans.

    Each version emits a positive delta when it starts and a negative delta when it ends. A running
    sum over the date spine gives the totals without exploding versions into daily rows.
    """
    unpivot_expr = "stack(2, valid_from, 1, valid_to, -1) AS (instant, sign)"
    boundary_events = compute_effective_intervals(history).selectExpr("*", unpivot_expr)
    sign = col("sign")
    delta_exprs = {
        "models_listed": sign,
        "free_models": when(col("is_free"), sign),
        "variable_models": when(col("is_variable_pricing"), sign),
        "paid_models": when(col(INPUT_PRICE) > 0, sign),
        "paid_total": paid(INPUT_PRICE) * sign,
    }
    deltas = boundary_events.where("instant IS NOT NULL").select(
        to_inclusive_end_date("instant").alias("market_date"),
        *[expr.alias(name) for name, expr in delta_exprs.items()],
    )
    date_spine = build_date_spine(
        history, utc_day(F.min("valid_from")), last_recorded_day(), "market_date"
    ).withColumn("is_reported", lit(True))

    cumulative_window = calendar_window("market_date")
    avg_price = mean_price(col("paid_total"), col("paid_models"))
    return (
        deltas.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("market_date")
        .agg(
            F.max("is_reported").alias("is_reported"),
            *[coalesce(F.sum(name), lit(0)).alias(name) for name in delta_exprs],
        )
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in delta_exprs}
        )
        .where("is_reported")
        .withColumn("avg_paid_input_price", avg_price)
        .drop("is_reported", "paid_total")
    )


def monthly_average_prices(history: DataFrame) -> DataFrame:
    """Compute time-weighted average prices per model and month.

    Open-ended versions are capped at the end of the month containing the latest `valid_from`.
    """
    cutoff = history.agg(day_start(date_add(last_day(utc_day(F.max("valid_from"))), 1)))
    intervals = (
        compute_effective_intervals(history)
        .withColumn("valid_to", least("valid_to", cutoff.scalar()))
        .where(f"valid_to > valid_from AND {INPUT_PRICE} >= 0 AND {OUTPUT_PRICE} >= 0")
    )
    months = sequence(
        trunc(utc_day("valid_from"), "month"),
        to_inclusive_end_date("valid_to"),
        F.expr("INTERVAL 1 MONTH"),
    )
    overlap_start = greatest("valid_from", day_start("month_start"))
    overlap_end = least("valid_to", day_start(add_months("month_start", 1)))

    def compute_weighted_mean(price_column: str) -> Column:
        return F.sum(col(price_column).cast("double") * col("micros")) / F.sum("micros")

    return (
        intervals.withColumn("month_start", explode(months))
        .withColumn("micros", unix_micros(overlap_end) - unix_micros(overlap_start))
        .groupBy("model_id", "month_start")
        .agg(
            (F.sum("micros") / (SECONDS_PER_HOUR * 1e6)).alias("priced_hours"),
            compute_weighted_mean(INPUT_PRICE).alias("avg_input_price"),
            compute_weighted_mean(OUTPUT_PRICE).alias("avg_output_price"),
            count("*").alias("version_count"),
        )
    )


def launch_cohorts(
    history: DataFrame, ages_in_days: Sequence[int] = (30, 90, 180)
) -> DataFrame:
    """Compute retention and price changes for monthly cohorts of paid launches at each age.

    A model is included at an age only if the history covers it. `price_ratio` is the geometric
    mean of input price over launch price, among the models that are still listed and paid.
    """
    last_recorded_at = history.agg(F.max(greatest("valid_from", "valid_to"))).scalar()
    launches = history.groupBy("model_id").agg(
        F.min("valid_from").alias("launched_at"),
        min_by(INPUT_PRICE, "valid_from").alias("launch_price"),
    )
    observations = (
        launches.where("launch_price > 0")
        .withColumn("age_days", explode(lit(list(ages_in_days))))
        .withColumn("moment", col("launched_at") + make_dt_interval("age_days"))
        .where(col("moment") <= last_recorded_at)
    )
    hot_keys = detect_hot_keys(history, "model_id")
    joined = as_of_join(
        observations, history, "model_id", "moment", ["valid_to", INPUT_PRICE], hot_keys
    )

    is_listed = coalesce(col("version.valid_to") > col("moment"), lit(True))
    version_price = col("version")[INPUT_PRICE]
    launch_price = col("launch_price")
    price = when(is_listed & (version_price >= 0), version_price)
    launch_month = trunc(utc_day("launched_at"), "month").alias("launch_month")
    return joined.groupBy(launch_month, "age_days").agg(
        count("*").alias("launched"),
        count_if(is_listed).alias("still_listed"),
        count_if(price < launch_price).alias("cheaper"),
        count_if(price > launch_price).alias("dearer"),
        exp(avg(log(price) - log(launch_price))).alias("price_ratio"),
    )
