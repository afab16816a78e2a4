"""Predict which listed models are likely to get a price cut soon."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    sequence,
    unix_micros,
    when,
)

from pricetrail.plans.history import with_change_type
from pricetrail.schemas import INPUT_PRICE, OUTPUT_PRICE
from pricetrail.session import checkpoint

HORIZON = timedelta(days=60)

_REGULARIZATION = 0.001

# Rates are per period. The smoothing constants shrink new models' rates towards a low prior.
_FEATURES = {
    "cut_rate": "ln((earlier_cuts + 0.3) / (age + 1))",
    "change_rate": "ln((versions - 0.5) / (age + 1))",
    "log_age": "ln(age + 0.25)",
    "log_quiet": "ln(quiet + 0.25)",
    "can_fall": "CAST(is_paid <=> true AS double)",
    "just_rose": "CAST(last_change <=> 'price_increase' AS double)",
}


def backtest_price_cuts(history: DataFrame, horizon: timedelta = HORIZON) -> DataFrame:
    """Hold out the history's last `horizon`, and return cut probabilities with actual outcomes.

    A logistic regression is trained on every earlier period of the same length, back to the start
    of the history. All training periods end by the cutoff, so no future data leaks in.
    """
    examples = checkpoint(_build_examples(history, horizon))
    training = examples.where("period > 0")
    holdout = examples.where("period = 0")
    training_count, cut_count = training.agg(count("*"), count_if("was_cut")).first()

    if 0 < cut_count < training_count:
        assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
        labelled = assembler.transform(training).selectExpr(
            "features", "double(was_cut) AS label"
        )
        classifier = LogisticRegression(regParam=_REGULARIZATION, tol=1e-5).fit(
            labelled
        )
        holdout = classifier.transform(assembler.transform(holdout))
        probability = vector_to_array(col("probability"))[1]
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        probability = lit((cut_count + 1) / (training_count + 2))
    predictions = holdout.withColumn("cut_probability", probability)
    return predictions.select("model_id", "earlier_cuts", "was_cut", "cut_probability")


def _build_examples(history: DataFrame, horizon: timedelta) -> DataFrame:
    """Build point-in-time features and a `was_cut` label per model listed at each period's start.

    Period 0 ends at the history's latest version, and higher numbers go further back in time.
    """
    period_micros = horizon // timedelta(microseconds=1)
    latest_micros = history.agg(unix_micros(F.max("valid_from"))).scalar()
    # A version contributes to the period in which it opened and to all later ones.
    opening_period = call_function(
        "div", latest_micros - unix_micros("valid_from"), lit(period_micros)
    )
    versions = (
        with_change_type(history)
        .withColumn("own_period", opening_period)
        .withColumn("period", explode(sequence(lit(0), "own_period")))
        .withColumn(
            "start",
            latest_micros - (col("period") + 1) * lit(period_micros).cast("bigint"),
        )
    )
    # Offsets are relative to the period's start.
    open_offset, close_offset = (
        unix_micros(name) - col("start") for name in ("valid_from", "valid_to")
    )
    is_cut = col("change_type") == "price_cut"
    prior_open_offset = when(open_offset <= 0, open_offset)
    return (
        versions.groupBy("model_id", "period")
        .agg(
            max_by(close_offset.isNull() | (close_offset > 0), prior_open_offset).alias(
                "is_listed"
            ),
            max_by(greatest(INPUT_PRICE, OUTPUT_PRICE) > 0, prior_open_offset).alias(
                "is_paid"
            ),
            max_by("change_type", prior_open_offset).alias("last_change"),
            count(prior_open_offset).alias("versions"),
            (-F.min(prior_open_offset) / period_micros).alias("age"),
            (-F.max(prior_open_offset) / period_micros).alias("quiet"),
            count_if(is_cut & (open_offset <= 0)).alias("earlier_cuts"),
            (
                count_if(is_cut & (open_offset > 0) & (open_offset <= period_micros))
                > 0
            ).alias("was_cut"),
        )
        .where("is_listed")
        .withColumns({name: F.expr(expr) for name, expr in _FEATURES.items()})
    )
